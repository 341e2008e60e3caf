"""Token counts, piece ids and packing against the tokenizer libraries on odd and random texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from text_rows import ODD_TEXTS, SCHEMA, documents, sentences
from tokenizers import Tokenizer

from flowlearn.llm.packing import choose_cuts, pack_documents, pack_stream
from flowlearn.llm.piece_bpe import encode_pieces, load_vocabulary
from flowlearn.llm.piece_bpe import decode as decode_pieces
from flowlearn.llm.token_counts import token_counts
from flowlearn.llm.vocabulary import token_ids
from flowlearn.session import work_dir


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(9)
    letters = "aàbcdeéAZ019 .,;:!?'\"-_()<>|\n\t\r▁ ́ßß漢👩#$%&*" + " " * 12
    noise = ["".join(rng.choices(letters, k=rng.randint(1, 120))) for _ in range(400)]
    return [*ODD_TEXTS, *noise, *[sentences(rng, n) for n in (1, 5, 60, 400)]]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_counts_equal_those_of_whole_texts(spark, texts):
    cache = os.path.join(work_dir(spark, "test"), "counts")
    found = token_counts(documents(spark, texts), vocabulary("byte_bpe_50k.json"), cache).collect()
    want = {i: (len((t or "").encode()), len(ids)) for i, (t, ids) in enumerate(zip(texts, plain_ids("byte_bpe_50k.json", texts)))}
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in found} == want


def test_the_cache_holds_each_text_once_and_grows_by_new_ones(spark):
    cache, path = os.path.join(work_dir(spark, "test"), "counts"), vocabulary("byte_bpe_50k.json")
    token_counts(documents(spark, ["one", "one", "two", None, ""]), path, cache).collect()
    assert spark.read.parquet(cache).count() == 3
    again = token_counts(documents(spark, ["two", "three words here"]), path, cache).collect()
    assert sorted(r["n_tokens"] for r in again) == [1, 3] and spark.read.parquet(cache).count() == 4
    other = token_counts(documents(spark, ["two"]), vocabulary("word_bpe_49k.json"), cache).collect()
    assert len(other) == 1 and spark.read.parquet(cache).count() == 5


def test_pieces_equal_those_of_the_library(spark, texts):
    path = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r["doc_id"]: r for r in encode_pieces(documents(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert found[i]["ids"] == ",".join(map(str, ids)), text
        assert found[i]["decoded"] == library.decode(ids) and found[i]["n_tokens"] == len(ids)
        assert decode_pieces(ids, load_vocabulary(path)) == library.decode(ids)
        assert found[i]["agrees"]


def test_packed_pieces_hold_every_id_once_and_in_order(spark, texts):
    path = vocabulary("word_bpe_49k.json")
    pieces = pack_documents(documents(spark, texts).repartition(3), path).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for i, ids in enumerate(plain_ids("word_bpe_49k.json", texts)):
        parts = sorted(by_document[i], key=lambda p: p["start"])
        assert [x for p in parts for x in p["ids"]] == [*ids, 1], texts[i]
        assert all(p["doc_tokens"] == len(ids) + 1 and p["length"] == len(p["ids"]) for p in parts)
        assert all(p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4").tobytes()) for p in parts)
    for parts in by_sequence.values():
        end = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == end
            end += p["length"]
        assert end <= 2048


def test_cuts_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(200):
        n, length = rng.randint(2, 9), 10
        position = [0]
        while len(position) < n:
            position.append(position[-1] + rng.randint(1, length))
        cost = [0, *[rng.choice([0, 3, 7]) for _ in position[1:]]]
        price = lambda cuts: sum(length - position[b] + position[a] + cost[b] for a, b in zip(cuts, cuts[1:]))
        every = [[0, *[i for i in range(1, n - 1) if mask >> i & 1], n - 1] for mask in range(0, 1 << n - 1, 2)]
        fits = [c for c in every if all(position[b] - position[a] <= length for a, b in zip(c, c[1:]))]
        cuts = choose_cuts(position, cost, length)
        assert cuts in fits and price(cuts) == min(map(price, fits))


def test_a_stream_in_small_blocks_loses_nothing():
    rng = np.random.default_rng(0)
    stream = [rng.integers(0, 50, n).astype("<u4") for n in rng.integers(1, 700, 60)]
    ends = np.zeros(50, bool)
    ends[:3] = True
    pieces = list(pack_stream(iter(stream), ends, length=64, block=256))
    for i, ids in enumerate(stream):
        at = 0
        for p in (p for p in pieces if p.document == i):
            assert p.start == at
            at += p.length
        assert at == len(ids)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert pack_documents(none, vocabulary("word_bpe_49k.json")).count() == 0
    assert encode_pieces(none, vocabulary("piece_bpe_32k.model")).count() == 0
    assert token_counts(none, vocabulary("byte_bpe_50k.json"), os.path.join(work_dir(spark, "test"), "counts")).count() == 0


def test_special_tokens_count_only_as_they_are_written():
    texts = ["one <|endoftext|> two", "one <|ENDOFTEXT|> two", "<|EndOfText|>", "One<|endoftext|>. <|EndOfText|>"]
    ids = token_ids(vocabulary("word_bpe_49k.json"))
    assert [ids(t).tolist() for t in texts] == plain_ids("word_bpe_49k.json", texts)
