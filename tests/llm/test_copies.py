"""Exact copies, near copies and repeated passages against plain Python versions on made-up documents."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest
from text_rows import ODD_TEXTS, SCHEMA, documents, sentences, with_clashing_columns

from flowlearn.llm.components import components
from flowlearn.llm.exact_copies import drop_exact_copies, exact_copies
from flowlearn.llm.near_copies import drop_near_copies, near_copies
from flowlearn.llm.repeated_passages import anchors, drop_repeated_passages, remove_repeated_passages, sentence_runs


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Odd texts, and families of texts that lose or change ever more words."""
    rng = random.Random(5)
    out = [*ODD_TEXTS, *ODD_TEXTS[:6]]
    for _ in range(25):
        words = sentences(rng, rng.randint(1, 12)).split()
        for _ in range(rng.randint(1, 8)):
            out.append(" ".join(words))
            if rng.random() < 0.7:
                words[rng.randrange(len(words))] = rng.choice(["other", "OTHER", ""])
    return out


def test_exact_copies_match_grouping_by_text(spark, texts):
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    want = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_copies(documents(spark, texts), all_digests=True).collect()} == want
    sparse = exact_copies(documents(spark, texts)).collect()
    assert {tuple(r)[:4] for r in sparse} == {w[:4] for w in want}
    assert all(r["digest"] for r in sparse if r["group_size"] > 1)


def test_texts_that_differ_late_are_no_copies(spark):
    start = "same " * 2000
    docs = documents(spark, [start + "a", start + "b", start + "a"])
    assert {r["doc_id"]: r["keep_id"] for r in exact_copies(docs).collect()} == {0: 2, 1: 1, 2: 2}


def _brute_force_groups(texts: list[str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    lower = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
    sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().translate(lower))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("size", [4, 5])
def test_near_copies_match_comparing_all_pairs(spark, texts, size):
    found = near_copies(documents(spark, texts), shingle=size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _brute_force_groups(texts, size, 80)
    assert len(found) == len(texts)


def test_a_family_over_many_blocks_keeps_all_links(spark, monkeypatch):
    import flowlearn.llm.near_copies as module

    monkeypatch.setattr(module, "BLOCK_SETS", 10)
    rng = random.Random(8)
    words, texts = sentences(rng, 20).split(), []
    for i in range(60):
        words[3 * i % len(words)] = f"changed{i}"
        texts.append(" ".join(words))
    found = near_copies(documents(spark, texts), shingle=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _brute_force_groups(texts, 4, 80)


def test_components_match_a_plain_search(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(80), rng.randrange(80)) for _ in range(50)]
    root = {n: n for e in edges if e[0] != e[1] for n in e}
    for _ in root:
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == root


@pytest.mark.parametrize("drop", [drop_exact_copies, drop_near_copies, drop_repeated_passages])
def test_filters_keep_all_columns_and_accept_odd_tables(spark, texts, drop):
    docs = with_clashing_columns(documents(spark, texts))
    left = drop(docs)
    assert left.dtypes == docs.dtypes
    rows = {r["doc_id"]: r for r in docs.collect()}
    assert all(r["digest"] == rows[r["doc_id"]]["digest"] for r in left.collect())
    assert drop(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "one two three four five"), (None, None), (1, None), (1, None), (2, "alone here")], SCHEMA)
    assert {r["text"] for r in drop(odd).collect()} >= {"one two three four five", "alone here"}


def test_filters_keep_one_of_each_group(spark):
    long = sentences(random.Random(1), 12)
    docs = documents(spark, [long, long, long.replace(".", ";", 1), "something else"])
    assert sorted(r["doc_id"] for r in drop_exact_copies(docs).collect()) == [1, 2, 3]
    assert sorted(r["doc_id"] for r in drop_near_copies(docs).collect()) == [0, 3]


def test_repeated_rows_leave_one_document(spark):
    docs = spark.createDataFrame([(7, "the same row twice")] * 2, SCHEMA)
    assert drop_exact_copies(docs).count() == 1


def test_a_passage_stays_only_where_it_comes_first(spark):
    rng = random.Random(2)
    passage, own = sentences(rng, 6, 10), [sentences(rng, 5) for _ in range(8)]
    docs = documents(spark, [f"{own[2 * i]} {passage} {own[2 * i + 1]}" for i in range(4)])
    left = {r["row"]["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    assert left[0]["text"] == f"{own[0]} {passage} {own[1]}" and left[0]["n_removed"] == 0
    for i in range(1, 4):
        assert left[i]["text"] == f"{own[2 * i]} {own[2 * i + 1]}"
        assert (left[i]["n_sentences"], left[i]["n_removed"]) == (16, 6)


def test_a_passage_without_sentence_ends_is_found(spark):
    rng = random.Random(4)
    passage = sentences(rng, 12, 10).replace(".", "").lower()
    docs = documents(spark, [f"{sentences(rng, 4)} {passage} {sentences(rng, 4)}" for _ in range(3)])
    left = {r["row"]["doc_id"]: r["text"] for r in remove_repeated_passages(docs).collect()}
    middle = " ".join(passage.split()[40:80])
    assert middle in left[0] and middle not in left[1] and middle not in left[2]


def test_short_passages_in_running_text_go_whole(spark):
    rng = random.Random(8)
    running = lambda n: sentences(rng, 1, n).rstrip(".").lower()
    texts, want = [], []
    for n in range(51, 61):
        for before in (1, 7, 20, 33):
            passage = running(n)
            start, end = running(before), running(40 - before)
            texts += [f"{running(12)} {passage} {running(9)}", f"{start} {passage} {end}"]
            want.append(f"{start} {end}")
    left = {r["row"]["doc_id"]: r["text"] for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert [left[i] for i in range(0, len(texts), 2)] == texts[::2]
    assert [left[i] for i in range(1, len(texts), 2)] == want


def test_a_word_said_over_and_over_stays_in_the_first_document(spark):
    song = "la " * 60 + "end"
    left = {r["row"]["doc_id"]: r["text"] for r in remove_repeated_passages(documents(spark, [song])).collect()}
    assert left == {0: song}
    left = {r["row"]["doc_id"]: r["text"] for r in remove_repeated_passages(documents(spark, [song, song])).collect()}
    assert left == {0: song, 1: ""}


def test_anchors_do_not_depend_on_the_other_texts_of_a_batch():
    rng = random.Random(9)
    texts = [sentences(rng, 1, n) for n in (3, 16, 25, 60, 200)]
    whole = sentence_runs(pa.array(texts))
    at = anchors(whole)
    for i, text in enumerate(texts):
        own = at[(at >= whole.first[i]) & (at < whole.first[i + 1])] - whole.first[i]
        assert own.tolist() == anchors(sentence_runs(pa.array([text]))).tolist()


def test_removed_sentences_are_those_of_later_equal_runs(spark):
    """Against a plain version: every run of three or more sentences is looked up among the earlier ones."""
    rng = random.Random(6)
    pool = [sentences(rng, 1, rng.randint(2, 9)) for _ in range(12)]
    texts = [" ".join(rng.choices(pool, k=rng.randint(0, 12))) for _ in range(40)]
    split = [re.findall(r"[^.]+\.", t) for t in texts]
    seen, want = set(), {}
    for i, parts in enumerate(split):
        gone = set()
        for a in range(len(parts)):
            b = a + 3
            while b <= len(parts) and len(" ".join(parts[a:b]).split()) < 15:
                b += 1
            if b <= len(parts):
                run = tuple(p.strip() for p in parts[a:b])
                if run in seen:
                    gone.update(range(a, b))
                seen.add(run)
        want[i] = " ".join(p.strip() for k, p in enumerate(parts) if k not in gone)
    found = {r["row"]["doc_id"]: r["text"] for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert found == want


def test_sentences_of_odd_texts_cover_them():
    r = sentence_runs(pa.array(ODD_TEXTS, pa.string()))
    assert len(r.first) == len(ODD_TEXTS) + 1 and r.first[-1] == len(r.start)
