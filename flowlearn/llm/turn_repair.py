"""Repairs the order of turns in conversations at the least cost.

A conversation is sound when its roles read ``(s?(ua)+)?``: an optional system turn, then user and
assistant in turn.  Each of its turns is kept, given another role or deleted, and turns without text may be
inserted anywhere; blank and repeated turns must go.  Of the cheapest ways to a sound conversation the one
whose edits come first in the alphabet is taken (D deletes, I inserts, K keeps, R changes the role).

Faults and roles make a conversation a string of few symbols, and the same strings return in very many
conversations.  Re-Pair makes a grammar of them: over all conversations the most frequent pairs of
neighbouring symbols become new symbols, round by round.  Every rule then gets one matrix: for each pair of
states of the role pattern the least cost of passing from one to the other, with a rope of the edits.  It is
the min-plus product of the matrices of the rule's two parts, so all conversations share the work.

A conversation may hold any share of all rows.  Turns are sorted by range, and a piece of a conversation
holds at most 2 ** PIECE_BITS turns.  Only the pieces' symbols come together by conversation, in a stream.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlearn.session import stored

PIECE_BITS = 10
ROUNDS, PAIRS_A_ROUND = 10, 32
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
ROLES = "sua"
# One letter for each role (s, u, a, any other) and fault (none, blank, repeated, truncated).
SYMBOLS = "ABCDEFGHIJKLMNOP"
# States of the role pattern: nothing yet, after s, after u, after a.  Sound conversations end in the first or the last.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
SPACE = r"\x20\x09-\x0D"
REPORT = ("conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "pieces array<struct<piece: long, edits: string, made: long>>")


class Part(NamedTuple):
    """What a run of turns adds: its faults, first and last role, and the cheapest way between each two states.

    A way is a cost and a rope: a string of edits, or two ropes one after the other.
    """

    faults: tuple[int, int, int]
    illegal: int
    first: str
    last: str
    ways: dict[tuple[int, int], tuple[int, object]]


def spell(rope: object) -> str:
    out, agenda = [], [rope]
    while agenda:
        part = agenda.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            agenda += [part[1], part[0]]
    return "".join(out)


def _cheaper(one: tuple[int, object], other: tuple[int, object] | None) -> bool:
    return other is None or one[0] < other[0] or (one[0] == other[0] and spell(one[1]) < spell(other[1]))


def product(left: dict, right: dict) -> dict:
    """Min-plus product of two matrices of ways."""
    out: dict = {}
    for (start, middle), (cost, rope) in left.items():
        for (entry, end), (more, rest) in right.items():
            if middle == entry:
                way = (cost + more, (rope, rest))
                if _cheaper(way, out.get((start, end))):
                    out[start, end] = way
    return out


def joined(left: Part, right: Part) -> Part:
    illegal = left.illegal + right.illegal + (left.last + right.first not in ("su", "ua", "au"))
    return Part(tuple(map(sum, zip(left.faults, right.faults))), illegal, left.first, right.last, product(left.ways, right.ways))


def _insertions() -> dict:
    """Ways from each state to each other by inserted turns alone."""
    once = {(state, STEPS[state, role]): (INSERT, "I") for state, role in STEPS if role != "s"}
    none = {(state, state): (0, "") for state in range(4)}
    return {**product(once, once), **once, **none}


def _turn(symbol: str) -> Part:
    """One turn, with any insertions before it."""
    role, fault = divmod(SYMBOLS.index(symbol), 4)
    initial, extra = (ROLES + "x")[role], TRUNCATED * (fault == 3)
    edits = {(state, state): (DELETE, "D") for state in range(4)}
    if fault in (0, 3):
        for (state, to), end in STEPS.items():
            ways = [(KEEP + extra, "K")] * (to == initial) + [(REROLE + extra, "R")] * (to != "s")
            for way in ways:
                if _cheaper(way, edits.get((state, end))):
                    edits[state, end] = way
    return Part(tuple(int(fault == f) for f in (1, 2, 3)), 0, initial, initial, product(_insertions(), edits))


def learn_rules(sequences: DataFrame) -> list[tuple[str, str]]:
    """Re-Pair over all rows of ``sequences`` (symbols, copies): (pair, new symbol), in the order of their making.

    A round takes the most frequent pairs that share no symbol, so that it doesn't matter which is replaced
    first.  The rules only shorten the work; any rules give the same repairs.
    """
    rules: list[tuple[str, str]] = []
    for _ in range(ROUNDS):
        pairs = replaced(sequences, rules).select("copies", F.explode(
            F.regexp_extract_all("symbols", F.lit("(?=(..))"), F.lit(1))).alias("pair"))
        frequent = (pairs.groupBy("pair").agg(F.sum("copies").alias("n")).where("n > 1")
                    .orderBy(F.desc("n"), "pair").limit(PAIRS_A_ROUND).collect())
        used: set[str] = set()
        for row in frequent:
            if not used & set(row["pair"]):
                used |= set(row["pair"])
                rules.append((row["pair"], chr(0x100 + len(rules))))
        if not used:
            break
    return rules


def replaced(sequences: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    symbols = F.col("symbols")
    for pair, symbol in rules:
        symbols = F.replace(symbols, F.lit(pair), F.lit(symbol))
    return sequences.withColumn("symbols", symbols)


def rule_parts(rules: list[tuple[str, str]]) -> dict[str, Part]:
    """The matrix of every symbol, bottom-up."""
    parts = {symbol: _turn(symbol) for symbol in SYMBOLS}
    for (left, right), symbol in rules:
        parts[symbol] = joined(parts[left], parts[right])
    return parts


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _cheapest(pieces: Iterator[tuple], parts: dict[str, Part]) -> tuple:
    """Follows one conversation through its pieces: its report, and the edits of each piece."""
    whole, sizes, settled, known = None, [], [], {START: (0, "")}
    for _, piece, n, symbols in pieces:
        sizes.append((piece, n))
        for symbol in symbols:
            part = parts[symbol]
            seen = part._replace(ways={})
            whole = seen if whole is None else joined(whole, seen)
            ways = product({(START, state): way for state, way in known.items()}, part.ways)
            known = {state: (cost, spell(rope)) for (_, state), (cost, rope) in ways.items()}
        # What all ways have in common is settled, so that only the rest is compared and carried on.
        common = os.path.commonprefix([rope for _, rope in known.values()])
        settled.append(common)
        known = {state: (cost, rope[len(common):]) for state, (cost, rope) in known.items()}
    ends = product({(START, state): way for state, way in known.items()}, _insertions())
    best = None
    for end in (START, ASSISTANT):
        if (START, end) in ends and _cheaper(ends[START, end], best):
            best = ends[START, end]
    audit = "".join(settled) + spell(best[1])
    edits, at, made = [], 0, 0
    turns = re.compile("I*[DKR]").match
    for i, (piece, n) in enumerate(sizes):
        start = at
        for _ in range(n):
            at = turns(audit, at).end()
        if i == len(sizes) - 1:
            at = len(audit)
        edits.append({"piece": piece, "edits": audit[start:at], "made": made})
        made += at - start - audit.count("D", start, at)
    return (*whole.faults, whole.illegal, best[0], audit, edits)


def _reports(parts: dict[str, Part]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("blank", "duplicate", "truncated", "illegal", "cost")),
                            ("audit", pa.string()),
                            ("pieces", pa.list_(pa.struct([("piece", pa.int64()), ("edits", pa.string()), ("made", pa.int64())])))])
        out = []
        for conversation, pieces in groupby(_rows(batches), key=lambda row: row[0]):
            out.append(dict(zip(schema.names, (conversation, *_cheapest(pieces, parts)))))
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)
    return run


def _faults(ordered: DataFrame) -> DataFrame:
    """position, conv_id and symbol of every turn: its role's initial and its first fault."""
    firsts = ordered.groupBy("conv_id", "digest").agg(F.min("position").alias("position")).select("position", F.lit(True).alias("new"))
    role = F.coalesce(*[F.when(F.substring("role", 1, 1) == r, F.lit(i)) for i, r in enumerate(ROLES)], F.lit(len(ROLES)))
    turns = ordered.select("position", "conv_id", role.alias("role"), (~F.rlike("text", F.lit(f"[^{SPACE}]"))).alias("blank"),
                           (~F.rlike("text", F.lit(rf"[.!?][{SPACE}]*\z"))).alias("truncated"))
    fault = F.when(F.col("blank"), 1).when(F.col("new").isNull(), 2).when(F.col("truncated"), 3).otherwise(0)
    return turns.join(firsts, "position", "left").select(
        "position", "conv_id", F.substr(F.lit(SYMBOLS), F.col("role") * 4 + fault + 1, F.lit(1)).alias("symbol"))


def repair_turns(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns a report of every conversation and the turns of the repaired ones.

    Reads conv_id, turn, role and text.  Turns stand in the order of ``turn``, nulls first; among equal ones a
    digest of role and text decides.  A null role or text counts as one space, and rows without conv_id are one
    conversation.  A turn's first fault counts: blank, duplicate (role and text stood earlier in the
    conversation) or truncated (its last letter ends no sentence).  A role counts by its first letter.

    The report has conv_id, gaps (whole numbers missing between the first and last turn), the number of blank,
    duplicate and truncated turns, illegal (neighbouring roles other than su, ua and au), cost and audit, the
    edits in order.  The turns have conv_id, position and part, which give their order, role and text.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                                *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.withColumn("digest", F.unhex(F.sha2(F.concat("role", F.lit("\0"), "text"), 256)))
    order = ["conv_id", "turn", "digest"]
    ordered = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("position", F.monotonically_increasing_id()), "turns")
    piece = F.shiftright("position", PIECE_BITS)
    symbols = F.sort_array(F.collect_list(F.struct("position", "symbol")))
    pieces = stored(_faults(ordered).groupBy("conv_id", piece.alias("piece")).agg(
        F.count("*").alias("n"), F.array_join(F.transform(symbols, lambda s: s["symbol"]), "").alias("symbols")), "pieces")
    rules = learn_rules(pieces.groupBy("symbols").agg(F.count("*").alias("copies")))
    reports = stored(replaced(pieces.select("conv_id", "piece", "n", "symbols"), rules).repartition("conv_id")
                     .sortWithinPartitions("conv_id", "piece").mapInArrow(_reports(rule_parts(rules)), REPORT), "repairs")
    numbers = ordered.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    report = reports.join(numbers, reports["conv_id"].eqNullSafe(numbers["conv_id"])).select(
        reports["conv_id"], F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return report, _repaired(ordered.withColumn("piece", piece), reports)


def _repaired(ordered: DataFrame, reports: DataFrame) -> DataFrame:
    """Applies the edits of each piece to its turns."""
    # An odd number of turns stays only where a system turn leads; the others alternate.
    odd = F.length(F.replace("audit", F.lit("D"), F.lit(""))) % 2
    edits = reports.select(F.col("conv_id").alias("conversation"), odd.alias("odd"), F.explode("pieces").alias("p")).select(
        "conversation", "odd", "p.*")
    starts = ordered.groupBy("conv_id", "piece").agg(F.min("position").alias("start"))
    edits = edits.join(starts, edits["conversation"].eqNullSafe(starts["conv_id"]) & (edits["piece"] == starts["piece"])).select(
        "conversation", "odd", "made", "start", starts["piece"].alias("part"),
        F.regexp_extract_all("edits", F.lit("I*[DKR](?:I+$)?"), F.lit(0)).alias("edits"))
    turns = ordered.join(edits, ordered["conv_id"].eqNullSafe(edits["conversation"]) & (ordered["piece"] == edits["part"]))
    at = (F.col("position") - F.col("start")).cast("int")
    made = F.col("made") + F.length(F.replace(F.array_join(F.slice("edits", F.lit(1), at), ""), F.lit("D"), F.lit("")))
    turns = turns.select("conv_id", "position", "role", "text", "odd", made.alias("made"), F.get("edits", at).alias("edit"))
    turns = turns.select("*", F.posexplode(F.split("edit", "")).alias("part", "letter")).where("letter in ('I', 'K', 'R')")
    deleted = F.when(F.locate("D", F.col("edit")).between(1, F.col("part")), 1).otherwise(0)
    even = (F.col("made") + F.col("part") - deleted - F.col("odd")) % 2 == 0
    role = F.when(F.col("letter") == "K", F.col("role")).when(even, "user").otherwise("assistant")
    return turns.select("conv_id", "position", "part", role.alias("role"),
                        F.when(F.col("letter") == "I", "").otherwise(F.col("text")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of its turns, written ``role:text`` and joined by newlines; turns pass in a stream."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests = [], []
        for conversation, lines in groupby(_rows(batches), key=lambda row: row[0]):
            digest, gap = hashlib.sha256(), ""
            for _, line in lines:
                digest.update(f"{gap}{line}".encode())
                gap = "\n"
            ids.append(conversation)
            digests.append(digest.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["conv_id", "digest"])
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position", "part")
    return ordered.select("conv_id", F.concat("role", F.lit(":"), "text").alias("line")).mapInArrow(run, "conv_id long, digest string")
