"""Repair of damaged conversations by their cheapest list of edits.

A sound conversation is an optional system turn, then user and assistant in turn. A
dynamic program over its turns keeps, for each role that may come next, the
cheapest edits so far. Equally cheap edits are compared as text. So that no
text is ever copied, lists of edits form a tree: equal beginnings are one node, found
by a rolling hash and verified, and two lists are compared by searching for
their longest common beginning among ancestors at distances of 1, 2, 4 and so on.

Two equally cheap lists that cover the same turns never begin one another, since
anything more would cost more. So the better of two beginnings stays better
whatever follows, and a conversation can be cut into pieces: each yields the best
edits from every role to every other, and pieces are joined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from feedwright.sources.workspace import fresh_folder

#: Turns of a piece, as a power of two.
PIECE_BITS = 11
_SPACE = " \t\n\v\f\r"
_BASE, _MODULUS = 0x2545F4914F6CDD1D, (1 << 61) - 1
#: What may follow: nothing yet, a system, a user or an assistant turn came last.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_SOUND = (0, 3)
_NAMES = {"u": "user", "a": "assistant"}
#: Edits from one state to another: cost and letters.
Table = dict[tuple[int, int], tuple[int, str]]


class EditTree:
    """Lists of edits that share their beginnings; node 0 is the empty list."""

    def __init__(self) -> None:
        self.letters, self.depths, self.hashes, self.ancestors = [""], [0], [0], [[0]]
        self.found: dict[int, list[int]] = {}

    def add(self, node: int, letter: str) -> int:
        """The list of ``node`` with ``letter`` after it."""
        key = (self.hashes[node] * _BASE + ord(letter)) % _MODULUS
        known = self.found.setdefault(key, [])
        for other in known:
            if self.ancestors[other][0] == node and self.letters[other] == letter:
                return other
        up = [node]
        while len(self.ancestors[up[-1]]) >= len(up) and up[-1]:
            up.append(self.ancestors[up[-1]][len(up) - 1])
        known.append(len(self.letters))
        self.letters.append(letter)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append(key)
        self.ancestors.append(up)
        return known[-1]

    def _lifted(self, node: int, depth: int) -> int:
        while (more := self.depths[node] - depth) > 0:
            node = self.ancestors[node][min(more.bit_length(), len(self.ancestors[node])) - 1]
        return node

    def before(self, a: int, b: int) -> bool:
        """Whether the letters of ``a`` sort before those of ``b``."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self._lifted(a, depth), self._lifted(b, depth)
        if x == y:
            return self.depths[a] < self.depths[b]
        for k in range(depth.bit_length(), -1, -1):
            if k < min(len(self.ancestors[x]), len(self.ancestors[y])) and self.ancestors[x][k] != self.ancestors[y][k]:
                x, y = self.ancestors[x][k], self.ancestors[y][k]
        return self.letters[x] < self.letters[y]

    def text(self, node: int) -> str:
        out = []
        while node:
            out.append(self.letters[node])
            node = self.ancestors[node][0]
        return "".join(reversed(out))


def best_edits(code: str) -> Table:
    """Cheapest edits of a piece; ``code`` has the initial of each turn's role and its fault."""
    table: Table = {}
    for entry in range(len(_NEXT)):
        tree = EditTree()
        best: dict[int, tuple[int, int]] = {entry: (0, 0)}

        def offer(to: dict[int, tuple[int, int]], state: int, cost: int, node: int) -> None:
            known = to.get(state)
            if known is None or cost < known[0] or (cost == known[0] and tree.before(node, known[1])):
                to[state] = (cost, node)

        def inserted() -> None:
            for _ in range(2):  # a third insertion would only come back to where one was
                for state, (cost, node) in list(best.items()):
                    for initial in _NEXT[state].keys() & _NAMES.keys():
                        offer(best, _NEXT[state][initial], cost + 2, tree.add(node, "I"))

        for i in range(0, len(code), 2):
            inserted()
            initial, fault, after = code[i], code[i + 1], {}
            for state, (cost, node) in best.items():
                offer(after, state, cost + 3, tree.add(node, "D"))
                if fault in "bd":
                    continue
                cost += fault == "t"
                if initial in _NEXT[state]:
                    offer(after, _NEXT[state][initial], cost, tree.add(node, "K"))
                for other in _NEXT[state].keys() & _NAMES.keys():
                    offer(after, _NEXT[state][other], cost + 2, tree.add(node, "R"))
            best = after
        inserted()
        table |= {(entry, state): (cost, tree.text(node)) for state, (cost, node) in best.items()}
    return table


_short_edits = cache(best_edits)


def join_edits(left: Table, right: Table) -> Table:
    """Cheapest edits of two neighbouring pieces taken as one."""
    out: Table = {}
    for (a, b), (cost, text) in left.items():
        for (c, d), (more, rest) in right.items():
            if b == c and ((a, d) not in out or (cost + more, text + rest) < out[a, d]):
                out[a, d] = (cost + more, text + rest)
    return out


def _joined(tables: list[Table]) -> Table:
    """Neighbours are joined two by two, so that no text is copied more often than needed."""
    while len(tables) > 1:
        tables = [reduce(join_edits, tables[i : i + 2]) for i in range(0, len(tables), 2)]
    return tables[0]


_PIECE = "place bigint, code string, low bigint, high bigint, turns int"


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = [(_short_edits if len(code) <= 24 else best_edits)(code) for code in batch.column("code").to_pylist()]
        rows = [[{"a": a, "b": b, "cost": cost, "edits": edits} for (a, b), (cost, edits) in table.items()] for table in made]
        kind = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], [*batch.schema.names, "best"])


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for pieces in batch.column(1).to_pylist():
            cost, audit = min(v for (a, b), v in _joined([{(t["a"], t["b"]): (t["cost"], t["edits"]) for t in p["best"]} for p in pieces]).items() if a == 0 and b in _SOUND)
            code = "".join(p["code"] for p in pieces)
            initials, faults = code[::2], code[1::2]
            dated = [p for p in pieces if p["low"] is not None]
            turns = sum(p["turns"] for p in dated) - sum(a["high"] == b["low"] for a, b in zip(dated, dated[1:]))
            gaps = dated[-1]["high"] - dated[0]["low"] + 1 - turns if dated else 0
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            rows.append((gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, [{"place": p["place"], "rows": len(p["code"]) // 2} for p in pieces]))
        kinds = [*[pa.int64()] * len(_COUNTS), pa.string(), pa.list_(pa.struct([("place", pa.int64()), ("rows", pa.int32())]))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds))], ["conv_id", *_COUNTS, "audit", "pieces"])


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each turn of a repaired conversation; ``place`` is NULL for new turns,
    ``role`` for those that keep theirs."""
    for batch in batches:
        for row, (audit, pieces) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
            places = (p["place"] + i for p in pieces for i in range(p["rows"]))
            kept, out = len(audit) - audit.count("D"), []
            for letter in audit:
                place = None if letter == "I" else next(places)
                if letter != "D":
                    # An odd number of turns begins with the system's.
                    role = None if letter == "K" else ("user", "assistant")[(len(out) + kept) % 2]
                    out.append((place, len(out), role))
            if out:
                columns = [pa.array(c, kind) for c, kind in zip(zip(*out), (pa.int64(), pa.int64(), pa.string()))]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([row] * len(out))), *columns], ["conv_id", "place", "at", "role"])


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its repaired turns.

    ``turns`` has ``conv_id``, ``turn`` (a whole number), ``role`` and ``text``. Turns
    follow ``turn``, then ``role`` and ``text``; NULL comes first. The first table has one row per
    ``conv_id`` with these counts: ``gaps`` (turn numbers missing between the first and the last),
    ``blank`` turns, ``duplicate`` ones (role and text came before), ``truncated`` ones (no
    final ``.``, ``!`` or ``?``), of which each turn has one at most, and ``illegal`` (neighbours whose roles
    don't follow each other). ``audit`` lists the cheapest edits, the first in
    ASCII order if several cost the same: K keeps a turn; R changes its role and I inserts an empty one
    for 2 each; D deletes it for 3, as it must a blank or a duplicate. A truncated turn
    that stays costs 1 more. The second table has ``conv_id``, ``at`` (from 0), ``role`` and ``text``.

    NULL roles are no role, and NULL texts are blank. Turns without a
    ``conv_id`` form one conversation. Turns that all must go leave none behind.
    An empty table gives two empty ones.
    """
    spark, folder = turns.sparkSession, fresh_folder(turns.sparkSession, "repair")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "turn", "role", "text"]
    chosen = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    ordered = chosen.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ordered.write.parquet(f"{folder}/turns")
    ordered = spark.read.parquet(f"{folder}/turns")
    firsts = ordered.groupBy("conv_id", "role", "text").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_SPACE))
    fault = F.when(end == "", "b").when(F.col("new").isNull(), "d").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "t").otherwise(".")
    initial = F.left("role", F.lit(1))
    coded = ordered.join(firsts, "place", "left").select("conv_id", "turn", "place", F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), fault).alias("code"))
    # Places count up within a stored part, so a piece has at most so many turns.
    pieces = coded.groupBy("conv_id", F.shiftright("place", PIECE_BITS)).agg(
        F.min("place").alias("place"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "code"))), lambda x: x["code"]), "").alias("code"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"),
    ).select("conv_id", "place", "code", "low", "high", "turns")
    tabled = pieces.mapInArrow(_tables, f"conv_id {id_type}, {_PIECE}, best array<struct<a int, b int, cost bigint, edits string>>")
    whole = tabled.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "code", "low", "high", "turns", "best"))).alias("pieces"))
    whole.mapInArrow(_reports, f"conv_id {id_type}, " + ", ".join(f"{c} bigint" for c in _COUNTS) + ", audit string, pieces array<struct<place bigint, rows int>>").write.parquet(f"{folder}/reports")
    reports = spark.read.parquet(f"{folder}/reports")
    edits = reports.select("conv_id", "audit", "pieces").mapInArrow(_edits, f"conv_id {id_type}, place bigint, at bigint, role string")
    own = ordered.select("place", F.col("role").alias("own"), "text")
    repaired = edits.join(own, "place", "left").select("conv_id", "at", F.coalesce("role", "own").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return reports.drop("pieces"), repaired


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its lines ``role:text``, in order of ``at``, joined by line breaks.

    Turns stream through the hash in order, so a conversation of any length takes no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None
        for batch in batches:
            done = []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                line = f"{role}:{text}".encode("utf-8", "surrogatepass")
                if running is not None and conv == last:
                    running.update(b"\n" + line)
                    continue
                if running is not None:
                    done.append((last, running.hexdigest()))
                last, running = conv, hashlib.sha256(line)
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.column(0).type), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([last], kind), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

    kind = to_arrow_type(turns.schema["conv_id"].dataType)
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "at").select("conv_id", "role", "text")
    return ordered.mapInArrow(digest, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
