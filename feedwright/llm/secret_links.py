"""Secret scans: credentials, and weak candidates that complete one another.

Strong patterns (assigned passwords and keys, access identifiers, long hex
strings) count on their own. A weak candidate (an endpoint address, a user
name, a mixed string that could be a secret key) means nothing alone: it is
reported only when parts of the other kinds stand in the same scope. Parts
are linked by an interval join of their sorted positions within the document.
Every document is judged by the task that reads it, so nothing is shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.rolling import slices

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Kinds in the order in which spans with equal starts are listed.
BASE_KINDS = ("assign", "access", "hex")
_WEAK = {
    "endpoint": re.compile(r"\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3|ftp)://[^\s\"'<>|]{4,}"),
    "login": re.compile(r"""\b(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.IGNORECASE | re.ASCII),
    "key": re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[a-z])[A-Za-z0-9+/]{24,}={0,2}(?![A-Za-z0-9+/=_-])"),
}
#: What each kind contributes to a usable credential.
_PART = {"assign": "secret", "hex": "secret", "key": "secret", "access": "identifier", "login": "identifier", "endpoint": "endpoint"}

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Strong matches as ``(start, end, kind)`` in code points, by start, then kind."""
    found = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


def linked_spans(text: str, strong: list[Span], scope: int) -> list[Span]:
    """Weak candidates with a complementary part at most ``scope`` characters away.

    A secret-like string needs an identifier or an endpoint beside it. An
    identifier or endpoint needs a secret. Candidates inside a strong match
    add nothing and are left out.
    """
    weak = [(m.start(), m.end(), kind) for kind, pattern in _WEAK.items() for m in pattern.finditer(text)]
    covered = sorted((s, e) for s, e, _ in strong)
    starts = [s for s, _ in covered]

    def inside(span: Span) -> bool:
        i = bisect_right(starts, span[0]) - 1
        return any(covered[j][1] >= span[1] for j in range(max(0, i - 2), i + 1))

    weak = [s for s in weak if not inside(s)]
    ends_of: dict[str, list[int]] = {}
    starts_of: dict[str, list[int]] = {}
    for start, end, kind in strong + weak:
        starts_of.setdefault(_PART[kind], []).append(start)
        ends_of.setdefault(_PART[kind], []).append(end)
    for ends in [*ends_of.values(), *starts_of.values()]:
        ends.sort()

    def meets(span: Span, part: str) -> bool:
        # Intervals of the part that start before the scope closes, less those that end before it opens.
        before = bisect_right(starts_of.get(part, []), span[1] + scope)
        return before > bisect_left(ends_of.get(part, []), span[0] - scope)

    wanted = {"secret": ("identifier", "endpoint"), "identifier": ("secret",), "endpoint": ("secret",)}
    return [s for s in weak if any(meets(s, part) for part in wanted[_PART[s[2]]])]


def find_spans(text: str | None, scope: int) -> tuple[list[Span], list[Span]]:
    """``(strong, linked)`` spans of one text."""
    text = text or ""
    strong = base_spans(text)
    return strong, linked_spans(text, strong, scope) if text else []


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def find_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """``doc_id``, ``strong`` and ``linked``: arrays of spans ``(start, end, kind)``.

    One row per input row. NULL and empty texts have no spans. Positions count
    code points; ends are exclusive.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(t, scope) for t in batch.column(1).to_pylist()]
            columns = [pa.array([[dict(zip(("start", "end", "kind"), s)) for s in spans[i]] for spans in found], _SPANS) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "strong", "linked"])

    chosen = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    spans = "array<struct<start: bigint, end: bigint, kind: string>>"
    return chosen.mapInArrow(scan, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, strong {spans}, linked {spans}")


def mask_text(text: str | None, scope: int) -> str | None:
    """The text with each found span replaced by its kind in square brackets."""
    if not text:
        return text
    strong, linked = find_spans(text, scope)
    out, done = [], 0
    for start, end, kind in sorted(strong + linked):
        if end <= done:
            continue
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = end
    return "".join([*out, text[done:]])


def mask_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """The documents with secrets masked; ``n_chars`` follows the new text where
    the table has it. Other columns and the number of rows stay as they are."""

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield replace_texts(batch, [mask_text(t, scope) for t in batch.column("text").to_pylist()])

    return docs.mapInArrow(mask, docs.schema)


def replace_texts(batch: pa.RecordBatch, texts: list[str | None]) -> pa.RecordBatch:
    """``batch`` with new texts, and their lengths in ``n_chars`` if it has that column."""
    columns = dict(zip(batch.schema.names, batch.columns))
    columns["text"] = pa.array(texts, batch.schema.field("text").type)
    if "n_chars" in columns:
        columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts], pa.int64()).cast(batch.schema.field("n_chars").type)
    return pa.RecordBatch.from_arrays(list(columns.values()), schema=batch.schema)
