"""Conforming a table to a target schema: renames and pruning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from feedwright.operators.reshape import q


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Apply a source -> target mapping in one projection.

    Sources that are absent are skipped; the mapping is applied all at once
    (``{a: b, b: a}`` swaps). Duplicate output names raise ``ValueError``.
    """
    present = {s: t for s, t in mapping.items() if s in df.columns}
    names = [present.get(c, c) for c in df.columns]
    folded = [n.lower() for n in names]
    if len(set(folded)) != len(folded):
        dup = sorted({n for n in names if folded.count(n.lower()) > 1})
        raise ValueError(f"renaming gives duplicate column names: {dup}")
    return df.select(*[q(c).alias(n) for c, n in zip(df.columns, names)])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the listed columns; all others pass through."""
    return df.drop(*[n for n in names if n in df.columns])
