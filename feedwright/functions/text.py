"""Column functions for the value rules of a feed.

All of them are built from native Spark expressions, so they run inside
whole-stage code generation (or as interpreted higher-order functions for
the word-wise casing) and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that start a new word for manufacturer names: white space and ( + - /.
MAKE_DELIMITERS = " \t\n\r\f\u000b(+-/"


def _char_class(chars: str) -> str:
    return "".join(re.escape(c) if c not in "\t\n\r\f\u000b" else f"\\x{{{ord(c):x}}}" for c in chars)


def capitalize_words(col: Column, delimiters: str = " ") -> Column:
    """Upper-case the first character of each word and lower-case the rest.

    A word is a maximal run of characters outside ``delimiters``; delimiter
    characters pass unchanged. Empty stays empty and NULL stays NULL.
    """
    cls = _char_class(delimiters)
    runs = F.regexp_extract_all(col, F.lit(f"([{cls}]+|[^{cls}]+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(f"^[^{cls}]"),
            F.concat(F.upper(r.substr(F.lit(1), F.lit(1))), F.lower(r.substr(F.lit(2), F.length(r)))),
        ).otherwise(r),
    )
    return F.array_join(cased, "")


def title_case_make(col: Column) -> Column:
    """Title-case a manufacturer name: ``MERCEDES-BENZ`` -> ``Mercedes-Benz``."""
    return capitalize_words(col, MAKE_DELIMITERS)


def strip_marker(col: Column, marker: str) -> Column:
    """Remove every occurrence of the literal ``marker``."""
    return F.replace(col, F.lit(marker), F.lit(""))


def tag_contains(col: Column, needle: str, tag: str, default: str) -> Column:
    """``tag`` when the text contains ``needle`` (case-sensitive), else ``default``."""
    return F.when(col.contains(needle), F.lit(tag)).otherwise(F.lit(default))


def parse_strict_int(col: Column) -> Column:
    """Parse text as a signed 64-bit integer, NULL unless it is one.

    Surrounding white space is ignored; the rest must be an optional sign
    and ASCII digits only. ``235.0``, ``235 PS`` and out-of-range numbers
    give NULL.
    """
    digits = F.regexp_extract(col, r"^\s*([+-]?[0-9]+)\s*$", 1)
    return F.when(digits != "", digits).try_cast("bigint")


def flag_threshold(col: Column, limit: int = 0) -> Column:
    """``'true'`` when the text is an integer above ``limit``, ``'false'`` when
    it is an integer at most ``limit``, NULL when it is no integer."""
    n = parse_strict_int(col)
    return F.when(n.isNull(), F.lit(None).cast("string")).when(n > F.lit(limit), F.lit("true")).otherwise(F.lit("false"))


def split_value_unit(col: Column) -> tuple[Column, Column]:
    """Cut text at every space: (first piece, second piece or NULL)."""
    parts = F.split(col, " ", -1)
    return F.get(parts, 0), F.get(parts, 1)


def map_values(col: Column, mapping: dict) -> Column:
    """Recode through a closed, exact, case-sensitive vocabulary; others give NULL."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col)


def quoted_items(col: Column) -> Column:
    """The distinct, non-empty texts inside double quotes, which pair up from the left."""
    return F.array_distinct(F.filter(F.regexp_extract_all(col, F.lit('"([^"]*)"'), 1), lambda item: item != ""))
