"""Token-sort similarity of short names, as native Spark expressions.

The key of a text deletes the characters U+0080..U+00FF, turns everything
that is not a letter, digit or underscore into a space, lower-cases, sorts
the white-space separated tokens and joins them with single spaces. The
score of two keys of lengths m and n is ``round_half_even(200 * L / (m+n))``
where L is the length of their longest common subsequence (LCS).

The LCS is computed by two nested ``aggregate`` calls that carry one row of
the dynamic-programming table, so scoring stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def token_sort_key(col: Column) -> Column:
    """The comparison key of a text (empty when nothing word-like is left)."""
    cleaned = F.regexp_replace(F.regexp_replace(col, r"[\x{80}-\x{FF}]", ""), r"[^\p{L}\p{N}_]", " ")
    tokens = F.array_remove(F.split(F.lower(cleaned), r"\s+", -1), "")
    return F.array_join(F.sort_array(tokens), " ")


def lcs_length(a: Column, b: Column) -> Column:
    """Length of the longest common subsequence of two non-empty strings."""
    m = F.length(a)
    n = F.length(b)
    one = F.lit(1)

    def row(prev: Column, i: Column) -> Column:
        ai = a.substr(i, one)
        return F.aggregate(
            F.sequence(one, n),
            F.array(F.lit(0)),
            lambda cur, j: F.concat(
                cur,
                F.array(
                    F.when(ai == b.substr(j, one), F.element_at(prev, j) + 1).otherwise(
                        F.greatest(F.element_at(cur, j), F.element_at(prev, j + 1))
                    )
                ),
            ),
        )

    return F.aggregate(F.sequence(one, m), F.array_repeat(F.lit(0), n + 1), row, lambda last: F.element_at(last, n + 1))


def _shl(bits: Column) -> Column:
    """``1 << bits`` as a 64-bit integer."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bits)


# Longest key whose character masks fit a signed 64-bit word with room for a carry.
MASK_BITS = 62


def char_masks(key: Column) -> Column:
    """Map from each character of ``key`` to the bit mask of its positions.

    NULL for keys longer than :data:`MASK_BITS`.
    """
    n = F.length(key)
    chars = F.array_distinct(F.transform(F.sequence(F.lit(1), n), lambda j: key.substr(j, F.lit(1))))
    masks = F.transform(
        chars,
        lambda c: F.aggregate(
            F.sequence(F.lit(1), n),
            F.lit(0).cast("bigint"),
            lambda acc, j: acc.bitwiseOR(F.when(key.substr(j, F.lit(1)) == c, _shl(j - 1)).otherwise(F.lit(0).cast("bigint"))),
        ),
    )
    return F.when(n <= MASK_BITS, F.map_from_arrays(chars, masks))


def letter_bits(key: Column) -> Column:
    """A 64-bit word with a bit for each letter of ``key``, and another for each repeat of it.

    Each bit that a second key lacks stands for at least one letter that has no match there.
    """
    one = F.lit(1)

    def bit(i: Column) -> Column:
        letter = key.substr(i, one)
        others = F.length(F.replace(key.substr(one, i), letter, F.lit("")))
        return _shl(F.pmod(F.xxhash64(letter, i - others), F.lit(64)).cast("int"))

    return F.aggregate(F.sequence(one, F.length(key)), F.lit(0).cast("bigint"), lambda bits, i: bits.bitwiseOR(bit(i)))


def lcs_length_bits(a: Column, b_masks: Column, b_len: Column) -> Column:
    """LCS length of ``a`` and a key ``b`` given by its character masks.

    Bit-parallel LCS (Hyyro, 2004): one word operation per character of
    ``a``; ``b`` must have at most :data:`MASK_BITS` characters.
    """
    full = _shl(b_len) - 1

    def step(v: Column, i: Column) -> Column:
        m = F.coalesce(F.try_element_at(b_masks, a.substr(i, F.lit(1))), F.lit(0).cast("bigint"))
        u = v.bitwiseAND(m)
        return (v + u).bitwiseOR(v - u).bitwiseAND(full)

    v = F.aggregate(F.sequence(F.lit(1), F.length(a)), full, step)
    return b_len - F.bit_count(v)


def similarity_score(key_a: Column, key_b: Column, masks_a: Column | None = None, masks_b: Column | None = None) -> Column:
    """Score 0..100 of two non-empty keys (ints, half-even rounding).

    With the character masks of the keys (:func:`char_masks`) the LCS is
    computed bit-parallel over the shorter key; otherwise, or when both keys
    are too long for a word, by the dynamic program.
    """
    m = F.length(key_a)
    n = F.length(key_b)
    lcs = lcs_length(key_a, key_b)
    if masks_a is not None and masks_b is not None:
        lcs = (
            F.when((n <= m) & masks_b.isNotNull(), lcs_length_bits(key_a, masks_b, n))
            .when(masks_a.isNotNull(), lcs_length_bits(key_b, masks_a, m))
            .otherwise(lcs)
        )
    return F.bround(F.lit(200.0) * lcs / (m + n), 0).cast("int")


def required_overlap(m: Column, n: Column, threshold: int, bigrams: bool) -> Column:
    """Fewest shared tokens of two keys that can still reach ``threshold``.

    Characters: shared >= LCS >= (T - 0.5)(m + n) / 200. Padded bigrams:
    shared >= 3 LCS + 1 - (m + n).
    """
    if bigrams:
        return F.ceil((F.lit(6 * threshold - 403) * (m + n) + 400) / F.lit(400.0)).cast("int")
    return F.ceil(F.lit(2 * threshold - 1) * (m + n) / F.lit(400.0)).cast("int")


def length_compatible(m: Column, n: Column, threshold: int) -> Column:
    """Necessary length condition for a score of at least ``threshold``."""
    return F.lit(400) * F.least(m, n) >= F.lit(2 * threshold - 1) * (m + n)
