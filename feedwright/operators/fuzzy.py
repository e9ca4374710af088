"""Fuzzy name matching as an equi-join plus exact verification.

Scoring every probe against every candidate is a nested-loop join. Instead,
candidate pairs come from an equi-join on *positional q-grams* (Gravano et
al., "Approximate String Joins in a Database (Almost) for Free", VLDB 2001)
and each candidate is verified exactly. No pair that reaches the threshold
is lost.

With L the LCS length of keys of lengths m and n, a score of at least T
means ``200 L >= (T - 0.5)(m + n)``. Then:

* an alignment of the keys, padded with ``^`` and ``$``, has L + 1 neighbouring
  pairs of matched characters. All unmatched characters, ``m + n - 2L`` of them,
  stand between these. So if a pair with k characters in between weighs ``g + 1 - k`` (up to
  a gap of g), all pairs weigh at least ``(g + 3)L + g + 1 - (m + n)``. For high T plain
  bigrams (g = 0) tell enough, lower ones need gaps of a character or more;
* before an aligned shared q-gram stand at most ``m - L`` unmatched characters in
  the one key and ``n - L`` in the other, so its position shifts by no more than that;
* as many characters at most occur in one key and are missing in the other.

So each probe gram is joined with candidate grams of the same text at
positions within that distance (the probe side is replicated over the
allowed positions, making it an equi-join on ``(gram, position)``). Pairs of keys
with too many different letters are dropped right there, and the others are
candidates only if their hits weigh enough. The LCS score of a candidate is
computed for many pairs at once.

Grams say little where many keys are made of the same syllables. From a threshold of 68 on, keys
of usual length therefore meet in common *subsequences* instead (:func:`~feedwright.operators.letters.subsequences`), which few
pairs share that are not similar; only pairs with a very long key are left to the grams.

Scores depend on the keys only, so the work runs on distinct keys and the
texts are attached afterwards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.similarity import length_compatible, letter_bits, token_sort_key
from feedwright.operators.letters import longest_meeting, scores, subsequences
from feedwright.operators.reshape import q

BIGRAM_MIN_THRESHOLD = 68
#: Where the search for the best match stops on its way down to a lower threshold.
SEARCH_LEVELS = (93, 87, BIGRAM_MIN_THRESHOLD, 60)
#: Fewer probes than this find few similar names, so they skip the levels above ``BIGRAM_MIN_THRESHOLD``.
MANY_PROBES = 5000


def _allowed_gap(threshold: int) -> int:
    """Most characters between two matched ones that grams bridge at ``threshold``.

    From 200 on, similar keys are sure to share a gram; 230 asks for so many more
    that few other keys do.
    """
    return max(0, math.ceil(230 / (threshold - 0.5) - 3))


def _gapped_grams(key: Column, gap: int) -> Column:
    """Pairs of characters with up to ``gap`` others between them: ``gram``, ``pos`` and ``skip``."""
    padded, one = F.concat(F.lit("^"), key, F.lit("$")), F.lit(1)

    def at_distance(skip: int) -> Column:
        last = F.length(padded) - 1 - skip
        pairs = F.transform(
            F.sequence(one, F.greatest(last, one)),
            lambda i: F.struct(F.concat(padded.substr(i, one), padded.substr(i + 1 + skip, one)).alias("gram"), i.alias("pos"), F.lit(skip).alias("skip")),
        )
        return F.slice(pairs, one, F.greatest(last, F.lit(0)))

    return F.flatten(F.array(*map(at_distance, range(gap + 1))))


def _min_lcs(m: Column, n: Column, threshold: int) -> Column:
    return F.ceil(F.lit(threshold - 0.5) * (m + n) / F.lit(200.0)).cast("int")


def _partner_lengths(m: Column, threshold: int) -> tuple[Column, Column]:
    """Shortest and longest key that can reach ``threshold`` with one of length m."""
    # 200 n >= (T - 0.5)(m + n) and 200 m >= (T - 0.5)(m + n) bound n.
    n_low = F.greatest(F.lit(1), F.ceil(F.lit(2 * threshold - 1) * m / F.lit(401.0 - 2 * threshold)).cast("int"))
    return n_low, F.floor(F.lit(401.0 - 2 * threshold) * m / F.lit(2 * threshold - 1)).cast("int")


def _partner_positions(pos: Column, m: Column, threshold: int) -> Column:
    """Where a gram at ``pos`` of a key of length m may stand in any key that can reach ``threshold`` with it."""
    n_low, n_high = _partner_lengths(m, threshold)
    first = F.greatest(F.lit(1), pos - (m - _min_lcs(m, n_low, threshold)))
    return F.sequence(first, F.greatest(first, F.least(n_high + 1, pos + n_high - _min_lcs(m, n_high, threshold))))


def _parallelism(df: DataFrame) -> int:
    """As many partitions as the session's shuffles have."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _positional(keys: DataFrame) -> DataFrame:
    """``(key, klen, letters, gram, pos, skip)`` rows.

    ``explode_outer`` plus a filter keeps Catalyst from inferring a size
    filter on the computed array and pushing it, with the whole key
    expression inlined, below the distinct keys.
    """
    out = keys.select("key", "klen", "letters", F.explode_outer("grams").alias("g")).select("key", "klen", "letters", "g.*")
    return out.where(F.col("gram").isNotNull())


def _spread(keys: DataFrame) -> DataFrame:
    """``keys`` over all partitions: they are small rows, but each fans out to many.

    Spark drops a repartitioning by the column that rows are grouped or joined by, and adaptive
    execution then puts all keys in one task. So they are dealt by a hash of the key.
    """
    return keys.repartition(_parallelism(keys), F.xxhash64("key"))


def key_features(keys: DataFrame) -> DataFrame:
    """Distinct non-empty keys with their lengths and letters."""
    k = keys.select("key").where(F.col("key").isNotNull() & (F.length("key") > 0)).distinct()
    return _spread(k).select("key", F.length("key").alias("klen"), letter_bits(F.col("key")).alias("letters"))


def _meeting(lk: DataFrame, rk: DataFrame | None, threshold: int) -> DataFrame:
    """Pairs of keys that share a subsequence and may reach ``threshold``."""
    def side(keys: DataFrame, key: str, length: str, skipped: str) -> DataFrame:
        short = keys.where(F.col("klen") <= longest_meeting(threshold)).select("key")
        subs = short.mapInArrow(lambda batches: subsequences(batches, threshold), "key string, skipped int, sub int")
        # Small rows meet in many hits: adaptive execution would join them all in a few tasks.
        return subs.select("sub", F.col("key").alias(key), F.length("key").alias(length), F.col("skipped").alias(skipped)).repartition(_parallelism(keys), "sub")

    left, right = side(lk, "lkey", "m", "lskipped"), side(lk if rk is None else rk, "rkey", "n", "rskipped")
    m, n = F.col("m"), F.col("n")
    matched = _min_lcs(m, n, threshold)
    hits = left.join(right, "sub").where(length_compatible(m, n, threshold) & (F.col("lskipped") <= m - matched) & (F.col("rskipped") <= n - matched))
    if rk is None:
        hits = hits.where(F.col("lkey") < F.col("rkey"))
    # Deleting and inserting what is unmatched turns one key into the other.
    return hits.where(F.levenshtein("lkey", "rkey") <= m + n - 2 * matched).select("lkey", "rkey").distinct()


def _sharing_grams(lk: DataFrame, rk: DataFrame | None, threshold: int) -> DataFrame:
    """Pairs of keys whose shared grams weigh enough for ``threshold``."""
    gap, own = _allowed_gap(threshold), rk is None
    lkeys = lk.select(F.xxhash64("key").alias("lid"), F.col("key").alias("lkey"))
    rkeys = (lk if own else rk).select(F.xxhash64("key").alias("rid"), F.col("key").alias("rkey"))
    lk = lk.withColumn("grams", _gapped_grams(F.col("key"), gap))
    rk = lk if own else rk.withColumn("grams", _gapped_grams(F.col("key"), gap))
    # Probe grams are replicated over every position an aligned partner
    # gram may take. Keys travel as 64-bit hashes through the join and the
    # count; a hash collision can only add candidates, which verification
    # removes.
    lp = _positional(lk).select(
        F.xxhash64("key").alias("lid"), F.col("klen").alias("m"), F.col("letters").alias("lletters"), "gram", F.col("pos").alias("lpos"), F.col("skip").alias("lskip"),
        F.explode(_partner_positions(F.col("pos"), F.col("klen"), threshold)).alias("jpos"),
    )
    rp = _positional(rk).select(F.xxhash64("key").alias("rid"), F.col("klen").alias("n"), F.col("letters").alias("rletters"), "gram", F.col("pos").alias("jpos"), F.col("skip").alias("rskip"))
    m, n, weight = F.col("m"), F.col("n"), gap + 1 - F.col("lskip") - F.col("rskip")
    lfree, rfree = m - _min_lcs(m, n, threshold), n - _min_lcs(m, n, threshold)
    # Spark judges both sides by the size of their keys, far below that of their grams, so it would broadcast too much.
    hits = lp.join(rp.hint("merge"), ["gram", "jpos"]).where(length_compatible(m, n, threshold) & (weight > 0))
    hits = hits.where((F.col("lpos") - F.col("jpos") <= lfree) & (F.col("jpos") - F.col("lpos") <= rfree))
    missing = lambda some, other: F.bit_count(F.col(some).bitwiseAND(F.bitwise_not(other)))
    hits = hits.where((missing("lletters", "rletters") <= lfree) & (missing("rletters", "lletters") <= rfree))
    if own:
        # Each unordered pair once (by hash order; equal hashes are kept).
        hits = hits.where(F.col("lid") <= F.col("rid"))
    # Partially aggregated: one sum per pair and partition crosses the shuffle.
    counted = hits.groupBy("lid", "rid", "m", "n").agg(F.sum(weight).alias("weight"))
    counted = counted.where(F.col("weight") >= (gap + 3) * _min_lcs(m, n, threshold) + gap + 1 - m - n)
    pairs = counted.select("lid", "rid").join(lkeys, "lid").join(rkeys, "rid")
    if own:
        pairs = pairs.where(F.col("lkey") != F.col("rkey"))
        return pairs.select(F.least("lkey", "rkey").alias("lkey"), F.greatest("lkey", "rkey").alias("rkey"))
    return pairs.select("lkey", "rkey")


def _with_long_key(lk: DataFrame, rk: DataFrame | None, threshold: int) -> DataFrame:
    """Pairs that may reach ``threshold``, at least one key of which is too long for :func:`_meeting`.

    Such keys are few, so theirs are the grams that are replicated.
    """
    above = longest_meeting(threshold)
    is_long = F.col("klen") > above
    shorter = ~is_long & (_partner_lengths(F.col("klen"), threshold)[1] > above)
    if rk is None:
        mixed = _sharing_grams(lk.where(is_long), lk.where(shorter), threshold)
        return _sharing_grams(lk.where(is_long), None, threshold).unionByName(mixed.select(F.least("lkey", "rkey").alias("lkey"), F.greatest("lkey", "rkey").alias("rkey")))
    turned = _sharing_grams(rk.where(is_long), lk.where(shorter), threshold)
    return _sharing_grams(lk.where(is_long), rk.where(is_long | shorter), threshold).unionByName(turned.select(F.col("rkey").alias("lkey"), F.col("lkey").alias("rkey")))


def _candidates(lk: DataFrame, rk: DataFrame | None, threshold: int) -> DataFrame:
    """``(lkey, rkey)``: every pair that may reach ``threshold``, once."""
    if threshold < BIGRAM_MIN_THRESHOLD:
        return _sharing_grams(lk, rk, threshold)
    return _meeting(lk, rk, threshold).unionByName(_with_long_key(lk, rk, threshold))


def candidate_pairs(left: DataFrame, right: DataFrame, threshold: int) -> DataFrame:
    """The pairs of keys that :func:`similar_key_pairs` compares in full."""
    return _candidates(key_features(left), key_features(right), threshold)


def similar_key_pairs(left: DataFrame, right: DataFrame | None, threshold: int) -> DataFrame:
    """All key pairs scoring at least ``threshold``.

    ``left`` and ``right`` hold a column ``key``. With ``right`` None the
    keys are matched among themselves and each unordered pair of different
    keys is returned once (``lkey < rkey``). Empty keys match nothing.
    Returns ``(lkey, rkey, score)``.
    """
    if threshold < 1 or threshold > 100:
        raise ValueError("threshold must lie in 1..100")
    return _compare(key_features(left), None if right is None else key_features(right), threshold)


def _compare(lk: DataFrame, right: DataFrame | None, threshold: int) -> DataFrame:
    """:func:`similar_key_pairs` of keys with their features."""
    # Verification is the costly per-pair step; keep it spread out.
    pairs = _candidates(lk, right, threshold).repartition(_parallelism(lk))
    return pairs.mapInArrow(lambda batches: scores(batches, threshold), "lkey string, rkey string, score int")


def with_key(df: DataFrame, column: str, alias: str = "key") -> DataFrame:
    return df.withColumn(alias, token_sort_key(q(column)))


def city_probes(feed: DataFrame, city_attribute: str = "City", fill: str = "Null") -> DataFrame:
    """Distinct non-NULL city texts of the feed except the filler, as ``city``."""
    return (
        feed.where((F.col("attribute_name") == city_attribute) & F.col("attribute_value").isNotNull())
        .select(F.col("attribute_value").alias("city"))
        .where(F.col("city") != F.lit(fill))
        .distinct()
    )


def similarity_join(probes: DataFrame, candidates: DataFrame, threshold: int, probe_col: str = "city") -> DataFrame:
    """Every (probe, candidate) pair scoring at least ``threshold``.

    ``candidates`` holds ``name`` and ``ord``. Returns ``(city, name, ord, score)``.
    """
    # Stored, since both give the keys first and their texts afterwards.
    pk = with_key(probes.select(q(probe_col).alias("city")), "city").checkpoint(eager=True)
    ck = with_key(candidates.select("name", "ord"), "name").checkpoint(eager=True)
    pairs = similar_key_pairs(pk.select("key"), ck.select("key"), threshold)
    out = pairs.join(pk.withColumnRenamed("key", "lkey"), "lkey").join(ck.withColumnRenamed("key", "rkey"), "rkey")
    return out.select("city", "name", "ord", "score")


def _best_by_key(keys: DataFrame, features: DataFrame, rep: DataFrame, threshold: int) -> DataFrame:
    """Best representative per probe key at ``threshold`` or more: ``(lkey, b)``."""
    pairs = _compare(keys, features, threshold)
    scored = pairs.join(rep.withColumnRenamed("key", "rkey"), "rkey")
    levels = scored.groupBy("lkey", "score").agg(F.max("rep").alias("rep"), F.flatten(F.collect_set("countries")).alias("countries"))
    return levels.groupBy("lkey").agg(F.max_by(_best(F.col("score")), "score").alias("b"))


def _best(score: Column) -> Column:
    """A match: its score, the candidate and the countries of all candidates with that score."""
    return F.struct(score.alias("score"), "rep.ord", "rep.name", "rep.country_code", F.sort_array(F.array_distinct("countries")).alias("countries"))


def best_matches(probes: DataFrame, candidates: DataFrame, threshold: int, probe_col: str = "city", below: int = 101) -> DataFrame:
    """Best candidate per probe: highest score, then greatest ``ord``.

    ``candidates`` holds ``name``, ``ord`` and ``country_code``. Probes with no
    candidate at ``threshold`` or above are absent. Returns
    ``(city, name, country_code, score, countries)``, the last with the countries of
    all candidates that share the best score.

    The threshold is reached in steps: probes are first matched at the
    higher ``SEARCH_LEVELS``, and only those with no candidate there go on to
    the next, much less selective one, since any candidate found at a higher
    threshold beats everything below it. So a probe that has a close name never
    meets the many others that are merely similar. ``below`` leaves out the levels
    from there on, for probes known to have no candidate that scores as much.
    """
    pk = with_key(probes.select(q(probe_col).alias("city")), "city")
    ck = with_key(candidates.select("name", "ord", "country_code"), "name")
    # Names sharing a key score alike, so the one with the greatest ord represents them.
    rep = ck.where(F.length("key") > 0).groupBy("key").agg(
        F.max(F.struct("ord", "name", "country_code")).alias("rep"), F.collect_set("country_code").alias("countries")
    )
    rep = rep.checkpoint(eager=True)  # every level reads them
    keys = pk.select("key").where(F.length("key") > 0).distinct()
    # A probe whose key equals a candidate key scores 100, which no other key reaches below 100 letters.
    short = rep.where(F.length("key") < 100)
    same = keys.join(short, "key").select(F.col("key").alias("lkey"), _best(F.lit(100)).alias("b"))
    rest = keys.join(short, "key", "left_anti")
    found = [same]
    features, rest = key_features(rep).checkpoint(eager=True), key_features(rest).checkpoint(eager=True)
    highest = BIGRAM_MIN_THRESHOLD if rest.count() < MANY_PROBES else 100
    levels = [*(t for t in SEARCH_LEVELS if threshold < t < below and t <= highest), threshold]
    for i, t in enumerate(levels):
        best = _best_by_key(rest, features, rep, t)
        if i + 1 < len(levels):
            # A cascade level feeds both the result and the next level's probes.
            best = best.checkpoint(eager=True)
        found.append(best)
        rest = _spread(rest.join(best.select(F.col("lkey").alias("key")), "key", "left_anti"))
    best = found[0]
    for b in found[1:]:
        best = best.unionByName(b)
    out = pk.join(best.withColumnRenamed("lkey", "key"), "key")
    return out.select("city", F.col("b.name").alias("name"), F.col("b.country_code").alias("country_code"), F.col("b.score").alias("score"), F.col("b.countries").alias("countries"))


def lookup_country(texts: DataFrame, names: DataFrame, threshold: int = 80, column: str = "city", fill: str | None = "Null") -> DataFrame:
    """Country of each distinct text: exact name first, else best fuzzy match.

    ``texts`` holds ``column`` (any multiplicity, NULL allowed); ``names`` is a
    one-row-per-name gazetteer ``(name, country_code, ord)``. Returns one row
    per distinct text ``(city, method, matched_name, country, score)``; NULL
    and ``fill`` give all-NULL results. Only texts with no exact hit reach the
    fuzzy join.
    """
    # Stored, since each step below reads them and ``texts`` may come from a pivot of the whole feed.
    distinct = texts.select(q(column).alias("city")).distinct().checkpoint(eager=True)
    usable = distinct.where(F.col("city").isNotNull() & (F.col("city") != F.lit(fill)) if fill is not None else F.col("city").isNotNull())
    g = names.select(F.col("name").alias("__n"), F.col("country_code").alias("__cc"))
    exact = usable.join(g, F.col("city") == F.col("__n"), "inner").select(
        "city", F.lit("exact").alias("method"), F.col("__n").alias("matched_name"), F.col("__cc").alias("country"), F.lit(100).alias("score")
    )
    rest = usable.join(g, F.col("city") == F.col("__n"), "left_anti")
    fuzzy = best_matches(rest, names, threshold).select(
        "city", F.lit("fuzzy").alias("method"), F.col("name").alias("matched_name"), F.col("country_code").alias("country"), "score"
    )
    found = exact.unionByName(fuzzy)
    return distinct.join(found, "city", "left").select("city", "method", "matched_name", "country", "score")


def review_fuzzy_matches(probes: DataFrame, cities: DataFrame, names: DataFrame, threshold: int = 80) -> DataFrame:
    """Fuzzy matches of ``probes`` with what speaks against them.

    ``probes`` holds distinct texts in ``city``, ``cities`` the nested gazetteer
    records and ``names`` their last record per name. Texts with an exact
    name are left out. ``best_countries`` lists the countries of all
    candidates that share the best score. ``alternate_name`` is the last
    gazetteer record that gives the text as another name of its place. A
    match is ``doubtful`` if either points to a second country.
    """
    rest = probes.join(names.select(F.col("name").alias("city")), "city", "left_anti")
    top = best_matches(rest, names, threshold)
    others = (
        cities.where(F.col("fields.name").isNotNull())
        .select(F.explode("fields.alternate_names").alias("city"), F.struct("file_ord", "fields.name", "fields.country_code").alias("record"))
        .groupBy("city")
        .agg(F.max("record").alias("other"))
    )
    country = F.col("country_code")
    elsewhere = F.col("other").isNotNull() & ~F.col("other.country_code").eqNullSafe(country)
    return top.join(others, "city", "left").select(
        "city",
        F.col("name").alias("matched_name"),
        country.alias("country"),
        "score",
        F.col("countries").alias("best_countries"),
        F.col("other.name").alias("alternate_name"),
        F.col("other.country_code").alias("alternate_country"),
        ((F.size("countries") > 1) | elsewhere).alias("doubtful"),
    )
