"""The pruned similarity join equals brute force, and the lookup follows its rules."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa
import pytest
from conftest import spark_rows
from pyspark.sql import functions as F

from feedwright.functions.similarity import char_masks, letter_bits, similarity_score, token_sort_key
from feedwright.operators.fuzzy import best_matches, candidate_pairs, lookup_country, similar_key_pairs
from feedwright.operators import fuzzy
from feedwright.operators.letters import scores, subsequences
from feedwright.plans import jobs


def py_key(text: str) -> str:
    s = re.sub("[\u0080-ÿ]", "", text)
    s = re.sub(r"[^\w]", " ", s)
    return " ".join(sorted(s.lower().split()))


def py_lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(cur[j], prev[j + 1]))
        prev = cur
    return prev[-1]


def py_score(a: str, b: str) -> int:
    return round(200 * py_lcs(a, b) / (len(a) + len(b)))


def test_documented_scores(spark):
    pairs = [("St. Gallen", "Sankt Gallen", 86), ("Basle", "Basel", 80), ("Born", "Bern", 75), ("Geneve", "Genève", 91), ("Insbruck", "Innsbruck", 94)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "a string, b string")
    ka, kb = token_sort_key(F.col("a")), token_sort_key(F.col("b"))
    got = [r.s for r in df.select(similarity_score(ka, kb, char_masks(ka), char_masks(kb)).alias("s")).collect()]
    assert got == [s for _, _, s in pairs]


def test_keys_match_python_definition(spark):
    texts = ["Zürich", "St. Gallen", "  BASEL ", "a_b-c", "Łódź", "...", "", "x2 Y1"]
    got = [r.k for r in spark.createDataFrame([(t,) for t in texts], "t string").select(token_sort_key(F.col("t")).alias("k")).collect()]
    assert got == [py_key(t) for t in texts]


def test_keys_are_spread_before_they_fan_out(spark):
    keys = spark.range(400).select(F.concat(F.lit("name "), F.col("id")).alias("key"))
    tasks = fuzzy.key_features(keys).select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1


@pytest.mark.parametrize("longest", [7, 64, 70])
def test_scores_of_batches_equal_the_definition(longest):
    rng = random.Random(longest)
    word = lambda: "".join(rng.choice("abcdéł ") for _ in range(rng.randint(1, longest)))
    pairs = [(word(), word()) for _ in range(300)] + [("a" * longest, "a" * longest)]
    batch = pa.RecordBatch.from_arrays([pa.array(side) for side in zip(*pairs)], ["lkey", "rkey"])
    got = [tuple(r.values()) for out in scores(iter([batch]), 40) for r in out.to_pylist()]
    assert sorted(got) == sorted((a, b, py_score(a, b)) for a, b in pairs if py_score(a, b) >= 40)


@pytest.mark.parametrize("threshold", [40, 50, 60, 80, 90])
def test_pruned_join_equals_brute_force(spark, sample, threshold):
    con = duckdb.connect()
    cities = [r[0] for r in con.execute(
        f"SELECT DISTINCT attribute_value FROM '{sample}/feed_lines.parquet' WHERE attribute_name = 'City' AND attribute_value IS NOT NULL"
    ).fetchall()]
    names = [r[0] for r in con.execute(f"SELECT DISTINCT fields.name FROM '{sample}/cities.parquet' WHERE fields.name IS NOT NULL").fetchall()]
    lk = sorted({py_key(c) for c in cities} - {""})
    rk = sorted({py_key(n) for n in names} - {""})
    want = sorted((a, b, py_score(a, b)) for a in lk for b in rk if py_score(a, b) >= threshold)
    left = spark.createDataFrame([(k,) for k in lk], "key string")
    right = spark.createDataFrame([(k,) for k in rk], "key string")
    got = sorted(tuple(r) for r in similar_key_pairs(left, right, threshold).collect())
    assert got == want


def test_self_join_equals_brute_force(spark, sample):
    con = duckdb.connect()
    cities = [r[0] for r in con.execute(
        f"SELECT DISTINCT attribute_value FROM '{sample}/feed_lines.parquet' WHERE attribute_name = 'City' AND attribute_value IS NOT NULL"
    ).fetchall()]
    keys = sorted({py_key(c) for c in cities} - {""})
    want = sorted((a, b, py_score(a, b)) for a in keys for b in keys if a < b and py_score(a, b) >= 90)
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    assert sorted(tuple(r) for r in similar_key_pairs(df, None, 90).collect()) == want


def gazetteer(spark):
    # The small gazetteer of the documented examples; the first Bern is a decoy.
    rows = [(1, "Bern", "US"), (2, "Sankt Gallen", "CH"), (3, "Zürich", "CH"), (4, "Basel", "CH"), (5, "Genève", "CH"),
            (6, "Aarberg", "CH"), (7, "Aarburg", "CH"), (8, "Bern", "CH"), (9, "München", "DE"), (10, "Innsbruck", "AT")]
    g = spark.createDataFrame(rows, "ord bigint, name string, country_code string")
    from feedwright.operators.lookup import gazetteer_last_per_name

    return gazetteer_last_per_name(g)


def test_lookup_examples(spark):
    texts = ["Zürich", "Bern", "St. Gallen", "BASEL", "Basle", "Geneve", "Aarbarg", "Muenchen", "Insbruck", "Born", "Atlantis", "Null", None, "...", "Gallen Sankt"]
    df = spark.createDataFrame([(t,) for t in texts + ["Bern"]], "city string")
    got = {r.city: (r.method, r.matched_name, r.country, r.score) for r in lookup_country(df, gazetteer(spark)).collect()}
    assert len(got) == len(texts)
    assert got["Zürich"] == ("exact", "Zürich", "CH", 100)
    assert got["Bern"] == ("exact", "Bern", "CH", 100)
    assert got["St. Gallen"] == ("fuzzy", "Sankt Gallen", "CH", 86)
    assert got["BASEL"] == ("fuzzy", "Basel", "CH", 100)
    assert got["Basle"] == ("fuzzy", "Basel", "CH", 80)
    assert got["Geneve"] == ("fuzzy", "Genève", "CH", 91)
    assert got["Aarbarg"] == ("fuzzy", "Aarburg", "CH", 86)
    assert got["Muenchen"] == ("fuzzy", "München", "DE", 86)
    assert got["Insbruck"] == ("fuzzy", "Innsbruck", "AT", 94)
    assert got["Gallen Sankt"][2] == "CH"
    for t in ("Born", "Atlantis", "Null", None, "..."):
        assert got[t] == (None, None, None, None)


def test_best_match_prefers_higher_ord_on_ties(spark):
    probes = spark.createDataFrame([("Aarbarg",)], "city string")
    rows = best_matches(probes, gazetteer(spark), 80).collect()
    assert [(r.name, r.score) for r in rows] == [("Aarburg", 86)]


def test_city_country_fuzzy_keeps_every_text(spark, odd):
    got = jobs.city_country_fuzzy(spark, odd)
    texts = duckdb.sql(f"SELECT count(DISTINCT attribute_value) + max(CASE WHEN attribute_value IS NULL THEN 1 ELSE 0 END) FROM '{odd}/feed_lines.parquet' WHERE attribute_name = 'City'").fetchall()[0][0]
    assert got.count() == texts
    assert got.where("method IS NULL AND (country IS NOT NULL OR score IS NOT NULL)").count() == 0
    assert spark_rows(got.where("city IS NULL OR city = 'Null'").select("method", "country")) in ([(None, None)], [(None, None), (None, None)])


def test_best_match_at_fifty_equals_brute_force(spark, sample):
    from feedwright.operators.lookup import gazetteer_last_per_name
    from feedwright.sources.gazetteer import load_gazetteer

    names = gazetteer_last_per_name(load_gazetteer(spark, sample))
    cand = [(r.name, r.ord, r.country_code) for r in names.collect()]
    probes = [r[0] for r in duckdb.sql(
        f"SELECT DISTINCT attribute_value FROM '{sample}/feed_lines.parquet' WHERE attribute_name = 'City' AND attribute_value IS NOT NULL"
    ).fetchall()]
    want = {}
    for p in probes:
        kp = py_key(p)
        if not kp:
            continue
        best = None
        for name, ord_, cc in cand:
            kn = py_key(name)
            if kn:
                s = py_score(kp, kn)
                if s >= 50 and (best is None or (s, ord_) > (best[0], best[1])):
                    best = (s, ord_, name, cc)
        if best:
            want[p] = (best[2], best[3], best[0])
    df = spark.createDataFrame([(p,) for p in probes], "city string")
    got = {r.city: (r.name, r.country_code, r.score) for r in best_matches(df, names, 50).collect()}
    assert got == want


@pytest.mark.parametrize("threshold, share", [(68, 0.02), (60, 0.1), (50, 0.25)])
def test_few_pairs_are_compared_in_full(spark, sample, threshold, share):
    sides = []
    for sql in (
        f"SELECT DISTINCT attribute_value FROM '{sample}/feed_lines.parquet' WHERE attribute_name = 'City' AND attribute_value IS NOT NULL",
        f"SELECT DISTINCT fields.name FROM '{sample}/cities.parquet' WHERE fields.name IS NOT NULL",
    ):
        sides.append(sorted({py_key(r[0]) for r in duckdb.sql(sql).fetchall()} - {""}))
    left, right = (spark.createDataFrame([(k,) for k in keys], "key string") for keys in sides)
    assert candidate_pairs(left, right, threshold).count() < share * len(sides[0]) * len(sides[1])


@pytest.fixture
def compared(monkeypatch):
    """Numbers of similar pairs that the searches of a test find."""
    counts = []

    def counted(*args, compare=fuzzy._compare):
        pairs = compare(*args)
        counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(fuzzy, "_compare", counted)
    monkeypatch.setattr(fuzzy, "MANY_PROBES", 100)
    return counts


#: All are similar at 80; without its last letter, each is still closest to itself.
SIMILAR_NAMES = [f"unterwilberg{a}{b}heim" for a in "abcdefghij" for b in "klmnopqrst"]


def test_texts_with_a_close_name_skip_names_that_are_merely_similar(spark, compared):
    candidates = spark.createDataFrame([(n, i, "CH") for i, n in enumerate(SIMILAR_NAMES)], "name string, ord bigint, country_code string")
    probes = spark.createDataFrame([(n[:-1],) for n in SIMILAR_NAMES], "city string")
    got = {r.city: (r.name, r.score) for r in best_matches(probes, candidates, 80).collect()}
    assert got == {n[:-1]: (n, 97) for n in SIMILAR_NAMES}
    assert sum(compared) < len(SIMILAR_NAMES) ** 2 / 3


def test_review_of_close_names_skips_names_that_are_merely_similar(spark, compared):
    # Each name is also written with its words swapped, for a place in another country.
    records = [(w, c) for n in SIMILAR_NAMES for w, c in ((f"{n} an", "CH"), (f"an {n}", "DE"))]
    names = spark.createDataFrame([(w, i, c) for i, (w, c) in enumerate(records)], "name string, ord bigint, country_code string")
    cities = spark.createDataFrame([], "file_ord bigint, fields struct<name: string, country_code: string, alternate_names: array<string>>")
    probes = spark.createDataFrame([(f"{n[:-1]} an",) for n in SIMILAR_NAMES], "city string")
    got = {r.city: (r.matched_name, r.best_countries, r.doubtful) for r in fuzzy.review_fuzzy_matches(probes, cities, names).collect()}
    assert got == {f"{n[:-1]} an": (f"an {n}", ["CH", "DE"], True) for n in SIMILAR_NAMES}
    assert sum(compared) < len(SIMILAR_NAMES) ** 2 / 3


def test_long_and_short_keys_at_low_thresholds(spark):
    r = random.Random(4)
    keys = ["".join(r.choice("abcdef") for _ in range(n)) for n in (1, 1, 2, 2, 3, 3, 5, 8, 13, 21, 40, 70, 120, 130) for _ in range(3)]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    for threshold in (30, 50, 55):
        want = sorted((a, b, py_score(a, b)) for a in set(keys) for b in set(keys) if a < b and py_score(a, b) >= threshold)
        assert sorted(tuple(x) for x in similar_key_pairs(df, None, threshold).collect()) == want


@pytest.mark.parametrize("threshold", [68, 75, 80])
def test_keys_too_long_to_meet_equal_brute_force(spark, threshold):
    r = random.Random(threshold)
    base = ["".join(r.choice("abcdeé ") for _ in range(n)).strip() or "a" for n in (9, 13, 19, 21, 24, 33, 45, 70)]
    keys = sorted({"".join(c for c in b if r.random() > cut) + b[:2] for b in base for cut in (0, 0.1, 0.2, 0.4)})
    df = spark.createDataFrame([(k,) for k in [*keys, "", None, keys[0]]], "key string")
    want = sorted((a, b, py_score(a, b)) for a in keys for b in keys if py_score(a, b) >= threshold)
    assert sorted(tuple(x) for x in similar_key_pairs(df, df, threshold).collect()) == want
    assert sorted(tuple(x) for x in similar_key_pairs(df, None, threshold).collect()) == [x for x in want if x[0] < x[1]]


def test_missing_letter_bits_never_exceed_unmatched_letters(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdefgé ") for _ in range(r.randint(1, 90)))
    pairs = [(word(), word()) for _ in range(200)] + [("aab", "ab"), ("ab", "ab")]
    a, b = letter_bits(F.col("a")), letter_bits(F.col("b"))
    got = spark.createDataFrame(pairs, "a string, b string").select("a", "b", F.bit_count(a.bitwiseAND(F.bitwise_not(b))).alias("missing")).collect()
    assert all(x.missing <= len(x.a) - py_lcs(x.a, x.b) for x in got)
    assert [x.missing for x in got[-2:]] == [1, 0]


def test_repeated_letters_offer_a_subsequence_once():
    batch = pa.RecordBatch.from_pydict({"key": ["anannana", "banana bananas"]})
    offered = [(r["key"], r["sub"]) for out in subsequences(iter([batch]), 80) for r in out.to_pylist()]
    assert offered and len(offered) == len(set(offered))
