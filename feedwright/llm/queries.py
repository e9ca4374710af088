"""The corpus operators applied to a folder of tables, as compact reports.

Each function takes ``(spark, base)``, runs one operator over the whole table
and condenses what it made to counts and digests per row. Use the operators
themselves to get the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm import maxent_model, mixing, phrase_index, quality_outliers, phrase_tiles, reply_trees, secret_links, shingle_join, simhash_tiles, suffix_automata, suffix_runs, token_counts, turn_repair

#: The largest share of a mix goes to every third source, and so on.
MIX_WEIGHTS = [5.0, 2.0, 1.0]


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts, base rules and outlier verdict of every document."""
    judged = quality_outliers.judge_quality(_table(spark, base, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur twice."""
    cleaned = suffix_runs.remove_repeats(_table(spark, base, "documents"), 400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", _digest(F.col("kept")).alias("kept_sha256"))


def language_scores(spark: SparkSession, base: str) -> DataFrame:
    """Word-count and model scores of every document; a seventh is held out."""
    documents = _table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = maxent_model.score_texts(documents, ~held_out)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read turns and learnt text back from the result."""
    formatted = reply_trees.format_conversations(reply_trees.linear_replies(conversations))
    turns = F.transform(reply_trees.read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select("tree", "formatted", turns.alias("turns"), reply_trees.read_loss(F.col("formatted"), F.col("loss")).alias("learnt"))
    return read.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("bigint").alias("n_turns"), _digest(F.array_join("turns", "")).alias("turns_sha256"),
        F.length("learnt").cast("bigint").alias("loss_chars"), _digest(F.col("learnt")).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"),
    )


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    cleaned = suffix_automata.remove_repeated_passages(_table(spark, base, "documents"), 20)
    return cleaned.select("doc_id", "n_words", "n_removed", _digest(F.col("kept")).alias("kept_sha256"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a weighted mix of one and a half corpora takes."""
    taken = mixing.Mix(_table(spark, base, "documents"), MIX_WEIGHTS).taken()
    return taken.select("doc_id", "size", "source_size", "target", "taken")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Credentials found in every document, with their places."""
    found = secret_links.find_secrets(_table(spark, base, "documents"))
    kinds = [*secret_links.BASE_KINDS, *sorted({"endpoint", "login", "key"})]
    count = lambda kind: F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        rank = lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"])
        ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], rank(s), s["kind"], s["end"])))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select("doc_id", *map(count, secret_links.BASE_KINDS), _digest(listed(F.col("strong"))).alias("base_sha256"), listed(F.concat("strong", "linked")).alias("spans"))


def unigram_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document under the installed 32k vocabulary, scored by Zipf's law."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        vocabulary = token_counts.zipf_scores(token_counts.read_vocabulary(file.read()))
    return token_counts.count_tokens(_table(spark, base, "documents"), vocabulary)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie in ten-word phrases of the benchmark."""
    found = phrase_index.find_leaks(_table(spark, base, "documents"), _table(spark, base, "benchmark"), 10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), _digest(F.array_join("items", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_tiles.near_duplicates(_table(spark, base, "documents"), shingle=3, radius=3)


def repair_reports(turns: DataFrame, expected: DataFrame) -> DataFrame:
    """Faults, edits and repaired text of every ``conv_id`` in ``expected``, with turns or without."""
    reports, repaired = turn_repair.repair_conversations(turns)
    hashes = turn_repair.conversation_hashes(repaired)
    every = expected.select("conv_id").distinct().withColumnRenamed("conv_id", "expected")
    found = every.join(reports, F.col("expected").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").join(hashes, F.col("expected").eqNullSafe(F.col("conv_id")), "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return found.select(
        F.col("expected").alias("conv_id"), *map(count, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", _digest(F.lit(""))).alias("repaired_sha256"),
    )


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return phrase_tiles.collocations(_table(spark, base, "documents"), least=30, top=2000)


def overlapping_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents joined by an overlap of nine tenths of their three-word shingles."""
    return shingle_join.similar_documents(_table(spark, base, "documents"), shingle=3, percent=90)
