"""Chat formatting of reply trees: the best path of each becomes one conversation.

Messages answer other messages, so a discussion is a tree, and each way from
its root to a leaf is a possible conversation. Self-joins that double their
reach in each round find every message's root and the mean score of the way
there. The best leaf of each tree is chosen, and the same joins, walked
backwards, list the messages on its path. Each path is written with markers
around the turns, together with the spans of the text to learn from.

A path of length ``n`` takes about ``log2(n)`` joins. All steps are DataFrame
operations. Control strings inside texts are broken up by backslashes and can
be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.sources.workspace import fresh_folder

OPEN, CLOSE = "### ", "</turn>"


def escape(text: Column) -> Column:
    r"""Double backslashes, and put one into each ``###`` and ``</turn>``."""
    text = F.regexp_replace(text, r"\\", r"\\\\")
    text = F.regexp_replace(text, "#(?=##)", r"#\\")
    return F.regexp_replace(text, "<(?=/turn>)", r"<\\")


def unescape(text: Column) -> Column:
    """Exact inverse of ``escape``."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def linear_replies(turns: DataFrame) -> DataFrame:
    """Messages of conversations without branches: each turn answers the one before.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Rows with equal
    turns stand one after the other, by role, then text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "turn", "role", "text", F.row_number().over(order).cast("bigint").alias("node"))
    return numbered.select(F.col("conv_id").alias("tree"), "node", F.when(F.col("node") > 1, F.col("node") - 1).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def best_paths(messages: DataFrame) -> DataFrame:
    """``tree``, ``node`` and ``depth`` of the messages on each tree's best path.

    ``messages`` has ``tree``, ``node`` (unique in its tree), ``parent`` (NULL
    at a root) and ``score``. Of all root-to-leaf paths the one with the highest
    mean score wins, then the longest, then the one with the smallest leaf. A
    message whose parent is missing is a root. Messages on a cycle have no root
    and are left out.
    """
    spark, folder = messages.sparkSession, fresh_folder(messages.sparkSession, "replies")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    known = messages.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    rows = messages.select("tree", "node", "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"))
    linked = rows.join(known, F.col("tree").eqNullSafe(F.col("t")) & (F.col("parent") == F.col("n")), "left")
    # ``up`` is the message 2^k steps above, ``total`` and ``steps`` what lies from here to below it.
    jumps = [kept(linked.select("tree", "node", F.col("n").alias("up"), "total", F.lit(1).cast("bigint").alias("steps")), "jump-0")]
    nodes = jumps[0].count()
    while jumps[-1].where("up is not null").limit(1).count() and 1 << (len(jumps) - 1) <= nodes:
        near = jumps[-1]
        far = near.select(F.col("tree").alias("t"), F.col("node").alias("n"), F.col("up").alias("top"), F.col("total").alias("more"), F.col("steps").alias("further"))
        # Messages that have reached their root are done; only the others join again.
        joined = near.join(far, F.col("tree").eqNullSafe(F.col("t")) & (F.col("up") == F.col("n")))
        further = joined.select("tree", "node", F.col("top").alias("up"), (F.col("total") + F.col("more")).alias("total"), (F.col("steps") + F.col("further")).alias("steps"))
        jumps.append(kept(near.where("up is null").unionByName(further), f"jump-{len(jumps)}"))
    parents = jumps[0].where("up is not null").select(F.col("tree").alias("t"), F.col("up").alias("n")).distinct()
    leaves = jumps[-1].where("up is null").join(parents, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n")), "left_anti")
    best = leaves.groupBy("tree").agg(F.max(F.struct(F.col("total") / F.col("steps"), "steps", (-F.col("node")).alias("leaf"))).alias("best"))
    path = kept(best.select("tree", (-F.col("best.leaf")).alias("node"), F.col("best.steps").alias("depth")), "path")
    for k in range(len(jumps) - 2, -1, -1):
        far = jumps[k].where("up is not null").select(F.col("tree").alias("t"), F.col("node").alias("n"), "up")
        above = path.join(far, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n")))
        path = kept(path.unionByName(above.select("tree", F.col("up").alias("node"), (F.col("depth") - (1 << k)).alias("depth"))), f"path-{k}")
    return path


def format_conversations(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per tree: ``tree``, ``n_turns``, ``formatted`` and ``loss``.

    ``loss`` lists the spans ``(low, high)`` of ``formatted``, in characters,
    that hold texts of the role ``learn_from``. NULL roles and texts are
    empty. A role is a label on one line, so line breaks in it become spaces.
    """
    path = best_paths(messages).select(F.col("tree").alias("t"), F.col("node").alias("n"), "depth")
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"\n", " ")
    turns = messages.join(path, F.col("tree").eqNullSafe(F.col("t")) & (F.col("node") == F.col("n"))).select(
        "tree", "depth", F.concat(F.lit(OPEN), escape(role), F.lit("\n")).alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"), (role == learn_from).alias("learn")
    )
    turns = turns.withColumn("size", F.length("head") + F.length("body") + len(CLOSE) + 1)
    before = F.coalesce(F.sum("size").over(Window.partitionBy("tree").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    low = before + F.length("head")
    turns = turns.select("tree", "depth", "learn", F.concat("head", "body", F.lit(CLOSE + "\n")).alias("turn"), F.struct(low.alias("low"), (low + F.length("body")).alias("high")).alias("span"))
    gathered = turns.groupBy("tree").agg(F.sort_array(F.collect_list(F.struct("depth", "turn", "learn", "span"))).alias("turns"))
    return gathered.select(
        "tree", F.size("turns").cast("bigint").alias("n_turns"), F.array_join("turns.turn", "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: t["span"]).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``."""
    turns = F.filter(F.split(formatted, CLOSE + "\n"), lambda t: t != "")
    role = lambda t: F.regexp_extract(t, f"^{OPEN}([^\n]*)\n", 1)
    return F.transform(turns, lambda t: F.struct(unescape(role(t)).alias("role"), unescape(F.substr(t, F.length(role(t)) + F.lit(len(OPEN) + 2))).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The text under the loss spans, unescaped and joined without gaps."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substr(formatted, (s["low"] + 1).cast("int"), (s["high"] - s["low"]).cast("int")))), "")
