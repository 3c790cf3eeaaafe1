"""Conversations from reply trees, in DataFrame operations only.

Messages that reply to one another form trees. Every path from a root to a leaf is a possible
conversation: paths are enumerated by self-joins, ranked by the scores of their messages, and each
chosen path is written out with a chat template.

The template writes a message as ``<|im_start|>role``, a line feed, the text and ``<|im_end|>``,
then a line feed. Inside roles and texts each ``<|`` gets one more bar, and so does every longer
run of bars after ``<``; so control strings stand only where the template puts them, and taking
the bar away again gives the text back. A line feed in a role is written ``<|lf|>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from warmspell.session import fresh_dir

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|lf|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\|+)", r"<$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\|+)\|", r"<$1")


def thread_turns(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id``, ``turn``, ``role``, ``text``), each a reply to
    the one before it. Rows with a NULL turn come first; turns that tie are ordered by role and text."""
    turns = W.partitionBy("tree_id").orderBy("turn", "role", "text")
    at = conversations.select(F.col("conv_id").alias("tree_id"), "turn", "role", "text").withColumn("message_id", F.row_number().over(turns).cast("long"))
    return at.select("tree_id", "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
                     "role", "text", F.lit(0.0).alias("score"))


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """``tree_id``, ``leaf_id``, ``message_id`` and ``height`` (steps from the leaf) of all paths.

    Each round joins every path so far with the messages' ancestors 1, 2, 4, ... steps up, which
    doubles its length, and the ancestors with themselves. So a path of ``n`` messages takes
    ``log2(n)`` rounds, and the rows written are those returned. Rounds are kept in the shared work
    folder. A message whose parent is missing is a root. Messages that reply in a circle have no
    leaf and are in no path, unless a leaf hangs on the circle, which raises ``ValueError``.
    """
    spark, work = messages.sparkSession, fresh_dir(messages.sparkSession, "paths")
    links = messages.select("tree_id", "message_id", "parent_id")
    there = links.select("tree_id", F.col("message_id").alias("parent_id"))
    up = links.join(there, ["tree_id", "parent_id"]).select("tree_id", "message_id", F.col("parent_id").alias("above"))
    leaves = links.join(up.select("tree_id", F.col("above").alias("message_id")), ["tree_id", "message_id"], "left_anti")
    up.write.parquet(f"{work}/up0")
    leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("height")).write.parquet(f"{work}/path0")
    up, parts, total = spark.read.parquet(f"{work}/up0"), [f"{work}/path0"], messages.count()
    for turn in range(64):
        paths = spark.read.parquet(*parts)
        more = paths.join(up, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("above").alias("message_id"), (F.col("height") + (1 << turn)).alias("height"))
        parts.append(f"{work}/path{turn + 1}")
        more.write.parquet(parts[-1])
        if spark.read.parquet(parts[-1]).isEmpty():
            return paths
        if 1 << turn > total:
            raise ValueError("messages reply to one another in a circle")
        twice = up.join(up.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("top")), ["tree_id", "above"])
        twice.select("tree_id", "message_id", F.col("top").alias("above")).write.parquet(f"{work}/up{turn + 1}")
        up = spark.read.parquet(f"{work}/up{turn + 1}")
    return paths


def format_conversations(messages: DataFrame, branches: int | None = None, learn: str = "assistant") -> DataFrame:
    """Write out the best paths of each reply tree as conversations.

    ``messages`` has ``tree_id``, ``message_id`` (unique in its tree), ``parent_id`` (NULL for a
    root), ``role``, ``text`` and ``score``. A path's score is the mean of its messages'; NULL
    counts as 0. The ``branches`` best paths of a tree are chosen (all, if None); ties go to the
    lesser leaf id.

    Returns per path ``tree_id``, ``leaf_id``, ``rank`` (from 1), ``score``, ``n_turns``,
    ``formatted``, and ``loss_spans``: ``start`` and ``length`` in characters of each text by the
    role ``learn``, as written. NULL roles and texts count as empty, a NULL ``tree_id`` as a tree of
    its own; messages without an id are left out. Other columns are ignored.
    """
    messages = messages.where(F.col("message_id").isNotNull()).select(
        F.struct("tree_id").alias("tree_id"), "message_id", "parent_id", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0.0)).alias("score"))
    # Read several times; computed anew, each use would sort and shuffle all texts again.
    stored = fresh_dir(messages.sparkSession, "messages")
    messages.write.parquet(stored)
    messages = messages.sparkSession.read.parquet(stored)
    paths = root_to_leaf_paths(messages)
    if branches is not None:
        ranked = paths.join(messages.select("tree_id", "message_id", "score"), ["tree_id", "message_id"])
        ranked = ranked.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"))
        best = ranked.withColumn("rank", F.row_number().over(W.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")))
        paths = paths.join(best.where(F.col("rank") <= branches).select("tree_id", "leaf_id"), ["tree_id", "leaf_id"], "left_semi")
    head = F.concat(F.lit(START), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    tail = f"{END}\n"
    turns = paths.join(messages, ["tree_id", "message_id"]).select(
        "tree_id", "leaf_id", "score", (-F.col("height")).alias("at"), head.alias("head"), escape(F.col("text")).alias("body"),
        (F.col("role") == learn).alias("learn"))
    size = F.length("head") + F.length("body") + len(tail)
    before = W.partitionBy("tree_id", "leaf_id").orderBy("at").rowsBetween(W.unboundedPreceding, -1)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    placed = turns.select("tree_id", "leaf_id", "score", F.struct("at", "head", "body", "learn", start.alias("start")).alias("turn"))
    whole = placed.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"), F.array_sort(F.collect_list("turn")).alias("turns"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(tail))), "")
    spans = F.transform(F.filter("turns", lambda t: t["learn"]), lambda t: F.struct(
        t["start"].alias("start"), F.length(t["body"]).cast("long").alias("length")))
    rank = F.row_number().over(W.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))
    return whole.select(F.col("tree_id.tree_id").alias("tree_id"), "leaf_id", rank.alias("rank"), "score",
                        F.size("turns").cast("long").alias("n_turns"), written.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted conversation, as they were."""
    turns = F.split(formatted, rf"\Q{END}\E\n")
    part = lambda t, pattern: F.regexp_extract(t, pattern, 1)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.replace(part(t, rf"^\Q{START}\E([^\n]*)\n"), F.lit(LINE), F.lit("\n"))).alias("role"),
        unescape(F.substring(t, F.locate("\n", t) + 1, F.length(t))).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(
        formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
