"""From raw documents to training sequences, in stages that each run one text operation.

Each stage takes ``(spark, docs, source_dir)`` and returns what it keeps of ``docs``, with the same
columns; the last returns the pieces of the packed sequences. Between stages, documents are written
as Parquet, so that a lost executor repeats part of one stage only.

The stages that compare documents tell rows apart by id and text together, so rows that share an
id, or have none, are judged each for itself. Of rows equal in both, the copy stages keep one, the
same each time. NULL and empty texts are never toxic or contaminated. An empty table passes through
every stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from warmspell.llm.benchmark import find_passages
from warmspell.llm.exact_duplicates import exact_duplicates, normalised
from warmspell.llm.near_duplicates import near_duplicates
from warmspell.llm.packing import pack
from warmspell.llm.queries import END_ID, SEQUENCE_TOKENS, THRESHOLD, in_fold, read_table, word_tokenizer
from warmspell.llm.toxicity import drop_toxic, learn_toxicity
from warmspell.session import fresh_dir


# Rows, of 64 bits each, of the table by which most documents are told apart from those to drop.
BIT_ROWS = 1 << 20
# Bytes of text packed together: less than usual, as Python workers still hold memory of earlier stages.
POOL_BYTES = 5 << 20


def _text_key() -> Column:
    """The ``text_key`` that the finders of near copies and of passages return for a row."""
    return F.xxhash64(F.col("row.text").cast("string"))


def _hit(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with ``hit``: false for most rows whose ``doc_id`` is not among ``ids.found_id``.

    The ids are hashed into a table of bits of at most ``BIT_ROWS`` rows, which every task gets, so no
    document travels. With ever more ids more rows are hit in vain; none is missed.
    """
    place = lambda column: F.xxhash64(F.col(column).cast("long"))
    row, bit = lambda column: F.pmod(F.shiftright(place(column), 6), F.lit(BIT_ROWS)), lambda column: place(column).bitwiseAND(F.lit(63)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit("found_id"))
    table = ids.groupBy(row("found_id").alias("bit_row")).agg(F.bit_or(one).alias("bits"))
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    marked = whole.withColumn("bit_row", row("doc_id")).join(F.broadcast(table), "bit_row", "left")
    found = F.call_function("shiftright", F.col("bits"), bit("doc_id")).bitwiseAND(F.lit(1)) == 1
    return marked.select("row", "doc_id", F.coalesce(found, F.lit(False)).alias("hit"))


def _select(docs: DataFrame, text_key: Column, found: DataFrame, kept: Column, single: bool) -> DataFrame:
    """``docs`` less the rows whose id and text key have a row in ``found`` where ``kept`` is false.

    With ``single``, one row is left of those that share both. What is to go or to be merged is
    written first. Rows whose id is surely not among it stay where they are; only the others are
    joined with it.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "found")
    pairs = found.groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        F.min(kept).alias("kept"), F.count("*").alias("n"))
    pairs.where(~F.col("kept") | (F.lit(single) & (F.col("n") > 1))).write.parquet(path)
    pairs = spark.read.parquet(path)
    marked = _hit(docs, pairs)
    doubtful = marked.where("hit").select("row", "doc_id", text_key.alias("text_key"))
    same = doubtful["doc_id"].eqNullSafe(pairs["found_id"]) & (doubtful["text_key"] == pairs["found_key"])
    out = marked.where("not hit").select("row.*").union(doubtful.join(pairs, same, "left_anti").select("row.*"))
    repeated = pairs.where("kept")
    if repeated.isEmpty():
        return out
    merged = doubtful.join(repeated, same, "left_semi").groupBy("doc_id", "text_key").agg(
        F.min_by("row", F.sha2(F.to_json("row"), 256)).alias("row"))
    return out.union(merged.select("row.*"))


def toxicity(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are not likely toxic, as three quarters of the labelled ones teach."""
    model = learn_toxicity(docs.where(~in_fold(4, 2)), read_table(spark, source_dir, "labels"))
    return drop_toxic(docs, model, THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, with the least id, of each group with equal texts."""
    found = exact_duplicates(docs).withColumnRenamed("text_sha256", "text_key")
    return _select(docs, F.sha2(normalised(F.col("row.text").cast("string")), 256), found, F.col("kept"), single=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, with the least id, of each group of near copies."""
    return _select(docs, _text_key(), near_duplicates(docs), F.col("kept"), single=True)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark text."""
    found = find_passages(docs, read_table(spark, source_dir, "benchmark"))
    return _select(docs, _text_key(), found, F.size("hit_words") == 0, single=False)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of all documents, with their token ids, and their places in training sequences."""
    return pack(docs, word_tokenizer(), SEQUENCE_TOKENS, END_ID, pool_bytes=POOL_BYTES)


STAGES = [
    ("toxicity", toxicity),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    work = fresh_dir(spark, "corpus")
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
