"""Equal texts by content-defined chunk recipes, in DataFrame operations only.

Each text is cut where its content says: after a sentence end, once a chunk is long enough. A
text's recipe is the ordered list of its chunks' identifiers, and texts are equal exactly if
their recipes are. Recipes are short, so only they are grouped and joined; the text itself is
shuffled once, to verify the identifiers.

To verify identifiers, equal chunks are merged byte for byte; then each identifier must stand for
one chunk. If one stands for more, the next, longer kind of identifier is tried, and last the
chunks themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warmspell.session import fresh_dir

SPACE = r"[\x20\x09-\x0D]+"
# From 1024 characters on, a chunk ends with the next sentence; at 8192 in any case.
CHUNK = r"(?s).{1024,8192}?[.!?] |.{1,8192}"

Identifier = Callable[[Column], Column]
# Hashes of 96 and of 256 bits.
IDENTIFIERS: tuple[Identifier, ...] = (lambda chunk: F.struct(F.xxhash64(chunk), F.hash(chunk)), lambda chunk: F.sha2(chunk, 256))


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def chunks(text: Column) -> Column:
    """The text's chunks in order; none for an empty text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def _verified(texts: DataFrame, identify: Identifier) -> bool:
    """Whether no two different chunks of all texts share an identifier."""
    contents = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).select(identify(F.col("chunk")).alias("id"), "chunk")
    most = contents.distinct().groupBy("id").count().agg(F.max("count")).first()[0]
    return (most or 1) == 1


def exact_duplicates(docs: DataFrame, identifiers: Sequence[Identifier] = IDENTIFIERS) -> DataFrame:
    """Groups of texts that are equal but for the amount and kind of white space.

    Returns, for every row, ``doc_id``, ``keep_id`` (the least id of its group), ``group_size``,
    ``kept`` (whether the row has that id) and ``text_sha256`` of the text with single spaces.

    NULL texts count as empty. A row with a NULL id stays only if its whole group has none. Rows
    that share both text and id are all kept, as nothing tells them apart. Other columns are
    ignored. Any ``identifiers`` give right results.
    """
    spark, work = docs.sparkSession, fresh_dir(docs.sparkSession, "recipes")
    texts = docs.select(F.col("doc_id").cast("long"), normalised(F.col("text").cast("string")).alias("text"))
    identify = next((kind for kind in identifiers if _verified(texts, kind)), lambda chunk: chunk)
    texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                 F.transform(chunks(F.col("text")), identify).alias("recipe")).write.parquet(work)
    recipes = spark.read.parquet(work)
    groups = recipes.groupBy("recipe").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
