"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warmspell.session import fresh_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is linked with, for each node in ``links``.

    ``links`` has two columns of one orderable type; direction, repeats and links of a node with
    itself don't matter. Rows with a NULL on either side are left out.

    Each round links every node's neighbours to the least of them, first the greater ones, then
    the lesser ones, until only stars are left. The number of rounds grows with the logarithm of
    the longest path. Each round's links are written to the shared work folder, so a lost executor
    repeats one round at most.
    """
    spark, work = links.sparkSession, fresh_dir(links.sparkSession, "components")
    a, b = links.columns
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    before, turn = None, 0
    while True:
        pairs.distinct().write.parquet(f"{work}/{turn}")
        pairs = spark.read.parquet(f"{work}/{turn}")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs
        before, turn = now, turn + 1
        both = pairs.union(pairs.select("root", "node"))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.where(F.col("root") > F.col("node")).join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        # A node that is least among its neighbours keeps them through the line above.
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        pairs = large.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("p")
        ).select("p.*").where(F.col("node") != F.col("root"))
