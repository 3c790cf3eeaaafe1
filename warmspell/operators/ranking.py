"""Order statistics over a whole table without a single-partition window.

A window with no ``partitionBy`` sends every row to one task.  Here the
distinct values are first counted (partial aggregation), cut into contiguous
value ranges at approximate quantiles (a short list of cut points, bounded by
``buckets``), prefix-summed per range on a table of one row per range, and
prefix-summed within each range by a window partitioned by range.  The cut
points are literals in the plan, so every task and every retry puts a value in
the same range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warmspell.session import fresh_dir


def valid_number(col: str):
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def _range_number(df: DataFrame, value: str, descending: bool, buckets: int) -> Column:
    """Number of the value range a row is in, counted in the given order."""
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(df.approxQuantile(value, probs, 0.001))) if buckets > 1 else []
    cut_array = F.array(*[F.lit(float(c)) for c in cuts]) if cuts else F.array().cast("array<double>")
    bucket = F.size(F.filter(cut_array, lambda c: c <= F.col(value)))
    return (F.lit(len(cuts)) - bucket if descending else bucket).cast("int")


def value_prefix_totals(df: DataFrame, value: str, weights: dict, descending: bool = False,
                        buckets: int = 64) -> DataFrame:
    """One row per distinct non-NULL, non-NaN ``value``.

    ``weights`` maps an output name to a numeric column expression.  Each output
    name ``w`` gets the value's own total ``w`` and ``w_before``, the total
    over all values strictly before it in the order (ascending, or descending
    with ``descending=True``).

    The totals are written to the shared folder once, since cutting and adding up the ranges reads
    them three times: ``df`` is read and shuffled once only.
    """
    totals = (df.filter(valid_number(value))
                .groupBy(value)
                .agg(*[F.sum(expr).alias(name) for name, expr in weights.items()]))
    path = fresh_dir(df.sparkSession, "value_totals")
    totals.write.parquet(path)
    totals = df.sparkSession.read.parquet(path)
    ranged = totals.withColumn("_bucket", _range_number(totals, value, descending, buckets))

    range_totals = ranged.groupBy("_bucket").agg(*[F.sum(n).alias(f"_{n}_range") for n in weights])
    ordered_ranges = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    range_before = range_totals.select(
        "_bucket", *[F.coalesce(F.sum(f"_{n}_range").over(ordered_ranges), F.lit(0)).alias(f"_{n}_range_before")
                     for n in weights])

    order = F.col(value).desc() if descending else F.col(value).asc()
    within = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({f"_{n}_local": F.coalesce(F.sum(n).over(within), F.lit(0)) for n in weights})
    # One row per range, at most ``buckets`` rows: safe to broadcast.
    joined = local.join(F.broadcast(range_before), "_bucket")
    return joined.select(value, *weights.keys(),
                         *[(F.col(f"_{n}_range_before") + F.col(f"_{n}_local")).alias(f"{n}_before") for n in weights])


def descending_rank(df: DataFrame, value: str, out: str = "rank", buckets: int = 64) -> DataFrame:
    """Add ``out``: SQL ``rank()`` by ``value`` descending over the whole table
    (equal values share a rank, the next rank skips).  NULL or NaN values get a
    NULL rank.

    Rows are ranked within their value range, and the rows of earlier ranges
    added.  ``df`` is read three times: store it first if it is costly.
    """
    ranged = df.withColumn("_range", F.when(valid_number(value), _range_number(df.filter(valid_number(value)), value, True, buckets)))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.filter(F.col("_range").isNotNull()).groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
                    .select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    within = F.rank().over(Window.partitionBy("_range").orderBy(F.col(value).desc()))
    # One row per range, at most ``buckets`` rows: safe to broadcast.
    return (ranged.withColumn("_within", within).join(F.broadcast(before), "_range", "left")
                  .withColumn(out, (F.col("_before") + F.col("_within")).cast("int"))
                  .drop("_range", "_within", "_before"))
