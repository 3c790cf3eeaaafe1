"""A bounded sample of labelled texts for fitting a classifier on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Labelled texts read for learning, at most, and their bytes in all.
SAMPLE = 12_000
SAMPLE_BYTES = 64 << 20


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = SAMPLE,
                    most_bytes: int = SAMPLE_BYTES) -> tuple[pa.Array, np.ndarray]:
    """Distinct labelled texts and their labels, in order of a hash of their id: up to ``most`` rows
    and, after the first, up to ``most_bytes`` of text.

    The bounds hold for the ids that are broadcast and for the texts that the driver holds, however
    long single texts are. Rows without id, text or label are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).dropna()
    sizes = texts.groupBy("doc_id").agg(F.sum(F.octet_length("text")).alias("size"))
    marked = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).dropna()
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("label")]
    chosen = marked.join(sizes, "doc_id").orderBy(*order).limit(most)
    # One window over at most ``most`` narrow rows.
    so_far = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chosen = chosen.withColumns({"total": F.sum("size").over(so_far), "nth": F.row_number().over(Window.orderBy(*order))})
    chosen = chosen.where((F.col("total") <= most_bytes) | (F.col("nth") == 1)).select("doc_id", "label")
    table = texts.join(F.broadcast(chosen), "doc_id").select("text", "label").toArrow()
    table = table.group_by("text", use_threads=False).aggregate([("label", "min")])
    table = table.take(pc.sort_indices(table, [("text", "ascending")]))
    return table["text"].combine_chunks(), table["label_min"].to_numpy() == 1
