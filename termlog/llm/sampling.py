"""Bounded samples for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F


def sample_per_class(docs: DataFrame, label: str, most: int) -> pa.Table:
    """Up to ``most`` rows (text, label) of each class, chosen by a hash of doc_id, the same on every run."""
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.select("doc_id", label).where(F.col(label).isNotNull())
              .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= most).select("doc_id"))
    # At most ``most`` ids of each class, so the join side stays small however many documents there are.
    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").where(F.col(label).isNotNull())
    return rows.select("doc_id", "text", label).toArrow().sort_by("doc_id").combine_chunks()
