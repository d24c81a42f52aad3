"""Access to the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termlog.session import fresh_work_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Column pruning and filter push-down reach the Parquet scan through Catalyst,
    so callers simply select what they need.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Spread ``df`` over at least the cluster's parallelism before text-heavy work.

    A small table stored as one file with one row group is scanned by a single
    task, which would then tokenize everything alone. When the table's scan
    (``scan``, or ``df`` itself) yields fewer splits than the default
    parallelism, the rows of ``df`` are redistributed round-robin; a large table
    already has many splits and is left as it is, so no shuffle of raw text is
    added at scale. Only the plain scan is inspected, which lists files but runs
    no job.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    source = scan if scan is not None else df
    if source.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_spread(spark: SparkSession, root: str, name: str) -> DataFrame:
    """:func:`read_table` followed by :func:`spread`."""
    return spread(read_table(spark, root, name))


def store_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new work folder and read back, so later steps don't compute it again.

    The columns are compressed, so this takes a fraction of the room of ``DataFrame.checkpoint``.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
