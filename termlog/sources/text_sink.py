"""Key-ordered delimited text: the layout the staged jobs exchange.

Each output folder holds ordered part files and a ``_SUCCESS`` marker written
after the last part file; writing into an existing folder fails. Side outputs of
a job (quarantined lines, rejected documents) go to ``_``-prefixed sub-folders,
which text readers skip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from termlog.sources import fs


def write_ordered_text(df: DataFrame, path: str, line: Column, order: Sequence[Column],
                       partition_col: str | None = None) -> None:
    """Write ``line`` for every row of ``df``, ordered by ``order`` within each partition folder.

    A global sort range-partitions the rows, so part files are in order and each
    is sorted; with ``partition_col`` the rows of one value form one sub-folder
    and the order holds inside it. The sort keys themselves are not written.
    """
    keys = [F.col(partition_col)] if partition_col else []
    ordered = df.orderBy(*keys, *order)
    cols = [partition_col] if partition_col else []
    writer = ordered.select(*cols, line.alias("value")).write.mode("errorifexists")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.text(path)


def read_text_lines(spark: SparkSession, path: str, partition_col: str | None = None) -> DataFrame:
    """Read stored text back as (partition_col, part_file, line_id, line).

    ``line_id`` identifies a line within the read; it is unique but is not the
    line's position in its file. A folder without rows has no sub-folders and gives no lines.
    """
    if partition_col and not any(name.startswith(f"{partition_col}=") for name in fs.list_children(spark, path)):
        return spark.createDataFrame([], f"{partition_col} string, part_file string, line_id long, line string")
    schema = "value string" + (f", {partition_col} string" if partition_col else "")
    df = spark.read.schema(schema).text(path)
    cols = [partition_col] if partition_col else []
    return df.select(*cols, F.col("_metadata.file_name").alias("part_file"),
                     F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))


def write_side_table(df: DataFrame, path: str) -> None:
    """Store a side output (quarantine, rejected documents) as Parquet; fails if it exists."""
    df.write.mode("errorifexists").parquet(path)
