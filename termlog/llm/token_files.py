"""Token counts of the documents in flat token files.

Such a file is one stream of little-endian 16-bit token ids, each document followed by an
end id, without an index. Files are searched in blocks, whole arrays at a time; running
sums and maxima over a file's blocks then join the documents that cross block borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

WIDTH = 2
BLOCK_TOKENS = 1 << 21


def write_token_files(tokens: DataFrame, folder: str, end_id: int) -> None:
    """Write column ``ids`` (binary, 16 bits an id) as flat token files, one for each partition.

    The rows' order is kept. ``end_id`` must be an id that no text has; it is written as the
    text writer's line end, in an encoding with a character for every byte.
    """
    end = end_id.to_bytes(WIDTH, "little").decode("latin-1")
    tokens.select(F.col("ids").cast("string").alias("value")).write.options(
        lineSep=end, encoding="ISO-8859-1").text(folder)


def write_keyed_token_files(tokens: DataFrame, folder: str, end_id: int) -> tuple[str, DataFrame]:
    """Write token files as above from ``ids``, and beside each a file that tells which ``key`` each place has.

    A task writes both files from the same rows and under the same name, so they fit together
    however the input is split and whichever tasks are repeated. Returns the folder of the
    token files and the places: file, place and key.
    """
    end = end_id.to_bytes(WIDTH, "little").decode("latin-1")
    placed = tokens.select("key", "ids", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"))
    values = F.array(F.col("ids").cast("string"), F.concat_ws(" ", F.col("place").cast("string"), F.col("key").cast("string")))
    rows = placed.select("place", F.posexplode(values).alias("keys", "value")).sortWithinPartitions("keys", "place")
    rows.select("value", "keys").write.partitionBy("keys").options(lineSep=end, encoding="ISO-8859-1").text(folder)
    lines = tokens.sparkSession.read.options(lineSep=end, encoding="ISO-8859-1").text(f"{folder}/keys=1")
    parts = F.split("value", " ", 2)
    return f"{folder}/keys=0", lines.select(
        F.col("_metadata.file_name").alias("file"), parts[0].cast("long").alias("place"),
        F.get(parts, F.lit(1)).cast(tokens.schema["key"].dataType).alias("key"))


def count_tokens(spark: SparkSession, folder: str, end_id: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Documents of the token files in ``folder``: file, place (from 0), first_token, n_tokens and ``complete``.

    Tokens behind a file's last end id are a document that is not complete. An end id right
    after another ends an empty document; an empty file has none. Spark reads a file as one
    value, so files must stay below 2 GB.
    """
    size = WIDTH * block_tokens
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).where("length > 0")
    numbers = F.sequence(F.lit(0), (F.ceil(F.col("length") / size) - 1).cast("int"))
    blocks = files.select(
        F.element_at(F.split("path", "/"), -1).alias("file"), F.col("length"),
        F.explode(F.transform(numbers, lambda i: F.struct(
            i.alias("block"), F.substring("content", i * size + 1, F.lit(size)).alias("data")))).alias("part"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [np.flatnonzero(np.frombuffer(data.as_buffer(), "<u2") == end_id) + int(block) * block_tokens
                    for data, block in zip(batch["data"], batch["block"].to_numpy())]
            yield pa.record_batch([batch["file"], batch["n_tokens"], batch["block"], pa.array(ends, pa.list_(pa.int64()))],
                                  ["file", "file_tokens", "block", "ends"])

    found = blocks.select("file", F.floor(F.col("length") / WIDTH).alias("n_tokens"), "part.*").mapInArrow(
        search, "file string, file_tokens long, block int, ends array<bigint>")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.withColumns({
        "before": F.coalesce(F.max(F.array_max("ends")).over(earlier), F.lit(-1).cast("long")),
        "places": F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0).cast("long")),
        "last": F.lead("block").over(Window.partitionBy("file").orderBy("block")).isNull()})
    tail = F.coalesce(F.array_max("ends"), F.col("before")) + 1 < F.col("file_tokens")
    stops = F.when(F.col("last") & tail, F.concat("ends", F.array("file_tokens"))).otherwise(F.col("ends"))
    cut = stitched.withColumn("stops", stops)
    docs = cut.select("file", "file_tokens", F.explode(F.transform("stops", lambda stop, i: F.struct(
        (F.col("places") + i).alias("place"), (F.coalesce(F.get("stops", i - 1), "before") + 1).alias("first_token"),
        stop.alias("stop")))).alias("d"))
    return docs.select("file", "d.place", "d.first_token", (F.col("d.stop") - F.col("d.first_token")).alias("n_tokens"),
                       (F.col("d.stop") < F.col("file_tokens")).alias("complete"))
