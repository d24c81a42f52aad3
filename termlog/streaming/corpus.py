"""Continuous term counts per document as corpus file versions are ingested.

Landed files carry ``corpus_lines`` rows. A version of a file replaces the
counts of any lower version of it; a lower version arriving after a higher one
is ignored. The counts are one table, dealt into buckets by document. A micro-batch
updates, adds and deletes rows in the buckets of its documents and writes these
anew; the other buckets stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from termlog.functions.text import is_hidden_name
from termlog.operators import tfidf
from termlog.sources import fs
from termlog.sources.snapshots import COMMITTED, SnapshotStore, read_carried
from termlog.streaming.runner import run_file_stream

BUCKETS = 64

CORPUS_LINES_SCHEMA = StructType([
    StructField("line_id", LongType()), StructField("corpus", StringType()),
    StructField("file_name", StringType()), StructField("version", IntegerType()),
    StructField("byte_offset", LongType()), StructField("line", StringType()),
    StructField("ingested_at", TimestampType()),
])


def term_counts_batch(spark: SparkSession, state_dir: str, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of file-version lines to the stored counts."""
    store = SnapshotStore(spark, state_dir)
    last = store.last_batch()
    if last is not None and batch_id <= last:
        return
    visible = batch.where(~is_hidden_name(F.col("file_name")))
    newest = (visible.groupBy("corpus", "file_name").agg(F.max("version").alias("version"))
              .withColumnRenamed("file_name", "doc_id"))
    docs = store.read("docs")
    replaced = None
    if docs is None:
        current = newest
    else:
        stored = docs.withColumnRenamed("version", "_stored")
        # Lines of the stored version arriving later add to it; higher versions replace it.
        accepted = (newest.join(stored, ["corpus", "doc_id"], "left")
                    .where(F.col("_stored").isNull() | (F.col("version") >= F.col("_stored")))
                    .select("corpus", "doc_id", "version", (F.col("_stored") < F.col("version")).alias("_replaces")))
        replaced = accepted.where("_replaces").select("corpus", "doc_id")
        accepted = accepted.drop("_replaces")
        current = docs.join(accepted, ["corpus", "doc_id"], "left_anti").unionByName(accepted)
        newest = accepted
    lines = (visible.withColumnRenamed("file_name", "doc_id")
             .join(newest, ["corpus", "doc_id", "version"], "left_semi"))
    counts = tfidf.term_frequency(tfidf.tokenize(lines.select("corpus", "doc_id", F.col("line").alias("text"))))
    folder, bucket = store.new_folder(batch_id), F.pmod(F.xxhash64("corpus", "doc_id"), F.lit(BUCKETS)).cast("int")
    touched = sorted(r[0] for r in newest.select(bucket).distinct().collect())
    stored = read_carried(spark, store, "counts", "bucket")
    counts = counts.select("corpus", "term", "doc_id", "tf", bucket.alias("bucket"))
    if stored is not None:
        kept = stored.where(F.col("bucket").isin(touched)).join(replaced, ["corpus", "doc_id"], "left_anti")
        counts = kept.unionByName(counts).groupBy("corpus", "term", "doc_id", "bucket").agg(F.sum("tf").alias("tf"))
    manifest = spark.createDataFrame([(b, folder) for b in touched], "bucket int, folder string")
    if store.read("manifest") is not None:
        manifest = manifest.unionByName(store.read("manifest").where(~F.col("bucket").isin(touched)))
    for name, table in (("docs", current.select("corpus", "doc_id", "version")), ("counts", counts), ("manifest", manifest)):
        table.write.parquet(f"{folder}/{name}")
    fs.write_marker(spark, f"{folder}/{COMMITTED}", str(batch_id))


def current_term_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """(corpus, term, doc_id, tf) of the current version of every document."""
    counts = read_carried(spark, SnapshotStore(spark, state_dir), "counts", "bucket")
    if counts is None:
        return spark.createDataFrame([], "corpus string, term string, doc_id string, tf long")
    return counts.select("corpus", "term", "doc_id", F.col("tf").cast("long"))


def run_term_counts(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                    files_per_trigger: int = 8) -> DataFrame:
    """Maintain term counts over landed corpus files; return the current counts."""
    run_file_stream(spark, source_dir, CORPUS_LINES_SCHEMA, checkpoint_dir,
                    lambda df, bid: term_counts_batch(spark, state_dir, df, bid), files_per_trigger)
    return current_term_counts(spark, state_dir)
