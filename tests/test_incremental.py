"""Incremental TF-IDF: resuming after a stop, carrying untouched corpora, and no batch applied twice."""

import os

from pyspark.sql import functions as F
from termlog.plans import incremental
from termlog.session import fresh_work_dir

COLUMNS = list(incremental.SCORE_COLUMNS)


def _same(a, b):
    a, b = a.select(*COLUMNS).withColumn("tfidf", F.round("tfidf", 9)), b.select(*COLUMNS).withColumn(
        "tfidf", F.round("tfidf", 9))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_version_that_arrives_in_two_batches(spark):
    """Made-up arrivals: a version's second line comes a minute later, then a lower version."""
    rows = spark.createDataFrame(
        [("c", "f", 2, "2024-01-01 00:00:00", "apple"), ("c", "f", 2, "2024-01-01 00:01:00", "apple fig"),
         ("c", "f", 1, "2024-01-01 00:02:00", "old"), ("c", "g", 1, "2024-01-01 00:00:00", "plum")],
        "corpus string, file_name string, version int, at string, line string").select(
        "*", F.col("at").cast("timestamp").alias("ingested_at")).drop("at")
    entries = spark.createDataFrame([("c", "f", "file")], "corpus string, name string, kind string")
    files, scores = fresh_work_dir(spark, "files-test"), fresh_work_dir(spark, "scores-test")
    for until in ("2024-01-01 00:00:00", "2024-01-01 00:01:00", "2024-01-01 00:02:00"):
        seen = rows.where(F.col("ingested_at") <= F.lit(until).cast("timestamp"))
        table = incremental.apply_snapshot_batches(spark, seen, files)
        tfidf = incremental.apply_tfidf_batches(spark, seen, entries, scores)
    assert sorted((r.file_name, r.version, r.n_lines, r.n_chars) for r in table.collect()) == [
        ("f", 2, 2, 14), ("g", 1, 1, 4)]
    assert sorted((r.term, r.doc_id, r.tf, r.n_docs) for r in tfidf.collect()) == [
        ("apple", "f", 2, 2), ("fig", "f", 1, 2), ("plum", "g", 1, 2)]
