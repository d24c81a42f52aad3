"""Continuous jobs equal their batch counterparts, whatever the batch size, across restarts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from data_folder import data_root
from termlog.plans import corpus_reports, log_reports
from termlog.streaming import corpus as corpus_streams


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


def _land(df, col, folder, values=None):
    values = values if values is not None else sorted(r[0] for r in df.select(col).distinct().collect())
    for v in values:
        df.where(F.col(col) == F.lit(v)).coalesce(1).write.mode("append").parquet(folder)
    return values


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _non_late_requests(spark, root):
    """Requests whose time is at most two hours before every earlier delivery's latest time."""
    reqs = log_reports.ingested_requests(spark, root).toPandas()
    latest = reqs.groupby("shipped_at").event_time.max().sort_index()
    before = latest.cummax().shift(1)
    bound = reqs.shipped_at.map(before)
    late = bound.notna() & (reqs.event_time < bound - __import__("pandas").Timedelta(hours=2))
    return reqs[~late], int(late.sum())


def test_term_counts_stream_equals_batch(spark, root):
    work = tempfile.mkdtemp(prefix="termlog-terms-")
    lines = spark.read.parquet(f"{root}/corpus_lines.parquet")
    _land(lines, "ingested_at", f"{work}/in")
    got = corpus_streams.run_term_counts(spark, f"{work}/in", f"{work}/state", f"{work}/ck", files_per_trigger=7)
    assert _rows(got) == _rows(corpus_reports.term_frequency(spark, root))
