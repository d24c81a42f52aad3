"""Stored text jobs: order of the stored lines, markers, refusal to overwrite, restart."""

import glob
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from termlog.plans import jobs, corpus_reports


def _out(name):
    return os.path.join(tempfile.mkdtemp(prefix="termlog-test-"), name)


def _stored_lines(folder):
    """Lines of every part file under ``folder`` in part-file order, per sub-folder."""
    out = {}
    for part in sorted(glob.glob(os.path.join(folder, "**", "part-*.txt"), recursive=True)):
        sub = os.path.relpath(os.path.dirname(part), folder)
        if sub.startswith("_"):
            continue
        with open(part, "rb") as fh:
            out.setdefault(sub, []).extend(fh.read().decode("utf-8").splitlines())
    return out


def test_term_frequency_job_stores_key_ordered_text(spark, small_root):
    out = _out("freq")
    result = jobs.term_frequency_job(spark, small_root, out)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    stored = _stored_lines(out)
    assert stored
    for sub, lines in stored.items():
        keys = [line.split("\t")[0].encode("utf-8") for line in lines]
        assert keys == sorted(keys), sub
        assert all(len(line.split("\t")) == 2 for line in lines)
    assert result.count() == sum(len(v) for v in stored.values())
    # Rejected documents are listed, not stored.
    rejected = spark.read.parquet(os.path.join(out, "_rejected"))
    assert all(any(c.isspace() for c in r.doc_id) for r in rejected.collect())
    with pytest.raises(Exception):
        jobs.term_frequency_job(spark, small_root, out)


def test_scores_sort_at_before_letters(spark):
    out = _out("scores")
    df = spark.createDataFrame([("c", t + "@d", 1.0) for t in ("a", "a1", "a_", "ab")],
                               "corpus string, key string, tfidf double")
    jobs.store_scores(df, out, "corpus")
    lines = next(iter(_stored_lines(out).values()))
    assert [line.split("\t")[0] for line in lines] == ["a1@d", "a@d", "a_@d", "ab@d"]


def test_staged_equals_single_plan(spark, small_root):
    """Rejected documents give no rows, but count in df and n_docs."""
    staged = jobs.tfidf_staged_job(spark, small_root, _out("staged"))
    single = corpus_reports.tfidf_by_corpus(spark, small_root).where(~F.col("doc_id").rlike("[\\s\\p{Z}]"))
    expected = {(r.corpus, f"{r.term}@{r.doc_id}"): r.tfidf for r in single.collect()}
    got = {(r.corpus, r.key): r.tfidf for r in staged.collect()}
    assert got == expected


def test_rejected_documents_count_in_df(spark):
    """Made-up corpus: the id of the second document holds a space, so it cannot be stored."""
    root = tempfile.mkdtemp(prefix="termlog-test-")
    names = ["a.txt", "b c.txt", "d.txt", "e.txt"]
    lines = [("c", n, 1, 0, t) for n, t in zip(names, ["apple pear", "apple", "plum", "plum fig"])]
    spark.createDataFrame(lines, "corpus string, file_name string, version int, byte_offset long, line string") \
        .write.parquet(f"{root}/corpus_lines.parquet")
    spark.createDataFrame([("c", n, "file") for n in names], "corpus string, name string, kind string") \
        .write.parquet(f"{root}/corpus_entries.parquet")
    got = {r.key: r.tfidf for r in jobs.tfidf_staged_job(spark, root, _out("staged")).collect()}
    ln = math.log
    assert got == pytest.approx({"apple@a.txt": ln(2), "pear@a.txt": ln(4), "plum@d.txt": ln(2), "plum@e.txt": ln(2),
                                 "fig@e.txt": ln(4)})


def test_own_counts_may_exceed_32_bits_and_damage_is_an_error(spark):
    out = _out("freq")
    jobs.store_term_frequencies(spark.createDataFrame([("c", "a", "d", 1 << 40)],
                                                      "corpus string, term string, doc_id string, tf long"), out)
    assert jobs.read_own_counts(spark, out, ("tf",)).first().tf == 1 << 40
    with pytest.raises(Exception, match="damaged line"):
        jobs.read_own_counts(spark, out, ("tf", "df")).collect()


def test_resume_reuses_done_stages_and_skips_unmarked_ones(spark, small_root):
    out = _out("resume")
    one, two, three = jobs.stage_paths(out)
    jobs.run_stage_one(spark, small_root, one)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    conf.set(key, "false")
    try:
        jobs.run_stage_two(spark, one, two)
    finally:
        conf.set(key, "true")
    before = os.path.getmtime(os.path.join(one, "_SUCCESS"))
    first = sorted(tuple(r) for r in jobs.tfidf_resumable_job(spark, small_root, out).collect())
    assert os.path.getmtime(os.path.join(one, "_SUCCESS")) == before
    assert os.path.exists(os.path.join(out, "2-word-counts.retry-1", "_SUCCESS"))
    again = sorted(tuple(r) for r in jobs.tfidf_resumable_job(spark, small_root, out).collect())
    assert first == again
    full = _out("full")
    uninterrupted = sorted(tuple(r) for r in jobs.tfidf_staged_job(spark, small_root, full).collect())
    assert first == uninterrupted
    assert _stored_lines(os.path.join(out, "2-word-counts.retry-1")) == _stored_lines(
        os.path.join(full, "2-word-counts"))


def test_access_log_ingest_rerun_gives_same_table(spark, small_root):
    out = _out("ingest")
    first = sorted(tuple(r) for r in jobs.access_log_ingest_job(spark, small_root, out).collect())
    second = sorted(tuple(r) for r in jobs.access_log_ingest_job(spark, small_root, out).collect())
    assert first == second
    assert glob.glob(os.path.join(out, "requests", "event_date=*"))


def test_access_log_ingest_completes_after_a_stop(spark, small_root):
    """A table without its marker is written again, and the one that is complete is kept."""
    out, full = _out("ingest"), _out("full")
    os.makedirs(os.path.join(out, "requests", "event_date=2020-01-01"))
    got = jobs.access_log_ingest_job(spark, small_root, out)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, jobs.access_log_ingest_job(
        spark, small_root, full).collect()))
    assert os.path.exists(os.path.join(out, "_quarantine", "_SUCCESS"))
    assert os.path.exists(os.path.join(out, "requests.retry-1", "_SUCCESS"))


def test_ingest_of_an_empty_log(spark, small_root):
    root = tempfile.mkdtemp(prefix="termlog-test-")
    spark.read.parquet(f"{small_root}/access_log.parquet").limit(0).write.parquet(f"{root}/access_log.parquet")
    assert jobs.access_log_ingest_job(spark, root, _out("ingest")).count() == 0
