"""Jobs over folders of text files, on files made up for the tests."""

import math
import os
import tempfile

import pytest

from termlog.plans import folder_jobs, jobs, log_reports, stage_reports

FAIL = "fail"


def folder(files):
    root = tempfile.mkdtemp(prefix="termlog-test-")
    for name, data in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(data)
    return root


def stored(path):
    names = sorted(n for n in os.listdir(path) if n.startswith("part-"))
    return "".join(open(os.path.join(path, n), encoding="utf-8").read() for n in names).splitlines()


def test_log_folder_reads_all_line_ends_and_sub_folders(spark):
    line = b"d %b s i m /%b q 80 - 10.0.0.1 agent 200"
    root = folder({"a/x.log": b"\r\n".join([line % (b"2", b"a"), line % (b"1", b"b"), b"too short", b""]),
                   "a/b/c/y z.log": b"\r".join([line % (b"1", b"b"), b"# " + line % (b"9", b"h")]),
                   "top.log": line % (b"1", b"a") + b"\n\t" + line % (b"1", b"a")})
    out = f"{root}-out"
    # A leading '#' or tab is a field of its own and shifts the others.
    want = sorted([("10.0.0.1@2", "/a", "q", "200"), ("10.0.0.1@1", "/b", "q", "200"), ("10.0.0.1@1", "/b", "q", "200"),
                   ("-@d", "m", "/h", "agent"), ("10.0.0.1@1", "/a", "q", "200"), ("-@d", "m", "/a", "agent")])
    got = [tuple(r) for r in folder_jobs.access_log_folder_job(spark, root, out).collect()]
    assert sorted(got) == want
    assert stored(out) == sorted(f"{k}\t{u} {p} {s}" for k, u, p, s in got)
    rejected = spark.read.parquet(f"{out}/_quarantine").collect()
    assert [(r.line, r.reason) for r in rejected] == [("too short", "too_few_fields")]
    assert rejected[0].log_file.endswith("a/x.log")
    with pytest.raises(FileExistsError):
        folder_jobs.access_log_folder_job(spark, root, out)


def test_log_folder_job_can_stop_on_a_bad_line(spark):
    root = folder({"x.log": b"too short\n"})
    with pytest.raises(Exception, match="too_few_fields"):
        folder_jobs.access_log_folder_job(spark, root, f"{root}-out", FAIL)
    assert not os.path.exists(f"{root}-out")
    good = folder({"x.log": b"0 1 2 3 4 5 6 7 8 9 10 11\n"})
    got = folder_jobs.access_log_folder_job(spark, good, f"{good}-out", FAIL).collect()
    assert [tuple(r) for r in got] == [("9@1", "5", "6", "11")]


@pytest.fixture
def corpus(tmp_path):
    for name in ("a", "b", "c", "_SUCCESS"):
        (tmp_path / name).touch()
    return str(tmp_path)


def test_stage_folder_scores(spark, corpus):
    root = folder({"1-word-freq/part-r-00000": b"x a\t2\nx b\t1 extra\ny a\t3\n\nz a\tno\n", "1-word-freq/_SUCCESS": b"",
                   "counts/part-r-00000": b"x a\t2 1\nx b\t2 9\ny a\t1 1\ny a\t1 1\n", "counts/_SUCCESS": b"",
                   "stopped/part-r-00000": b"x a\t2\n"})
    got = folder_jobs.tfidf_from_stage_folder_job(spark, corpus, f"{root}/1-word-freq", f"{root}/out")
    ln = math.log
    assert sorted(map(tuple, got.collect())) == [
        ("x@a", 2, 2, 4, 2 * ln(2)), ("x@b", 1, 2, 4, ln(2)), ("y@a", 3, 1, 4, pytest.approx(3 * ln(4)))]
    assert [line.split("\t")[0] for line in stored(f"{root}/out")] == ["x@a", "x@b", "y@a"]
    assert {r.reason for r in spark.read.parquet(f"{root}/out/_quarantine").collect()} == {"empty", "bad_integer"}
    got = folder_jobs.tfidf_from_stage_folder_job(spark, corpus, f"{root}/counts", f"{root}/out2", "counts")
    assert [tuple(r)[:4] for r in got.collect()] == [("x/a", 2, 1, 4)]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{root}/out2/_quarantine").collect())
    assert reasons == ["df_outside_1_to_n_docs", "repeated_pair", "repeated_pair"]
    with pytest.raises(FileNotFoundError):
        folder_jobs.tfidf_from_stage_folder_job(spark, corpus, f"{root}/stopped", f"{root}/out3")
    with pytest.raises(Exception, match="bad_integer|empty"):
        folder_jobs.tfidf_from_stage_folder_job(spark, corpus, f"{root}/1-word-freq", f"{root}/out3", on_error=FAIL)
    assert not os.path.exists(f"{root}/out3")


def test_stage_folders_scored_together_equal_each_alone(spark, corpus):
    files = {"a b/1-word-freq/part-0": b"x a\t2\nx b\t1\ny a\t3\nz a\tno\n", "a b/1-word-freq/_SUCCESS": b"",
             "c/freq/part-0": b"x a\t5\n", "c/freq/part-1": b"x d\t4\n", "c/freq/_SUCCESS": b"", "none/freq/_SUCCESS": b""}
    root = folder(files)
    stores = {name: (corpus, f"{root}/{name}") for name in ("a b/1-word-freq", "c/freq", "none/freq")}
    tracker, group = spark.sparkContext.statusTracker(), "stage-folders"
    spark.sparkContext.setJobGroup(group, group)
    got = folder_jobs.tfidf_from_stage_folders_job(spark, stores, f"{root}/out").collect()
    few = len(tracker.getJobIdsForGroup(group))
    alone = [(name, *row) for i, (name, (_, path)) in enumerate(stores.items())
             for row in folder_jobs.tfidf_from_stage_folder_job(spark, corpus, path, f"{root}/out{i}").collect()]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, got)) == sorted(alone) and len(got) == 5
    assert len(tracker.getJobIdsForGroup(group)) - few > 2 * few
    assert [line.split("\t")[0] for line in stored(f"{root}/out/store=c%2Ffreq")] == ["x/a", "x/d"]
    rejected = spark.read.parquet(f"{root}/out/_quarantine").collect()
    assert [(r.store, r.part_file, r.reason) for r in rejected] == [("a b/1-word-freq", "part-0", "bad_integer")]
    with pytest.raises(FileExistsError):
        folder_jobs.tfidf_from_stage_folders_job(spark, stores, f"{root}/out")


def test_staged_folder_counts_rejected_documents(spark):
    root = folder({"a.txt": b"apple pear", "b c.txt": b"apple", "d.txt": b"plum", "e.txt": b"plum fig"})
    got = {r.key: r.tfidf for r in jobs.tfidf_staged_dir(spark, root, f"{root}-out", "/").collect()}
    ln = math.log
    assert got == pytest.approx({"apple/a.txt": ln(2), "pear/a.txt": ln(4), "plum/d.txt": ln(2), "plum/e.txt": ln(2),
                                 "fig/e.txt": ln(4)})


def test_keys_shared_by_two_lines_keep_their_scores(spark):
    """Term 'a/b' of document 'c' and term 'a' of document 'b/c' have one key."""
    root = tempfile.mkdtemp(prefix="termlog-test-")
    lines = [("s", "counts", "k", "part-r-00000", 1, "a/b c\t2 1"), ("s", "counts", "k", "part-r-00000", 2, "a b/c\t5 1")]
    spark.createDataFrame(lines, "store string, stage string, corpus string, part_file string, line_no long, line string") \
        .write.parquet(f"{root}/stage_lines.parquet")
    spark.createDataFrame([("k", "f1"), ("k", "f2")], "corpus string, name string").write.parquet(f"{root}/corpus_entries.parquet")
    got = jobs.tfidf_scores_job(spark, root, root, f"{root}/out").collect()
    assert sorted((r.key, r.tf, r.tfidf) for r in got) == [("a/b/c", 2, 2 * math.log(2)), ("a/b/c", 5, 5 * math.log(2))]


@pytest.mark.parametrize("report", [log_reports.parse_access_log, stage_reports.read_term_frequencies,
                                    stage_reports.read_postings, stage_reports.read_scores,
                                    stage_reports.tfidf_from_stored_freq])
def test_reports_can_stop_on_a_bad_line(spark, odd_root, report):
    assert report(spark, odd_root).count() > 0
    with pytest.raises(Exception, match="rejected line"):
        report(spark, odd_root, on_error=FAIL).count()
