"""A corpus folder of files with odd names, endings, bytes and hidden entries."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from termlog.operators import tfidf
from termlog.plans import jobs
from termlog.sources.corpus_files import corpus_dir_size, read_corpus_dir
from termlog.sources.stage_store import read_stage_folder


def _folder():
    d = tempfile.mkdtemp(prefix="termlog-corpus-")
    files = {"a": b"x y\r\nz\rw\n", "empty": b"", "my doc": b"q", "bad": b"ab\xffcd", "_hid": b"h", ".dot": b"h",
             "a+b": b"k", "p%q": b"k", "é": b"k"}
    for name, data in files.items():
        with open(os.path.join(d, name), "wb") as fh:
            fh.write(data)
    with open(os.path.join(d, "z.gz"), "wb") as fh:
        fh.write(gzip.compress(b"gz"))
    os.mkdir(os.path.join(d, "sub"))
    with open(os.path.join(d, "sub", "nested"), "wb") as fh:
        fh.write(b"n")
    return d


def test_read_corpus_dir(spark):
    d = _folder()
    rows = read_corpus_dir(spark, d).collect()
    per_doc = {}
    for r in rows:
        per_doc.setdefault(r.doc_id, []).append(r.text)
    assert sorted(per_doc) == sorted(["a", "my doc", "bad", "z.gz", "a+b", "p%q", "é"])
    assert sorted(per_doc["a"]) == ["w", "x y", "z"]
    assert per_doc["z.gz"] == ["gz"]
    terms = [r.term for r in tfidf.tokenize(read_corpus_dir(spark, d).where("doc_id = 'bad'"), keep=("doc_id",))
             .collect()]
    assert terms == ["ab", "cd"]
    # Empty files count as documents; hidden files and sub-folders do not.
    assert corpus_dir_size(spark, d).first().n_docs == 8


def test_tfidf_over_a_table_and_a_folder(spark):
    d = _folder()
    scores = tfidf.tfidf(read_corpus_dir(spark, d), n_docs=corpus_dir_size(spark, d))
    k = {r.doc_id: r.df for r in scores.where(F.col("term") == "k").collect()}
    assert k == {"a+b": 3, "p%q": 3, "é": 3}
    out = os.path.join(tempfile.mkdtemp(prefix="termlog-staged-"), "run")
    staged = {r.key: r.tfidf for r in jobs.tfidf_staged_dir(spark, d, out, sep="/").collect()}
    assert "q/my doc" not in staged
    assert os.path.exists(os.path.join(out, "3-tf-idf", "_SUCCESS"))
    rows, bad = read_stage_folder(spark, os.path.join(out, "2-word-counts"), "counts")
    assert bad.count() == 0 and rows.count() == len(staged)


def test_stored_line_rules(spark):
    d = tempfile.mkdtemp(prefix="termlog-stage-")
    # Made-up stored stage-one lines covering each rule.
    lines = ["apple  d1 2 extra", "apple d1\t+5", "pear d1", "fig d1\t5.0", "kiwi d2\t99999999999", "", "x d9\t1",
             "x d9\t2"]
    with open(os.path.join(d, "part-r-00000"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    open(os.path.join(d, "_SUCCESS"), "w").close()
    rows, bad = read_stage_folder(spark, d, "freq")
    assert [tuple(r)[1:] for r in rows.collect()] == []
    reasons = sorted(r.reason for r in bad.collect())
    assert reasons == sorted(["repeated_pair", "repeated_pair", "too_few_fields", "bad_integer", "bad_integer",
                              "empty", "repeated_pair", "repeated_pair"])
