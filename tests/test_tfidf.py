"""Scoring rules: published rows, integer division, raw counts and corpus size."""

import pytest
from pyspark.sql import functions as F

from termlog.operators import tfidf

# Published rows of the original five-file run: term, document, tf, df, score as printed.
PUBLISHED = [
    ("zany", "comedies", 1, 2, "0.6931471805599453"), ("zany", "glossary", 1, 2, "0.6931471805599453"),
    ("zeal", "comedies", 8, 3, "0.0"), ("zeal", "histories", 21, 3, "0.0"), ("zeal", "tragedies", 5, 3, "0.0"),
    ("zealous", "comedies", 2, 3, "0.0"), ("zealous", "histories", 3, 3, "0.0"), ("zealous", "poems", 1, 3, "0.0"),
    ("zeals", "tragedies", 1, 1, "1.6094379124341003"), ("zed", "tragedies", 1, 1, "1.6094379124341003"),
    ("zenelophon", "comedies", 1, 1, "1.6094379124341003"), ("zenith", "comedies", 1, 1, "1.6094379124341003"),
    ("zephyrs", "tragedies", 1, 1, "1.6094379124341003"), ("zir", "tragedies", 2, 1, "3.2188758248682006"),
    ("zo", "tragedies", 1, 1, "1.6094379124341003"), ("zodiac", "tragedies", 1, 1, "1.6094379124341003"),
    ("zodiacs", "comedies", 1, 1, "1.6094379124341003"), ("zone", "tragedies", 1, 1, "1.6094379124341003"),
    ("zounds", "histories", 15, 2, "10.39720770839918"), ("zounds", "tragedies", 6, 2, "4.1588830833596715"),
    ("zwaggered", "tragedies", 1, 1, "1.6094379124341003"),
]


def test_published_scores_print_exactly(spark):
    tf = spark.createDataFrame([(r[0], r[1], r[2], "c") for r in PUBLISHED],
                               "term string, doc_id string, tf long, corpus string")
    sizes = spark.createDataFrame([("c", 5)], "corpus string, n_docs long")
    scored = tfidf.score(tfidf.postings(tf), sizes)
    keyed = scored.select(F.concat_ws("/", "term", "doc_id").alias("key"), "df",
                          F.col("tfidf").cast("string").alias("s")).orderBy("key").collect()
    expected = sorted((f"{t}/{d}", df, s) for t, d, _, df, s in PUBLISHED)
    assert [(r.key, r.df, r.s) for r in keyed] == expected


def _small(spark, null_text=False):
    rows = [("d1", "Apple apple, pear. fig"), ("d2", "apple"), ("d2", "FIG"), ("d3", "fig kiwi kiwi"),
            ("d4", "!!!"), ("d5", None if null_text else "")]
    return spark.createDataFrame([("c",) + r for r in rows], "corpus string, doc_id string, text string")


@pytest.mark.parametrize("null_text", [False, True])
def test_small_corpus(spark, null_text):
    docs = _small(spark, null_text)
    sizes = docs.groupBy("corpus").agg(F.count_distinct("doc_id").alias("n_docs"))
    scored = tfidf.score(tfidf.postings(tfidf.term_frequency(tfidf.tokenize(docs))), sizes)
    got = {(r.term, r.doc_id): (r.tf, r.df, round(r.tfidf, 12)) for r in scored.collect()}
    assert got == {
        ("apple", "d1"): (2, 2, round(1.3862943611198906, 12)), ("apple", "d2"): (1, 2, round(0.6931471805599453, 12)),
        ("fig", "d1"): (1, 3, 0.0), ("fig", "d2"): (1, 3, 0.0), ("fig", "d3"): (1, 3, 0.0),
        ("kiwi", "d3"): (2, 1, round(3.2188758248682006, 12)), ("pear", "d1"): (1, 1, round(1.6094379124341003, 12)),
    }
    real = tfidf.score(tfidf.postings(tfidf.term_frequency(tfidf.tokenize(docs))), sizes, idf="real")
    fig = real.where("term = 'fig' and doc_id = 'd1'").first()
    assert round(fig.tfidf, 6) == 0.510826


def test_corpus_size_below_df_stops_the_job(spark):
    docs = _small(spark)
    sizes = spark.createDataFrame([("c", 2)], "corpus string, n_docs long")
    with pytest.raises(Exception):
        tfidf.score(tfidf.postings(tfidf.term_frequency(tfidf.tokenize(docs))), sizes).collect()


def test_invariants_on_shared_documents(spark, small_root):
    from termlog.plans.corpus_reports import tfidf_documents

    scores = tfidf_documents(spark, small_root)
    n = spark.read.parquet(f"{small_root}/documents.parquet").select("doc_id").distinct().count()
    rows = scores.collect()
    assert all(1 <= r.df <= n for r in rows)
    # A default score is zero exactly when the term is in more than half of the documents.
    assert all((r.tfidf == 0) == (2 * r.df > n) for r in rows)
    per_term = {}
    for r in rows:
        per_term[r.term] = per_term.get(r.term, 0) + 1
    assert all(per_term[r.term] == r.df for r in rows)


def test_document_frequency_counts_every_stored_line(spark):
    # Stored counts may be zero or negative after a bad run; each line still counts as a document.
    tf = spark.createDataFrame([("s", "x", "a", -2), ("s", "x", "b", 0), ("s", "x", "c", 3)],
                               "store string, term string, doc_id string, tf long")
    assert [r.df for r in tfidf.postings(tf, keys=("store",)).collect()] == [3, 3, 3]


def test_postings_are_not_shuffled_by_corpus(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with tables too large to guess a small size
    try:
        posts = spark.createDataFrame([("k", "a", "d", 2, 1)], "corpus string, term string, doc_id string, tf long, df long")
        sizes = spark.createDataFrame([("k", 4)], "corpus string, n_docs long")
        assert "BroadcastHashJoin" in tfidf.score(posts, sizes)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
