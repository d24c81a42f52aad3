"""Reports over stored stage text: typed readers, quarantine, store status and checks.

Readers store the lines that they reject in a new folder of the work folder; with
``on_error="fail"`` such a line stops the job instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from termlog.operators import tfidf as tfidf_ops
from termlog.sources import rejects, stage_store
from termlog.sources.tables import read_table


def _stage_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stage_lines")


def read_term_frequencies(spark: SparkSession, root: str, on_error: str = rejects.QUARANTINE) -> DataFrame:
    """Stored stage-one text of every complete store as (store, term, doc_id, tf)."""
    return rejects.settle(*stage_store.read_term_frequencies(_stage_lines(spark, root)), on_error)


def read_postings(spark: SparkSession, root: str, on_error: str = rejects.QUARANTINE) -> DataFrame:
    """Stored stage-two text of every complete store as (store, term, doc_id, tf, df)."""
    return rejects.settle(*stage_store.read_postings(_stage_lines(spark, root)), on_error)


def read_scores(spark: SparkSession, root: str, on_error: str = rejects.QUARANTINE) -> DataFrame:
    """Stored stage-three text of every complete store as (store, term, doc_id, tfidf)."""
    return rejects.settle(*stage_store.read_scores(_stage_lines(spark, root)), on_error)


def stage_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every unreadable stored line with the first rule it breaks."""
    return stage_store.quarantine_all(_stage_lines(spark, root))


def stored_postings_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Terms of stored postings whose stated df disagrees with the lines stored for them."""
    c = stage_store.classify(_stage_lines(spark, root), "counts", complete_only=False)
    good = c.where(F.col("reason").isNull())
    per_term = good.groupBy("store", "term").agg(F.count("*").alias("listed_docs"),
                                                 F.min("df").alias("min_df"), F.max("df").alias("max_df"))
    return per_term.where((F.col("min_df") != F.col("listed_docs")) | (F.col("max_df") != F.col("listed_docs")))


def stage_store_status(spark: SparkSession, root: str) -> DataFrame:
    """One row per store: stage, corpus, completeness, part files, lines, copies and malformed lines."""
    lines = _stage_lines(spark, root)
    data = lines.where(F.col("part_file") != stage_store.MARKER)
    status = lines.groupBy("store").agg(
        F.first("stage").alias("stage"), F.first("corpus").alias("corpus"),
        F.max(F.col("part_file") == stage_store.MARKER).alias("complete"))
    counts = data.groupBy("store").agg(
        F.count_distinct("part_file").alias("part_files"),
        F.count("*").alias("_rows"))
    distinct_lines = (data.select("store", "part_file", "line_no").distinct()
                      .groupBy("store").agg(F.count("*").alias("data_lines")))
    malformed = (stage_store.quarantine_all(lines).groupBy("store")
                 .agg(F.count("*").alias("malformed_lines")))
    zero = F.lit(0).cast("bigint")
    return (status.join(counts, "store", "left").join(distinct_lines, "store", "left")
            .join(malformed, "store", "left")
            .select("store", "stage", "corpus", "complete",
                    F.coalesce("part_files", zero).alias("part_files"),
                    F.coalesce("data_lines", zero).alias("data_lines"),
                    (F.coalesce("_rows", zero) - F.coalesce("data_lines", zero)).alias("repeated_rows"),
                    F.coalesce("malformed_lines", zero).alias("malformed_lines")))


def store_sizes(stage_lines: DataFrame, entries: DataFrame) -> DataFrame:
    """(store, n_docs): listed entries, of every kind and name, of the store's corpus."""
    store_corpus = stage_lines.select("store", "corpus").distinct()
    listed = entries.groupBy("corpus").agg(F.count("*").alias("n_docs"))
    return (store_corpus.join(listed, "corpus", "left")
            .select("store", F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs")))


def score_stored(posts: DataFrame, sizes: DataFrame, stage: str) -> tuple[DataFrame, DataFrame]:
    """Score stored postings with each store's listed size.

    Returns ``(scores, rejected)``: scores are (store, key, tf, df, n_docs, tfidf)
    with the key separator chosen by store path; rejected lines have df outside
    1..n_docs, where the logarithm is undefined.
    """
    joined = posts.join(F.broadcast(sizes), "store", "left").withColumn("n_docs", F.coalesce("n_docs", F.lit(0)).cast("bigint"))
    ok = (F.col("df") >= 1) & (F.col("df") <= F.col("n_docs"))
    sep = stage_store.separator_for(F.col("store"), stage)
    scored = (joined.where(ok)
              .withColumn("tfidf", F.col("tf").cast("double") * tfidf_ops.idf_expr(F.col("n_docs"), F.col("df")))
              .select("store", F.concat(F.col("term"), sep, F.col("doc_id")).alias("key"),
                      "tf", "df", "n_docs", "tfidf"))
    rejected = joined.where(~ok)
    return scored, rejected


def tfidf_from_stored_freq_with_quarantine(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    lines = _stage_lines(spark, root)
    tf, bad = stage_store.read_term_frequencies(lines)
    posts = tfidf_ops.postings(tf, keys=("store",))
    scores, rejected = score_stored(posts, store_sizes(lines, read_table(spark, root, "corpus_entries")), "freq")
    # Rejected postings are traced back to their stored lines for the quarantine.
    located = stage_store.classify(lines, "freq", complete_only=True).where(F.col("reason").isNull())
    rejected_lines = (located.join(rejected.select("store", "term", "doc_id"), ["store", "term", "doc_id"], "left_semi")
                      .withColumn("reason", F.lit("df_above_n_docs")).select(*stage_store.QUARANTINE_COLUMNS))
    return scores, bad.unionByName(rejected_lines)


def tfidf_from_stored_freq(spark: SparkSession, root: str, on_error: str = rejects.QUARANTINE) -> DataFrame:
    """Document frequencies and reference scores from every complete stored stage-one store."""
    return rejects.settle(*tfidf_from_stored_freq_with_quarantine(spark, root), on_error)
