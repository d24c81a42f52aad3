"""Incremental jobs over corpus file versions arriving in ingestion batches.

Arrivals are ``corpus_lines`` rows, applied in the order of their ingestion time and
a window of it at a time. A higher version of a file replaces the lower one; more lines
of the same version are added to it; a lower version arriving later is ignored. State
lives in a :class:`~termlog.sources.snapshots.SnapshotStore`. A batch is numbered by the
latest ingestion time it holds, so a stopped job resumes after the last row it applied,
also in the middle of a window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from termlog.functions.text import is_hidden_name
from termlog.operators import tfidf
from termlog.session import fresh_work_dir
from termlog.sources import fs
from termlog.sources.snapshots import COMMITTED, SnapshotStore, read_carried
from termlog.sources.tables import read_table

DAY_MICROS = 86_400_000_000

FILE_COLUMNS = ("corpus", "file_name", "version", "ingested_at", "n_lines", "n_chars", "null_lines")


def with_arrival(lines: DataFrame) -> DataFrame:
    """Add ``arrived``: the ingestion time in microseconds."""
    return lines.withColumn("arrived", F.unix_micros("ingested_at"))


def pending_batches(lines: DataFrame, after: int | None, window_micros: int) -> list[tuple[int, int]]:
    """First and last ``arrived`` of each window's rows that arrived later than ``after``, ascending.

    Only one row per window reaches the driver, to schedule the batches.
    """
    if after is not None:
        lines = lines.where(F.col("arrived") > after)
    windows = lines.groupBy(F.floor(F.col("arrived") / F.lit(window_micros)).alias("window")).agg(
        F.min("arrived").alias("first"), F.max("arrived").alias("last"))
    return sorted((r["first"], r["last"]) for r in windows.collect())


def arrival_stats(lines: DataFrame) -> DataFrame:
    """Per (corpus, file_name, version, ingested_at): lines, characters, null lines."""
    return lines.groupBy("corpus", "file_name", "version", "ingested_at").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.coalesce(F.length("line"), F.lit(0))).cast("bigint").alias("n_chars"),
        F.count(F.when(F.col("line").isNull(), 1)).alias("null_lines"))


def merge_arrivals(current: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Add arrivals to those of the current versions: each file keeps the arrivals of its highest version.

    An arrival merged twice is kept once, so neither the order nor the grouping of the
    batches changes the result.
    """
    rows = arriving if current is None else current.unionByName(arriving).distinct()
    highest = rows.groupBy("corpus", "file_name").agg(F.max("version").alias("version"))
    return rows.join(highest, ["corpus", "file_name", "version"], "left_semi").select(*FILE_COLUMNS)


def current_files(arrivals: DataFrame) -> DataFrame:
    """One row per file from the arrivals of its current version."""
    return arrivals.groupBy("corpus", "file_name", "version").agg(
        F.max("ingested_at").alias("ingested_at"),
        *[F.sum(c).cast("bigint").alias(c) for c in FILE_COLUMNS[4:]])


def apply_snapshot_batches(spark: SparkSession, lines: DataFrame, state_dir: str,
                           window_micros: int = 7 * DAY_MICROS) -> DataFrame:
    """Bring the current-files table in ``state_dir`` up to date with ``lines``; return it."""
    store = SnapshotStore(spark, state_dir)
    staged = with_arrival(lines)
    for first, last in pending_batches(staged, store.last_batch(), window_micros):
        arriving = arrival_stats(staged.where(F.col("arrived").between(first, last)))
        store.commit(last, {"arrivals": merge_arrivals(store.read("arrivals"), arriving)})
    arrivals = store.read("arrivals")
    return current_files(arrival_stats(lines) if arrivals is None else arrivals)


def corpus_snapshot_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current-files table built by weekly upserts of every ingested file version."""
    lines = read_table(spark, root, "corpus_lines")
    return apply_snapshot_batches(spark, lines, fresh_work_dir(spark, "corpus-snapshot"))


# ---------------------------------------------------------------- incremental TF-IDF

SCORE_COLUMNS = ("corpus", "term", "doc_id", "tf", "df", "n_docs", "tfidf")


def apply_tfidf_batches(spark: SparkSession, lines: DataFrame, entries: DataFrame, state_dir: str,
                        window_micros: int = 7 * DAY_MICROS) -> DataFrame:
    """Keep a stored TF-IDF table current as file versions arrive; return the scores.

    State per batch: the current version of each document, the corpus sizes, and
    per corpus its term counts and scores. Only lines that arrive in the batch are
    tokenized. Only corpora the batch changes get new counts and
    scores, computed from the stored counts so every row whose df or n_docs
    changed is updated; the rows of all other corpora stay in the snapshot that
    wrote them and the new manifest points there, so a batch costs the size of
    the corpora it touches rather than of the whole table. A changed listing alone
    also changes sizes and scores.
    """
    store = SnapshotStore(spark, state_dir)
    visible = lines.where(~is_hidden_name(F.col("file_name")))
    staged = with_arrival(visible)
    listed = (entries.where((F.col("kind") == "file") & ~is_hidden_name(F.col("name")))
              .select("corpus", F.col("name").alias("doc_id")).distinct())
    folders = entries.select("corpus").unionByName(lines.select("corpus")).distinct()

    def sizes_with(docs: DataFrame) -> DataFrame:
        names = listed.unionByName(docs.select("corpus", "doc_id")).distinct()
        return (folders.join(names.groupBy("corpus").agg(F.count("*").alias("n_docs")), "corpus", "left")
                .select("corpus", F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs")))

    last = store.last_batch()
    pending = pending_batches(staged, last, window_micros)
    if not pending and last is not None and not sizes_with(store.read("docs")).exceptAll(store.read("sizes")).isEmpty():
        pending = [(last + 1, last)]  # no new lines, but the listing has changed, and with it the sizes
    for begin, batch in pending:
        arriving = staged.where(F.col("arrived").between(begin, batch))
        newest = arriving.groupBy("corpus", "file_name").agg(F.max("version").alias("version"))
        docs = store.read("docs")
        if docs is None:
            changed = newest.withColumn("_replaces", F.lit(True))
        else:
            changed = (newest.join(docs.withColumnRenamed("doc_id", "file_name")
                                   .withColumnRenamed("version", "_stored"), ["corpus", "file_name"], "left")
                       .where(F.col("_stored").isNull() | (F.col("version") >= F.col("_stored")))
                       .select("corpus", "file_name", "version",
                               (F.col("_stored").isNull() | (F.col("version") > F.col("_stored"))).alias("_replaces")))
        # Once stored, the changed files have a known size: while they are few, joins with them shuffle neither text nor counts.
        folder = store.new_folder(batch)
        changed.write.parquet(f"{folder}/changed")
        changed = spark.read.parquet(f"{folder}/changed")
        changed_docs = changed.select("corpus", F.col("file_name").alias("doc_id"), "version")
        new_docs = changed_docs if docs is None else (
            docs.join(changed_docs, ["corpus", "doc_id"], "left_anti").unionByName(changed_docs))
        sizes = sizes_with(new_docs)
        # The corpora with new lines or a new size; one row per corpus reaches the driver.
        old_sizes = store.read("sizes")
        resized = [] if old_sizes is None else [sizes.exceptAll(old_sizes).select("corpus")]
        touched = sorted(r["corpus"] for r in reduce(
            DataFrame.unionByName, resized, changed.select("corpus")).distinct().collect())
        fresh_lines = arriving.join(changed, ["corpus", "file_name", "version"], "left_semi")
        fresh_tf = tfidf.term_frequency(tfidf.tokenize(
            fresh_lines.select("corpus", F.col("file_name").alias("doc_id"), F.col("line").alias("text"))))
        old_tf = read_carried(spark, store, "tf")
        if old_tf is None:
            new_tf = fresh_tf
        else:
            # Only documents that got more lines of their version are counted together; the rest are copied.
            stored = old_tf.where(F.col("corpus").isin(touched))
            grown = changed.where("not _replaces").select("corpus", F.col("file_name").alias("doc_id"))
            sums = (stored.join(grown, ["corpus", "doc_id"], "left_semi").unionByName(fresh_tf)
                    .groupBy("corpus", "term", "doc_id").agg(F.sum("tf").alias("tf")))
            new_tf = stored.join(changed_docs, ["corpus", "doc_id"], "left_anti").unionByName(sums)
        old_manifest = store.read("manifest")
        # The new state is written before it is scored, so scoring reads stored counts.
        new_docs.write.parquet(f"{folder}/docs")
        new_tf.write.parquet(f"{folder}/tf")
        sizes.write.parquet(f"{folder}/sizes")
        stored_tf = spark.read.parquet(f"{folder}/tf")
        stored_sizes = spark.read.parquet(f"{folder}/sizes").where(F.col("corpus").isin(touched))
        scores = tfidf.score(tfidf.postings(stored_tf), stored_sizes)
        scores.select(*SCORE_COLUMNS).write.parquet(f"{folder}/scores")
        here = spark.createDataFrame([(c, folder) for c in touched], "corpus string, folder string")
        manifest = here if old_manifest is None else (
            old_manifest.where(~F.col("corpus").isin(touched)).unionByName(here))
        manifest.write.parquet(f"{folder}/manifest")
        fs.write_marker(spark, f"{folder}/{COMMITTED}", str(batch))
    scores = read_carried(spark, store, "scores")
    if scores is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(
            SCORE_COLUMNS, ("string", "string", "string", "bigint", "bigint", "bigint", "double"))))
    return scores.select(*SCORE_COLUMNS)


def tfidf_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Reference TF-IDF kept up to date by weekly ingestion batches."""
    return apply_tfidf_batches(spark, read_table(spark, root, "corpus_lines"),
                               read_table(spark, root, "corpus_entries"), fresh_work_dir(spark, "tfidf-incremental"))
