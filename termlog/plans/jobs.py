"""Batch jobs that store their results as key-ordered text.

These are the jobs of the original staged TF-IDF workflow and its log and word
count jobs. Each takes its input folder and output folder(s) as arguments, fails
rather than write into an existing folder, stores ordered part files with a
``_SUCCESS`` marker, keeps unreadable input in a ``_quarantine`` side table and
returns the stored result read back as a typed DataFrame.

Layouts:

* stage one, ``term doc_id<TAB>tf``, one sub-folder per corpus;
* stage two, ``term doc_id<TAB>tf df``;
* stage three, ``term@doc_id<TAB>score`` or ``term/doc_id<TAB>score``, scores
  printed as the JVM prints doubles;
* log regrouping, ``ip@time<TAB>url param status``;
* word count, ``word<TAB>n``.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from termlog.functions.text import split_fields
from termlog.operators import corpus as corpus_ops
from termlog.operators import logs as log_ops
from termlog.operators import tfidf as tfidf_ops
from termlog.plans.stage_reports import score_stored, store_sizes
from termlog.sources import fs, stage_store
from termlog.sources.tables import read_spread, read_table, spread
from termlog.sources.text_sink import read_text_lines, write_ordered_text, write_side_table

TAB = "\t"
STAGE_FOLDERS = ("1-word-freq", "2-word-counts", "3-tf-idf")
REJECTED_DF = "_rejected_df"


def _has_whitespace(col):
    return col.rlike("\\s") | col.rlike("\\p{Z}")


# ---------------------------------------------------------------- stage one

def current_docs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lines of the current documents of every corpus folder: (corpus, doc_id, byte_offset, text)."""
    lines = read_table(spark, input_dir, "corpus_lines")
    return spread(corpus_ops.documents(corpus_ops.current_lines(lines)), scan=lines)


def term_frequencies_for_storage(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Term frequencies of accepted documents, the rejected documents, and how many of these hold each term.

    A document whose id holds white space cannot be stored in the space-separated
    layout, so it is rejected and listed; it gives no rows, but still counts in the
    document frequency of its terms.
    """
    bad_id = _has_whitespace(F.col("doc_id"))
    rejected = docs.where(bad_id).select("corpus", "doc_id").distinct()
    tf = tfidf_ops.term_frequency(tfidf_ops.tokenize(docs.where(~bad_id)))
    rejected_df = tfidf_ops.tokenize(docs.where(bad_id)).groupBy("corpus", "term").agg(
        F.count_distinct("doc_id").alias("rejected_df"))
    return tf, rejected, rejected_df


def store_term_frequencies(tf: DataFrame, path: str) -> None:
    write_ordered_text(tf, path,
                       F.concat_ws(TAB, F.concat_ws(" ", "term", "doc_id"), F.col("tf").cast("string")),
                       [F.concat_ws(" ", "term", "doc_id")], partition_col="corpus")


def read_own_counts(spark: SparkSession, path: str, numbers: tuple[str, ...], group_col: str = "corpus") -> DataFrame:
    """(group_col, term, doc_id, *numbers) from a stage folder that a job of this module wrote.

    Such lines are well-formed, with counts of any size; one that is not was damaged, and fails the job.
    """
    fields = F.split("line", "[ \t]")
    whole = F.when(F.size(fields) == 2 + len(numbers), fields).otherwise(
        F.raise_error(F.concat(F.lit(f"damaged line in {path}: "), F.col("line"))).cast("array<string>"))
    return (read_text_lines(spark, path, partition_col=group_col).withColumn("_f", whole)
            .select(group_col, F.col("_f")[0].alias("term"), F.col("_f")[1].alias("doc_id"),
                    *[F.col("_f")[i].cast("bigint").alias(n) for i, n in enumerate(numbers, 2)]))


def term_frequency_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Stage one: count each term in each document of every corpus folder and store the counts.

    Returns (corpus, term, doc_id, tf) read back from the stored text.
    """
    run_stage_one(spark, input_dir, output_dir)
    return read_own_counts(spark, output_dir, ("tf",))


# ---------------------------------------------------------------- stage two

def store_postings(posts: DataFrame, path: str, group_col: str) -> None:
    write_ordered_text(posts, path,
                       F.concat_ws(TAB, F.concat_ws(" ", "term", "doc_id"),
                                   F.concat_ws(" ", F.col("tf").cast("string"), F.col("df").cast("string"))),
                       [F.col("term"), F.col("doc_id")], partition_col=group_col)


def postings_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Stage two over stored stage-one stores: attach document frequencies and store postings.

    Every store of ``stage_lines`` with stage 'freq' is processed alone; df counts
    the store's well-formed lines with the term. Returns (store, term, doc_id, tf, df).
    """
    rows = stage_store.data_rows(read_table(spark, input_dir, "stage_lines"), "freq")
    c = stage_store.classify_numbered(rows, "freq")
    tf = c.where(F.col("reason").isNull()).select("store", "term", "doc_id", "tf")
    posts = tfidf_ops.postings(tf, keys=("store",))
    store_postings(posts, output_dir, "store")
    write_side_table(c.where(F.col("reason").isNotNull()).select(*stage_store.QUARANTINE_COLUMNS),
                     f"{output_dir}/_quarantine")
    return read_own_counts(spark, output_dir, ("tf", "df"), "store")


# ---------------------------------------------------------------- stage three

def store_scores(scores: DataFrame, path: str, group_col: str) -> None:
    write_ordered_text(scores, path, F.concat_ws(TAB, "key", F.col("tfidf").cast("string")),
                       [F.col("key")], partition_col=group_col)


def tfidf_scores_job(spark: SparkSession, corpus_dir: str, input_dir: str, output_dir: str) -> DataFrame:
    """Stage three over stored postings: score each store with its corpus's listed size.

    The size N of a store is the number of listed entries of its corpus, of every
    kind and name. Lines with df outside 1..N are rejected. Returns
    (store, key, tf, df, n_docs, tfidf).
    """
    stage_lines = read_table(spark, input_dir, "stage_lines")
    rows = stage_store.data_rows(stage_lines, "counts")
    c = stage_store.classify_numbered(rows, "counts")
    posts = c.where(F.col("reason").isNull())
    sizes = store_sizes(stage_lines, read_table(spark, corpus_dir, "corpus_entries"))
    scores, rejected = score_stored(posts, sizes, "counts")
    typed = _fresh(spark, "scores")
    scores.write.parquet(typed)
    scores = spark.read.parquet(typed)
    store_scores(scores, output_dir, "store")
    quarantine = (c.where(F.col("reason").isNotNull()).select(*stage_store.QUARANTINE_COLUMNS)
                  .unionByName(rejected.withColumn("reason", F.lit("df_outside_1_to_n_docs"))
                               .select(*stage_store.QUARANTINE_COLUMNS)))
    write_side_table(quarantine, f"{output_dir}/_quarantine")
    # Different terms and documents may share a key, so the rows are the scored ones, not keys read back.
    return scores.select("store", "key", "tf", "df", "n_docs", "tfidf")


# ---------------------------------------------------------------- whole staged run

def stage_paths(output_dir: str) -> list[str]:
    return [f"{output_dir}/{name}" for name in STAGE_FOLDERS]


def run_stage_one(spark: SparkSession, input_dir: str, path: str) -> None:
    store_stage_one(current_docs(spark, input_dir), path)


def store_stage_one(docs: DataFrame, path: str) -> None:
    """Store the term frequencies, the rejected documents and, last, the document frequencies these add."""
    tf, rejected, rejected_df = term_frequencies_for_storage(docs)
    store_term_frequencies(tf, path)
    write_side_table(rejected, f"{path}/_rejected")
    write_side_table(rejected_df, f"{path}/{REJECTED_DF}")


def run_stage_two(spark: SparkSession, stage_one: str, path: str) -> None:
    posts = tfidf_ops.postings(read_own_counts(spark, stage_one, ("tf",)))
    rejected_df = spark.read.parquet(f"{stage_one}/{REJECTED_DF}")
    df = F.col("df") + F.coalesce("rejected_df", F.lit(0))
    store_postings(posts.join(rejected_df, ["corpus", "term"], "left").withColumn("df", df), path, "corpus")


def run_stage_three(spark: SparkSession, input_dir: str, stage_two: str, path: str) -> None:
    store_stage_three(spark, corpus_ops.corpus_size(read_table(spark, input_dir, "corpus_entries"),
                                                    read_table(spark, input_dir, "corpus_lines")), stage_two, path)


def store_stage_three(spark: SparkSession, sizes: DataFrame, stage_two: str, path: str, sep: str = "@") -> None:
    """Score the stored postings with the corpus sizes and store them by key."""
    posts = read_own_counts(spark, stage_two, ("tf", "df"))
    store_scores(tfidf_ops.score(posts, sizes).withColumn("key", F.concat_ws(sep, "term", "doc_id")), path, "corpus")


def read_stored_scores(spark: SparkSession, path: str) -> DataFrame:
    """(corpus, key, tfidf) from a stage-three folder."""
    stored = read_text_lines(spark, path, partition_col="corpus")
    return stored.select("corpus", F.substring_index("line", TAB, 1).alias("key"),
                         F.expr("substr(line, instr(line, '\t') + 1)").try_cast("double").alias("tfidf"))


def tfidf_staged_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run the three stages per corpus folder, storing each, and return the '@'-keyed scores.

    Corpus sizes and document frequencies count every document, rejected ones
    included, so each score equals the corresponding single-plan score.
    """
    one, two, three = stage_paths(output_dir)
    run_stage_one(spark, input_dir, one)
    run_stage_two(spark, one, two)
    run_stage_three(spark, input_dir, two, three)
    return read_stored_scores(spark, three)


def completed_attempt(spark: SparkSession, output_dir: str, name: str) -> str | None:
    """The first attempt folder of ``name`` holding the ``_SUCCESS`` marker of what is written there last."""
    marker = f"{REJECTED_DF}/_SUCCESS" if name == STAGE_FOLDERS[0] else "_SUCCESS"
    for folder in _attempt_folders(spark, output_dir, name):
        if fs.exists(spark, f"{output_dir}/{folder}/{marker}"):
            return f"{output_dir}/{folder}"
    return None


def _attempt_folders(spark: SparkSession, output_dir: str, name: str) -> list[str]:
    children = fs.list_children(spark, output_dir)
    retries = sorted((c for c in children if c.startswith(name + ".retry-")),
                     key=lambda c: int(c.rsplit("-", 1)[1]))
    return ([name] if name in children else []) + retries


def _next_attempt(spark: SparkSession, output_dir: str, name: str) -> str:
    existing = _attempt_folders(spark, output_dir, name)
    if not existing:
        return f"{output_dir}/{name}"
    return f"{output_dir}/{name}.retry-{len(existing)}"


def tfidf_resumable_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """The staged job, restartable after a stop at any point.

    A stage counts as done only when its folder holds ``_SUCCESS``; done stages are
    reused as they are. A folder without the marker is never read: the stage is
    written again into a new ``<stage>.retry-<k>`` folder, and the unfinished one
    is left for the operator to remove. Every attempt computes the same text from
    the same input, so stopping and rerunning gives the same rows and stored text.
    """
    runners = (
        lambda prev, path: run_stage_one(spark, input_dir, path),
        lambda prev, path: run_stage_two(spark, prev, path),
        lambda prev, path: run_stage_three(spark, input_dir, prev, path),
    )
    prev = None
    for name, run in zip(STAGE_FOLDERS, runners):
        done = completed_attempt(spark, output_dir, name)
        if done is None:
            done = _next_attempt(spark, output_dir, name)
            run(prev, done)
        prev = done
    return read_stored_scores(spark, prev)


# ---------------------------------------------------------------- log regrouping and word count

def access_log_merge_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Regroup requests by ``ip@time`` and store them in key order, keeping every request.

    Rows with fewer than 12 fields are quarantined. Returns (key, url, param, status).
    """
    kept, rejected = log_ops.positional_fields(read_spread(spark, input_dir, "access_log"))
    keyed = log_ops.regroup_by_ip_time(kept)
    write_ordered_text(keyed, output_dir, F.concat_ws(TAB, "key", F.concat_ws(" ", "url", "param", "status")),
                       [F.col("key"), F.col("url"), F.col("param"), F.col("status")])
    write_side_table(rejected, f"{output_dir}/_quarantine")
    return read_regrouped(spark, output_dir)


def read_regrouped(spark: SparkSession, path: str) -> DataFrame:
    """(key, url, param, status) from stored lines ``ip@time<TAB>url param status``."""
    stored = read_text_lines(spark, path)
    parts = split_fields(F.expr("substr(line, instr(line, '\t') + 1)"))
    return stored.select(F.substring_index("line", TAB, 1).alias("key"),
                         F.get(parts, 0).alias("url"), F.get(parts, 1).alias("param"),
                         F.get(parts, 2).alias("status"))


def word_count_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Count whitespace-delimited words per corpus folder and store ``word<TAB>n`` by word.

    Returns (corpus, word, n) read back from the stored text.
    """
    counts = tfidf_ops.word_count(current_docs(spark, input_dir))
    write_ordered_text(counts, output_dir, F.concat_ws(TAB, "word", F.col("n").cast("string")),
                       [F.col("word")], partition_col="corpus")
    stored = read_text_lines(spark, output_dir, partition_col="corpus")
    # Words never hold a tab, so the first tab ends the word.
    return stored.select("corpus", F.substring_index("line", TAB, 1).alias("word"),
                         F.substring_index("line", TAB, -1).cast("bigint").alias("n"))


# ---------------------------------------------------------------- typed log ingest

def access_log_ingest_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Parse raw log lines into the typed request table, partitioned by UTC event date.

    Redelivered copies are dropped, malformed lines go to ``_quarantine`` with their
    reason. Each of the two tables that is already complete is kept as it is; one that
    a stopped run left without its marker is written again into a ``.retry-<k>`` folder.
    So a rerun on the same input completes both and gives the same rows.
    """
    raw = read_table(spark, input_dir, "access_log")
    if completed_attempt(spark, output_dir, "_quarantine") is None:
        write_side_table(log_ops.malformed(raw), _next_attempt(spark, output_dir, "_quarantine"))
    table = completed_attempt(spark, output_dir, "requests")
    reqs = log_ops.with_day(log_ops.requests(raw)).withColumnRenamed("day", "event_date")
    if table is None:
        table = _next_attempt(spark, output_dir, "requests")
        # Range partitioning by date gives each task a contiguous slice, so each writes
        # files for one or two dates instead of one small file per date per task.
        (reqs.repartitionByRange("event_date", "log_file", "line_no")
         .write.mode("errorifexists").partitionBy("event_date").parquet(table))
    return spark.read.schema(reqs.schema).parquet(table).select(*log_ops.REQUEST_COLUMNS)


# ---------------------------------------------------------------- log without personal data

PUBLISHED_COLUMNS = ("log_file", "line_no", "event_time", "method", "url", "status", "time_taken_ms", "client")


def access_log_pseudonym_job(spark: SparkSession, input_dir: str, output_dir: str, key: bytes) -> DataFrame:
    """Publish the valid requests without client addresses, user names and query strings.

    ``client`` is a keyed digest (HMAC-SHA-256) of the address: the same in all runs with the same
    key, and not to be found by trying addresses without it. The key is passed to the tasks inside
    their code, so that it stands in no plan, event log or output. Malformed lines are left out.
    """
    if len(key) < 16:
        raise ValueError("the key must have 16 bytes or more")

    @F.pandas_udf("string")
    def pseudonym(addresses: pd.Series) -> pd.Series:
        names = {a: hmac.new(key, a.encode(), hashlib.sha256).hexdigest() for a in addresses.dropna().unique()}
        return addresses.map(names)

    published = log_ops.requests(read_table(spark, input_dir, "access_log")).withColumn("client", pseudonym("client_ip"))
    published.select(*PUBLISHED_COLUMNS).write.mode("errorifexists").parquet(output_dir)
    return spark.read.schema(published.select(*PUBLISHED_COLUMNS).schema).parquet(output_dir)


# ---------------------------------------------------------------- runs in a fresh folder

def _fresh(spark: SparkSession, name: str) -> str:
    from termlog.session import fresh_work_dir
    return fresh_work_dir(spark, name)


def run_term_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`term_frequency_job` into a new folder below the checkpoint root."""
    return term_frequency_job(spark, root, _fresh(spark, "term-frequency"))


def run_postings_job(spark: SparkSession, root: str) -> DataFrame:
    return postings_job(spark, root, _fresh(spark, "postings"))


def run_tfidf_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return tfidf_scores_job(spark, root, root, _fresh(spark, "tfidf-scores"))


def run_access_log_merge_job(spark: SparkSession, root: str) -> DataFrame:
    return access_log_merge_job(spark, root, _fresh(spark, "access-log-merge"))


def run_word_count_job(spark: SparkSession, root: str) -> DataFrame:
    return word_count_job(spark, root, _fresh(spark, "word-count"))


def run_tfidf_staged_job(spark: SparkSession, root: str) -> DataFrame:
    return tfidf_staged_job(spark, root, _fresh(spark, "tfidf-staged"))


def run_access_log_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return access_log_ingest_job(spark, root, _fresh(spark, "access-log-ingest"))


def run_access_log_pseudonym_job(spark: SparkSession, root: str) -> DataFrame:
    """:func:`access_log_pseudonym_job` with a new random key, which is kept nowhere."""
    return access_log_pseudonym_job(spark, root, _fresh(spark, "access-log-published"), secrets.token_bytes(32))


# ---------------------------------------------------------------- staged run over a folder of text files

def tfidf_staged_dir(spark: SparkSession, corpus_dir: str, output_dir: str, sep: str = "@") -> DataFrame:
    """The three stored stages over a folder of text files, one document per file.

    Stage folders are ``1-word-freq``, ``2-word-counts`` and ``3-tf-idf`` below
    ``output_dir``; N is the number of document files, empty ones included.
    Document ids holding white space are rejected and listed; they give no rows, but
    count in N and in the document frequencies. Returns (key, tfidf) read back from
    stage three, keyed ``term<sep>doc_id``.
    """
    from termlog.sources.corpus_files import corpus_dir_size, read_corpus_dir

    one, two, three = stage_paths(output_dir)
    folder = F.lit("folder").alias("corpus")
    store_stage_one(read_corpus_dir(spark, corpus_dir).select(folder, "doc_id", "text"), one)
    run_stage_two(spark, one, two)
    store_stage_three(spark, corpus_dir_size(spark, corpus_dir).select(folder, "n_docs"), two, three, sep)
    return read_stored_scores(spark, three).select("key", "tfidf")
