"""Jobs over folders of plain text files: raw access logs, and stored stages of the scoring job.

Each takes its folders as arguments and refuses an existing output folder. The output is written
beside it under another name and gets its own only when it is complete, so a run that fails
leaves no finished output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from termlog.operators import logs, tfidf
from termlog.plans.jobs import TAB, read_regrouped
from termlog.plans.stage_reports import score_stored
from termlog.session import fresh_work_dir
from termlog.sources import fs, rejects, stage_store
from termlog.sources.text_sink import write_ordered_text


def _unfinished(path: str) -> str:
    """Where the output for ``path`` is written first."""
    return f"{path.rstrip('/')}.unfinished-{uuid.uuid4().hex[:8]}"


def read_log_folder(spark: SparkSession, path: str) -> DataFrame:
    """(log_file, line_no, line) of every text file in a folder and all folders below it.

    LF, CR and CRLF end a line. ``log_file`` is the file's path; ``line_no`` identifies a line
    within the read. Names that start with '_' or '.' are skipped.
    """
    text = spark.read.option("recursiveFileLookup", True).text(path)
    return text.select(F.col("_metadata.file_path").alias("log_file"), F.monotonically_increasing_id().alias("line_no"),
                       F.col("value").alias("line"))


def access_log_folder_job(spark: SparkSession, input_dir: str, output_dir: str,
                          on_error: str = rejects.QUARANTINE) -> DataFrame:
    """Regroup the requests of a folder of raw logs by client address and time of day.

    Stores one line ``ip@time<TAB>url param status`` per request, in byte order, and returns
    (key, url, param, status). Lines with fewer than 12 fields go to ``_quarantine`` with their
    file and reason, or stop the job with ``on_error="fail"``. Each line is parsed once.
    """
    fs.refuse_existing(spark, output_dir)
    split = fresh_work_dir(spark, "log-fields")
    fields, rejected = logs.positional_fields(read_log_folder(spark, input_dir))
    marked = fields.withColumn("reason", F.lit(None).cast("string")).unionByName(rejected, allowMissingColumns=True)
    if on_error == rejects.FAIL:
        marked = rejects.stop_on(fields, rejected).withColumn("reason", F.lit(None).cast("string"))
    marked.write.parquet(split)
    marked = spark.read.parquet(split)
    requests, part = marked.where("reason is null"), _unfinished(output_dir)
    order = [F.col(c) for c in ("key", "url", "param", "status")]
    write_ordered_text(logs.regroup_by_ip_time(requests), part,
                       F.concat_ws(TAB, "key", F.concat_ws(" ", "url", "param", "status")), order)
    if on_error != rejects.FAIL:
        rejects.settle(requests, marked.where("reason is not null").select(*rejected.columns), on_error, f"{part}/_quarantine")
    fs.publish(spark, part, output_dir)
    return read_regrouped(spark, output_dir)


def tfidf_from_stage_folder_job(spark: SparkSession, corpus_dir: str, input_dir: str, output_dir: str,
                                stage: str = "freq", on_error: str = rejects.QUARANTINE) -> DataFrame:
    """Score a stored stage: stage-one files (``freq``) through stages two and three, or stage-two files (``counts``).

    The corpus size is the number of entries in ``corpus_dir``, of every kind and name. Stores
    lines ``key<TAB>score`` in byte order, and returns (key, tf, df, n_docs, tfidf). Keys are joined
    by '@' if the input folder is named like a stage of the fixed-path runs, else by '/'. Bad
    lines, and lines whose df lies outside 1..n_docs, go to ``_quarantine`` with their file and
    reason, or stop the job with ``on_error="fail"``.
    """
    scores = _score_folders(spark, {input_dir: (corpus_dir, input_dir)}, output_dir, stage, on_error)
    return scores.select("key", "tf", "df", "n_docs", "tfidf")


def tfidf_from_stage_folders_job(spark: SparkSession, stores: dict[str, tuple[str, str]], output_dir: str,
                                 stage: str = "freq", on_error: str = rejects.QUARANTINE) -> DataFrame:
    """:func:`tfidf_from_stage_folder_job` for many stores in one run, whose time hardly depends on their number.

    ``stores`` gives each store's corpus folder and input folder; its name decides how keys are joined.
    The text of each store goes to a sub-folder ``store=<name>``. Returns (store, key, tf, df, n_docs, tfidf).
    """
    return _score_folders(spark, stores, output_dir, stage, on_error, "store")


def _score_folders(spark: SparkSession, stores: dict[str, tuple[str, str]], output_dir: str, stage: str, on_error: str,
                   partition_col: str | None = None) -> DataFrame:
    fs.refuse_existing(spark, output_dir)
    lines = stage_store.classified_folders(spark, {store: folder for store, (_, folder) in stores.items()}, stage)
    good, bad = lines.where("reason is null"), lines.where("reason is not null")
    if stage == "freq":
        good = tfidf.postings(good, keys=("store",))
    listed = {path: fs.count_children(spark, path) for path in {corpus for corpus, _ in stores.values()}}
    sizes = spark.createDataFrame([(store, listed[corpus]) for store, (corpus, _) in stores.items()],
                                  "store string, n_docs long")
    scores, outside = score_stored(good, sizes, stage)
    rejected = bad.select(*stage_store.QUARANTINE_COLUMNS).unionByName(
        outside.withColumn("reason", F.lit("df_outside_1_to_n_docs")).select(*stage_store.QUARANTINE_COLUMNS))
    part = _unfinished(output_dir)
    store_keyed_scores(spark, rejects.stop_on(scores, rejected) if on_error == rejects.FAIL else scores, part, partition_col)
    if on_error != rejects.FAIL:
        rejects.settle(scores, rejected, on_error, f"{part}/_quarantine")
    fs.publish(spark, part, output_dir)
    return spark.read.parquet(f"{output_dir}/_scores").select("store", "key", "tf", "df", "n_docs", "tfidf")


def store_keyed_scores(spark: SparkSession, scores: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Store scores as typed rows in ``_scores``, and from these as text in key order."""
    typed = fresh_work_dir(spark, "scores")
    scores.write.parquet(typed)
    write_ordered_text(spark.read.parquet(typed), path, F.concat_ws(TAB, "key", F.col("tfidf").cast("string")), [F.col("key")],
                       partition_col)
    fs.publish(spark, typed, f"{path}/_scores")
