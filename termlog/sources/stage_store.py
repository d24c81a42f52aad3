"""Readers for stored stage text: term frequencies, postings and keyed scores.

A store is one output folder of one stage of one run, kept as rows of
``stage_lines`` (store, stage, corpus, part_file, line_no, line). The layouts are

* ``freq``:   ``term doc_id<TAB>tf``
* ``counts``: ``term doc_id<TAB>tf df``
* ``tfidf``:  ``term/doc_id<TAB>score``, or ``term@doc_id<TAB>score`` for stores
  of the fixed-path runs.

Readers never fail on a bad line: every line is classified, well-formed lines
become typed rows and the others go to a quarantine with the first rule broken.
A store is read only when it holds its ``_SUCCESS`` marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from termlog.functions.text import is_blank, split_fields, strict_int
from termlog.operators.barrier import evaluate_once

MARKER = "_SUCCESS"

# Number of leading fields each numbered layout needs.
FIELDS_NEEDED = {"freq": 3, "counts": 4}

# Folder-name suffixes of the fixed-path runs, whose keys use '@' instead of '/'.
AT_SUFFIX = {"freq": "1-word-freq", "counts": "2-word-counts", "tfidf": "3-tf-idf"}

# A score as the JVM prints doubles: decimal or scientific notation, or an infinity.
SCORE_PATTERN = "^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|Infinity)\\z"

QUARANTINE_COLUMNS = ("store", "part_file", "line_no", "line", "reason")


def distinct_rows(stage_lines: DataFrame) -> DataFrame:
    """Rows equal in (store, part_file, line_no) are copies; keep one of each.

    Copies are equal in every column, so a distinct over all columns keeps one of
    each as a hash aggregate.
    """
    return stage_lines.distinct()


def complete_stores(stage_lines: DataFrame) -> DataFrame:
    """Stores that hold a ``_SUCCESS`` row: (store)."""
    return stage_lines.where(F.col("part_file") == MARKER).select("store").distinct()


def data_rows(stage_lines: DataFrame, stage: str | None = None, complete_only: bool = False) -> DataFrame:
    """Non-marker rows, copies removed, optionally of one stage and of complete stores only."""
    rows = stage_lines
    if stage is not None:
        rows = rows.where(F.col("stage") == stage)
    if complete_only:
        rows = rows.join(complete_stores(stage_lines), "store", "left_semi")
    return distinct_rows(rows.where(F.col("part_file") != MARKER))


def separator_for(store: Column, stage: str) -> Column:
    """'@' for stores whose path ends with the fixed-path folder name, '/' otherwise."""
    return F.when(store.endswith(AT_SUFFIX[stage]), F.lit("@")).otherwise(F.lit("/"))


def classify_numbered(rows: DataFrame, stage: str) -> DataFrame:
    """Parse ``freq`` or ``counts`` lines; add term, doc_id, tf (and df) and ``reason``.

    ``reason`` is null for a well-formed line, otherwise the first rule it breaks:
    'empty', 'too_few_fields', 'bad_integer' or 'repeated_pair'. A (store, term,
    doc_id) given on several lines, among lines that have enough fields, makes all
    of them 'repeated_pair'. The repeat count is a window over (store, term,
    doc_id), which hashes on the pair, so one frequent term is not one task; lines
    with too few fields have no pair and are spread by their line number.
    """
    need = FIELDS_NEEDED[stage]
    fields = split_fields(F.col("line"))
    parsed = rows.withColumn("_f", fields).withColumn("_n", F.size("_f"))
    enough = F.col("_n") >= need
    parsed = (parsed
              .withColumn("term", F.when(enough, F.get(F.col("_f"), 0)))
              .withColumn("doc_id", F.when(enough, F.get(F.col("_f"), 1)))
              .withColumn("tf", F.when(enough, strict_int(F.get(F.col("_f"), 2)).cast("bigint"))))
    numbers_ok = F.col("tf").isNotNull()
    if need == 4:
        parsed = parsed.withColumn("df", F.when(enough, strict_int(F.get(F.col("_f"), 3)).cast("bigint")))
        numbers_ok = numbers_ok & F.col("df").isNotNull()
    pair = Window.partitionBy("store", "term", "doc_id", F.when(~enough, F.col("line_no")))
    parsed = parsed.withColumn("_repeats", F.count(F.when(enough, 1)).over(pair))
    reason = (F.when(F.col("line").isNull() | is_blank(F.col("line")), "empty")
              .when(~enough, "too_few_fields")
              .when(~numbers_ok, "bad_integer")
              .when(F.col("_repeats") > 1, "repeated_pair"))
    return evaluate_once(parsed.withColumn("reason", reason).drop("_f", "_n", "_repeats"))


def classify_scores(rows: DataFrame) -> DataFrame:
    """Parse ``tfidf`` lines into term, doc_id, tfidf and ``reason``.

    The key is the text before the first tab and the score the rest. The key's
    separator is '@' or '/' by store; the term is the text before its first
    occurrence and the document id everything after it. Reasons: 'no_tab',
    'bad_key' (no separator or an empty term), 'bad_score'.
    """
    tab = F.instr(F.col("line"), "\t")
    sep = separator_for(F.col("store"), "tfidf")
    parsed = (rows
              .withColumn("_tab", F.coalesce(tab, F.lit(0)))
              .withColumn("key", F.when(F.col("_tab") > 0, F.substring_index(F.col("line"), "\t", 1)))
              .withColumn("_score", F.when(F.col("_tab") > 0, F.expr("substr(line, _tab + 1)")))
              .withColumn("_sep", sep)
              .withColumn("_at", F.coalesce(F.expr("instr(key, _sep)"), F.lit(0))))
    parsed = (parsed
              .withColumn("term", F.when(F.col("_at") > 1, F.expr("substr(key, 1, _at - 1)")))
              .withColumn("doc_id", F.when(F.col("_at") > 1, F.expr("substr(key, _at + 1)")))
              .withColumn("tfidf", F.when(F.col("_score").rlike(SCORE_PATTERN), F.col("_score").try_cast("double"))))
    reason = (F.when(F.col("_tab") == 0, "no_tab")
              .when(F.col("_at") <= 1, "bad_key")
              .when(F.col("tfidf").isNull(), "bad_score"))
    return evaluate_once(parsed.withColumn("reason", reason).drop("_tab", "_score", "_sep", "_at"))


def classify(stage_lines: DataFrame, stage: str, complete_only: bool) -> DataFrame:
    rows = data_rows(stage_lines, stage, complete_only)
    return classify_scores(rows) if stage == "tfidf" else classify_numbered(rows, stage)


def read_term_frequencies(stage_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Well-formed ``freq`` lines of complete stores, and their quarantine.

    Returns ``(rows, quarantine)`` with rows (store, term, doc_id, tf).
    """
    c = classify(stage_lines, "freq", complete_only=True)
    return (c.where(F.col("reason").isNull()).select("store", "term", "doc_id", "tf"),
            c.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS))


def read_postings(stage_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Well-formed ``counts`` lines of complete stores, df as stored, and their quarantine."""
    c = classify(stage_lines, "counts", complete_only=True)
    return (c.where(F.col("reason").isNull()).select("store", "term", "doc_id", "tf", "df"),
            c.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS))


def read_scores(stage_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Well-formed ``tfidf`` lines of complete stores as (store, term, doc_id, tfidf), and the quarantine."""
    c = classify(stage_lines, "tfidf", complete_only=True)
    return (c.where(F.col("reason").isNull()).select("store", "term", "doc_id", "tfidf"),
            c.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS))


def quarantine_all(stage_lines: DataFrame) -> DataFrame:
    """Every malformed stored line of every store, complete or not, with its reason."""
    parts = [classify(stage_lines, stage, complete_only=False).where(F.col("reason").isNotNull())
             .select(*QUARANTINE_COLUMNS) for stage in ("freq", "counts", "tfidf")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def classified_folders(spark, folders: dict[str, str], stage: str) -> DataFrame:
    """The lines of stored stage folders of text part files, parsed and with ``reason`` (null for a good one).

    ``folders`` names the folder of each store; all are read together. Several folders hold their
    part files directly, without sub-folders. A folder is read only when
    it holds ``_SUCCESS``. ``line_no`` identifies a line within the read.
    """
    from termlog.sources import fs

    for path in folders.values():
        if not fs.exists(spark, f"{path.rstrip('/')}/{MARKER}"):
            raise FileNotFoundError(f"{path} has no {MARKER} marker; the stage did not finish")
    stores = spark.createDataFrame([(fs.uri_path(spark, path), store) for store, path in folders.items()],
                                   "folder string, store string")
    text = spark.read.text(list(folders.values())).select(
        # Without the scheme and host in front and the file's name behind, a file's address is its folder's path.
        F.regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?|/[^/]*$", "").alias("folder"),
        F.col("_metadata.file_name").alias("part_file"), F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"))
    # One folder may also hold its part files in partition sub-folders.
    named = text.withColumn("store", F.lit(next(iter(folders)))) if len(folders) == 1 else text.join(F.broadcast(stores), "folder")
    rows = named.select(
        "store", F.lit(stage).alias("stage"), F.lit(None).cast("string").alias("corpus"), "part_file", "line_no", "line")
    return classify_scores(rows) if stage == "tfidf" else classify_numbered(rows, stage)


def read_stage_folder(spark, path: str, stage: str) -> tuple[DataFrame, DataFrame]:
    """Read one stored stage folder of text part files: (rows, quarantine).

    Rows are those of :func:`read_term_frequencies`, :func:`read_postings` or :func:`read_scores`
    with ``store`` set to the folder path.
    """
    c = classified_folders(spark, {path: path}, stage)
    cols = {"freq": ("store", "term", "doc_id", "tf"), "counts": ("store", "term", "doc_id", "tf", "df"),
            "tfidf": ("store", "term", "doc_id", "tfidf")}[stage]
    return (c.where(F.col("reason").isNull()).select(*cols),
            c.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS))
