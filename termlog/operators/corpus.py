"""The current corpus: which file versions and which names make up the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from termlog.functions.text import is_hidden_name


def rewritten_files(lines: DataFrame) -> DataFrame:
    """(corpus, file_name, latest) of the files that have several versions; latest is the highest.

    A partial aggregate runs before the shuffle, so each task sends at most one
    row per file it saw.
    """
    return (lines.groupBy("corpus", "file_name").agg(F.max("version").alias("latest"), F.min("version").alias("_first"))
            .where(F.col("_first") < F.col("latest")).drop("_first"))


def current_lines(lines: DataFrame, include_hidden: bool = False) -> DataFrame:
    """Rows of ``corpus_lines`` that belong to the highest version of their file.

    Hidden names (starting with '_' or '.') are dropped first, so the filter is
    pushed into the scan. Only files that were rewritten have lines to leave out.
    Their list, one row per such file, is broadcast, so the text is neither
    shuffled nor sorted to select versions, and one large file stays spread over
    the tasks that scan it.
    """
    if not include_hidden:
        lines = lines.where(~is_hidden_name(F.col("file_name")))
    known = F.col("corpus").isNotNull() & F.col("file_name").isNotNull() & F.col("version").isNotNull()
    return (lines.where(known).join(F.broadcast(rewritten_files(lines)), ["corpus", "file_name"], "left")
            .where(F.col("latest").isNull() | (F.col("version") == F.col("latest"))).select(*lines.columns))


def documents(current: DataFrame) -> DataFrame:
    """Current documents: (corpus, doc_id, text, byte_offset), one row per line.

    The document id is the file's base name exactly as stored.
    """
    return current.select("corpus", F.col("file_name").alias("doc_id"), "byte_offset",
                          F.col("line").alias("text"))


def corpus_size(entries: DataFrame, lines: DataFrame) -> DataFrame:
    """Number of documents per corpus folder, the N of scoring: (corpus, n_docs).

    A document is a non-hidden name that is listed as a file or has ingested
    lines; empty and term-less files count, sub-folders and hidden files do not,
    and a file with two versions counts once. Every corpus that has any listing or
    line row gets a row, possibly with zero documents.
    """
    listed = (entries.where((F.col("kind") == "file") & ~is_hidden_name(F.col("name")))
              .select("corpus", F.col("name").alias("doc_id")))
    ingested = (lines.where(~is_hidden_name(F.col("file_name")))
                .select("corpus", F.col("file_name").alias("doc_id")))
    names = listed.unionByName(ingested).distinct()
    folders = entries.select("corpus").unionByName(lines.select("corpus")).distinct()
    counted = names.groupBy("corpus").agg(F.count("*").alias("n_docs"))
    return (folders.join(counted, "corpus", "left")
            .select("corpus", F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs")))


def listed_size(entries: DataFrame) -> DataFrame:
    """Number of listed entries per corpus folder, of every kind and name: (corpus, n_entries).

    This is the corpus size the original staged jobs use: hidden files, markers
    and sub-folders all count.
    """
    return entries.groupBy("corpus").agg(F.count("*").alias("n_entries"))
