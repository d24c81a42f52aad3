"""A corpus stored as a folder of text files, one document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from termlog.sources import fs


def corpus_files(spark: SparkSession, path: str) -> list[str]:
    """Paths of the documents of a corpus folder: its top-level files.

    Sub-folders and hidden names (starting with '_' or '.') are not documents.
    Empty files are, although they yield no lines.
    """
    jvm_fs, hpath = fs._fs_and_path(spark, path)
    return sorted(st.getPath().toString() for st in jvm_fs.listStatus(hpath)
                  if st.isFile() and not st.getPath().getName().startswith(("_", ".")))


def read_corpus_dir(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every document file: (doc_id, text).

    The document id is the file's base name with its extension, exactly as named
    (the scan reports names percent-encoded; '+' is protected before decoding).
    Compressed files are decoded by their extension; bytes that are not UTF-8
    become replacement characters and so separate terms.
    """
    files = corpus_files(spark, path)
    if not files:
        return spark.createDataFrame([], "doc_id string, text string")
    df = spark.read.text(files)
    name = F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), "\\+", "%2B"))
    return df.select(name.alias("doc_id"), F.col("value").alias("text"))


def corpus_dir_size(spark: SparkSession, path: str) -> DataFrame:
    """(n_docs): the number of document files of the folder, empty files included."""
    return spark.createDataFrame([(len(corpus_files(spark, path)),)], "n_docs long")
