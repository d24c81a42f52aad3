"""Small file-system helpers over Hadoop's FileSystem API.

They work for any URI scheme the cluster is configured for (HDFS, object stores,
local files), because every call goes through the JVM rather than Python's os.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path``; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def count_children(spark: SparkSession, path: str) -> int:
    """How many direct children ``path`` has; 0 when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    return len(fs.listStatus(hpath)) if fs.exists(hpath) else 0


def uri_path(spark: SparkSession, path: str) -> str:
    """The path part of ``path``'s full address, escaped as in the file paths that Spark reports for rows."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toUri().getRawPath()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file, failing if it already exists."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise an error if a job's output folder already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def publish(spark: SparkSession, folder: str, path: str) -> None:
    """Give a finished folder its final name, which must be free."""
    refuse_existing(spark, path)
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath.getParent())
    if not fs.rename(_fs_and_path(spark, folder)[1], hpath):
        raise OSError(f"cannot rename {folder} to {path}")


def set_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set the modification time of a file, in epoch milliseconds."""
    fs, hpath = _fs_and_path(spark, path)
    fs.setTimes(hpath, millis, -1)
