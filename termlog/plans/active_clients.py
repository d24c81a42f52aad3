"""Weekly and monthly active clients from stored daily summaries.

A summary is a HyperLogLog sketch of the clients of one day and url, or of one day. Sketches are
merged without counting a client twice, so lines may be delivered late, again or in any order. A
delivery rewrites the summaries of the days it holds; a small table names the folder of each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from termlog.operators import logs
from termlog.plans.incremental import DAY_MICROS, pending_batches
from termlog.session import fresh_work_dir
from termlog.sources import fs
from termlog.sources.snapshots import COMMITTED, SnapshotStore, read_carried
from termlog.sources.tables import read_table

#: 2^14 registers: a relative error of 0.8% (one standard deviation), six times below the allowed 5%.
SKETCH_BITS = 14
SUMMARY = "day date, url string, clients binary"


def summarize(lines: DataFrame) -> DataFrame:
    """One sketch of the clients of each (day, url), and of each day with url null."""
    requests = logs.with_day(logs.requests(lines)).select("day", "url", "client_ip")
    per_url = requests.groupBy("day", "url").agg(F.hll_sketch_agg("client_ip", SKETCH_BITS).alias("clients"))
    per_day = requests.groupBy("day").agg(F.hll_sketch_agg("client_ip", SKETCH_BITS).alias("clients"))
    return per_url.unionByName(per_day.withColumn("url", F.lit(None).cast("string"))).select("day", "url", "clients")


def take_deliveries(spark: SparkSession, lines: DataFrame, state_dir: str, window_micros: int = 7 * DAY_MICROS) -> None:
    """Add the log lines shipped since the last run to the summaries in ``state_dir``, a window of deliveries at a time."""
    store = SnapshotStore(spark, state_dir)
    shipped = lines.withColumn("arrived", F.unix_micros("shipped_at"))
    for first, last in pending_batches(shipped, store.last_batch(), window_micros):
        folder = store.new_folder(last)
        summarize(shipped.where(F.col("arrived").between(first, last)).drop("arrived")).write.parquet(f"{folder}/new")
        new = spark.read.schema(SUMMARY).parquet(f"{folder}/new")
        days = sorted(r.day for r in new.select("day").distinct().collect())
        stored, manifest = read_carried(spark, store, "summaries", "day"), store.read("manifest")
        if stored is not None:
            new = new.unionByName(stored.where(F.col("day").isin(days))).groupBy("day", "url").agg(
                F.hll_union_agg("clients").alias("clients"))
        new.write.parquet(f"{folder}/summaries")
        here = spark.createDataFrame([(day, folder) for day in days], "day date, folder string")
        if manifest is not None:
            here = here.unionByName(manifest.where(~F.col("day").isin(days)))
        here.write.parquet(f"{folder}/manifest")
        fs.write_marker(spark, f"{folder}/{COMMITTED}", str(last))


def active_clients(spark: SparkSession, state_dir: str) -> DataFrame:
    """(day, url, clients_7d, clients_28d): estimated distinct clients up to each day, for all urls together if url is null."""
    summaries = read_carried(spark, SnapshotStore(spark, state_dir), "summaries", "day")
    if summaries is None:
        return spark.createDataFrame([], "day date, url string, clients_7d long, clients_28d long")
    in_time = Window.partitionBy("url").orderBy(F.unix_date("day"))
    return summaries.select("day", "url", *[
        F.hll_sketch_estimate(F.hll_union_agg("clients").over(in_time.rangeBetween(1 - days, 0))).alias(f"clients_{days}d")
        for days in (7, 28)])


def active_clients_job(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Take in what was delivered, and report weekly and monthly active clients for every day and url."""
    state_dir = state_dir or fresh_work_dir(spark, "active-clients")
    take_deliveries(spark, read_table(spark, root, "access_log"), state_dir)
    return active_clients(spark, state_dir)
