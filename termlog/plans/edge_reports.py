"""Reports over the requests that the front proxies saw."""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, functions as F

from termlog.operators import nearest, visits
from termlog.plans.log_reports import ingested_requests
from termlog.session import fresh_work_dir
from termlog.sources.tables import read_table

FOLLOW = 0.85
STEPS_AT_ONCE = 8


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "edge_requests").select(
        "request_id", F.col("client_ip").alias("client"), F.unix_micros("requested_at").alias("t"), "url")


def edge_origin_match(spark: SparkSession, root: str, most_seconds: int = 60) -> DataFrame:
    """The web-server log line nearest in time to each proxy request of the same client and url, or nulls."""
    origin = ingested_requests(spark, root).select(
        F.col("client_ip").alias("client"), F.unix_micros("event_time").alias("t"), "url", "log_file", "line_no")
    matched = nearest.match_nearest(_requests(spark, root), origin, ["client", "url"], ["log_file", "line_no"], most_seconds)
    return matched.select("request_id", "match.log_file", "match.line_no",
                          ((F.col("match.t") - F.col("t")) / F.lit(1e6)).alias("lag_seconds"))


def walk_weights(moves: DataFrame, urls: DataFrame, follow: float = FOLLOW, tolerance: float = 1e-9) -> DataFrame:
    """(url, importance): the share of steps that a random walker spends on each url in the long run.

    From a url the walker follows a move with probability ``follow``, in proportion to ``moves``
    (from_url, to_url, moves), and else jumps to any of ``urls``; without moves it always jumps.
    Where jumps land doesn't depend on where they start, so weights are computed without
    the walkers that have no move, and scaled to the sum one at the end. Steps are repeated
    until they change the weights by less than ``tolerance`` in all.
    """
    spark = urls.sparkSession
    work, n = fresh_work_dir(spark, "importance"), urls.count()
    total = moves.groupBy("from_url").agg(F.sum("moves").alias("total"))
    moves.join(total, "from_url").select("from_url", "to_url", (F.col("moves") / F.col("total") * follow).alias("share")).write.parquet(
        f"{work}/links")
    urls.select("url", F.lit(1 / max(n, 1)).alias("w")).write.parquet(f"{work}/0")
    links, jumps = spark.read.parquet(f"{work}/links"), spark.read.parquet(f"{work}/0")
    weights, done, change = jumps, 0, float(n > 0)
    while change > tolerance:
        old = weights
        for _ in range(STEPS_AT_ONCE):
            followed = weights.join(links, weights["url"] == links["from_url"]).select(
                F.col("to_url").alias("url"), (F.col("w") * F.col("share")).alias("w"))
            weights = followed.unionByName(jumps).groupBy("url").agg(F.sum("w").alias("w"))
        done += 1
        weights.write.parquet(f"{work}/{done}")
        weights = spark.read.parquet(f"{work}/{done}")
        change = old.withColumnRenamed("w", "old").join(weights, "url").agg(F.sum(F.abs(F.col("w") - F.col("old")))).first()[0]
    sums = weights.agg(F.sum("w").alias("sum"))
    return weights.join(F.broadcast(sums)).select("url", (F.col("w") / F.col("sum")).alias("importance"))


def url_importance(spark: SparkSession, root: str) -> DataFrame:
    """Urls by how much of the traffic flows through them, following clients from url to url within visits."""
    requests = _requests(spark, root)
    moves = visits.visit_moves(requests, ["request_id"]).where("from_url is not null and to_url is not null")
    return walk_weights(moves, requests.select("url").distinct())


def frequent_click_paths(spark: SparkSession, root: str, least_percent: int = 5) -> DataFrame:
    """Sequences of two or more urls that at least ``least_percent`` of all visits go through in this order.

    Other requests may lie between. Frequent prefixes are grown url by url (PrefixSpan), with no
    limit on a path's length. Only urls that are frequent by themselves enter the search.
    """
    numbered = visits.number_visits(_requests(spark, root), ["request_id"])
    work = fresh_work_dir(spark, "visits")
    numbered.write.parquet(work)
    numbered = spark.read.parquet(work)
    n_visits = numbered.select("client", "visit").distinct().count()
    least = max(1, math.ceil(n_visits * least_percent / 100 - 1e-9))
    frequent = numbered.select("client", "visit", "url").distinct().groupBy("url").count().where(F.col("count") >= least)
    steps = F.sort_array(F.collect_list(F.struct("t", "request_id", F.array("url").alias("step"))))
    sequences = numbered.join(frequent, "url", "left_semi").groupBy("client", "visit").agg(steps.alias("steps")).select(
        F.col("steps.step").alias("sequence"))
    n = sequences.count()
    if n == 0:
        return spark.createDataFrame([], "path array<string>, n_visits long")
    # Half a visit below the wanted count, so that rounding cannot move the limit.
    miner = PrefixSpan(minSupport=(least - 0.5) / n, maxPatternLength=2**31 - 1)
    return miner.findFrequentSequentialPatterns(sequences).where(F.size("sequence") > 1).select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("n_visits"))
