"""Reports over the raw access log.

Two readings of a raw line exist. The positional one keeps fields 1, 5, 6, 9 and
11 of every row with at least 12 fields, as the original regrouping job does. The
typed one (:func:`ingested_requests`) removes redelivered copies, skips headers
and blank lines and keeps only well-formed 15-field requests; all daily reports
use it, with the day taken from the request time in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from termlog.operators import logs, sketches, visits
from termlog.operators.topk import top_k
from termlog.sources import rejects
from termlog.sources.tables import read_spread, read_table


def _raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows; the typed reading removes copies first, and that exchange spreads the rows."""
    return read_table(spark, root, "access_log")


def _raw_spread(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows for the positional reading, which parses without a shuffle first."""
    return read_spread(spark, root, "access_log")


def ingested_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed, de-duplicated request table."""
    return logs.requests(_raw(spark, root))


def parse_access_log(spark: SparkSession, root: str, on_error: str = rejects.QUARANTINE) -> DataFrame:
    """(log_file, line_no, ip, time, url, param, status) for every row with 12 or more fields.

    Other rows are stored in a new folder of the work folder, or stop the job with ``on_error="fail"``.
    """
    return rejects.settle(*logs.positional_fields(_raw_spread(spark, root)), on_error)


def ip_time_request_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests and distinct url paths per ``ip@time`` key of the regrouping job."""
    keyed = logs.regroup_by_ip_time(logs.positional_fields(_raw_spread(spark, root))[0])
    per_url = keyed.groupBy("key", "url").agg(F.count("*").alias("n"))
    return per_url.groupBy("key").agg(F.sum("n").alias("requests"), F.count("*").alias("urls"))


def malformed_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that are neither headers nor valid requests, with the reason."""
    return logs.malformed(_raw(spark, root))


def status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Requests per UTC day and status."""
    return (logs.with_day(ingested_requests(spark, root))
            .groupBy("day", "status").agg(F.count("*").alias("requests")))


def top_urls_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most requested url paths of each day with their distinct clients."""
    reqs = logs.with_day(ingested_requests(spark, root))
    per_client = reqs.groupBy("day", "url", "client_ip").agg(F.count("*").alias("n"))
    per_url = per_client.groupBy("day", "url").agg(F.sum("n").alias("requests"), F.count("*").alias("clients"))
    ranked = top_k(per_url, ["day"], [F.col("requests").desc(), F.col("url").asc()], k)
    return ranked.select("day", "rank", "url", "requests", "clients")


def top_clients_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest clients of each day with their share of the day's requests."""
    reqs = logs.with_day(ingested_requests(spark, root))
    per_client = reqs.groupBy("day", "client_ip").agg(F.count("*").alias("requests"))
    totals = per_client.groupBy("day").agg(F.sum("requests").alias("_total"))
    ranked = top_k(per_client, ["day"], [F.col("requests").desc(), F.col("client_ip").asc()], k)
    return (ranked.join(totals, "day")
            .select("day", "rank", "client_ip", "requests", (F.col("requests") / F.col("_total")).alias("share")))


def error_rate_per_url(spark: SparkSession, root: str) -> DataFrame:
    """Client and server errors per url path and day, and the server error share."""
    reqs = logs.with_day(ingested_requests(spark, root))
    agg = reqs.groupBy("day", "url").agg(
        F.count("*").alias("requests"),
        F.count(F.when(F.col("status").between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(F.col("status").between(500, 599), 1)).alias("server_errors"))
    return agg.withColumn("server_error_share", F.col("server_errors") / F.col("requests"))


def client_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per client and day: requests, distinct urls, first and last request, server errors."""
    reqs = logs.with_day(ingested_requests(spark, root))
    per_url = reqs.groupBy("day", "client_ip", "url").agg(
        F.count("*").alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last"),
        F.count(F.when(F.col("status").between(500, 599), 1)).alias("errors"))
    return per_url.groupBy("day", "client_ip").agg(
        F.sum("n").alias("requests"), F.count("*").alias("urls"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"),
        F.sum("errors").alias("server_errors"))


def log_delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per log file: lines, requests, first and last request time, delivery time and lag."""
    c = logs.classify_lines(_raw(spark, root))
    is_req = F.col("kind") == "request"
    # One pass: the distinct lines carry shipped_at, and every copy of a line has the same one.
    per_file = c.groupBy("log_file").agg(
        F.count("*").alias("n_lines"),
        F.count(F.when(is_req, 1)).alias("n_requests"),
        F.min(F.when(is_req, F.col("event_time"))).alias("first_event"),
        F.max(F.when(is_req, F.col("event_time"))).alias("last_event"),
        F.max("shipped_at").alias("shipped_at"))
    lag = F.floor((F.unix_micros("shipped_at") - F.unix_micros("last_event")) / F.lit(1_000_000)).cast("bigint")
    return (per_file
            .select("log_file", "n_lines", "n_requests", "first_event", "last_event", "shipped_at",
                    lag.alias("lag_seconds")))


def client_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits per client separated by more than thirty minutes without requests."""
    return logs.sessions(ingested_requests(spark, root))


def distinct_clients_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct clients per (day, url) and per day (url null); exact below 100."""
    reqs = logs.with_day(ingested_requests(spark, root)).select("day", "url", "client_ip")
    return sketches.distinct_estimate(reqs, ["day", "url"], "client_ip", exact_below=100, out_col="clients",
                                      with_total=True)


def url_latency_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Median, 95th and 99th percentile of time taken per url path."""
    reqs = ingested_requests(spark, root).select("url", "time_taken_ms")
    q = sketches.quantiles_exact_small(reqs, "url", "time_taken_ms", [0.5, 0.95, 0.99],
                                       ["p50_ms", "p95_ms", "p99_ms"])
    return q.select("url", "n", "p50_ms", "p95_ms", "p99_ms")


def heavy_hitter_clients_approx(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Clients sending at least ``share`` of a day's requests, with their exact counts.

    The per (day, client) counts combine map-side, so the exchange carries one row
    per client and day per task; the day totals are one row per day.
    """
    reqs = logs.with_day(ingested_requests(spark, root))
    per_client = reqs.groupBy("day", "client_ip").agg(F.count("*").alias("requests"))
    totals = per_client.groupBy("day").agg(F.sum("requests").alias("_total"))
    return (per_client.join(totals, "day")
            .where(F.col("requests") >= F.lit(share) * F.col("_total"))
            .select("day", "client_ip", "requests"))


def visit_page_flows(spark: SparkSession, root: str) -> DataFrame:
    """How often one url follows another within a visit, with entry (from null) and exit (to null) pages."""
    reqs = ingested_requests(spark, root).select(
        F.col("client_ip").alias("client"), F.unix_micros("event_time").alias("t"), "log_file", "line_no", "url")
    return visits.visit_moves(reqs, ["log_file", "line_no"])
