"""Access-log operators: positional extraction, typed request parsing and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from termlog.functions import w3c
from termlog.functions.text import split_fields, utc_date
from termlog.operators.barrier import evaluate_once

# Zero-based positions the original log regrouping reads.
POSITIONS = {"ip": 9, "time": 1, "url": 5, "param": 6, "status": 11}
MIN_POSITIONAL_FIELDS = 12


def positional_fields(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split every raw row and keep the five positional fields as text.

    Returns ``(kept, rejected)``. Every row is kept, repeated rows included, when
    it has at least 12 fields; '#' lines with that many fields are data too.
    Nothing is parsed or trimmed.
    """
    split = evaluate_once(raw.withColumn("_f", split_fields(F.col("line"))))
    enough = F.size("_f") >= MIN_POSITIONAL_FIELDS
    kept = split.where(enough).select(
        "log_file", "line_no", *[F.get(F.col("_f"), i).alias(name) for name, i in POSITIONS.items()])
    rejected = (split.where(~enough)
                .select("log_file", "line_no", "line", F.lit("too_few_fields").alias("reason")))
    return kept, rejected


def regroup_by_ip_time(fields: DataFrame) -> DataFrame:
    """Key each request by ``ip@time``; one row per request, nothing aggregated."""
    return fields.select(F.concat_ws("@", "ip", "time").alias("key"), "url", "param", "status")


def classify_lines(raw: DataFrame) -> DataFrame:
    """Parse raw lines into typed request columns plus ``kind`` and ``reason``, without redelivered copies.

    Rows equal in (log_file, line_no) are copies, equal in every column. They are removed
    after parsing, so only the columns that a report uses are shuffled, not the raw line.

    ``kind`` is 'header', 'blank', 'request' or 'malformed'; ``reason`` is
    'blank', 'field_count' or 'bad_value' for lines that are not requests or
    headers.
    """
    f = w3c.request_fields(F.col("line"))
    rows = raw.withColumn("_f", f).withColumn("_n", F.size("_f"))
    cols = {name: F.get(F.col("_f"), i) for i, name in enumerate(w3c.REQUEST_FIELDS)}
    typed = {
        "event_time": w3c.utc_event_time(cols["date"], cols["time"]),
        **{name: w3c.unsigned(cols[name], t) for name, t in w3c.NUMERIC_FIELDS.items()},
    }
    rows = rows.select("log_file", "line_no", "line", "shipped_at", "_n",
                       *[cols[c].alias(c) for c in ("site", "server_ip", "method", "url", "client_ip",
                                                   "user_agent")],
                       w3c.dash_to_null(cols["query"]).alias("query"),
                       w3c.dash_to_null(cols["username"]).alias("username"),
                       *[v.alias(k) for k, v in typed.items()])
    valid_values = F.col("event_time").isNotNull()
    for name in w3c.NUMERIC_FIELDS:
        valid_values = valid_values & F.col(name).isNotNull()
    kind = (F.when(w3c.is_header_line(F.col("line")), "header")
            .when(w3c.is_blank_line(F.col("line")), "blank")
            .when((F.col("_n") == len(w3c.REQUEST_FIELDS)) & valid_values, "request")
            .otherwise("malformed"))
    reason = (F.when(F.col("kind") == "blank", "blank")
              .when(F.col("kind") == "malformed",
                    F.when(F.col("_n") != len(w3c.REQUEST_FIELDS), "field_count").otherwise("bad_value")))
    parsed = evaluate_once(rows.withColumn("kind", kind).withColumn("reason", reason).drop("_n"))
    return parsed.dropDuplicates(["log_file", "line_no"])


REQUEST_COLUMNS = ("log_file", "line_no", "event_time", "site", "server_ip", "method", "url", "query", "port",
                   "username", "client_ip", "user_agent", "status", "substatus", "win32_status",
                   "time_taken_ms", "shipped_at")


def requests(raw: DataFrame) -> DataFrame:
    """Typed, de-duplicated requests: one row per (log_file, line_no) of a valid request line."""
    return classify_lines(raw).where(F.col("kind") == "request").select(*REQUEST_COLUMNS)


def malformed(raw: DataFrame) -> DataFrame:
    """Lines that are neither headers nor valid requests: (log_file, line_no, line, reason)."""
    return (classify_lines(raw).where(F.col("reason").isNotNull())
            .select("log_file", "line_no", "line", "reason"))


def with_day(reqs: DataFrame) -> DataFrame:
    return reqs.withColumn("day", utc_date(F.col("event_time")))


SESSION_GAP_SECONDS = 30 * 60


def _session_pieces(reqs: DataFrame, gap_seconds: int, chunk_seconds: int) -> tuple[DataFrame, DataFrame]:
    """Requests numbered into chunk sessions, and the chunk sessions chained per client.

    One client may send a large share of all requests, so the requests are not
    ordered per client in one task. They are first sessionized within
    (client_ip, time chunk) groups; the resulting chunk sessions, far fewer than
    requests, are then chained per client: a chunk session continues the previous
    one when it starts at most ``gap_seconds`` after that one's end.
    """
    gap = gap_seconds * 1_000_000
    r = reqs.select("client_ip", "url", F.unix_micros("event_time").alias("t"))
    r = r.withColumn("chunk", F.floor(F.col("t") / F.lit(chunk_seconds * 1_000_000)))
    w_chunk = Window.partitionBy("client_ip", "chunk").orderBy("t")
    r = r.withColumn("_new", F.coalesce((F.col("t") - F.lag("t").over(w_chunk)) > gap, F.lit(True)))
    r = r.withColumn("_local", F.sum(F.col("_new").cast("int")).over(
        w_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = r.groupBy("client_ip", "chunk", "_local").agg(F.min("t").alias("start"), F.max("t").alias("end"),
                                                           F.count("*").alias("n"))
    w_client = Window.partitionBy("client_ip").orderBy("start")
    pieces = pieces.withColumn("_new", F.coalesce(
        (F.col("start") - F.lag("end").over(w_client)) > gap, F.lit(True)))
    pieces = pieces.withColumn("session", F.sum(F.col("_new").cast("int")).over(
        w_client.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return r, pieces


def _per_session(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("client_ip", "session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n_requests"))


def assign_sessions(reqs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                    chunk_seconds: int = 3600) -> tuple[DataFrame, DataFrame]:
    """Split each client's requests into visits separated by more than ``gap_seconds``.

    Returns ``(labelled, sessions)``: the requests (client_ip, url, t) with their
    ``session`` number, and one row per (client_ip, session) with ``start`` and
    ``end`` in epoch microseconds and ``n_requests``.
    """
    r, pieces = _session_pieces(reqs, gap_seconds, chunk_seconds)
    mapping = pieces.select("client_ip", "chunk", "_local", "session")
    labelled = r.join(mapping, ["client_ip", "chunk", "_local"]).select("client_ip", "url", "t", "session")
    return labelled, _per_session(pieces)


def summarize_sessions(labelled: DataFrame, per_session: DataFrame) -> DataFrame:
    """(client_ip, session_start, session_end, n_requests, n_urls) from :func:`assign_sessions`.

    Distinct urls are counted from (session, url) pairs, so no url list is collected.
    """
    urls = (labelled.select("client_ip", "session", "url").distinct()
            .groupBy("client_ip", "session").agg(F.count("*").alias("n_urls")))
    return (per_session.join(urls, ["client_ip", "session"])
            .select("client_ip",
                    F.timestamp_micros("start").alias("session_start"),
                    F.timestamp_micros("end").alias("session_end"),
                    F.col("n_requests").cast("bigint"), F.col("n_urls").cast("bigint")))


def sessions(reqs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, chunk_seconds: int = 3600) -> DataFrame:
    """Visits per client: (client_ip, session_start, session_end, n_requests, n_urls).

    Distinct urls are first reduced per chunk session, so only one row per url of
    each chunk session, not every request, is joined to its session number.
    """
    r, pieces = _session_pieces(reqs, gap_seconds, chunk_seconds)
    urls_per_piece = r.select("client_ip", "chunk", "_local", "url").distinct()
    mapping = pieces.select("client_ip", "chunk", "_local", "session")
    labelled = urls_per_piece.join(mapping, ["client_ip", "chunk", "_local"]).select("client_ip", "session", "url")
    return summarize_sessions(labelled, _per_session(pieces))
