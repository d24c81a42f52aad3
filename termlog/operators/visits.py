"""Visits of clients and the moves between their requests.

The requests of one client may be a large share of all, so no task orders a whole client.
Requests are ordered within a client's minutes; the last request of each minute is then handed
to the first one of the client's next minute that has any.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

VISIT_GAP_SECONDS = 30 * 60
MINUTE_MICROS = 60_000_000


def with_previous(requests: DataFrame, order: Sequence[str], chunk_micros: int = MINUTE_MICROS) -> DataFrame:
    """(client, t, url) of every request, and ``before``: t and url of the client's request before it, or null.

    ``requests`` have client, t (epoch microseconds), url and the columns of ``order``, which
    decide between requests of the same time.
    """
    rows = requests.select("client", F.struct("t", *order, "url").alias("at"), F.floor(F.col("t") / chunk_micros).alias("chunk"))
    lasts = rows.groupBy("client", "chunk").agg(F.max("at").alias("last"))
    handed = lasts.select("client", "chunk", F.lag("last").over(
        Window.partitionBy("client").orderBy("chunk")).alias("handed"))
    inside = Window.partitionBy("client", "chunk").orderBy("at")
    before = F.coalesce(F.lag("at").over(inside), "handed")
    return rows.join(handed, ["client", "chunk"]).select(
        "client", "at.t", "at.url", F.struct(before["t"].alias("t"), before["url"].alias("url")).alias("before"))


def visit_moves(requests: DataFrame, order: Sequence[str], gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """How often each url follows another within a visit: (from_url, to_url, moves, clients).

    A visit starts at a client's first request and after every gap of more than
    ``gap_seconds``. It has one move from null to its first url and one from its last url to
    null. ``clients`` counts the distinct clients of a move. Moves are first counted per client,
    so one that a client repeats endlessly is a single row afterwards.
    """
    rows = with_previous(requests, order)
    starts = F.col("before.t").isNull() | (F.col("t") - F.col("before.t") > gap_seconds * 1_000_000)
    nowhere = F.lit(None).cast("string")
    ways = F.when(starts & F.col("before.t").isNotNull(), F.array(
        F.struct(nowhere.alias("from_url"), F.col("url").alias("to_url")),
        F.struct(F.col("before.url").alias("from_url"), nowhere.alias("to_url")))).otherwise(F.array(
            F.struct(F.when(~starts, F.col("before.url")).alias("from_url"), F.col("url").alias("to_url"))))
    last = requests.groupBy("client").agg(F.max(F.struct("t", *order, "url")).alias("at"))
    moves = rows.select("client", F.inline(ways)).unionByName(
        last.select("client", F.col("at.url").alias("from_url"), nowhere.alias("to_url")))
    per_client = moves.groupBy("from_url", "to_url", "client").agg(F.count("*").alias("n"))
    return per_client.groupBy("from_url", "to_url").agg(F.sum("n").alias("moves"), F.count("*").alias("clients"))


def number_visits(requests: DataFrame, order: Sequence[str], gap_seconds: int = VISIT_GAP_SECONDS,
                  chunk_micros: int = MINUTE_MICROS) -> DataFrame:
    """Add ``visit`` to every request: the number of its visit among those of its client, from 1.

    Visits are counted within a client's minutes; the counts of earlier minutes are then added.
    """
    rows = requests.withColumn("chunk", F.floor(F.col("t") / chunk_micros))
    inside = Window.partitionBy("client", "chunk").orderBy("t", *order)
    earlier = Window.partitionBy("client").orderBy("chunk")
    gap = gap_seconds * 1_000_000
    rows = rows.withColumn("new", F.coalesce((F.col("t") - F.lag("t").over(inside) > gap).cast("long"), F.lit(0)))
    chunks = rows.groupBy("client", "chunk").agg(F.min("t").alias("first"), F.max("t").alias("last"), F.sum("new").alias("n"))
    chunks = chunks.withColumn("opens", F.coalesce((F.col("first") - F.lag("last").over(earlier) > gap).cast("long"), F.lit(1)))
    before = F.sum(F.col("opens") + F.col("n")).over(earlier.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    chunks = chunks.select("client", "chunk", before.alias("before"))
    so_far = F.sum("new").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return rows.join(chunks, ["client", "chunk"]).withColumn("visit", F.col("before") + so_far).drop("chunk", "new", "before")
