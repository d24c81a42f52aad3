"""Each row's nearest counterpart in time, among rows with the same keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

MICROS = 1_000_000


def match_nearest(left: DataFrame, right: DataFrame, keys: Sequence[str], carry: Sequence[str],
                  most_seconds: int = 60) -> DataFrame:
    """Add ``match`` to ``left``: t and ``carry`` of the row of ``right`` that is nearest in time, or null.

    Both tables have ``keys`` (compared exactly, null matches nothing) and t (epoch microseconds).
    The match lies at most ``most_seconds`` before or after. Equally near rows are decided by the
    earlier time, then by ``carry`` in order.

    Of the rows of ``right`` with the same keys and time only the first counts. Time is cut into
    bins of ``most_seconds``; each right row goes to its own bin and both neighbours, where one
    sorted pass finds the last one before and the first one after each left row. So neither
    the pairs of a busy client nor all its rows in one task are needed.
    """
    width = most_seconds * MICROS
    own_bin = F.floor(F.col("t") / width)
    firsts = right.groupBy(*keys, "t").agg(F.min(F.struct(*carry)).alias("first")).select(
        *keys, "t", F.struct("t", *[F.col(f"first.{c}").alias(c) for c in carry]).alias("found"),
        F.explode(F.array(own_bin - 1, own_bin, own_bin + 1)).alias("bin"))
    rows = left.select(*keys, "t", F.struct(*left.columns).alias("row"), own_bin.alias("bin")).unionByName(
        firsts, allowMissingColumns=True)
    in_time = Window.partitionBy(*keys, "bin").orderBy("t", F.asc_nulls_first("row.t"))
    found = rows.withColumns({
        "before": F.last("found", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)),
        "after": F.first("found", ignorenulls=True).over(in_time.rowsBetween(0, Window.unboundedFollowing))})
    back, ahead = F.col("t") - F.col("before.t"), F.col("after.t") - F.col("t")
    known = F.lit(True)
    for key in keys:
        known = known & F.col(key).isNotNull()
    match = (F.when((back <= width) & (ahead.isNull() | (back <= ahead)), F.col("before"))
             .when(ahead <= width, F.col("after")))
    return found.where("row is not null").select("row.*", F.when(known, match).alias("match"))
