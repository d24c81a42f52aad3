"""Approximate distinct counts and quantiles with exact answers for small groups.

Large groups are summarised with HyperLogLog++ or Greenwald-Khanna sketches,
which combine map-side and keep a fixed size per group. Groups whose estimate is
small are recomputed exactly from their own rows, which are few by definition, so
the result is exact where an estimate would be most visibly wrong.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

# Relative standard deviation of the distinct-count sketch: about 0.8% after
# rounding the register count up, so a 5% error bound sits six deviations out.
DISTINCT_RSD = 0.01


def distinct_estimate(df: DataFrame, group_cols: str | Sequence[str], value_col: str, exact_below: int,
                      out_col: str, with_total: bool = False) -> DataFrame:
    """Estimated distinct ``value_col`` per group, exact when the count is below ``exact_below``.

    With ``with_total`` a second level is added that drops the last group column
    and reports it as null: the whole table for one group column, or one row per
    value of the leading columns otherwise.
    """
    groups = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    levels = [groups] + ([groups[:-1]] if with_total else [])
    parts = []
    for level in levels:
        # A constant key gives the whole-table level the same plan as the others.
        keyed = df.select(*level, value_col, F.lit(0).alias("_level"))
        keys = [*level, "_level"]
        est = keyed.groupBy(*keys).agg(F.approx_count_distinct(value_col, DISTINCT_RSD).alias("estimate"))
        # Groups whose estimate may be below the bound are counted exactly from their own rows.
        small = est.where(F.col("estimate") < F.lit(int(exact_below * 1.25) + 10)).select(*keys)
        exact = (keyed.join(small, keys, "left_semi").select(*keys, value_col).distinct()
                 .groupBy(*keys).agg(F.count("*").alias("exact")))
        result = (est.join(exact, keys, "left")
                  .select(*level, F.coalesce("exact", "estimate").cast("bigint").alias(out_col)))
        for missing in groups[len(level):]:
            result = result.withColumn(missing, F.lit(None).cast(df.schema[missing].dataType))
        parts.append(result.select(*groups, out_col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quantiles_exact_small(df: DataFrame, group_col: str, value_col: str, quantiles: Sequence[float],
                          names: Sequence[str], exact_below: int = 100, accuracy: int = 10000) -> DataFrame:
    """Per group: ``n`` and the value at rank ``ceil(q * n)`` for each quantile.

    Groups with fewer than ``exact_below`` rows are answered exactly from a sorted
    list of at most ``exact_below - 1`` values; larger groups use
    ``percentile_approx``, whose rank error is at most ``n / accuracy``.
    """
    counts = df.groupBy(group_col).agg(F.count("*").alias("n"))
    small_keys = counts.where(F.col("n") < exact_below).select(group_col)
    large_keys = counts.where(F.col("n") >= exact_below).select(group_col)
    small = (df.join(small_keys, group_col, "left_semi").groupBy(group_col)
             .agg(F.count("*").alias("n"), F.sort_array(F.collect_list(value_col)).alias("_sorted")))
    small = small.select(group_col, "n", *[
        F.element_at("_sorted", F.ceil(F.lit(q) * F.col("n")).cast("int")).alias(name)
        for q, name in zip(quantiles, names)])
    large = (df.join(large_keys, group_col, "left_semi").groupBy(group_col)
             .agg(F.count("*").alias("n"),
                  F.percentile_approx(value_col, list(quantiles), accuracy).alias("_q")))
    large = large.select(group_col, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
    return small.unionByName(large)
