"""Evaluate parsed columns once before they are filtered on."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Return ``df`` with its columns computed once, before later filters.

    Catalyst pushes a filter below the projection that defines its columns by
    substituting their definitions, so a filter on a column derived from a parsed
    line re-runs the parsing expressions, once per reference. Passing the row
    through a one-element ``inline`` makes the columns generator output, which
    filters cannot be pushed beneath, so each line is parsed exactly once.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
