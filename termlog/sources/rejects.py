"""What becomes of input lines that a job cannot use: they are kept aside, or they stop the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from termlog.operators.barrier import evaluate_once
from termlog.session import fresh_work_dir

QUARANTINE, FAIL = "quarantine", "fail"


def stop_on(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """``rows``, whose evaluation fails if ``rejected`` has any row; the error names its reason and line."""
    told = F.concat_ws(" ", F.lit("rejected line,"), "reason", F.lit("in"), *[
        F.col(c).cast("string") for c in rejected.columns if c != "reason"])
    # Evaluated first, so that the error cannot move in front of what makes a line a rejected one.
    stopping = evaluate_once(rejected).where(F.raise_error(told).cast("boolean"))
    types = dict(rows.dtypes)
    return rows.unionByName(stopping.select(*[F.lit(None).cast(types[c]).alias(c) for c in rows.columns]))


def settle(rows: DataFrame, rejected: DataFrame, on_error: str = QUARANTINE, keep_at: str | None = None) -> DataFrame:
    """``rows``, after ``rejected`` is stored at ``keep_at`` (a new folder of the work folder by default).

    With ``on_error="fail"`` nothing is stored and any rejected line stops the job that reads the rows.
    """
    if on_error == FAIL:
        return stop_on(rows, rejected)
    if on_error != QUARANTINE:
        raise ValueError(f"on_error must be '{QUARANTINE}' or '{FAIL}', not {on_error!r}")
    rejected.write.mode("errorifexists").parquet(keep_at or fresh_work_dir(rows.sparkSession, "quarantine"))
    return rows
