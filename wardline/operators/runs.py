"""The run history shown to operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _as_text(column: str):
    return F.coalesce(F.date_format(column, TIME_FORMAT), F.lit(""))


def recent_runs(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest runs, newest first, with times as text and a status.

    Runs without a start time come last; equal starts put the larger id first.
    A NULL time reads ''. Status is 'Pending' when an error is recorded, else
    'Success'. Keeping the top ``k`` is the report itself; Spark plans it as a
    per-task top-k merged once, so the log is never sorted as a whole.
    """
    top = log.orderBy(F.col("start_time").desc_nulls_last(), F.col("id").desc()).limit(k)
    return top.select("id", "script_name", _as_text("start_time").alias("start_time"),
                      _as_text("stop_time").alias("stop_time"),
                      F.when(F.col("error").isNotNull(), "Pending").otherwise("Success")
                      .alias("status"))
