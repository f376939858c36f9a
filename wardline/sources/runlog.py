"""The run log: one row per job run with its script name, start, stop and error.

Stored jobs append a row when they finish. A failed run is logged with its
error and no stop time, so the history never shows a crash as a success.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from wardline.sources.store import append_rows

RUN_LOG_TABLE = "script_status"

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("script_name", T.StringType(), True),
    T.StructField("start_time", T.TimestampNTZType(), True),
    T.StructField("stop_time", T.TimestampNTZType(), True),
    T.StructField("error", T.StringType(), True),
])


def run_log_dir(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/{RUN_LOG_TABLE}"


def log_run(spark: SparkSession, warehouse: str, script_name: str,
            start: dt.datetime, stop: dt.datetime | None, error: str | None) -> None:
    """Append one run-log row; the id is the start time in microseconds."""
    run_id = int(start.timestamp() * 1_000_000) ^ (time.monotonic_ns() & 0xFFFF)
    row = spark.createDataFrame([(run_id, script_name, start, stop, error)],
                                RUN_LOG_SCHEMA).coalesce(1)
    append_rows(row, run_log_dir(warehouse), RUN_LOG_SCHEMA.fieldNames())


@contextmanager
def logged_run(spark: SparkSession, warehouse: str, script_name: str) -> Iterator[None]:
    """Run the body and log it; an exception is logged with its message and re-raised."""
    start = dt.datetime.now()
    try:
        yield
    except Exception as exc:
        log_run(spark, warehouse, script_name, start, None, f"{type(exc).__name__}: {exc}")
        raise
    log_run(spark, warehouse, script_name, start, dt.datetime.now(), None)
