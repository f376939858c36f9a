"""Reading source tables.

A source folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads list the needed columns so that only those reach the scan; filters
written later on the DataFrame are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` under ``root``, keeping ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def scan_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              properties: dict[str, str] | None = None,
              columns: Sequence[str] | None = None) -> DataFrame:
    """Read a host database table in parallel ranges of ``partition_column``.

    Each of the ``num_partitions`` tasks reads one key range, so a large
    operational table is never pulled through one connection.
    """
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties or {})
    return df.select(*columns) if columns else df
