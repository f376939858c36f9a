"""Stored tables as numbered versions on shared storage.

No table format with ``MERGE`` is assumed. A stored table is a folder of
version folders ``v000001``, ``v000002``, ... Each rebuild or upsert writes a
new version next to the current one and never over a folder that may still be
read. A version counts once Spark's committer has written its ``_SUCCESS``
marker, so a job killed half-way leaves an uncommitted folder that readers
skip and the next attempt writes over. Old versions are kept for readers that
are still on them; removing them is left to the storage's retention rules.

File-system calls go through Hadoop's ``FileSystem`` of the session, so the
same code works on HDFS, object stores and local disks. A table has one
writer at a time (a refresh is not started while another is running);
readers may run alongside it.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PREFIX = "v"
_WIDTH = 6


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{_PREFIX}{version:0{_WIDTH}d}"


def _version_folders(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of all version folders under ``table_dir``, committed or not, oldest first."""
    fs, jpath, _ = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[1:].isdigit():
            found.append(int(name[1:]))
    return sorted(found)


def is_committed(spark: SparkSession, table_dir: str, version: int) -> bool:
    """Whether Spark's committer finished writing the version (its ``_SUCCESS`` marker)."""
    fs, _, jvm = _fs(spark, table_dir)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(version_path(table_dir, version),
                                                        "_SUCCESS")))


def list_versions(spark: SparkSession, table_dir: str, committed: bool = True) -> list[int]:
    """Version numbers under ``table_dir``, oldest first (only committed ones by default)."""
    versions = _version_folders(spark, table_dir)
    if not committed:
        return versions
    return [v for v in versions if is_committed(spark, table_dir, v)]


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    """The newest committed version, checking markers from the newest down.

    One directory listing and, usually, one marker check: a table that has
    collected thousands of versions is opened as fast as a new one.
    """
    for version in reversed(_version_folders(spark, table_dir)):
        if is_committed(spark, table_dir, version):
            return version
    return None


def has_table(spark: SparkSession, table_dir: str) -> bool:
    return current_version(spark, table_dir) is not None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest committed version of a stored table."""
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return read_version(spark, table_dir, version)


def read_version(spark: SparkSession, table_dir: str, version: int,
                 parts: Sequence[int] | None = None) -> DataFrame:
    """The rows of one version; of a divided table, those of the given ``parts`` only."""
    division = read_division(spark, table_dir, version)
    if division is None:
        return spark.read.parquet(version_path(table_dir, version))
    fs, _, jvm = _fs(spark, table_dir)
    wanted = set(range(division["parts"]) if parts is None else parts)
    folders = []
    for written in sorted(set(division["at"])):
        folder = jvm.org.apache.hadoop.fs.Path(version_path(table_dir, written))
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            part = int(name[len(PART) + 1:]) if name.startswith(f"{PART}=") else -1
            if part in wanted and division["at"][part] == written:
                folders.append(status.getPath().toString())
    schema = StructType.fromJson(division["schema"])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


# Name of the column that a divided table's folders are named by.
PART = "_part"


def _division_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/_division{version:0{_WIDTH}d}.json"


def read_division(spark: SparkSession, table_dir: str, version: int) -> dict | None:
    """How a version is divided (see :mod:`wardline.sources.divided`); None if it is one folder."""
    fs, path, jvm = _fs(spark, _division_path(table_dir, version))
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_division(spark: SparkSession, table_dir: str, version: int, division: dict) -> None:
    fs, path, _ = _fs(spark, _division_path(table_dir, version))
    stream = fs.create(path, True)
    stream.write(bytearray(json.dumps(division).encode()))
    stream.close()


def write_version(df: DataFrame, table_dir: str, version: int | None = None,
                  partition_by: Sequence[str] | None = None, fmt: str = "parquet",
                  sort_within: Sequence[str] | None = None) -> int:
    """Write ``df`` as a new version of the table and return its number.

    With ``version`` given (a streaming batch id, say) an already committed
    version of that number is left alone, which makes replays harmless.
    ``fmt`` is any file format Spark writes (Parquet by default, or JSON lines
    as ``text`` of one object per row). ``sort_within`` orders the rows of
    each output file, so that Parquet row-group statistics on those columns
    let later readers skip most of a file when they filter on them.
    """
    spark = df.sparkSession
    if version is None:
        existing = _version_folders(spark, table_dir)
        version = (existing[-1] + 1) if existing else 1
    elif is_committed(spark, table_dir, version):
        return version
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(version_path(table_dir, version))
    return version


def patient_order(df: DataFrame) -> list[str]:
    """The patient and visit-day columns of ``df``, the usual filters of clinical reads."""
    return [c for c in ("patient_id", "visit_date") if c in df.columns]


def store_tables(frames: Mapping[str, DataFrame], folder: str, parallel: int = 4) -> dict[str, str]:
    """Write each frame as a new version of ``<folder>/<name>``; return each version folder.

    The tables are independent, so their jobs are submitted from a few driver
    threads at once and Spark runs their tasks side by side: a small table no
    longer leaves the cluster idle while it waits for the one before it. Each
    file is ordered by patient and visit day where the table has them.
    """
    def write(item: tuple[str, DataFrame]) -> tuple[str, str]:
        name, df = item
        table = f"{folder}/{name}"
        return name, version_path(table, write_version(df, table, sort_within=patient_order(df)))

    workers = max(1, min(parallel, len(frames)))
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return dict(pool.map(write, frames.items()))


def rebuild_table(df: DataFrame, table_dir: str,
                  partition_by: Sequence[str] | None = None) -> DataFrame:
    """Replace a stored table with ``df`` as a whole and return the stored rows."""
    version = write_version(df, table_dir, partition_by=partition_by)
    return df.sparkSession.read.parquet(version_path(table_dir, version))


def append_rows(df: DataFrame, table_dir: str, columns: Sequence[str]) -> None:
    """Append rows by column name to a plain (unversioned) table folder."""
    df.select(*columns).write.mode("append").parquet(table_dir)


def row_counts(spark: SparkSession, stored: Mapping[str, str], label: str) -> DataFrame:
    """One row per stored folder: its name under ``label`` and its row count."""
    return count_each({name: spark.read.parquet(path) for name, path in stored.items()}, label)


def count_each(frames: Mapping[str, DataFrame], label: str) -> DataFrame:
    """One row per frame: its name under ``label`` and its row count."""
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
        for name, df in frames.items()])
