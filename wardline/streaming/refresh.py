"""Structured Streaming refreshes of staging tables.

The source is a folder the host's change feed lands in, read as a file
stream. No watermark is used and no row is dropped for lateness, however
late it arrives. Two kinds of job:

* **Versioned rows** keep their state in the stored table itself: each
  micro-batch is merged into the table's current version with the same
  newest-per-key upsert as the batch refresh. Only the parts of the table
  that hold one of the batch's keys are read and written. The stream holds
  no state of its own, so its size does not grow with the table.
* **Flattened forms** run the flattening aggregate as the streaming state:
  each key keeps the latest live answer per column, which a stored wide
  row cannot rebuild without the answers' ordering. Update mode emits the
  keys a batch changed and they are swapped into the table. For large
  state use the RocksDB state store provider
  (``spark.sql.streaming.stateStore.providerClass``).

Every batch is written as a new version numbered by its batch id. Restarts
are exact: the checkpoint records which files each batch read; a batch
replayed after a failure finds its version already committed and leaves it
alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardline.operators import observations as O
from wardline.session import cut_lineage
from wardline.sources import divided, store
from wardline.specs.forms import FormSpec


def file_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (optionally only names matching ``pattern``)."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def upsert_into(table: str, key: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that swaps a batch's keys into a stored table."""
    key = list(key)

    def write(batch: DataFrame, version: int) -> None:
        spark, batch = batch.sparkSession, cut_lineage(batch)
        if store.has_table(spark, table):
            divided.swap_keys(spark, table, batch, batch.select(*key).distinct(), key, version)
        else:
            divided.divide(batch, table, key, version=version)

    return _once_per_batch(table, write)


def upsert_newest_into(table: str, key: Sequence[str],
                       stamp: Column | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging a batch of row versions into a table of newest rows."""
    return _once_per_batch(table, lambda batch, version: divided.upsert_newest(
        batch.sparkSession, table, batch, list(key), stamp, version))


def _once_per_batch(table: str, write: Callable[[DataFrame, int], object]) -> Callable[[DataFrame, int], None]:
    """``write`` each batch as the version of its number, unless an earlier attempt has committed it."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if not store.is_committed(batch.sparkSession, table, batch_id + 1):
            write(batch, batch_id + 1)

    return apply


def run_batches(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                mode: str = "append") -> None:
    """Hand everything available to ``write`` in micro-batches, then stop."""
    query = (rows.writeStream.outputMode(mode).foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def run_to_end(rows: DataFrame, table: str, key: Sequence[str], checkpoint: str) -> DataFrame:
    """Process everything available, upserting each micro-batch, then stop and read the table."""
    run_batches(rows, upsert_into(table, key), checkpoint, mode="update")
    return store.read_current(rows.sparkSession, table)


def stream_newest_versions(changes: DataFrame, table: str, key: Sequence[str],
                           checkpoint: str, stamp: Column | None = None) -> DataFrame:
    """Keep ``table`` equal to the newest version per key of everything the stream has read.

    Ties between equal stamps are settled by the row values, as in the batch
    refresh, so the table is the same for any split of the feed into batches.
    """
    run_batches(changes, upsert_newest_into(table, key, stamp), checkpoint)
    return store.read_current(changes.sparkSession, table)


def stream_flatten_form(obs: DataFrame, spec: FormSpec, table: str, checkpoint: str) -> DataFrame:
    """Keep a flattened form current from an observation stream.

    The flattening aggregate runs as the streaming state: each column keeps
    the latest live answer seen so far, which is exactly the answer over all
    rows once the stream has read them all, in any order and batch split.
    """
    flat = O.flatten_form(obs, spec)
    return run_to_end(flat, table, O.group_keys(spec), checkpoint)
