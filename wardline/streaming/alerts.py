"""Missed appointments kept current from a stream of visit changes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardline.operators.refresh import rows_of_keys
from wardline.operators.visits import missed_alerts, version_order
from wardline.session import cut_lineage
from wardline.sources import divided, store
from wardline.streaming.refresh import run_batches

VISIT = ["encounter_id"]


def _visits_then_alerts(visits: str, alerts: str, as_of: dt.date) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: merge the batch into ``visits``, then redo the alerts of its patients.

    The patients are those of the changed visits as they are now and as they
    were before, so a visit that an edit moves to another patient corrects
    both. The visits are written first under the number of the batch; a batch
    repeated after a failure finds them and goes on with the alerts.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark, version = batch.sparkSession, batch_id + 1
        if store.is_committed(spark, alerts, version):
            return
        batch = cut_lineage(batch)
        changed = batch.select(*VISIT).distinct()
        patients = batch.select("patient_id")
        earlier = max((v for v in store.list_versions(spark, visits) if v < version), default=None)
        if earlier is not None:
            parts = divided.parts_of(changed, store.read_division(spark, visits, earlier))
            before = rows_of_keys(store.read_version(spark, visits, earlier, parts), changed, VISIT)
            patients = patients.unionByName(before.select("patient_id"))
        patients = cut_lineage(patients.distinct())
        if not store.is_committed(spark, visits, version):
            divided.upsert_newest(spark, visits, batch, VISIT, version_order(), version)
        current = store.read_current(spark, visits).where("voided = 0")
        fresh = missed_alerts(current.join(patients, "patient_id", "left_semi"), as_of)
        if store.has_table(spark, alerts):
            divided.swap_keys(spark, alerts, fresh, patients, ["patient_id"], version)
        else:
            divided.divide(fresh, alerts, ["patient_id"], version=version)

    return apply


def stream_missed_alerts(changes: DataFrame, visits: str, alerts: str, checkpoint: str, as_of: dt.date) -> DataFrame:
    """Process everything available in ``changes``, then stop and read the alerts.

    ``visits`` and ``alerts`` are folders of stored tables. Late, edited and voided
    visits correct or withdraw alerts of earlier batches.
    """
    run_batches(changes, _visits_then_alerts(visits, alerts, as_of), checkpoint)
    return store.read_current(changes.sparkSession, alerts)
