"""Physical plans: no Cartesian products, Python only where it must be, pruned and pushed scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardline.operators.billing import assign_bill_facility
from wardline.operators.episodes import previous_and_current_result
from wardline.plans import billing, checks


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns_and_push_filters(spark, small_root):
    plan = _plan(billing.exclude_voided_payments(spark, small_root))
    assert "EqualTo(voided,0)" in plan
    lines = _plan(billing.daily_sales(spark, small_root))
    assert "ReadSchema: struct<price" in lines or "price:" in lines
    assert "location_id" not in lines and "bill_line_item_id" not in lines


@pytest.fixture()
def tiny_skew(spark):
    """Settings under which the small tables of a test count as skewed, and nothing is broadcast."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value) if value is not None else spark.conf.unset(key)


def _hot(spark, name: str):
    """``name`` from 1 on in 20,000 rows dealt over files, two thirds of them 0."""
    return spark.range(0, 20_000, 1, 16).select(
        F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias(name), "id")


def test_a_hot_bill_is_split_when_lines_get_its_facility(spark, tiny_skew):
    lines = _hot(spark, "bill_id").selectExpr("bill_id", "id as bill_line_item_id", "id % 7 as location_id",
                                              "uuid() as note")
    scoped, _ = assign_bill_facility(lines, spark.range(5).withColumnRenamed("id", "bill_id"))
    assert len(scoped.collect()) == 20_000
    assert "skew=true" in _plan(scoped)


def test_a_hot_patient_is_split_when_results_meet_enrolments(spark, tiny_skew):
    results = _hot(spark, "patient_id").selectExpr(
        "uuid() as uuid", "patient_id", "date_add(date'2020-01-01', cast(id % 900 as int)) as visit_date",
        "cast(id as string) as test_result", "1 as order_reason")
    enrolled = spark.range(20_000).selectExpr("id as patient_id", "'HIV' as program", "0 as voided",
                                              "date'2019-05-05' as date_enrolled")
    pairs = previous_and_current_result(results, enrolled)
    assert len(pairs.collect()) == 20_000
    assert "skew=true" in _plan(pairs)
