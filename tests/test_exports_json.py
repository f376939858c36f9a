"""The JSON-lines patient export parses back to the patient rows exactly."""

from __future__ import annotations

from pyspark.sql import functions as F

from wardline.plans import staging as P


def test_json_lines_round_trip_to_the_patient_rows(spark, root, warehouse):
    patients = spark.read.parquet(f"{root}/patient_demographics.parquet")
    out = P.patients_json_export(spark, root, warehouse=warehouse)
    assert out.count() == patients.count()
    parsed = out.select(F.from_json("json", patients.schema).alias("p")).select("p.*")
    # timestamps go through text; compare them to the second, everything else exactly
    stamp_cols = [f.name for f in patients.schema.fields if "timestamp" in f.dataType.simpleString()]

    def comparable(df):
        return df.select(*[F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(c) if c in stamp_cols
                           else F.col(c) for c in patients.columns])

    a, b = comparable(parsed), comparable(patients)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ids = out.join(patients.select("patient_id"), "patient_id", "left_anti")
    assert ids.count() == 0
