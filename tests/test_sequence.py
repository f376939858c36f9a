"""Row before and row after, split by day, equal plain per-key windows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from wardline.operators.sequence import with_neighbours


def _rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(600):
        # key 1 is hot: about half of all rows; key NULL and day NULL are odd rows
        key = 1 if rng.random() < 0.5 else rng.choice([2, 3, 4, None])
        day = None if rng.random() < 0.05 else dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(20))
        rows.append((key, day, f"u{i:04d}", rng.choice([None, "a", "b", "c"]), rng.randrange(100)))
    return rows


def test_equals_lag_and_lead_over_the_whole_key(spark):
    df = spark.createDataFrame(_rows(7), "k int, day date, uuid string, v string, n int")
    got = with_neighbours(df, ["k"], ["day", "uuid"],
                          previous={"v": "prev_v", "n": "prev_n"},
                          following={"v": "next_v", "day": "next_day"})
    w = Window.partitionBy("k").orderBy("day", "uuid")
    want = df.select("*", F.lag("v").over(w).alias("prev_v"), F.lag("n").over(w).alias("prev_n"),
                     F.lead("v").over(w).alias("next_v"), F.lead("day").over(w).alias("next_day"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.select(*got.columns).collect()))
    assert got.count() == df.count()


def test_single_row_keys_have_no_neighbours(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1), "a", 5)], "k int, day date, uuid string, n int")
    row = with_neighbours(df, ["k"], ["day", "uuid"], previous={"n": "p"}, following={"n": "f"}).first()
    assert row["p"] is None and row["f"] is None
