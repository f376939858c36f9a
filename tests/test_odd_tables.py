"""Every SQL-stateable job on the small odd tables: NULL keys and flags, repeated rows and keys.

The odd folder sits beside the scale folders under ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os

import pytest

import oracle
from test_against_sql import CASES


@pytest.fixture(scope="module")
def odd_root(data_dir: str) -> str:
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd_root):
    return oracle.duck(odd_root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, odd_root, odd_duck, warehouse, name):
    job, sql, stores = CASES[name]
    df = job(spark, odd_root, warehouse=warehouse) if stores else job(spark, odd_root)
    problem = oracle.diff(oracle.rows_of_spark(df), oracle.rows_of_sql(odd_duck, sql))
    assert not problem, problem
