"""Mutations with their default arguments, change-log merges, the phone
history and the streams' final state agree with independent SQL."""

import pytest

from tests.oracle import assert_same_rows, duck
from wrenchbay import jobs
from wrenchbay.operators import changes_sql, mutations_sql
from wrenchbay.streaming import streams_sql

CASES = {}
for module in (mutations_sql, changes_sql, streams_sql):
    for attr in dir(module):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            CASES[attr[: -len("_SQL")].lower()] = getattr(module, attr)


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(f"{data_dir}/sf0.01")


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, con, name):
    assert assert_same_rows(getattr(jobs, name)(spark, f"{data_dir}/sf0.01"), con, CASES[name]) > 0
