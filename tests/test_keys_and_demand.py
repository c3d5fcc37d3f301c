"""Key repairs, undeclared references, the parts forecast and stored quarantines."""

import datetime as dt
import os
import re

import duckdb
import numpy as np
import pytest

from tests.oracle import assert_same_rows
from wrenchbay import jobs
from wrenchbay.operators import keys, keys_sql
from wrenchbay.schema import TABLES
from wrenchbay.sources.store import read_current


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["suggest_key_repairs", "find_undeclared_references"])
def test_key_jobs_match_sql(spark, data_dir, folder, name):
    con = duckdb.connect()
    for table in (*TABLES, "change_log", "part_issues"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{table}.parquet')")
    assert assert_same_rows(getattr(jobs, name)(spark, f"{data_dir}/{folder}"), con, getattr(keys_sql, f"{name.upper()}_SQL")) > 0


def test_each_kind_of_typing_mistake_is_found(spark, monkeypatch):
    empty = {name: spark.createDataFrame([], ", ".join(f"{c.name} string" for c in TABLES[name].columns)) for name in TABLES}
    issues = spark.createDataFrame([], "issue_id long, service_id string, mechanic_id string, part_id string")
    parents = spark.createDataFrame([("AB12",), ("AB13",), ("XY99",), ("XY99",)], "customer_id string")  # made-up keys
    typed = ["AB1", "AB123", "BA12", "AB2", "XY98", "YX99", "X9Y9", "AB99", "xy9 9", "AAB13", "99XY", "XYZ9"]
    raw = empty | {"customers": parents, "part_issues": issues, "bills": spark.createDataFrame([(None, t) for t in typed], "bill_number string, customer_id string")}
    want = {"AB1": (2, None), "AB123": (2, None), "BA12": (1, "AB12"), "AB2": (1, "AB12"), "XY98": (1, "XY99"), "YX99": (1, "XY99"),
            "X9Y9": (1, "XY99"), "AB99": (0, None), "XY9 9": (1, "XY99"), "AAB13": (1, "AB13"), "99XY": (0, None), "XYZ9": (1, "XY99")}
    for few in (50_000, 0):  # with and without sending the mistyped keys to every task
        monkeypatch.setattr(keys, "_FEW", few)
        assert {r.key_value: (r.candidates, r.suggested_key) for r in keys.suggest_key_repairs(raw).collect()} == want


def test_keys_are_compared_without_multiplying_them(spark, data_dir, monkeypatch, capsys):
    monkeypatch.setattr(keys, "_FEW", 0)
    jobs.suggest_key_repairs(spark, f"{data_dir}/sf0.001").explain()
    plan = capsys.readouterr().out
    # Parent keys are shuffled as they are: their hashed columns hold no shortened key.
    assert "hashpartitioning(parent_table" in plan and "rest#" not in plan
    jobs.find_undeclared_references(spark, f"{data_dir}/sf0.001").explain()
    # Values are shuffled once, for all columns together.
    assert re.search(r"hashpartitioning\(table_name#\d+, column_name#\d+, value", capsys.readouterr().out) is None


def test_forecast_beats_last_year(spark, data_dir, tmp_path):
    got = jobs.parts_reorder_forecast(spark, f"{data_dir}/sf0.01", out=str(tmp_path))
    assert got.columns == ["part_category", "week_start", "last_year_units", "forecast_units"]
    error = read_current(spark, f"{tmp_path}/evaluation").first()
    assert error.forecast_error <= 0.95 * error.last_year_error
    with pytest.raises(ValueError):
        jobs.parts_reorder_forecast(spark, f"{data_dir}/sf0.01", first_week="2023-11-07")
