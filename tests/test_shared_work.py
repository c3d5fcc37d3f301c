"""Work that a run does once, and rows that it holds only once (all names and numbers are made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wrenchbay.operators import mutations
from wrenchbay.operators.conform import kept_rows, label_rows
from wrenchbay.schema import TABLES

D, DAY = Decimal, dt.date


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _counted(df, column):
    """The same rows, and how many of them were read so far."""
    seen = df.sparkSession.sparkContext.accumulator(0)

    def count(value):
        seen.add(1)
        return value

    return df.withColumn(column, F.udf(count, "string").asNondeterministic()(column)), seen


def test_conformed_rows_are_held_once_while_versions_are_compared(spark):
    raw = spark.createDataFrame(
        [("C-1", "Ana", None), ("c-1 ", "Ana", None), ("C-2", "Bo", None), ("C-2", "Bo", "(555) 1000002"), ("C-3", "Cy", "1")],
        TABLES["customers"].raw_schema)
    kept = kept_rows(raw, TABLES["customers"])
    plan = _plan(kept)
    assert sorted(tuple(r) for r in kept.collect()) == [("C-1", "Ana", None), ("C-3", "Cy", "1")]
    assert "HashAggregate" not in plan and "Window" not in plan and plan.count("Sort [") == 1


def test_rows_are_shuffled_as_they_came_when_labelled(spark):
    raw = spark.createDataFrame([("B1", "C-1", "2021/01/25", "Cash", D("14.12"))], TABLES["bills"].raw_schema)
    before, after = _plan(label_rows(raw, TABLES["bills"])).split("Exchange ")
    assert "named_struct" in before or "struct(" in before
    assert "struct(" not in after and "RLIKE" not in after


def _shop(spark):
    rows = {
        "customers": [("C-1", "Ana", "1")],
        "vehicles": [("V1", "C-1", "Ford", "Ka", "2001"), ("V2", "C-1", "Ford", "Ka", "2002"), ("V3", "C-1", "Fiat", "500", None)],
        "appointments": [("A1", "C-1", DAY(2021, 8, 2), "9:00 AM")],
        "services": [("S1", DAY(2021, 1, 1), DAY(2021, 1, 3), "Complete")],
        "bills": [("B1", "C-1", DAY(2021, 1, 3), "cash", D("70.00")), ("B2", "C-1", DAY(2021, 1, 4), "cash", D("90.00"))],
        "vehicle_receives": [("V1", "S1")],
        "mechanics": [("M1", "C-1", "Max", "2")],
        "parts": [("P1", "Brakes", "2", D("10.00")), ("P2", "Brakes", "2", D("10.00")), ("P3", "Oil", None, None)],
        "mechanic_uses": [("M1", "P1"), ("M1", "P2"), ("M1", "P3")],
        "mechanic_performs": [("M1", "S1")],
    }
    return {name: spark.createDataFrame(own, TABLES[name].output_schema) for name, own in rows.items()}


def test_a_batch_is_read_once_to_find_all_its_problems(spark):
    shop = _shop(spark)
    odd = [("A1", "C-1", "2021-08-02", "9:00 AM"), ("A2", "C-9", "2021-08-02", "9:00 AM"), (None, None, "2021-08-02", "9:00 AM"),
           ("A3", None, "2021-08-02", "9:00 AM"), ("A3", None, "2021-08-02", "9:00 AM")]
    batch, read = _counted(spark.createDataFrame(odd, TABLES["appointments"].raw_schema), "customer_id")
    refused = mutations.insert_batch(shop["appointments"], batch, "appointments", shop)
    assert refused.reason == "batch rejected: quarantined rows, keys already stored, unknown customer_id"
    assert read.value == len(odd)


def test_batches_without_problems_or_rows_go_in(spark):
    shop, schema = _shop(spark), TABLES["appointments"].raw_schema
    twice = spark.createDataFrame([("A3", None, "2021-08-02", "9:00 AM"), ("a3 ", None, "2021/08/02", "9:00 AM")], schema)
    done = mutations.insert_batch(shop["appointments"], twice, "appointments", shop)
    assert done.applied and [tuple(r) for r in done.added.collect()] == [("A3", None, DAY(2021, 8, 2), "9:00 AM")]
    none = mutations.insert_batch(shop["appointments"], twice.limit(0), "appointments", shop)
    assert none.applied and none.added.count() == 0
    links = spark.createDataFrame([(None, "S1"), ("M1", "S1"), ("M1", "S1")], TABLES["mechanic_performs"].raw_schema)
    assert mutations.insert_batch(shop["mechanic_performs"], links, "mechanic_performs", shop).added.count() == 3
