"""Streams give the batch result whatever the arrival order, batching, repeats
and restarts.  Files are cut from the raw tables here, shuffled so that old
rows arrive late, with some rows delivered twice."""

import datetime
import decimal
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import normalised
from wrenchbay import jobs
from wrenchbay.jobs import appointment_demand_totals, daily_revenue_totals
from wrenchbay.operators.conform import REASON, kept_rows, typed_rows
from wrenchbay.schema import CHANGE_LOG_SCHEMA, TABLES
from wrenchbay.sources.raw import read_change_log, read_raw
from wrenchbay.streaming import changelog as stream_log
from wrenchbay.streaming.keyed import daily_table, run_to_end, start_daily_totals, start_keyed_ingest, typed_table


def _split(src: str, parts: int, seed: int) -> list[pa.Table]:
    table = pq.read_table(src)
    rnd = random.Random(seed)
    order = list(range(table.num_rows))
    rnd.shuffle(order)
    redelivered = order[: max(1, len(order) // 50)]
    chunks = [order[i::parts] for i in range(parts)]
    chunks[-1] = chunks[-1] + redelivered  # copies arrive again at the end
    return [table.take(pa.array(c)) for c in chunks]


def _drop(folder: str, chunks, start: int, end: int):
    for i in range(start, end):
        pq.write_table(chunks[i], os.path.join(folder, f"part-{i:03d}.parquet"))


def _same(a, b):
    assert normalised(tuple(r) for r in a.collect()) == normalised(tuple(r) for r in b.collect())


@pytest.fixture
def dirs():
    base = tempfile.mkdtemp(prefix="stream-test-")
    paths = {k: os.path.join(base, k) for k in ("in", "out", "ckpt")}
    os.makedirs(paths["in"])
    return paths


@pytest.mark.parametrize("table,totals", [("bills", daily_revenue_totals), ("appointments", appointment_demand_totals)])
def test_keyed_ingest_survives_restart(spark, data_dir, dirs, table, totals):
    root = f"{data_dir}/sf0.001"
    chunks = _split(f"{root}/{table}.parquet", 6, seed=1)
    spec = TABLES[table]
    daily = totals()

    def run(max_files):
        run_to_end([
            *start_keyed_ingest(spark, dirs["in"], table, dirs["out"], dirs["ckpt"], max_files=max_files),
            start_daily_totals(spark, dirs["in"], table, dirs["out"], dirs["ckpt"], daily, max_files=max_files),
        ])

    _drop(dirs["in"], chunks, 0, 3)
    run(1)
    # The job stops here and is started again on the same checkpoint.
    _drop(dirs["in"], chunks, 3, 6)
    run(2)

    expected = kept_rows(read_raw(spark, root, table), spec)
    _same(typed_table(spark, dirs["out"], spec), expected)
    measures = expected.groupBy(daily.day).agg(*daily.measures())
    _same(daily_table(spark, dirs["out"], daily), measures)
    quarantined = spark.read.parquet(os.path.join(dirs["out"], "quarantine")).count()
    assert quarantined > 0
    valid = typed_rows(read_raw(spark, root, table), spec).filter(F.col(REASON).isNull())
    disagreeing = valid.select(spec.key).distinct().join(expected, spec.key, "left_anti")
    _same(spark.read.parquet(os.path.join(dirs["out"], "conflicts")).select(spec.key).distinct(), disagreeing)


def test_daily_totals_count_each_key_once(spark, dirs, capsys):
    """Made-up bills: a key leaves its day for good once its versions disagree, however many more arrive."""
    daily, schema = daily_revenue_totals(), TABLES["bills"].raw_schema
    day, later = datetime.date(2021, 3, 1), datetime.date(2021, 3, 2)
    batches = [
        ([("B1", "5.00"), ("B2", "7.00"), ("B3", "1.00"), ("B3", "2.00")], {day: (12, 2)}),
        ([("B1", "5.00"), ("B2", "9.00"), ("B3", "1.00")], {day: (5, 1)}),
        ([("B2", "8.00"), ("B2", "7.00"), ("B4", "3.00")], {day: (8, 2)}),
        ([("B1", "4.00"), ("B4", "3.00"), ("B5", "6.00")], {day: (3, 1), later: (6, 1)}),
    ]
    for i, (bills, expected) in enumerate(batches):
        rows = [tuple({
            "bill_number": number, "customer_id": "C-000000001", "payment_type": "Cash", "total_bill": decimal.Decimal(total),
            "payment_date": str(later if number == "B5" else day)}[c] for c in schema.fieldNames()) for number, total in bills]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(dirs["in"])
        query = start_daily_totals(spark, dirs["in"], "bills", dirs["out"], dirs["ckpt"], daily)
        run_to_end([query])
        query.explain()
        assert "Pandas" not in capsys.readouterr().out, "the state of each key stays in Spark"
        got = {r.payment_date: (r.revenue, r.bill_count) for r in daily_table(spark, dirs["out"], daily).collect()}
        assert got == expected, i


def test_replaced_export_is_read_again(spark, data_dir, dirs):
    bills = pq.read_table(f"{data_dir}/sf0.001/bills.parquet")
    target = os.path.join(dirs["in"], "bills.parquet")
    for rows in (100, 100, bills.num_rows):  # the second run finds nothing new
        if rows != 100 or not os.path.exists(target):
            pq.write_table(bills.slice(0, rows), target)
        got = jobs.stream_bills_ingest(spark, dirs["in"])
        _same(got, kept_rows(read_raw(spark, dirs["in"], "bills"), TABLES["bills"]))


def test_change_log_landing_and_status(spark, data_dir, dirs):
    root = f"{data_dir}/sf0.001"
    chunks = _split(f"{root}/change_log.parquet", 5, seed=2)
    landing, status = os.path.join(dirs["out"], "landing"), os.path.join(dirs["out"], "status")
    for stop in (2, 5):
        _drop(dirs["in"], chunks, 0 if stop == 2 else 2, stop)
        run_to_end([
            stream_log.start_change_log_landing(spark, dirs["in"], landing, f"{dirs['ckpt']}/l", max_files=1),
            stream_log.start_service_status(spark, dirs["in"], status, f"{dirs['ckpt']}/s", max_files=1),
        ])
    log = read_change_log(spark, root)
    _same(stream_log.landed_changes(spark, landing), log.distinct())
    latest = (
        log.filter((F.col("target_table") == "service") & (F.col("op") == "update")
                   & (F.col("column_name") == "service_status") & F.col("new_value").isNotNull())
        .groupBy(F.upper(F.trim("row_key")).alias("service_id"))
        .agg(F.max(F.struct("changed_at", "change_id", F.trim("new_value").alias("s"))).alias("m"))
        .select("service_id", F.col("m.s").alias("service_status"), F.col("m.changed_at").alias("status_changed_at"))
    )
    _same(stream_log.service_status_table(spark, status), latest)
    assert CHANGE_LOG_SCHEMA.fieldNames() == stream_log.landed_changes(spark, landing).columns
