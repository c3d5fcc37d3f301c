"""Reports kept current from the change log, against the merged tables of chosen months and by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from wrenchbay import jobs
from wrenchbay.operators.changes import merge_changes
from wrenchbay.plans import current, reports
from wrenchbay.plans.shop import Shop


def _month(rows, month, report):
    return {r.group_value: r for r in rows if (r.month, r.report_name) == (month, report)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_report_equals_one_made_afresh(spark, data_dir, tmp_path, folder):
    shop = Shop(spark, f"{data_dir}/{folder}")
    rows = jobs.keep_reports_current(spark, shop.root, out=str(tmp_path)).collect()
    months = sorted({r.month for r in rows})
    assert len(months) > 12
    shop.persist()
    for month in (months[0], months[len(months) // 2], months[-1]):
        year, number = map(int, month.split("-"))
        end = dt.datetime(year + number // 12, number % 12 + 1, 1, tzinfo=dt.timezone.utc) - dt.timedelta(microseconds=1)
        merged = {t: merge_changes(shop, shop.change_log(), t, as_of=end).table for t in ("bills", "services", "parts")}
        now = dict(shop) | merged
        paid = {r.payment_type: (r.total_amount, r.payment_count) for r in reports.payment_mix(now).collect()}
        assert {g: (r.total, r.value_count) for g, r in _month(rows, month, "payment_mix").items()} == paid
        for report, mean in ((reports.turnaround_by_make, "avg_days"), (reports.category_avg_price, "avg_price")):
            afresh = {r[0]: pytest.approx(r[mean]) for r in report(now).collect() if r[mean] is not None}
            assert {g: r.average for g, r in _month(rows, month, report.__name__).items()} == afresh
    shop.unpersist()


def _small_shop(spark):
    bills = [("B1", "Cash", Decimal(10)), ("B2", "cash", Decimal(20)), ("B3", "Card", Decimal(5))]
    empty = {
        "services": "service_id string, start_date date, finish_date date, service_status string",
        "vehicles": "vin string, make string", "vehicle_receives": "vin string, service_id string",
        "mechanic_performs": "service_id string", "parts": "part_id string, part_category string, purchase_price decimal(7,2)",
        "mechanic_uses": "part_id string"}
    return {name: spark.createDataFrame([], schema) for name, schema in empty.items()} | {
        "bills": spark.createDataFrame(bills, "bill_number string, payment_type string, total_bill decimal(7,2)"),
        "service_cost": spark.createDataFrame([("S1", "B1")], "service_id string, bill_number string")}


def _log(spark, *changes):
    rows = [(i, "bill", key, op, "total_bill" if op == "update" else None, value, dt.datetime(2021, month, 5, tzinfo=dt.timezone.utc))
            for i, key, op, value, month in changes]
    return spark.createDataFrame(
        rows, "change_id long, target_table string, row_key string, op string, column_name string, new_value string, changed_at timestamp")
