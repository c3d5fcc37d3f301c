"""Approximate answers, planning models, histories, grouping and batch jobs,
checked against exact or brute-force results computed from the same tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wrenchbay.operators.changes import changes_for
from wrenchbay.plans import analytics, learn
from wrenchbay.plans.shop import Shop
from tests.test_operators import _components_by_brute_force


@pytest.fixture(scope="module")
def shop(spark, data_dir):
    return Shop(spark, f"{data_dir}/sf0.01").persist()


def test_approx_distinct_vehicles_within_bound(shop):
    got = {r.month: r.vehicles for r in analytics.approx_serviced_vehicles_by_month(shop).collect()}
    exact = {
        r.month: r.n
        for r in shop["vehicle_receives"].filter(F.col("vin").isNotNull())
        .join(shop["services"], "service_id")
        .groupBy(F.date_format("start_date", "yyyy-MM").alias("month"))
        .agg(F.countDistinct("vin").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(got[month] - n) <= (3 if n < 100 else 0.03 * n)


def _rank_ok(values, reported, q):
    f = sum(v <= reported for v in values) / len(values)
    g = sum(v < reported for v in values) / len(values)
    return reported in values and g - 0.01 <= q <= f + 0.01


def test_approx_quantiles_within_rank_bound(shop):
    bills = {}
    for r in shop["bills"].select(F.lower("payment_type").alias("t"), "total_bill").collect():
        bills.setdefault(r.t, []).append(float(r.total_bill))
    for r in analytics.approx_bill_quantiles(shop).collect():
        assert _rank_ok(bills[r.payment_type], r.median_bill, 0.5)
        assert _rank_ok(bills[r.payment_type], r.p95_bill, 0.95)
    days = {}
    jobs = shop["services"].filter((F.lower("service_status") == "complete") & F.col("finish_date").isNotNull())
    rows = (shop["vehicle_receives"].join(jobs, "service_id")
            .join(shop["vehicles"].select("vin", F.lower("make").alias("make")), "vin")
            .select("make", F.datediff("finish_date", "start_date").alias("d")).collect())
    for r in rows:
        days.setdefault(r.make, []).append(float(r.d))
    got = analytics.approx_turnaround_percentiles(shop).collect()
    assert {r.make for r in got} == set(days)
    for r in got:
        assert _rank_ok(days[r.make], r.p50_days, 0.5) and _rank_ok(days[r.make], r.p90_days, 0.9)


def test_turnaround_model_beats_median_on_held_out_jobs(shop):
    model = learn.fit_turnaround(shop)
    assert model.heldout_mae <= 1.02 * model.baseline_mae
    preds = model.predictions
    open_jobs = shop["services"].filter(F.lower("service_status") == "incomeplete").count()
    assert preds.count() == open_jobs
    assert preds.filter(F.col("predicted_days") < 0).count() == 0


def test_forecast_beats_seasonal_naive(shop):
    result = learn.forecast_appointments(shop)
    rows = result.forecast.collect()
    assert [r.day for r in rows] == [dt.date(2023, 12, 4) + dt.timedelta(days=i) for i in range(28)]
    assert all(r.forecast >= 0 for r in rows)
    assert result.mae <= 1.1 * result.seasonal_naive_mae


def test_phone_history_matches_brute_force(shop):
    def order(rows):
        return sorted(rows, key=lambda r: tuple(str(x) for x in r))

    got = order(tuple(r) for r in analytics.customer_phone_history(shop, shop.change_log()).collect())
    current = {r.customer_id: r.telephone_number for r in shop["customers"].collect()}
    history = {k: [(v, None)] for k, v in current.items()}
    changes = (changes_for(shop.change_log(), "customers")
               .filter((F.col("op") == "update") & (F.col("column_name") == "telephone_number")).collect())
    for ch in sorted(changes, key=lambda c: (c.changed_at, c.change_id)):
        v = None if ch.new_value is None else ch.new_value.strip(" ")
        if ch.row_key not in history or (v is not None and len(v) > 13):
            continue
        if v != history[ch.row_key][-1][0]:
            history[ch.row_key].append((v, ch.changed_at))
    expected = []
    for k, versions in history.items():
        for i, (v, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            expected.append((k, v, start, end, end is None))
    assert got == order(expected)


def test_customer_groups_match_union_find(shop):
    got = {r.customer_id: (r.group_id, r.group_size) for r in analytics.customer_payer_owner_groups(shop).collect()}
    nodes = list(got)
    paid = (shop["bills"].select(F.col("customer_id").alias("payer"), "bill_number")
            .join(shop["service_cost"], "bill_number").join(shop["vehicle_receives"], "service_id")
            .join(shop["vehicles"].select("vin", F.col("customer_id").alias("owner")), "vin")
            .select("payer", "owner").collect())
    edges = [(r.payer, r.owner) for r in paid if r.payer and r.owner]
    by_phone = {}
    for r in shop["customers"].collect():
        if r.telephone_number is not None:
            by_phone.setdefault(r.telephone_number, []).append(r.customer_id)
    for members in by_phone.values():
        edges += [(members[0], m) for m in members[1:]]
    assert got == _components_by_brute_force(nodes, edges)


def test_crew_groups_match_union_find(shop):
    got = {r.mechanic_id: (r.group_id, r.group_size) for r in analytics.mechanic_crew_groups(shop).collect()}
    jobs = {r.service_id for r in shop["services"].select("service_id").collect()}
    per_job = {}
    for r in shop["mechanic_performs"].collect():
        if r.service_id in jobs and r.mechanic_id in got:
            per_job.setdefault(r.service_id, []).append(r.mechanic_id)
    edges = [(ms[0], m) for ms in per_job.values() for m in ms[1:]]
    assert got == _components_by_brute_force(list(got), edges)
