"""Runnable jobs: one function per query, taking a Spark session and the folder
of raw shop exports (`<root>/<table>.parquet`).

Each function reads the raw tables it needs, conforms them, runs its report
or operation and returns the result DataFrame.  Jobs that store results
(load, publish, merges, report runs, streams) write under the session's
shared checkpoint folder (`spark.checkpoint.dir`) unless given `out`.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wrenchbay.operators import changes as changelog_ops
from wrenchbay.operators import integrity, keys, mutations
from wrenchbay.plans import analytics, archive, current, demand, edits, learn, nightly, operations, privacy, reports
from wrenchbay.plans.shop import Shop
from wrenchbay.schema import BILLS, TABLES, WALK_IN_CUSTOMER
from wrenchbay.session import checkpoint_root
from wrenchbay.sources.raw import read_raw, table_path
from wrenchbay.sources.store import replace_table, write_versioned
from wrenchbay.sources.tableset import TableSet
from wrenchbay.streaming import changelog as stream_log
from wrenchbay.streaming.keyed import (
    DailyTotals,
    daily_table,
    run_to_end,
    start_daily_totals,
    start_keyed_ingest,
    stream_folder,
    typed_table,
)

SUM_MONEY = "decimal(17,2)"


def _work_dir(spark: SparkSession, job: str, root: str) -> str:
    tag = hashlib.sha1(root.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/wrenchbay/{job}-{tag}"


def _raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    shop = Shop(spark, root)
    return {name: shop.raw(name) for name in TABLES}


# --- conform ---------------------------------------------------------------

def _conform(spark, root, name: str, out: str | None) -> DataFrame:
    """One conformed table; it is stored, with the rows that were dropped and why."""
    return nightly.conform_and_store(read_raw(spark, root, name), TABLES[name], out or _work_dir(spark, f"conform-{name}", root))


def conform_customers(spark, root, out=None): return _conform(spark, root, "customers", out)
def conform_appointments(spark, root, out=None): return _conform(spark, root, "appointments", out)
def conform_vehicles(spark, root, out=None): return _conform(spark, root, "vehicles", out)
def conform_bills(spark, root, out=None): return _conform(spark, root, "bills", out)
def conform_services(spark, root, out=None): return _conform(spark, root, "services", out)
def conform_mechanics(spark, root, out=None): return _conform(spark, root, "mechanics", out)
def conform_parts(spark, root, out=None): return _conform(spark, root, "parts", out)
def conform_service_cost(spark, root, out=None): return _conform(spark, root, "service_cost", out)
def conform_vehicle_receives(spark, root, out=None): return _conform(spark, root, "vehicle_receives", out)
def conform_mechanic_uses(spark, root, out=None): return _conform(spark, root, "mechanic_uses", out)
def conform_mechanic_performs(spark, root, out=None): return _conform(spark, root, "mechanic_performs", out)


# --- nightly load, publishing, report run ----------------------------------

def load_shop_tables(spark, root, out: str | None = None):
    """Conform all eleven raw tables, store typed tables and quarantine, count rows."""
    return nightly.load_shop_tables(spark, root, out or _work_dir(spark, "load", root))


def publish_shop_tables(spark, root, database: str = "repair_shop"):
    location = f"{_work_dir(spark, 'warehouse', root)}/{database}.db"
    return nightly.publish_shop_tables(spark, Shop(spark, root), database, location)


def run_shop_reports(spark, root, out: str | None = None):
    """Conform once (stored), then run and write all nineteen reports."""
    out = out or _work_dir(spark, "reports", root)
    nightly.load_shop_tables(spark, root, out)
    return nightly.run_shop_reports(spark, nightly.stored_tables(spark, out), out)


# --- constraint checks -----------------------------------------------------

def check_primary_keys(spark, root): return integrity.check_primary_keys(_raw(spark, root))
def check_foreign_keys(spark, root): return integrity.check_foreign_keys(_raw(spark, root))
def check_not_null(spark, root): return integrity.check_not_null(_raw(spark, root))
def check_types(spark, root): return integrity.check_types(_raw(spark, root))


def validate_shop_tables(spark, root, max_violations=None, out: str | None = None):
    """Violation counts per declared constraint, stored as a table."""
    summary = integrity.validate_shop_tables(_raw(spark, root))
    stored = replace_table(summary, out or _work_dir(spark, "validation", root))
    if max_violations is not None:  # the summary is kept also when the run fails
        integrity.enforce_limits(stored, max_violations)
    return stored


def _raw_with_logs(spark, root) -> dict[str, DataFrame]:
    return _raw(spark, root) | {name: spark.read.parquet(table_path(root, name)) for name in ("change_log", "part_issues")}


def suggest_key_repairs(spark, root): return keys.suggest_key_repairs(_raw_with_logs(spark, root))
def find_undeclared_references(spark, root): return keys.find_references(_raw_with_logs(spark, root))


def delete_impact_customers(spark, root): return integrity.delete_impact_customers(Shop(spark, root))


# --- the nineteen reports --------------------------------------------------

def mechanic_parts_spend(spark, root): return reports.mechanic_parts_spend(Shop(spark, root))
def category_avg_price(spark, root): return reports.category_avg_price(Shop(spark, root))
def category_avg_price_quantity(spark, root): return reports.category_avg_price_quantity(Shop(spark, root))
def category_usage(spark, root): return reports.category_usage(Shop(spark, root))
def open_services(spark, root): return reports.open_services(Shop(spark, root))
def avg_turnaround(spark, root): return reports.avg_turnaround(Shop(spark, root))
def parts_usage_detail(spark, root): return reports.parts_usage_detail(Shop(spark, root))
def service_margin(spark, root): return reports.service_margin(Shop(spark, root))
def turnaround_by_make(spark, root): return reports.turnaround_by_make(Shop(spark, root))
def make_frequency(spark, root): return reports.make_frequency(Shop(spark, root))
def revenue_by_make(spark, root): return reports.revenue_by_make(Shop(spark, root))
def category_spend(spark, root): return reports.category_spend(Shop(spark, root))
def completed_services(spark, root): return reports.completed_services(Shop(spark, root))
def payment_mix(spark, root): return reports.payment_mix(Shop(spark, root))
def appointment_schedule(spark, root): return reports.appointment_schedule(Shop(spark, root))
def large_bills(spark, root): return reports.large_bills(Shop(spark, root))
def appointments_between(spark, root): return reports.appointments_between(Shop(spark, root))
def vehicles_by_make_year(spark, root): return reports.vehicles_by_make_year(Shop(spark, root))
def appointments_after(spark, root): return reports.appointments_after(Shop(spark, root))


# --- further analytics -----------------------------------------------------

def customer_revenue_summary(spark, root): return analytics.customer_revenue_summary(Shop(spark, root))
def monthly_revenue(spark, root): return analytics.monthly_revenue(Shop(spark, root))
def mechanic_workload(spark, root): return analytics.mechanic_workload(Shop(spark, root))
def open_job_aging(spark, root): return analytics.open_job_aging(Shop(spark, root))
def services_without_bill(spark, root): return analytics.services_without_bill(Shop(spark, root))
def appointment_gaps(spark, root): return analytics.appointment_gaps(Shop(spark, root))
def top_bills_per_customer(spark, root): return analytics.top_bills_per_customer(Shop(spark, root))
def daily_shop_kpis(spark, root): return analytics.daily_shop_kpis(Shop(spark, root))
def job_bill_reconciliation(spark, root): return analytics.job_bill_reconciliation(Shop(spark, root))
def top_customers_by_revenue(spark, root): return analytics.top_customers_by_revenue(Shop(spark, root))
def vehicles_never_serviced(spark, root): return analytics.vehicles_never_serviced(Shop(spark, root))
def customers_without_appointments(spark, root): return analytics.customers_without_appointments(Shop(spark, root))
def lapsed_customers(spark, root, as_of="2023-12-31"): return analytics.lapsed_customers(Shop(spark, root), as_of=as_of)
def customer_lifetime_value(spark, root, as_of=analytics.LAST_DAY): return analytics.customer_lifetime_value(Shop(spark, root), as_of=as_of)
def cohort_retention(spark, root, as_of=analytics.LAST_DAY): return analytics.cohort_retention(Shop(spark, root), as_of=as_of)
def repeat_visit_rate_by_make(spark, root): return analytics.repeat_visit_rate_by_make(Shop(spark, root))
def part_price_outliers(spark, root): return analytics.part_price_outliers(Shop(spark, root))
def appointment_hour_profile(spark, root): return analytics.appointment_hour_profile(Shop(spark, root))
def customer_payer_owner_groups(spark, root): return analytics.customer_payer_owner_groups(Shop(spark, root))
def mechanic_crew_groups(spark, root): return analytics.mechanic_crew_groups(Shop(spark, root))
def approx_serviced_vehicles_by_month(spark, root):
    return analytics.approx_serviced_vehicles_by_month(Shop(spark, root))
def approx_turnaround_percentiles(spark, root): return analytics.approx_turnaround_percentiles(Shop(spark, root))
def approx_bill_quantiles(spark, root): return analytics.approx_bill_quantiles(Shop(spark, root))


def _part_issues(spark, root): return spark.read.parquet(table_path(root, "part_issues"))


def job_margins(spark, root): return operations.job_margins(Shop(spark, root), _part_issues(spark, root))
def job_part_kits(spark, root, one_in=500): return operations.job_part_kits(Shop(spark, root), _part_issues(spark, root), int(one_in))
def vehicle_service_books(spark, root): return operations.vehicle_service_books(Shop(spark, root), _part_issues(spark, root))
def appointment_outcomes(spark, root, days=7): return operations.appointment_outcomes(Shop(spark, root), days)
def mechanic_peak_jobs(spark, root): return operations.mechanic_peak_jobs(Shop(spark, root))


def predict_turnaround_days(spark, root, out: str | None = None):
    """Predicted days to finish for every open job; the held-out error of the
    model and of the median baseline are stored next to the predictions."""
    model = learn.fit_turnaround(Shop(spark, root))
    out = out or _work_dir(spark, "turnaround-model", root)
    metrics = spark.createDataFrame(
        [(model.feature or "none", model.heldout_mae, model.baseline_mae)],
        "feature string, heldout_mae double, baseline_mae double",
    )
    write_versioned(metrics, f"{out}/evaluation")
    stored = replace_table(model.predictions, f"{out}/predictions")
    model.release()
    return stored


def forecast_daily_appointments(spark, root, out: str | None = None):
    """Four-week daily appointment forecast; its error and the seasonal naive
    error (where actual counts exist) are stored next to it."""
    result = learn.forecast_appointments(Shop(spark, root))
    out = out or _work_dir(spark, "appointment-forecast", root)
    metrics = spark.createDataFrame(
        [(result.mae, result.seasonal_naive_mae)], "forecast_mae double, seasonal_naive_mae double"
    )
    write_versioned(metrics, f"{out}/evaluation")
    return replace_table(result.forecast, f"{out}/forecast")


def parts_reorder_forecast(spark, root, first_week="2023-11-06", weeks=8, out: str | None = None):
    """Weekly demand for parts per category; the error of the forecast and of last
    year's demand (where the actual demand is known) are stored next to it."""
    result = demand.forecast_parts(Shop(spark, root)["parts"], spark.read.parquet(table_path(root, "part_issues")), first_week, int(weeks))
    out = out or _work_dir(spark, "parts-forecast", root)
    stored = replace_table(result, f"{out}/forecast")
    write_versioned(demand.forecast_errors(stored), f"{out}/evaluation")
    return stored.drop("units")


def customer_phone_history(spark, root):
    shop = Shop(spark, root)
    return analytics.customer_phone_history(shop, shop.change_log())


# --- single-row updates and deletes ----------------------------------------

def set_customer_phone(spark, root, **values): return mutations.set_customer_phone(Shop(spark, root), **values).table
def rename_mechanic(spark, root, **values): return mutations.rename_mechanic(Shop(spark, root), **values).table
def complete_service(spark, root, **values): return mutations.complete_service(Shop(spark, root), **values).table
def discount_bill(spark, root, **values): return mutations.discount_bill(Shop(spark, root), **values).table
def reschedule_appointment(spark, root, **values): return mutations.reschedule_appointment(Shop(spark, root), **values).table
def set_vehicle_year(spark, root, **values): return mutations.set_vehicle_year(Shop(spark, root), **values).table
def set_part_price(spark, root, **values): return mutations.set_part_price(Shop(spark, root), **values).table
def delete_customer(spark, root, **values): return mutations.delete_customer(Shop(spark, root), **values).table
def delete_mechanic(spark, root, **values): return mutations.delete_mechanic(Shop(spark, root), **values).table
def delete_services_on(spark, root, **values): return mutations.delete_services_on(Shop(spark, root), **values).table
def delete_bills_by_amount(spark, root, **values): return mutations.delete_bills_by_amount(Shop(spark, root), **values).table
def delete_appointments_at(spark, root, **values): return mutations.delete_appointments_at(Shop(spark, root), **values).table
def delete_vehicles(spark, root, **values): return mutations.delete_vehicles(Shop(spark, root), **values).table
def delete_part(spark, root, **values): return mutations.delete_part(Shop(spark, root), **values).table


def run_shop_edits(spark, root, out: str | None = None, values: dict[str, dict] | None = None):
    """Store the conformed tables, run the fourteen edits on them in order, and tell what became of each.

    `values` gives an edit's key, date or value by the edit's name, for example
    `{"delete_customer": {"customer_id": "C-000000123"}}`.
    """
    tables = TableSet(spark, out or _work_dir(spark, "edited-tables", root))
    tables.replace(Shop(spark, root))
    return edits.run_edits(tables, edits.shop_edits(tables, values or {}))


def edit_stored_tables(spark, root, edit: str, **values):
    """Run one edit on the stored tables in the folder `root` and tell what became of it."""
    return edits.run_edits(TableSet(spark, root), [(edit, values)])


def archive_closed_jobs(spark, root, cutoff="2022-01-01", out: str | None = None):
    """Store the tables of repair jobs, and move those finished before `cutoff` to an archive beside them."""
    tables = TableSet(spark, out or _work_dir(spark, "archived-jobs", root))
    shop = Shop(spark, root)
    live = {name: shop[name] for name in archive.JOB_TABLES if name != "part_issues"}
    tables.replace(live | {"part_issues": archive.clean_issues(spark.read.parquet(table_path(root, "part_issues")))})
    return archive.archive_closed_jobs(tables, cutoff)


def anonymise_inactive_customers(spark, root, cutoff="2022-01-01", out: str | None = None):
    """Store the customers and the change log without the names and phones of customers not seen since `cutoff`."""
    shop = Shop(spark, root)
    store = TableSet(spark, out or _work_dir(spark, "anonymised", root))
    return privacy.anonymise_customers(store, shop, shop.change_log(), cutoff)


def insert_appointments_batch(spark, root):
    """Append two batches of the shop's own later appointments, all or nothing each.

    The stored table is every conformed appointment dated before 2023-07-01;
    batch A is the raw rows conformed into July-September 2023 whose customer
    is null or known, batch B the raw rows conformed into October 2023 or later.
    """
    shop = Shop(spark, root).persist("appointments", "customers")
    conformed = shop["appointments"]
    stored = conformed.filter(F.col("appt_date") < F.lit(dt.date(2023, 7, 1)))
    labelled = shop.conformed("appointments").labelled.persist()
    has_row = F.col("_status").isin("kept", "collapsed")
    raw_cols = [F.col(f"_raw.{c}").alias(c) for c in TABLES["appointments"].column_names]
    known = shop["customers"].select("customer_id", F.lit(True).alias("_known"))
    batch_a = (
        labelled.filter(has_row & F.col("appt_date").between(F.lit(dt.date(2023, 7, 1)), F.lit(dt.date(2023, 9, 30))))
        .join(known, "customer_id", "left")
        .filter(F.col("customer_id").isNull() | F.col("_known"))
        .select(*raw_cols)
    )
    batch_b = labelled.filter(has_row & (F.col("appt_date") >= F.lit(dt.date(2023, 10, 1)))).select(*raw_cols)
    try:
        after_a = mutations.insert_batch(stored, batch_a, "appointments", shop)
        after_b = mutations.insert_batch(after_a.table, batch_b, "appointments", shop)
        return replace_table(after_b.table, f"{_work_dir(spark, 'appointments-insert', root)}/table")
    finally:
        labelled.unpersist()
        shop.unpersist()


def insert_new_jobs(spark, root, since=dt.date(2023, 11, 1), strict_since=dt.date(2023, 12, 1), out: str | None = None):
    """Append the shop's own later repair jobs, which arrive without a status, in two batches.

    The first, from `since`, leaves the status out, so its jobs take the
    declared default.  The second, from `strict_since`, states a null status,
    which rejects it whole.  The reason is stored next to the table.
    """
    out = out or _work_dir(spark, "jobs-insert", root)
    shop = Shop(spark, root).persist("services")
    try:
        jobs, start = shop["services"], F.col("start_date")
        silent = jobs.filter((start >= F.lit(since)) & (start < F.lit(strict_since))).select("service_id", "start_date")
        stated = jobs.filter(start >= F.lit(strict_since)).select(
            "service_id", "start_date", F.lit(None).cast("string").alias("service_status"))
        stored = replace_table(jobs.filter(start < F.lit(since)), f"{out}/table")
        report = []
        for name, batch in (("without status", silent), ("null status", stated)):
            outcome = mutations.insert_batch(stored, batch, "services")
            report.append((name, outcome.applied, outcome.reason))
            if outcome.applied:
                stored = replace_table(outcome.table, f"{out}/table")
        write_versioned(spark.createDataFrame(report, "batch string, applied boolean, reason string"), f"{out}/report")
        return stored
    finally:
        shop.unpersist()


def _parents_first() -> list[str]:
    order: list[str] = []
    while len(order) < len(TABLES):
        order += [n for n, spec in TABLES.items() if n not in order and all(r.parent in order for r in spec.references)]
    return order


def insert_shop_batch(spark, root, ending: str = "7", out: str | None = None):
    """Append new rows to each of the eleven stored tables, parents before children.

    New are the rows whose key, or in link tables whose part or job, has this
    ending.  Those whose references are all stored by then form the first
    batch of a table, the others the second; a batch goes in whole or not at
    all.  The reasons for rejected batches are stored next to the tables.
    """
    out = out or _work_dir(spark, "shop-insert", root)
    shop, tables = Shop(spark, root), TableSet(spark, f"{out}/tables")
    stored: dict[str, DataFrame] = {}
    rows, report = [], []
    for name in _parents_first():
        spec = TABLES[name]
        key = spec.key or ("part_id" if name == "mechanic_uses" else "service_id")
        is_new = F.coalesce(F.col(key).endswith(ending), F.lit(False))
        marked = shop[name].withColumn("_new", is_new).withColumn("_known", F.lit(True))
        for ref in spec.references:
            parents = stored[ref.parent].select(F.col(ref.parent_column).alias(ref.column), F.lit(True).alias("_found"))
            marked = marked.join(parents, ref.column, "left").withColumn(
                "_known", F.col("_known") & (F.col(ref.column).isNull() | F.col("_found").isNotNull())).drop("_found")
        marked = marked.select(*spec.column_names, "_new", "_known").persist()
        tables.replace({name: marked.filter(~F.col("_new")).select(*spec.column_names)})
        sizes = {(r["_new"], r["_known"]): r["count"] for r in marked.groupBy("_new", "_known").count().collect()}
        before, rejected = sum(size for (new, _), size in sizes.items() if not new), 0
        for known in (True, False):
            batch = marked.filter(F.col("_new") & (F.col("_known") == known)).select(*reversed(spec.column_names))
            size = sizes.get((True, known), 0)
            if not size:
                continue
            outcome = mutations.insert_batch(tables[name], batch, name, stored)
            if outcome.applied:
                tables.append(name, outcome.added)
            else:
                rejected += size
                report.append((name, outcome.reason))
        marked.unpersist()
        stored[name] = tables[name]
        after = stored[name].count()
        rows.append((name, before, after - before, rejected, after))
    write_versioned(spark.createDataFrame(report, "table_name string, reason string"), f"{out}/rejected")
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, appended bigint, rejected bigint, rows_after bigint")


# --- change log ------------------------------------------------------------

def _merge(spark, root, table: str, out: str | None = None) -> DataFrame:
    """Merge the logged edits of one table; store the table and the skipped edits."""
    shop = Shop(spark, root).persist(table)
    try:
        merged = changelog_ops.merge_changes(shop, shop.change_log(), table)
        out = out or _work_dir(spark, f"merge-{table}", root)
        stored = replace_table(merged.table, f"{out}/table")
        write_versioned(merged.skipped, f"{out}/skipped")
        return stored
    finally:
        shop.unpersist()


def merge_customer_changes(spark, root): return _merge(spark, root, "customers")
def merge_mechanic_changes(spark, root): return _merge(spark, root, "mechanics")
def merge_bill_changes(spark, root): return _merge(spark, root, "bills")
def merge_appointment_changes(spark, root): return _merge(spark, root, "appointments")
def merge_vehicle_changes(spark, root): return _merge(spark, root, "vehicles")
def merge_part_changes(spark, root): return _merge(spark, root, "parts")
def merge_service_changes(spark, root): return _merge(spark, root, "services")


def service_status_as_of(spark, root, as_of: dt.datetime | None = None):
    shop = Shop(spark, root)
    as_of = as_of or dt.datetime(2022, 12, 31, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)
    return changelog_ops.service_status_as_of(shop, shop.change_log(), as_of)


def apply_change_log(spark, root, out: str | None = None):
    """Apply the whole log to the stored tables, switch all of them at once, and return one summary row per table.

    The edits that were skipped are stored beside the tables as `skipped_*`.
    """
    tables = TableSet(spark, out or _work_dir(spark, "logged-tables", root))
    shop = Shop(spark, root)
    tables.replace(shop)
    before = {name: tables[name] for name in shop}
    merges = changelog_ops.apply_change_log(before, shop.change_log())
    tables.replace({name: m.table for name, m in merges.items()} | {f"skipped_{name}": m.skipped for name, m in merges.items()})
    rows = [(name, before[name].count(), tables[name].count(), m.removed.count(), tables[f"skipped_{name}"].count())
            for name, m in merges.items()]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, rows_deleted bigint, changes_skipped bigint"
    )


def keep_reports_current(spark, root, out: str | None = None):
    """Payment, turnaround and part price reports after every month of the change log."""
    shop = Shop(spark, root)
    store = TableSet(spark, out or _work_dir(spark, "current-reports", root))
    current.start_reports(store, shop)
    return current.update_reports(store, shop.change_log())


# --- streams ---------------------------------------------------------------

def _arriving(root: str, table: str) -> str:
    """The table's file, or all files in its folder; written as a pattern, which streams accept for both."""
    return f"{root.rstrip('/')}/{table}.parque[t]"


def _stream_dirs(spark, job, root, table):
    folder = stream_folder(spark, _work_dir(spark, f"stream-{job}", root), _arriving(root, table))
    return f"{folder}/out", f"{folder}/checkpoint"


def stream_bills_ingest(spark, root):
    out, ckpt = _stream_dirs(spark, "bills", root, "bills")
    run_to_end(start_keyed_ingest(spark, _arriving(root, "bills"), "bills", out, ckpt))
    return typed_table(spark, out, BILLS)


def daily_revenue_totals() -> DailyTotals:
    """Revenue and bill count per payment day."""
    return DailyTotals(
        "payment_date",
        lambda: {"revenue": F.col("total_bill"), "bill_count": F.lit(1)},
        {"revenue": SUM_MONEY, "bill_count": "bigint"},
        "daily_revenue",
    )


def stream_daily_revenue(spark, root):
    out, ckpt = _stream_dirs(spark, "revenue-by-day", root, "bills")
    totals = daily_revenue_totals()
    run_to_end([start_daily_totals(spark, _arriving(root, "bills"), "bills", out, ckpt, totals)])
    table = daily_table(spark, out, totals)
    if table is None:
        return spark.createDataFrame([], "payment_date date, revenue decimal(17,2), bill_count bigint")
    return table.select("payment_date", "revenue", "bill_count")


def appointment_demand_totals() -> DailyTotals:
    """Appointments per day, and those of the walk-in account."""
    return DailyTotals(
        "appt_date",
        lambda: {
            "appointments": F.lit(1),
            "walk_in_appointments": F.when(F.col("customer_id") == WALK_IN_CUSTOMER, 1).otherwise(0),
        },
        {"appointments": "bigint", "walk_in_appointments": "bigint"},
        "daily_demand",
    )


def stream_appointment_demand(spark, root):
    out, ckpt = _stream_dirs(spark, "demand-by-day", root, "appointments")
    totals = appointment_demand_totals()
    run_to_end([start_daily_totals(spark, _arriving(root, "appointments"), "appointments", out, ckpt, totals)])
    table = daily_table(spark, out, totals)
    if table is None:
        return spark.createDataFrame([], "appt_date date, appointments bigint, walk_in_appointments bigint")
    return table.select("appt_date", "appointments", "walk_in_appointments")


def stream_change_log_dedupe(spark, root):
    out, ckpt = _stream_dirs(spark, "change-log", root, "change_log")
    run_to_end([stream_log.start_change_log_landing(spark, _arriving(root, "change_log"), out, ckpt)])
    return stream_log.landed_changes(spark, out)


def stream_service_status(spark, root):
    out, ckpt = _stream_dirs(spark, "service-status", root, "change_log")
    run_to_end([stream_log.start_service_status(spark, _arriving(root, "change_log"), out, ckpt)])
    return stream_log.service_status_table(spark, out)
