"""Margins, no-shows, staffing peaks and inserts, compared with SQL over the same tables."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from wrenchbay import jobs
from wrenchbay.plans import operations_sql, privacy_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.job_margins, operations_sql.JOB_MARGINS_SQL),
    (jobs.appointment_outcomes, operations_sql.APPOINTMENT_OUTCOMES_SQL),
    (jobs.mechanic_peak_jobs, operations_sql.MECHANIC_PEAK_JOBS_SQL),
    (jobs.job_part_kits, operations_sql.JOB_PART_KITS_SQL),
    (jobs.vehicle_service_books, operations_sql.VEHICLE_SERVICE_BOOKS_SQL),
    (jobs.anonymise_inactive_customers, privacy_sql.ANONYMISE_INACTIVE_CUSTOMERS_SQL),
])
def test_report_equals_sql(spark, data_dir, folder, job, sql):
    root = f"{data_dir}/{folder}"
    assert assert_same_rows(job(spark, root), duck(root), sql) > 0


def test_new_jobs_take_the_default_status(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    got = {r.service_id: r for r in jobs.insert_new_jobs(spark, root, out=str(tmp_path)).collect()}
    want = [r for r in jobs.conform_services(spark, root).collect() if r.start_date.isoformat() < "2023-12-01"]
    assert len(got) == len(want)
    for r in want:
        if r.start_date.isoformat() < "2023-11-01":
            assert got[r.service_id] == r
        else:
            assert (got[r.service_id].finish_date, got[r.service_id].service_status) == (None, "incomeplete")


def test_batches_for_all_tables(spark, data_dir, tmp_path, monkeypatch):
    root = f"{data_dir}/sf0.001"
    frame, counted = type(spark.range(0)), []
    with monkeypatch.context() as patched:
        count = frame.count
        patched.setattr(frame, "count", lambda self: counted.append(self) or count(self))
        got = {r.table_name: r for r in jobs.insert_shop_batch(spark, root, out=str(tmp_path)).collect()}
    assert len(got) == 11
    # Each table is read back once, when all its batches are in; other counts are of keys alone.
    assert len([df for df in counted if len(df.columns) > 1]) == 11
    for name, r in got.items():
        rows = getattr(jobs, f"conform_{name}")(spark, root)
        assert r.rows_before + r.appended + r.rejected == rows.count()
        assert r.rows_after == r.rows_before + r.appended
        # Every stored row is written once, however many batches follow it.
        assert spark.read.parquet(f"{tmp_path}/tables/{name}/*").count() == r.rows_after
    # Customers refer to nothing, so all new ones go in.
    new = jobs.conform_customers(spark, root).filter(F.col("customer_id").endswith("7")).count()
    assert (got["customers"].appended, got["customers"].rejected) == (new, 0)
