"""Stored results: publishing, failed checks, inserts into link tables, and streams over growing tables."""

import shutil

import pytest

from wrenchbay import jobs
from wrenchbay.operators import mutations
from wrenchbay.operators.integrity import ConstraintViolation
from wrenchbay.plans import reports
from wrenchbay.plans.shop import Shop
from wrenchbay.sources.raw import read_raw
from wrenchbay.sources.store import read_current


def test_summary_is_stored_when_a_limit_is_exceeded(spark, data_dir, tmp_path):
    with pytest.raises(ConstraintViolation):
        jobs.validate_shop_tables(spark, f"{data_dir}/sf0.001", max_violations=0, out=str(tmp_path / "v"))
    assert read_current(spark, str(tmp_path / "v")).filter("violations > 0").count() > 0


def test_mean_price_is_not_rounded(spark):
    parts = spark.sql("SELECT 'Oil' AS part_category, CAST(p AS decimal(7,2)) AS purchase_price FROM VALUES (0.01), (0.01), (0.02) AS t(p)")
    row = reports.category_avg_price({"parts": parts}).first()
    assert row.avg_price == pytest.approx(0.04 / 3, abs=1e-15)


def test_null_make_matches_no_vehicle(spark, data_dir):
    shop = Shop(spark, f"{data_dir}/sf0.001")
    assert mutations.delete_vehicles(shop, make=None).table.count() == shop["vehicles"].count()


def test_link_rows_are_inserted_with_repeats(spark, data_dir):
    shop = Shop(spark, f"{data_dir}/sf0.001")
    stored = shop["service_cost"]
    known = {"services": shop["services"], "bills": shop["bills"]}
    row = (shop["services"].first().service_id, shop["bills"].first().bill_number)
    batch = spark.createDataFrame([row, row], "service_id string, bill_number string")
    done = mutations.insert_batch(stored, batch, "service_cost", known)
    assert done.table.count() == stored.count() + 2
    unknown = spark.createDataFrame([("S-X", row[1])], "service_id string, bill_number string")
    assert mutations.insert_batch(stored, unknown, "service_cost", known).table.count() == stored.count()


@pytest.mark.parametrize("stream, batch", [("stream_bills_ingest", "conform_bills")])
def test_stream_over_a_folder_that_grows(spark, data_dir, tmp_path, stream, batch):
    whole = f"{data_dir}/sf0.001/bills.parquet"
    parts = tmp_path / "parts"
    spark.read.parquet(whole).repartition(2).write.parquet(str(parts))
    first, second = sorted(parts.glob("*.parquet"))
    table = tmp_path / "export" / "bills.parquet"
    table.mkdir(parents=True)
    for part in (first, second):
        shutil.copy(part, table)
        got = getattr(jobs, stream)(spark, str(tmp_path / "export"))
        expected = getattr(jobs, batch)(spark, str(tmp_path / "export"))
        assert got.count() == expected.count() > 0 and got.exceptAll(expected.select(got.columns)).count() == 0


def test_tasks_stay_small_unless_the_session_says_otherwise(spark, data_dir):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    fresh, chosen = spark.newSession(), spark.newSession()
    chosen.conf.set(size, "32MB")
    for session, want in ((fresh, "8MB"), (chosen, "32MB")):
        read_raw(session, f"{data_dir}/sf0.001", "bills")
        assert session.conf.get(size) == want


def test_files_are_read_in_small_parts_unless_the_session_says_otherwise(spark, data_dir):
    size = "spark.sql.files.maxPartitionBytes"
    fresh, chosen = spark.newSession(), spark.newSession()
    chosen.conf.set(size, "64MB")
    for session, want in ((fresh, "16MB"), (chosen, "64MB")):
        read_raw(session, f"{data_dir}/sf0.001", "bills")
        assert session.conf.get(size) == want
