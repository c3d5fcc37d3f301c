"""Edge cases on small tables built here (all names and numbers are made up)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wrenchbay.operators import integrity, mutations
from wrenchbay.operators.conform import conform, label_rows
from wrenchbay.plans import reports
from wrenchbay.schema import TABLES

D = Decimal

RAW = {
    "customers": [
        ("C-1", "Ana O'Neil", "(555) 1000001"),
        ("C-2", "Bo Åkesson", None),
        ("C-3", "Cy Dürr", "(555) 1000003"),
        ("C-3", "Cy Dürr", "(555) 1000003"),          # exact repeat: collapses
        ("C-4", "Di One", "(555) 1000004"),
        ("C-4", "Di Two", "(555) 1000004"),           # disagreeing versions: quarantined
        ("C-5", None, None),                          # required name missing
        ("C-6", "A name far longer than twenty", None),
        ("C-7", "Ed Free", None),                     # no rows refer to it
    ],
    "vehicles": [
        ("V1", "C-1", "Toyota", "Corolla", "1995"),
        ("V2", "C-1", "HONDA", "Civic", "2010"),
        ("V3", "C-2", "Honda", "Fit", None),
        ("V4", "C-2", "toyota ", "Yaris", None),
        ("V5", "c-3", "Honda", "Jazz", "20O5"),
        ("V6", "C-99", "Ford", "Ka", "2001"),         # orphan owner
    ],
    "appointments": [
        ("A1", "C-1 ", "2021/08/01", "4:42 PM"),      # padded key, boundary date
        ("A2", "C-2", "2021-08-02", "4:42 pm"),
        ("A3", "C-3", "2021/02/30", "9:00 AM"),       # not a real day
        ("A4", "C-3", "2021-03-15", "9:00 AM"),
        ("A5", None, "2021-09-01", "10:00 AM"),
    ],
    "services": [
        ("S1", "2021/01/25", "2021/01/25", "Complete"),    # same day
        ("S2", "2021-01-25", None, "Incomeplete"),
        ("S3", "2021-02-01", "2021-02-05", "COMPLETE "),
        ("S4", "2021-02-01", None, "Incomplete"),          # a different word
        ("S5", "2021-03-01", "2021-02-27", "complete"),    # finish before start
    ],
    "bills": [
        ("B1", "C-1", "2021/01/25", "Cash", D("1444.12")),
        ("B2", "C-1", "2021/02/05", "CARD", D("500.00")),
        ("B3", "C-2", "2021/02/06", "card", D("40.41")),
        ("B4", "C-3", "2021/02/07", "cash", D("120000.00")),   # too large
    ],
    "service_cost": [("S1", "B1"), ("S1", "B1"), ("S3", "B2"), (None, "B3")],
    "vehicle_receives": [("v1", "S1"), ("V2", "S3"), ("V3", "S5"), ("V3 ", "S5"), ("V9", "S2")],
    "mechanics": [
        ("M1", "C-1", "Max Held", "(555) 2000001"),
        ("M2", "C-2", "Max Held", "(555) 2000002"),
        ("M3", None, "Sol Ray", "(555) 2000002"),
        ("M4", "C-7", "Ida Free", "(555) 2000004"),
    ],
    "parts": [
        ("P1", "Brakes", "2", "100.50"),
        ("P2", "brakes ", "two", None),
        ("P3", "Filters", "1.5", "$45.10"),      # invalid price: quarantined
        ("P4", "Filters", "3", "20.00"),
    ],
    "mechanic_uses": [("M1", "P1"), ("M1", "P1"), ("M2", "P2"), ("M1", "P4"), ("M9", "P1")],
    "mechanic_performs": [("M1", "S1"), ("M2", "S2"), ("M3", "S3"), ("M1", "S5")],
}


@pytest.fixture(scope="module")
def raw(spark):
    return {name: spark.createDataFrame(rows, TABLES[name].raw_schema) for name, rows in RAW.items()}


@pytest.fixture(scope="module")
def t(raw):
    return {name: conform(df, TABLES[name]).kept for name, df in raw.items()}


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_conform_collapses_repeats_and_quarantines_conflicts(raw, t):
    assert sorted(r[0] for r in rows(t["customers"])) == ["C-1", "C-2", "C-3", "C-7"]
    labelled = label_rows(raw["customers"], TABLES["customers"])
    status = {(r.customer_id, r._status) for r in labelled.collect()}
    assert ("C-4", "conflict") in status and ("C-3", "collapsed") in status
    assert ("C-5", "invalid") in status and ("C-6", "invalid") in status
    assert rows(t["customers"].filter("customer_id = 'C-2'")) == [("C-2", "Bo Åkesson", None)]


def test_conform_parses_dates_and_prices(t):
    appts = {r.appt_number: r.appt_date for r in t["appointments"].collect()}
    assert appts["A1"] == dt.date(2021, 8, 1) and "A3" not in appts
    parts = {r.part_id: r.purchase_price for r in t["parts"].collect()}
    assert parts == {"P1": D("100.50"), "P2": None, "P4": D("20.00")}
    assert {r.bill_number for r in t["bills"].collect()} == {"B1", "B2", "B3"}


def test_padded_foreign_key_joins(t):
    sched = rows(reports.appointments_after(t, after="2021-07-31"))
    assert (dt.date(2021, 8, 1), "Ana O'Neil") in sched


def test_boundary_dates(t):
    between = {r.appt_number for r in reports.appointments_between(t).collect()}
    after = {r.customer_name for r in reports.appointments_after(t).collect()}
    assert "A1" in between and "Ana O'Neil" not in after and "Bo Åkesson" in after


def test_status_ignores_case_and_keeps_spelling(t):
    done = rows(reports.completed_services(t))
    assert {r[2] for r in done} == {"Complete", "complete"}
    assert {r[5] for r in done} == {0, -2}
    assert [r[3] for r in rows(reports.open_services(t))] == ["Incomeplete"]


def test_turnaround_counts_each_link(t):
    # S1 (0 days, via v1), S3 (4 days, via V2), S5 (-2 days, via V3 twice)
    assert rows(reports.avg_turnaround(t)) == [(0.0,)]
    by_make = dict(rows(reports.turnaround_by_make(t)))
    assert by_make == {"toyota": 0.0, "honda": 0.0}


def test_fan_out_and_null_prices(t):
    revenue = dict(rows(reports.revenue_by_make(t)))
    # C-1 owns a Toyota and a Honda and paid 1444.12 + 500.00; C-2 owns two and paid 40.41.
    assert revenue == {"toyota": D("1984.53"), "honda": D("1984.53")}
    spend = dict(rows(reports.category_spend(t)))
    assert spend == {"brakes": D("100.50"), "filters": D("20.00")}
    margins = [r[2] for r in rows(reports.service_margin(t))]
    assert margins[-1] is None or all(m is not None for m in margins)


def test_mechanic_names_merge(t):
    spend = {(r[0], r[1]): (r[2], r[3]) for r in rows(reports.mechanic_parts_spend(t))}
    assert spend[("Max Held", "brakes")] == (4.0, D("201.00"))
    assert spend[("Max Held", "filters")] == (3.0, D("20.00"))


def test_make_year_precedence(t):
    got = rows(reports.vehicles_by_make_year(t))
    assert sorted(got, key=str) == sorted([("Toyota", "1995"), ("HONDA", "2010"), ("toyota", None)], key=str)


def test_large_bills_includes_minimum(t):
    assert rows(reports.large_bills(t)) == [("Cash", D("1444.12")), ("CARD", D("500.00"))]


def test_updates(t):
    same = mutations.set_vehicle_year(t, "v1", "1995")
    assert same.applied and rows(same.table.filter("vin = 'V1'")) == [("V1", "C-1", "Toyota", "Corolla", "1995")]
    refused = mutations.set_customer_phone(t, "C-1", "(555) 1000001 ext 9")
    assert not refused.applied
    renamed = mutations.rename_mechanic(t, "(555) 2000002", "Kai Nu")
    assert {r.mechanic_id for r in renamed.table.filter("mechanic_name = 'Kai Nu'").collect()} == {"M2", "M3"}
    assert not mutations.complete_service(t, "S2", "2021/02/30").applied
    done = mutations.complete_service(t, " s2 ", "2021/02/01").table.filter("service_id = 'S2'").first()
    assert (done.service_status, done.finish_date) == ("Complete", dt.date(2021, 2, 1))
    bill = mutations.discount_bill(t, "B1", "0.80").table.filter("bill_number = 'B1'").first()
    assert bill.total_bill == D("1155.30")
    assert not mutations.set_part_price(t, "P1", "1,250.00").applied
    assert mutations.set_part_price(t, "P1", None).table.filter("part_id = 'P1'").first().purchase_price is None


def test_deletes(t):
    blocked = mutations.delete_customer(t, "C-1")
    assert not blocked.applied and blocked.details["appointments"] == 1
    assert blocked.table.count() == t["customers"].count()
    gone = mutations.delete_customer(t, "c-7 ")
    assert not gone.applied and gone.details == {"mechanics": 1}
    assert mutations.delete_mechanic(t, "M4").applied
    assert mutations.delete_appointments_at(t, "4:42 PM").table.count() == t["appointments"].count() - 2
    assert not mutations.delete_bills_by_amount(t, "500.00").applied
    assert mutations.delete_bills_by_amount(t, "40.41").table.count() == t["bills"].count()  # B3 is linked
    assert not mutations.delete_services_on(t, "2021-01-25").applied
    assert mutations.delete_part(t, "P3").applied


def test_insert_batch(spark, t):
    stored = t["appointments"]
    good = spark.createDataFrame([("9:30 AM", "2021-10-01", "C-2", "A9"), ("9:30 AM", "2021-10-01", "C-2", "A9")],
                                 "appt_time string, appt_date string, customer_id string, appt_number string")
    added = mutations.insert_batch(stored, good, "appointments", t)
    assert added.applied and added.table.count() == stored.count() + 1
    bad = spark.createDataFrame([("A8", "C-404", "2021-10-01", "9:30 AM")], TABLES["appointments"].raw_schema)
    refused = mutations.insert_batch(stored, bad, "appointments", t)
    assert not refused.applied and refused.table.count() == stored.count()
    again = mutations.insert_batch(stored, spark.createDataFrame([("A1", "C-2", "2021-10-01", "9:30 AM")],
                                   TABLES["appointments"].raw_schema), "appointments", t)
    assert not again.applied


def test_constraint_checks(raw):
    pk = {(r.table_name, r.key_value): (r.row_count, r.distinct_rows) for r in integrity.check_primary_keys(raw).collect()}
    assert pk == {("customers", "C-3"): (2, 1), ("customers", "C-4"): (2, 2)}
    fk = {(r.child_table, r.child_column, r.key_value): r.orphan_rows for r in integrity.check_foreign_keys(raw).collect()}
    assert fk == {("vehicles", "customer_id", "C-99"): 1, ("vehicle_receives", "vin", "V9"): 1,
                  ("mechanic_uses", "mechanic_id", "M9"): 1}
    nn = {(r.table_name, r.column_name): r.null_count for r in integrity.check_not_null(raw).collect()}
    assert nn[("customers", "customer_name")] == 1 and nn[("parts", "part_quantity")] == 0
    types = {(r.table_name, r.column_name, r.problem, r.value): r.bad_rows
             for r in integrity.check_types(raw).collect()}
    assert types == {
        ("customers", "customer_name", "too_long", "A name far longer than twenty"): 1,
        ("appointments", "appt_date", "unparsable", "2021/02/30"): 1,
        ("bills", "total_bill", "out_of_range", "120000.00"): 1,
        ("parts", "purchase_price", "unparsable", "$45.10"): 1,
    }
    summary = integrity.validate_shop_tables(raw)
    assert summary.filter((F.col("rule") == "primary_key") & (F.col("table_name") == "customers")).first().violations == 2
    with pytest.raises(integrity.ConstraintViolation):
        integrity.validate_shop_tables(raw, max_violations=0)


def test_omitted_status_takes_default_but_null_does_not(spark, t):
    omitted = spark.createDataFrame([("S9", "2021-05-01", None)], "service_id string, start_date string, finish_date string")
    added = mutations.insert_batch(t["services"], omitted, "services")
    assert added.applied
    assert added.table.filter("service_id = 'S9'").first().service_status == "incomeplete"
    explicit = spark.createDataFrame([("S8", "2021-05-01", None, None)], TABLES["services"].raw_schema)
    assert not mutations.insert_batch(t["services"], explicit, "services").applied
