"""The nineteen shop reports.

Every report takes a mapping of table name to *conformed* DataFrame (see
`wrenchbay.plans.shop.Shop`) and returns a lazy, sorted DataFrame.  Labels
that the shop types in several cases (make, part category, payment type) are
grouped ignoring case and shown in lower case.  Text comparisons of status
values ignore case, because the forms store `Complete` and users ask for
`complete`.

Scale notes, shared by all reports:

* Aggregations run partial (map-side) then final, so a label or key holding a
  third of the rows is combined before it is shuffled.
* Where a join only feeds a sum, the sum is taken first, per join key, and
  the much smaller result is joined (revenue_by_make, mechanic_parts_spend).
* No join carries a broadcast hint on a data side.  Adaptive execution turns
  a join into a broadcast once the real size of a side is known to be small.
  Where a hot key (the walk-in account, busy mechanics) meets a lookup side,
  adaptive execution splits the hot key's rows over tasks.
* Joins that several reports start from are in `SHARED_JOINS`; a run of all
  reports makes each of them once.
* Where a report repeats equal rows, they are sorted as one row with a count
  and written out in full afterwards.
* Reports that list rows end in a global sort; ties are broken by the other
  output columns so that reruns give the same order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchbay.functions import equals_ignore_case, parse_number, whole_days

Tables = Mapping[str, DataFrame]

SUM_MONEY = "decimal(17,2)"
COMPLETE = "complete"
# The shop's own spelling of an open job, kept as the default status.
OPEN = "incomeplete"


def _avg(c) -> F.Column:
    """Mean of decimal values as double: their exact sum divided by their number."""
    return F.sum(c).cast("double") / F.count(c)


def _mechanic_customers(t: Tables) -> DataFrame:
    """Each mechanic with the customer tied to it (by the mechanic's customer_id)."""
    mech = t["mechanics"].select("mechanic_id", "mechanic_name", "customer_id")
    cust = t["customers"].select("customer_id", "customer_name")
    return mech.join(cust, "customer_id")


def _join_part_uses(t: Tables) -> DataFrame:
    """Each part use with its mechanic and what the part is."""
    parts = t["parts"].select("part_id", "part_category", "part_quantity", "purchase_price")
    return t["mechanic_uses"].join(parts, "part_id").drop("part_id")


def _join_job_mechanics(t: Tables) -> DataFrame:
    """Each repair job once per mechanic who worked it."""
    return t["mechanic_performs"].join(t["services"], "service_id").drop("service_id")


def _join_vehicle_jobs(t: Tables) -> DataFrame:
    """One row per vehicle link of a complete job, with its make and days."""
    jobs = t["services"].filter(equals_ignore_case("service_status", COMPLETE))
    return (
        t["vehicle_receives"]
        .join(jobs.select("service_id", whole_days("finish_date", "start_date").alias("days")), "service_id")
        .join(t["vehicles"].select("vin", "make"), "vin")
        .select(F.lower("make").alias("make"), "days")
    )


def _join_owner_bills(t: Tables) -> DataFrame:
    """Each mechanic with every bill of the customer tied to it."""
    return _mechanic_customers(t).join(t["bills"].select("customer_id", "total_bill"), "customer_id")


# Joins that more than one report starts from.
SHARED_JOINS = {
    "part_uses": _join_part_uses,
    "job_mechanics": _join_job_mechanics,
    "vehicle_jobs": _join_vehicle_jobs,
    "owner_bills": _join_owner_bills,
}


def _shared(t: Tables, name: str) -> DataFrame:
    """A shared join: the one kept among the tables, else made here."""
    return t[name] if name in t else SHARED_JOINS[name](t)


def mechanic_parts_spend(t: Tables) -> DataFrame:
    """Quantity and price of parts drawn, per mechanic name and part category.

    The uses-to-parts join is summed per (mechanic_id, category) before the
    mechanic names are attached, so the skewed mechanic key is combined
    map-side and the name join sees one row per mechanic and category.
    """
    per_mechanic = (
        _shared(t, "part_uses")
        .groupBy("mechanic_id", F.lower("part_category").alias("part_category"))
        .agg(F.sum(parse_number("part_quantity")).alias("qty"), F.sum("purchase_price").alias("cost"))
    )
    mech = t["mechanics"].select("mechanic_id", "mechanic_name")
    return (
        per_mechanic.join(mech, "mechanic_id")
        .groupBy("mechanic_name", "part_category")
        .agg(
            F.sum("qty").alias("total_quantity"),
            F.sum("cost").cast(SUM_MONEY).alias("total_cost"),
        )
        .orderBy(F.desc_nulls_last("total_quantity"), "part_category", "mechanic_name")
    )


def category_avg_price(t: Tables) -> DataFrame:
    """Mean purchase price per part category."""
    return (
        t["parts"]
        .groupBy(F.lower("part_category").alias("part_category"))
        .agg(_avg("purchase_price").alias("avg_price"))
        .orderBy(F.desc_nulls_last("avg_price"), "part_category")
    )


def category_avg_price_quantity(t: Tables) -> DataFrame:
    """Mean price and mean quantity per part category, each over its own values."""
    return (
        t["parts"]
        .groupBy(F.lower("part_category").alias("part_category"))
        .agg(
            _avg("purchase_price").alias("avg_price"),
            F.avg(parse_number("part_quantity")).alias("avg_quantity"),
        )
        .orderBy(F.desc_nulls_last("avg_price"), "part_category")
    )


def category_usage(t: Tables) -> DataFrame:
    """Parts purchases (rows) per part category."""
    return (
        t["parts"]
        .groupBy(F.lower("part_category").alias("part_category"))
        .agg(F.count(F.lit(1)).alias("part_count"))
        .orderBy(F.desc("part_count"), "part_category")
    )


def _jobs_with_mechanic_customer(t: Tables, status: str) -> DataFrame:
    links = _shared(t, "job_mechanics").filter(equals_ignore_case("service_status", status))
    # A few mechanics work most jobs: their rows are spread over tasks.
    return links.join(_mechanic_customers(t), "mechanic_id")


def open_services(t: Tables, status: str = OPEN) -> DataFrame:
    """Jobs in `status` with each mechanic and the mechanic's own customer."""
    return (
        _jobs_with_mechanic_customer(t, status)
        .select("mechanic_name", "customer_name", "start_date", "service_status")
        .orderBy("start_date", "mechanic_name", "customer_name", "service_status")
    )


def avg_turnaround(t: Tables) -> DataFrame:
    """Mean days from start to finish over complete jobs, per vehicle link."""
    return _shared(t, "vehicle_jobs").agg(F.avg("days").alias("avg_days"))


def turnaround_by_make(t: Tables) -> DataFrame:
    """Mean days to complete a job, per vehicle make."""
    return (
        _shared(t, "vehicle_jobs")
        .groupBy("make")
        .agg(F.avg("days").alias("avg_days"))
        .orderBy(F.desc_nulls_last("avg_days"), "make")
    )


def _usage_combinations(t: Tables, of_part: list[str], of_vehicle: list[str]) -> DataFrame:
    """Every (part use, vehicle, bill) of the customer tied to the mechanic.

    Vehicles and bills are not matched to each other; the fan-out is the
    report's meaning.  Uses and vehicles that are equal in the named columns
    are one row, and `copies` tells how many combinations a row stands for.
    """
    vehicles = t["vehicles"].groupBy("customer_id", *of_vehicle).agg(F.count(F.lit(1)).alias("vehicles"))
    uses = _shared(t, "part_uses").groupBy("mechanic_id", *of_part).agg(F.count(F.lit(1)).alias("uses"))
    combos = _shared(t, "owner_bills").join(vehicles, "customer_id")
    return uses.join(combos, "mechanic_id").withColumn("copies", (F.col("uses") * F.col("vehicles")).cast("int"))


def _all_copies(rows: DataFrame) -> DataFrame:
    """Each row `copies` times, in the same order."""
    return rows.withColumn("copies", F.explode(F.expr("array_repeat(true, copies)"))).drop("copies")


def parts_usage_detail(t: Tables) -> DataFrame:
    """Each part use with its mechanic and the mechanic's customer's vehicles and bills."""
    return _all_copies(
        _usage_combinations(t, ["part_category", "part_quantity"], ["make"])
        .select("mechanic_name", "part_category", "part_quantity", "make", "customer_name", "total_bill", "copies")
        .orderBy(
            F.desc("total_bill"), "mechanic_name", "part_category", "part_quantity", "make", "customer_name"
        )
    )


def service_margin(t: Tables) -> DataFrame:
    """Bill total minus part price over the parts_usage_detail combinations."""
    margin = (F.col("total_bill") - F.col("purchase_price")).cast("decimal(8,2)")
    return _all_copies(
        _usage_combinations(t, ["purchase_price"], [])
        .select("purchase_price", "total_bill", margin.alias("margin"), "copies")
        .orderBy(F.desc_nulls_last("margin"), F.desc("total_bill"), "purchase_price")
    )


def make_frequency(t: Tables) -> DataFrame:
    """Vehicles per make."""
    return (
        t["vehicles"]
        .groupBy(F.lower("make").alias("make"))
        .agg(F.count(F.lit(1)).alias("vehicle_count"))
        .orderBy(F.desc("vehicle_count"), "make")
    )


def revenue_by_make(t: Tables) -> DataFrame:
    """Sum of bills per make, pairing each customer's vehicles with its bills.

    A customer with two vehicles has each bill counted once per vehicle.  The
    bills are summed per customer first (map-side combine absorbs the walk-in
    account), so the join to vehicles is one row per customer.
    """
    per_customer = t["bills"].groupBy("customer_id").agg(F.sum("total_bill").alias("billed"))
    customers = t["customers"].select("customer_id")
    return (
        t["vehicles"]
        .select("customer_id", F.lower("make").alias("make"))
        .join(customers, "customer_id")
        .join(per_customer, "customer_id")
        .groupBy("make")
        .agg(F.sum("billed").cast(SUM_MONEY).alias("total_billed"))
        .orderBy(F.desc_nulls_last("total_billed"), "make")
    )


def category_spend(t: Tables) -> DataFrame:
    """Total purchase price per part category (never times quantity)."""
    return (
        t["parts"]
        .groupBy(F.lower("part_category").alias("part_category"))
        .agg(F.sum("purchase_price").cast(SUM_MONEY).alias("total_cost"))
        .orderBy(F.desc_nulls_last("total_cost"), "part_category")
    )


def completed_services(t: Tables) -> DataFrame:
    """Complete jobs with mechanic, the mechanic's customer, dates and days taken."""
    return (
        _jobs_with_mechanic_customer(t, COMPLETE)
        .select(
            "mechanic_name",
            "customer_name",
            "service_status",
            "start_date",
            "finish_date",
            whole_days("finish_date", "start_date").alias("days_to_complete"),
        )
        .orderBy("start_date", "finish_date", "mechanic_name", "customer_name")
    )


def payment_mix(t: Tables) -> DataFrame:
    """Total amount and number of bills per payment type."""
    return (
        t["bills"]
        .groupBy(F.lower("payment_type").alias("payment_type"))
        .agg(
            F.sum("total_bill").cast(SUM_MONEY).alias("total_amount"),
            F.count(F.lit(1)).alias("payment_count"),
        )
        .orderBy(F.desc_nulls_last("total_amount"), "payment_type")
    )


def _day(value: str | dt.date) -> F.Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def appointment_schedule(t: Tables, start: str = "2021-01-01", end: str = "2021-04-30") -> DataFrame:
    """Appointments in [start, end] with the customer's phone and each vehicle."""
    appts = t["appointments"].filter(F.col("appt_date").between(_day(start), _day(end)))
    customers = t["customers"].select("customer_id", "customer_name", "telephone_number")
    vehicles = t["vehicles"].select("customer_id", "make", "model", "year")
    owners = customers.join(vehicles, "customer_id")
    # The walk-in account's many appointments are spread over tasks.
    return (
        appts.select("customer_id", "appt_date").join(owners, "customer_id")
        .select("appt_date", "customer_name", "telephone_number", "make", "model", "year")
        .orderBy("appt_date", "customer_name", "make", "model", "year")
    )


def large_bills(t: Tables, minimum: str | Decimal = "500.00") -> DataFrame:
    """Bills of at least `minimum`, largest first."""
    return (
        t["bills"]
        .filter(F.col("total_bill") >= F.lit(Decimal(str(minimum))))
        .select("payment_type", "total_bill")
        .orderBy(F.desc("total_bill"), "payment_type")
    )


def appointments_between(t: Tables, start: str = "2021-08-01", end: str = "2021-12-07") -> DataFrame:
    """All appointments dated in [start, end], earliest first."""
    return (
        t["appointments"]
        .filter(F.col("appt_date").between(_day(start), _day(end)))
        .select("appt_number", "customer_id", "appt_date", "appt_time")
        .orderBy("appt_date", "appt_number")
    )


def vehicles_by_make_year(
    t: Tables, after: int = 2000, recent_make: str = "Honda", any_year_make: str = "Toyota"
) -> DataFrame:
    """(year > after AND make = recent_make) OR make = any_year_make."""
    recent = (parse_number("year") > F.lit(float(after))) & equals_ignore_case("make", recent_make)
    keep = recent | equals_ignore_case("make", any_year_make)
    return t["vehicles"].filter(keep).select("make", "year").orderBy("year", "make")


def appointments_after(t: Tables, after: str = "2021-08-01") -> DataFrame:
    """Appointments strictly after `after` with the customer's name, latest first."""
    appts = t["appointments"].filter(F.col("appt_date") > _day(after)).select("customer_id", "appt_date")
    customers = t["customers"].select("customer_id", "customer_name")
    return (
        appts.join(customers, "customer_id")
        .select("appt_date", "customer_name")
        .orderBy(F.desc("appt_date"), "customer_name")
    )


# Name -> report with default parameters, in the order the shop lists them.
REPORTS = {
    "mechanic_parts_spend": mechanic_parts_spend,
    "category_avg_price": category_avg_price,
    "category_avg_price_quantity": category_avg_price_quantity,
    "category_usage": category_usage,
    "open_services": open_services,
    "avg_turnaround": avg_turnaround,
    "parts_usage_detail": parts_usage_detail,
    "service_margin": service_margin,
    "turnaround_by_make": turnaround_by_make,
    "make_frequency": make_frequency,
    "revenue_by_make": revenue_by_make,
    "category_spend": category_spend,
    "completed_services": completed_services,
    "payment_mix": payment_mix,
    "appointment_schedule": appointment_schedule,
    "large_bills": large_bills,
    "appointments_between": appointments_between,
    "vehicles_by_make_year": vehicles_by_make_year,
    "appointments_after": appointments_after,
}
