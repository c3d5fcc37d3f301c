"""Further reports of the shop's data: revenue, workload, follow-ups, grouping.

Like `wrenchbay.plans.reports`, each function takes the conformed tables and
returns a lazy DataFrame.  Where a per-customer history is involved (the
walk-in account holds a tenth of all appointments and bills), the skew-safe
operators of `wrenchbay.operators.sequence` and `.ranking` are used instead
of one window per customer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wrenchbay.functions import equals_ignore_case, hour_of_day, iso_weekday, whole_days
from wrenchbay.operators.changes import changes_for, editable_columns
from wrenchbay.operators.graph import connected_components, star_edges
from wrenchbay.operators.ranking import top_k_per_group
from wrenchbay.operators.sequence import with_neighbour
from wrenchbay.operators.stats import exact_median

Tables = Mapping[str, DataFrame]

SUM_MONEY = "decimal(17,2)"
FIRST_DAY = dt.date(2020, 1, 1)
LAST_DAY = dt.date(2023, 12, 31)


def _bills_per_customer(t: Tables) -> DataFrame:
    """Bill count, total and payment-day range per customer_id (map-side combined)."""
    return (
        t["bills"]
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("bill_count"),
            F.sum("total_bill").cast(SUM_MONEY).alias("total_billed"),
            F.min("payment_date").alias("first_payment"),
            F.max("payment_date").alias("last_payment"),
        )
    )


def customer_revenue_summary(t: Tables) -> DataFrame:
    """Per customer with bills: count, total, average, first and last payment day."""
    customers = t["customers"].select("customer_id", "customer_name")
    return customers.join(_bills_per_customer(t), "customer_id").select(
        "customer_id",
        "customer_name",
        "bill_count",
        "total_billed",
        (F.col("total_billed").cast("double") / F.col("bill_count")).alias("avg_bill"),
        "first_payment",
        "last_payment",
    )


def top_customers_by_revenue(t: Tables, k: int = 20) -> DataFrame:
    """The k customers who paid the most; ties by customer_id.

    The global top k is a `TakeOrderedAndProject` (a per-partition top k,
    then a merge), so no task sorts more than its own partition.
    """
    customers = t["customers"].select("customer_id", "customer_name")
    ranked = (
        customers.join(_bills_per_customer(t), "customer_id")
        .orderBy(F.desc("total_billed"), "customer_id")
        .limit(k)
    )
    order = Window.orderBy(F.desc("total_billed"), "customer_id")
    return ranked.select(
        F.row_number().over(order).alias("revenue_rank"),
        "customer_id",
        "customer_name",
        "total_billed",
        "bill_count",
    )


def monthly_revenue(t: Tables) -> DataFrame:
    """Revenue and bill count per payment month ('YYYY-MM') and payment type."""
    return (
        t["bills"]
        .groupBy(
            F.date_format("payment_date", "yyyy-MM").alias("month"),
            F.lower("payment_type").alias("payment_type"),
        )
        .agg(F.sum("total_bill").cast(SUM_MONEY).alias("revenue"), F.count(F.lit(1)).alias("bill_count"))
        .orderBy("month", "payment_type")
    )


def mechanic_workload(t: Tables) -> DataFrame:
    """Per mechanic: distinct jobs, completed jobs and their mean days."""
    jobs = t["services"].select(
        "service_id",
        equals_ignore_case("service_status", "complete").alias("done"),
        whole_days("finish_date", "start_date").alias("days"),
    )
    links = t["mechanic_performs"].filter(F.col("mechanic_id").isNotNull()).select("mechanic_id", "service_id")
    per_mechanic = (
        links.distinct()
        .join(jobs, "service_id")
        .groupBy("mechanic_id")
        .agg(
            F.count(F.lit(1)).alias("jobs"),
            F.count_if(F.col("done")).alias("completed_jobs"),
            F.avg(F.when(F.col("done"), F.col("days"))).alias("avg_days"),
        )
    )
    return (
        t["mechanics"]
        .select("mechanic_id", "mechanic_name")
        .join(per_mechanic, "mechanic_id", "left")
        .select(
            "mechanic_id",
            "mechanic_name",
            F.coalesce("jobs", F.lit(0)).cast("bigint").alias("jobs"),
            F.coalesce("completed_jobs", F.lit(0)).cast("bigint").alias("completed_jobs"),
            "avg_days",
        )
    )


def open_job_aging(t: Tables, as_of: str | dt.date = "2023-12-31") -> DataFrame:
    """Open jobs started by `as_of`, with age in days and a follow-up bucket."""
    day = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    age = F.datediff(day, F.col("start_date"))
    bucket = (
        F.when(age <= 7, "0-7").when(age <= 30, "8-30").when(age <= 90, "31-90").otherwise("over 90")
    )
    return (
        t["services"]
        .filter(equals_ignore_case("service_status", "incomeplete") & (F.col("start_date") <= day))
        .select("service_id", "start_date", age.alias("age_days"), bucket.alias("age_bucket"))
    )


def services_without_bill(t: Tables) -> DataFrame:
    """Jobs that no service_cost row links to an existing bill."""
    billed = (
        t["service_cost"]
        .filter(F.col("service_id").isNotNull() & F.col("bill_number").isNotNull())
        .join(t["bills"].select("bill_number"), "bill_number", "left_semi")
        .select("service_id")
    )
    return t["services"].join(billed, "service_id", "left_anti").select(
        "service_id", "service_status", "start_date", "finish_date"
    )


def job_bill_reconciliation(t: Tables) -> DataFrame:
    """Per job: link rows, distinct existing bills and their total."""
    links = t["service_cost"].filter(F.col("service_id").isNotNull())
    link_counts = links.groupBy("service_id").agg(F.count(F.lit(1)).alias("bill_links"))
    real = (
        links.select("service_id", "bill_number")
        .filter(F.col("bill_number").isNotNull())
        .distinct()
        .join(t["bills"].select("bill_number", "total_bill"), "bill_number")
        .groupBy("service_id")
        .agg(F.count(F.lit(1)).alias("bills"), F.sum("total_bill").cast(SUM_MONEY).alias("billed_total"))
    )
    return (
        t["services"]
        .select("service_id", "service_status")
        .join(link_counts, "service_id", "left")
        .join(real, "service_id", "left")
        .select(
            "service_id",
            "service_status",
            F.coalesce("bill_links", F.lit(0)).cast("bigint").alias("bill_links"),
            F.coalesce("bills", F.lit(0)).cast("bigint").alias("bills"),
            "billed_total",
        )
    )


def appointment_gaps(t: Tables) -> DataFrame:
    """Days since the same customer's previous appointment (by date, then number)."""
    appts = t["appointments"].filter(F.col("customer_id").isNotNull()).select(
        "appt_number", "customer_id", "appt_date"
    )
    with_prev = with_neighbour(
        appts,
        key="customer_id",
        bucket=F.col("appt_date"),
        order=["appt_date", "appt_number"],
        carry=["appt_date"],
        direction="previous",
    )
    return with_prev.select(
        "appt_number",
        "customer_id",
        "appt_date",
        F.col("prev_appt_date").alias("previous_date"),
        F.datediff("appt_date", "prev_appt_date").alias("gap_days"),
    )


def top_bills_per_customer(t: Tables, k: int = 3) -> DataFrame:
    """The k largest bills of every customer (ties by bill_number)."""
    bills = t["bills"].filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "bill_number", "total_bill"
    )
    ranked = top_k_per_group(
        bills,
        group="customer_id",
        order=[F.desc("total_bill"), F.asc("bill_number")],
        k=k,
        split_by="bill_number",
        rank_name="bill_rank",
    )
    return ranked.select("customer_id", "bill_number", "total_bill", "bill_rank")


def daily_shop_kpis(t: Tables, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """One row per calendar day with appointments, jobs started/finished, revenue."""
    spark = t["bills"].sparkSession
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("day")
    )

    def per_day(df, col, name):
        return df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("day")).agg(
            F.count(F.lit(1)).alias(name)
        )

    appts = per_day(t["appointments"], "appt_date", "appointments")
    started = per_day(t["services"], "start_date", "jobs_started")
    finished = per_day(t["services"], "finish_date", "jobs_finished")
    revenue = t["bills"].groupBy(F.col("payment_date").alias("day")).agg(
        F.sum("total_bill").alias("revenue"), F.count(F.lit(1)).alias("bill_count")
    )
    out = days
    for part in (appts, started, finished, revenue):
        out = out.join(part, "day", "left")
    return out.select(
        "day",
        F.coalesce("appointments", F.lit(0)).cast("bigint").alias("appointments"),
        F.coalesce("jobs_started", F.lit(0)).cast("bigint").alias("jobs_started"),
        F.coalesce("jobs_finished", F.lit(0)).cast("bigint").alias("jobs_finished"),
        F.coalesce("revenue", F.lit(Decimal("0.00"))).cast(SUM_MONEY).alias("revenue"),
        F.coalesce("bill_count", F.lit(0)).cast("bigint").alias("bill_count"),
    ).orderBy("day")


def vehicles_never_serviced(t: Tables) -> DataFrame:
    """Vehicles that no link row ties to an existing job."""
    serviced = (
        t["vehicle_receives"]
        .filter(F.col("vin").isNotNull())
        .join(t["services"].select("service_id"), "service_id", "left_semi")
        .select("vin")
    )
    return t["vehicles"].join(serviced, "vin", "left_anti").select("vin", "customer_id", "make", "model")


def customers_without_appointments(t: Tables) -> DataFrame:
    """Customers who never booked an appointment.

    Appointment customer ids are reduced to distinct values first, so the
    walk-in account's share collapses map-side before the anti join.
    """
    booked = t["appointments"].filter(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return t["customers"].join(booked, "customer_id", "left_anti").select(
        "customer_id", "customer_name", "telephone_number"
    )


def repeat_visit_rate_by_make(t: Tables) -> DataFrame:
    """Per make: serviced vehicles, those with two or more jobs, and the share."""
    jobs_per_vin = (
        t["vehicle_receives"]
        .filter(F.col("vin").isNotNull())
        .join(t["services"].select("service_id"), "service_id", "left_semi")
        .select("vin", "service_id")
        .distinct()
        .groupBy("vin")
        .agg(F.count(F.lit(1)).alias("jobs"))
    )
    return (
        t["vehicles"]
        .select("vin", F.lower("make").alias("make"))
        .join(jobs_per_vin, "vin")
        .groupBy("make")
        .agg(
            F.count(F.lit(1)).alias("serviced_vehicles"),
            F.count_if(F.col("jobs") >= 2).alias("repeat_vehicles"),
        )
        .withColumn("repeat_rate", F.col("repeat_vehicles") / F.col("serviced_vehicles"))
    )


def part_price_outliers(t: Tables, threshold: int = 5) -> DataFrame:
    """Parts priced more than `threshold` median absolute deviations from their
    category's median price (exact medians, computed from value histograms)."""
    parts = t["parts"].select("part_id", F.lower("part_category").alias("part_category"), "purchase_price")
    priced = parts.filter(F.col("purchase_price").isNotNull())
    centre = exact_median(priced, "part_category", "purchase_price", "m")
    dev = priced.join(centre, "part_category").withColumn("dev", F.abs(F.col("purchase_price") - F.col("m")))
    spread = exact_median(dev, "part_category", "dev", "d")
    return (
        dev.join(spread, "part_category")
        .filter((F.col("d") > 0) & (F.col("dev") > F.lit(threshold) * F.col("d")))
        .select(
            "part_id",
            "part_category",
            "purchase_price",
            F.col("m").cast("double").alias("category_median"),
            # Both scaled to whole numbers first, so the ratio is rounded once.
            ((F.col("dev") * 1000).cast("double") / (F.col("d") * 1000).cast("double")).alias("deviation_score"),
        )
    )


def appointment_hour_profile(t: Tables) -> DataFrame:
    """Appointments per ISO weekday (1 = Monday) and hour of day."""
    return (
        t["appointments"]
        .select(iso_weekday("appt_date").alias("weekday"), hour_of_day("appt_time").alias("hour"))
        .filter(F.col("hour").isNotNull() & F.col("weekday").isNotNull())
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("appointments"))
        .orderBy("weekday", "hour")
    )


def customer_payer_owner_groups(t: Tables) -> DataFrame:
    """Customers linked by paying for each other's vehicles or sharing a phone."""
    customers = t["customers"]
    paid_for = (
        t["bills"]
        .select(F.col("customer_id").alias("payer"), "bill_number")
        .join(t["service_cost"].select("bill_number", "service_id"), "bill_number")
        .join(t["vehicle_receives"].select("service_id", "vin"), "service_id")
        .join(t["vehicles"].select("vin", F.col("customer_id").alias("owner")), "vin")
        .select(F.col("payer").alias("a"), F.col("owner").alias("b"))
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    )
    phones = star_edges(customers, "telephone_number", "customer_id")
    nodes = customers.select(F.col("customer_id").alias("node"))
    groups = connected_components(nodes, paid_for.unionByName(phones))
    return groups.select(F.col("node").alias("customer_id"), "group_id", "group_size")


def mechanic_crew_groups(t: Tables) -> DataFrame:
    """Mechanics connected by working the same jobs, directly or through others."""
    links = (
        t["mechanic_performs"]
        .join(t["services"].select("service_id"), "service_id", "left_semi")
        .join(t["mechanics"].select("mechanic_id"), "mechanic_id", "left_semi")
    )
    edges = star_edges(links, "service_id", "mechanic_id")
    nodes = t["mechanics"].select(F.col("mechanic_id").alias("node"))
    groups = connected_components(nodes, edges)
    return groups.select(F.col("node").alias("mechanic_id"), "group_id", "group_size")


def approx_serviced_vehicles_by_month(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct VINs serviced per start month (HyperLogLog++)."""
    return (
        t["vehicle_receives"]
        .filter(F.col("vin").isNotNull())
        .join(t["services"].select("service_id", "start_date"), "service_id")
        .groupBy(F.date_format("start_date", "yyyy-MM").alias("month"))
        .agg(F.approx_count_distinct("vin", rsd).alias("vehicles"))
        .orderBy("month")
    )


def approx_turnaround_percentiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of job days per make."""
    jobs = t["services"].filter(
        equals_ignore_case("service_status", "complete") & F.col("finish_date").isNotNull()
    ).select("service_id", whole_days("finish_date", "start_date").alias("days"))
    values = (
        t["vehicle_receives"]
        .join(jobs, "service_id")
        .join(t["vehicles"].select("vin", F.lower("make").alias("make")), "vin")
    )
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return values.groupBy("make").agg(q.alias("q")).select(
        "make", F.col("q")[0].cast("double").alias("p50_days"), F.col("q")[1].cast("double").alias("p90_days")
    )


def approx_bill_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile bill amount per payment type."""
    q = F.percentile_approx("total_bill", [0.5, 0.95], accuracy)
    return (
        t["bills"]
        .groupBy(F.lower("payment_type").alias("payment_type"))
        .agg(q.alias("q"))
        .select(
            "payment_type",
            F.col("q")[0].cast("double").alias("median_bill"),
            F.col("q")[1].cast("double").alias("p95_bill"),
        )
    )


def customer_phone_history(t: Tables, change_log: DataFrame) -> DataFrame:
    """Dated versions of every customer's phone number (type 2 history).

    The conformed phone is the first version (valid_from null); each logged,
    valid phone update that differs from the current version starts a new one.
    """
    customers = t["customers"]
    rule = editable_columns("customers")["telephone_number"]
    base = customers.select(
        "customer_id",
        F.col("telephone_number").alias("phone"),
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit(None).cast("bigint").alias("change_id"),
    )
    changes = (
        changes_for(change_log, "customers")
        .filter((F.col("op") == "update") & (F.col("column_name") == "telephone_number") & rule.valid)
        .select(
            F.col("row_key").alias("customer_id"),
            rule.value.alias("phone"),
            F.col("changed_at").alias("valid_from"),
            "change_id",
        )
        # Ids pack so well in a shuffle that they pass for a small side, which they are not in memory.
        .join(customers.select("customer_id").hint("merge"), "customer_id", "left_semi")
    )
    events = base.unionByName(changes)
    order = ["valid_from", "change_id"]
    bucket = F.to_date("valid_from")
    prev = with_neighbour(events, "customer_id", bucket, order, ["phone"], "previous")
    versions = prev.filter(F.col("valid_from").isNull() | ~F.col("phone").eqNullSafe(F.col("prev_phone")))
    versions = versions.select("customer_id", "phone", "valid_from", "change_id")
    nxt = with_neighbour(versions, "customer_id", bucket, order, ["valid_from", "change_id"], "next")
    return nxt.select(
        "customer_id",
        F.col("phone").alias("telephone_number"),
        "valid_from",
        F.col("next_valid_from").alias("valid_to"),
        F.col("next_change_id").isNull().alias("is_current"),
    )


def lapsed_customers(t: Tables, as_of: str | dt.date = "2023-12-31", min_days: int = 365) -> DataFrame:
    """Customers whose latest appointment on or before `as_of` is more than
    `min_days` old, for win-back outreach.

    Appointments are reduced to one row per customer (count and latest date)
    map-side before the join, so the walk-in account costs one row per task.
    """
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    visits = (
        t["appointments"]
        .filter(F.col("customer_id").isNotNull() & (F.col("appt_date") <= F.lit(day)))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("appointments"), F.max("appt_date").alias("last_appointment"))
    )
    return (
        t["customers"]
        .join(visits, "customer_id")
        .withColumn("days_since", F.datediff(F.lit(day), F.col("last_appointment")))
        .filter(F.col("days_since") > min_days)
        .select("customer_id", "customer_name", "telephone_number", "appointments", "last_appointment", "days_since")
    )


def customer_lifetime_value(t: Tables, months: int = 12, as_of: str | dt.date = LAST_DAY) -> DataFrame:
    """Revenue per customer in the first `months` months after the first bill,
    for cohort reports, with the lifetime totals up to `as_of` beside it.

    A bill counts in the window when it is paid before the first payment day
    plus `months` months.  `window_complete` is false while that window still
    reaches past `as_of`, so young customers are not read as low-value ones.
    Bills without a customer or payment day cannot be placed and are left out.

    Bills are summed per customer and day first (map-side, then an exchange
    on customer and day that spreads the walk-in account's bills over
    tasks).  The first day comes from a window over those day rows: its
    exchange on customer_id moves one narrow row per customer and day, so a
    hot customer weighs its number of days, not its number of bills.  The
    per-customer sums reuse that partitioning.
    """
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    daily = (
        t["bills"]
        .filter(
            F.col("customer_id").isNotNull()
            & F.col("payment_date").isNotNull()
            & (F.col("payment_date") <= F.lit(day))
        )
        .groupBy("customer_id", "payment_date")
        .agg(F.count(F.lit(1)).alias("bills"), F.sum("total_bill").alias("billed"))
        .withColumn("first_payment", F.min("payment_date").over(Window.partitionBy("customer_id")))
    )
    in_window = F.col("payment_date") < F.add_months("first_payment", months)
    per_customer = daily.groupBy("customer_id", "first_payment").agg(
        F.sum(F.when(in_window, F.col("bills")).otherwise(F.lit(0))).alias("window_bills"),
        F.sum(F.when(in_window, F.col("billed"))).cast(SUM_MONEY).alias("window_revenue"),
        F.sum("bills").alias("lifetime_bills"),
        F.sum("billed").cast(SUM_MONEY).alias("lifetime_revenue"),
    )
    customers = t["customers"].select("customer_id", "customer_name")
    return customers.join(per_customer, "customer_id").select(
        "customer_id",
        "customer_name",
        "first_payment",
        F.date_format("first_payment", "yyyy-MM").alias("cohort_month"),
        "window_bills",
        "window_revenue",
        "lifetime_bills",
        "lifetime_revenue",
        (F.add_months("first_payment", months) <= F.date_add(F.lit(day), 1)).alias("window_complete"),
    )


def cohort_retention(t: Tables, as_of: str | dt.date = LAST_DAY) -> DataFrame:
    """Per first-payment month (cohort) and months since it, the customers
    who paid in that month and their share of the cohort, for retention
    curves.  Bills up to `as_of` of customers on file count.

    Bills are reduced to distinct (customer, month) pairs first, with an
    exchange on both columns so a hot customer's bills spread over tasks;
    after that a customer weighs at most its number of active months.  The
    cohort window and the join to the (unique) customer ids share one
    exchange on customer_id; an inner join is used rather than a semi join
    because the optimizer would push a semi join below the distinct, onto
    the raw bills.  Cohort sizes come from a window over the small
    per-offset counts, so the bills are read once.
    """
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    active_months = (
        t["bills"]
        .filter(
            F.col("customer_id").isNotNull()
            & F.col("payment_date").isNotNull()
            & (F.col("payment_date") <= F.lit(day))
        )
        .select("customer_id", F.trunc("payment_date", "month").alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .join(t["customers"].select("customer_id"), "customer_id")
    )
    per_offset = active_months.groupBy(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    first_month = F.when(F.col("months_since") == 0, F.col("active_customers"))
    return per_offset.withColumn(
        "cohort_customers", F.max(first_month).over(Window.partitionBy("cohort"))
    ).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        "months_since",
        "active_customers",
        "cohort_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )
