"""Stored reports kept current from the change log.

The shop's tables are read once, when keeping starts: each row's key, groups and
editable values are stored, with the reports as they stand before any edit.
From then on a month of the log only needs the stored rows that it edits.  Each
edited row adds its new value to the sums of its groups and takes its old one
away, and a report is the month before it plus these signed changes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wrenchbay.functions.parse import clean_key, equals_ignore_case, whole_days
from wrenchbay.operators.changes import TARGET_OF, editable_columns
from wrenchbay.operators.integrity import reference_counts
from wrenchbay.plans.reports import COMPLETE, SUM_MONEY
from wrenchbay.schema import TABLES
from wrenchbay.session import checkpoint_root
from wrenchbay.sources.tableset import TableSet

Tables = Mapping[str, DataFrame]

_GROUP = ["report_name", "group_value"]
_OPENING = ""  # the reports before any edit, in front of every month


@dataclass(frozen=True)
class KeptReport:
    """A sum and mean per group that follows the edits of one table.

    `columns` are the columns that `value` needs, `value` the number that a row
    gives, or null, and `groups` the groups that take it: (row_key, groups), with
    one entry per group and the number of times it counts there.
    """

    table: str
    columns: tuple[str, ...]
    value: Callable[[Callable[[str], Column]], Column]
    groups: Callable[[Tables], DataFrame]


def _own_group(table: str, column: str) -> Callable[[Tables], DataFrame]:
    one = F.lit(1).cast("bigint").alias("links")
    return lambda t: t[table].select(
        F.col(TABLES[table].key).alias("row_key"),
        F.array(F.struct(F.lower(column).alias("group_value"), one)).alias("groups"))


def _makes_of_jobs(t: Tables) -> DataFrame:
    """The makes that each job's vehicle links lead to; counted per make first, so a job's list stays short."""
    links = t["vehicle_receives"].join(t["vehicles"].select("vin", F.lower("make").alias("group_value")), "vin")
    return (
        links.filter("service_id IS NOT NULL").groupBy(F.col("service_id").alias("row_key"), "group_value")
        .agg(F.count(F.lit(1)).alias("links"))
        .groupBy("row_key").agg(F.collect_list(F.struct("group_value", "links")).alias("groups")))


def _reports() -> dict[str, KeptReport]:
    return {
        "payment_mix": KeptReport("bills", ("total_bill",), lambda c: c("total_bill"), _own_group("bills", "payment_type")),
        "category_avg_price": KeptReport(
            "parts", ("purchase_price",), lambda c: c("purchase_price"), _own_group("parts", "part_category")),
        "turnaround_by_make": KeptReport(
            "services", ("start_date", "finish_date", "service_status"),
            lambda c: F.when(equals_ignore_case(c("service_status"), COMPLETE), whole_days(c("finish_date"), c("start_date"))),
            _makes_of_jobs),
    }


def _per_group(rows: DataFrame, report: str, before: Column, after: Column) -> DataFrame:
    """What rows change in the count and sum of their groups, per month."""
    rows = rows.select("month", F.inline("groups"), before.cast(SUM_MONEY).alias("before"), after.cast(SUM_MONEY).alias("after"))
    none = F.lit(0).cast(SUM_MONEY)
    return rows.groupBy("month", F.lit(report).alias("report_name"), "group_value").agg(
        F.sum(F.col("links") * (F.col("after").isNotNull().cast("int") - F.col("before").isNotNull().cast("int"))).alias("value_count"),
        F.sum(F.col("links") * (F.coalesce("after", none) - F.coalesce("before", none))).cast(SUM_MONEY).alias("total"))


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *others = frames
    for other in others:
        first = first.unionByName(other)
    return first


def start_reports(store: TableSet, tables: Tables) -> None:
    """Store what later months need of the tables, and the reports before any edit."""
    rows = {}
    for name, report in _reports().items():
        key = TABLES[report.table].key
        kept = reference_counts(tables, report.table).select(F.col(key).alias("row_key"), F.lit(False).alias("removable")).distinct()
        rows[f"rows_{name}"] = (
            tables[report.table].select(F.col(key).alias("row_key"), *report.columns)
            .join(report.groups(tables), "row_key").join(kept, "row_key", "left")
            .withColumn("removable", F.coalesce("removable", F.lit(True))))
    store.replace(rows)
    opening = [
        _per_group(store[f"rows_{name}"].withColumn("month", F.lit(_OPENING)), name, F.lit(None), report.value(F.col))
        for name, report in _reports().items()]
    store.replace({"reports": _union(opening).filter("value_count > 0")})


def _month(instant: str) -> Column:
    return F.date_format(F.to_utc_timestamp(instant, F.current_timezone()), "yyyy-MM")


def _signed_changes(store: TableSet, change_log: DataFrame, name: str, since: str) -> DataFrame:
    """What the edits of each month from `since` on change in one report.

    A row edited in these months is followed from its first edit.  Its edits are
    first reduced to one row per month, so a window holds no more than the months.
    """
    report = _reports()[name]
    editable = {c: e for c, e in editable_columns(report.table).items() if c in report.columns}
    log = change_log.filter(F.col("target_table") == TARGET_OF[report.table]).select(
        clean_key("row_key").alias("row_key"), _month("changed_at").alias("month"), "op", "column_name", "new_value", "changed_at", "change_id")
    touched = log.filter(F.col("month") >= since).select("row_key").distinct()
    # Changes delivered twice are equal, so neither maximum notices them.
    monthly = log.join(touched, "row_key", "left_semi").groupBy("row_key", "month").agg(
        F.max(F.col("op") == "delete").alias("_deleted"),
        *[F.max(F.when((F.col("op") == "update") & (F.col("column_name") == c) & e.valid,
                       F.struct("changed_at", "change_id", e.value.alias("v")))).alias(f"_new_{c}") for c, e in editable.items()])
    by_month = Window.partitionBy("row_key").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)

    def now(column: str) -> Column:
        if column not in editable:
            return F.col(column)
        latest = F.last(f"_new_{column}", ignorenulls=True).over(so_far)
        return F.when(latest.isNotNull(), latest["v"]).otherwise(F.col(column))

    edited = monthly.join(store[f"rows_{name}"], "row_key")
    gone = F.max(F.col("_deleted") & F.col("removable")).over(so_far)
    valued = edited.select(
        "row_key", "month", "groups", report.value(F.col).alias("_stored"), F.when(~gone, report.value(now)).alias("_after"))
    valued = valued.withColumn(
        "_before", F.when(F.row_number().over(by_month) == 1, F.col("_stored")).otherwise(F.lag("_after").over(by_month)))
    changed = valued.filter((F.col("month") >= since) & ~F.col("_before").eqNullSafe(F.col("_after")))
    return _per_group(changed, name, F.col("_before"), F.col("_after"))


def _months_between(first: str, last: str) -> list[str]:
    start, end = (int(m[:4]) * 12 + int(m[5:]) - 1 for m in (first, last))
    return [f"{m // 12:04}-{m % 12 + 1:02}" for m in range(start, end + 1)]


def update_reports(store: TableSet, change_log: DataFrame, since: str | None = None) -> DataFrame:
    """Bring the stored reports up to the log's last month, and return them for every month.

    Months that are not stored yet are added.  `since` ('YYYY-MM') takes the log
    from that month on again, for changes that came late; months taken again
    replace what they left before, so nothing counts twice.  The log must still
    hold the earlier edits of the rows that these months edit.
    """
    spark = store.spark
    checkpoint_root(spark)
    ends = change_log.agg(F.min(_month("changed_at")), F.max(_month("changed_at"))).first()
    stored = {r.month for r in store["reports"].select("month").distinct().collect()}  # one short text per month
    months = _months_between(*ends) if ends[0] else []
    missing = [m for m in months if m not in stored or (since is not None and m >= since)]
    if missing:
        first = missing[0]
        # One row per month and group.
        changes = _union([_signed_changes(store, change_log, name, first) for name in _reports()]).checkpoint()
        before = max((m for m in stored if m < first), default=_OPENING)
        known = store["reports"].filter(F.col("month") == before).unionByName(changes)
        new_months = F.array(*[F.lit(m) for m in months if m >= first])
        quiet = known.select(*_GROUP).distinct().select(
            F.explode(new_months).alias("month"), *_GROUP, F.lit(0).cast("bigint").alias("value_count"), F.lit(0).cast(SUM_MONEY).alias("total"))
        so_far = Window.partitionBy(*_GROUP).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
        levels = known.unionByName(quiet).groupBy("month", *_GROUP).agg(
            F.sum("value_count").alias("value_count"), F.sum("total").alias("total")
        ).select("month", *_GROUP, F.sum("value_count").over(so_far).alias("value_count"),
                 F.sum("total").over(so_far).cast(SUM_MONEY).alias("total"))
        earlier = store["reports"].filter(F.col("month") < first)
        store.replace({"reports": earlier.unionByName(levels.filter((F.col("month") >= first) & (F.col("value_count") > 0)))})
    return store["reports"].filter(F.col("month") != _OPENING).withColumn(
        "average", F.col("total").cast("double") / F.col("value_count"))
