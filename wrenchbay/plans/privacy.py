"""Removing the personal data of customers who no longer come."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wrenchbay.functions.parse import clean_key
from wrenchbay.operators.changes import TARGET_OF
from wrenchbay.operators.mutations import parse_day
from wrenchbay.sources.tableset import TableSet

REMOVED_NAME = "removed"


def inactive_customers(tables: Mapping[str, DataFrame], cutoff: str) -> DataFrame:
    """Ids that appointments or bills name, but none dated on or after `cutoff`.

    An id without a row among the customers counts too: the row may have been
    deleted or refused, and the change log can still hold its phone number.
    """
    day = parse_day(cutoff)
    if day is None:
        raise ValueError(f"not a date: {cutoff!r}")
    seen = tables["appointments"].select("customer_id", F.col("appt_date").alias("day")).unionByName(
        tables["bills"].select("customer_id", F.col("payment_date").alias("day")))
    latest = seen.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(F.max("day").alias("day"))
    return latest.filter(F.col("day") < F.lit(day)).select("customer_id", F.lit(True).alias("_inactive"))


def anonymise_customers(
    store: TableSet, tables: Mapping[str, DataFrame], change_log: DataFrame, cutoff: str = "2022-01-01"
) -> DataFrame:
    """Store the customers and the change log without the names and phones of inactive customers.

    Both tables switch at once, and no file written here holds a removed value.
    Where `store` held these tables before, `store.unused_folders` names the older
    files, which keep the values until they are deleted.  Returns the customers,
    each with the number of its logged changes that lost their value.  The inactive
    ids and the new customers are made once and kept while the tables are written.
    """
    inactive = inactive_customers(tables, cutoff).persist()
    gone = F.col("_inactive").isNotNull()
    people = tables["customers"]
    customers = people.join(inactive, "customer_id", "left").select(
        "customer_id",
        F.when(gone, F.lit(REMOVED_NAME)).otherwise(F.col("customer_name")).alias("customer_name"),
        F.when(~gone, F.col("telephone_number")).alias("telephone_number")).persist()
    # Only changes of customers meet the join; the others pass as they are.
    of_customer = F.coalesce(F.col("target_table") == TARGET_OF["customers"], F.lit(False))
    edits = change_log.filter(of_customer).withColumn("customer_id", clean_key("row_key")).join(inactive, "customer_id", "left")
    cleared = edits.filter(gone & F.col("new_value").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("change_id").alias("cleared_changes"))
    clean_log = change_log.filter(~of_customer).unionByName(
        edits.withColumn("new_value", F.when(~gone, F.col("new_value"))).select(*change_log.columns))
    counted = customers.join(cleared, "customer_id", "left").withColumn(
        "cleared_changes", F.coalesce("cleared_changes", F.lit(0).cast("bigint")))
    try:
        store.replace({"customers": customers, "change_log": clean_log, "anonymised": counted})
    finally:
        customers.unpersist()
        inactive.unpersist()
    return store["anonymised"]
