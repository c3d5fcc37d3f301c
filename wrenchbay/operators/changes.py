"""Apply the shop's change log (later edits) to the conformed tables.

The log holds updates of one column and deletes, keyed by the edited row's
key as typed.  Applied one by one in (changed_at, change_id) order, the end
state of a row is fully described by two facts, which is how the job computes
it without replaying edits one at a time:

* its first *effective* delete (a delete is effective unless rows of a child
  table still refer to the key; the child tables do not change here, so that
  is a per-key fact), after which the row is gone and later edits ignored;
* otherwise, for each editable column, the latest *valid* update.

Both are aggregations keyed by row key, `max(struct(changed_at, change_id,
value))`, which combine map-side: a row edited millions of times costs one
partial row per task, not one task holding all its edits.  The table then
meets one row per edited key in a left join.  Copies of a change (same
change_id, identical rows) are removed first with a hash `distinct`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchbay.functions import clean_key, clean_text, parse_date, parse_price
from wrenchbay.operators.integrity import reference_counts
from wrenchbay.schema import CHANGE_TARGETS, TABLES
from wrenchbay.session import checkpoint_root

Tables = Mapping[str, DataFrame]

@dataclass(frozen=True)
class Editable:
    """How a logged value becomes a column value, and when it is refused."""

    valid: Column
    value: Column


def editable_columns(table: str) -> dict[str, Editable]:
    """The columns the log may set in `table`.

    `valid` is false for a value that breaks the column's declared limits;
    such an update is skipped.  A null value sets null where the column may
    be null.
    """
    v = clean_text(F.col("new_value"))
    rules = {
        "customers": {"telephone_number": Editable(v.isNull() | (F.length(v) <= 13), v)},
        "mechanics": {"mechanic_name": Editable(v.isNotNull() & (F.length(v) <= 20), v)},
        "services": {
            "service_status": Editable(v.isNotNull() & (F.length(v) <= 15), v),
            "finish_date": Editable(v.isNull() | parse_date(v).isNotNull(), parse_date(v)),
        },
        "bills": {"total_bill": Editable(parse_price(v).isNotNull(), parse_price(v))},
        "appointments": {"appt_date": Editable(parse_date(v).isNotNull(), parse_date(v))},
        "vehicles": {"year": Editable(v.isNull() | (F.length(v) <= 5), v)},
        "parts": {"purchase_price": Editable(v.isNull() | parse_price(v).isNotNull(), parse_price(v))},
    }
    return rules[table]

TARGET_OF = {table: target for target, table in CHANGE_TARGETS.items()}

_ORDER = ["changed_at", "change_id"]


def changes_for(change_log: DataFrame, table: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Distinct logged changes of one table, key cleaned, optionally up to `as_of`."""
    log = change_log.filter(F.col("target_table") == TARGET_OF[table])
    if as_of is not None:
        log = log.filter(F.col("changed_at") <= F.lit(as_of))
    return log.distinct().withColumn("row_key", clean_key("row_key"))


def _blocked_keys(tables: Tables, table: str) -> DataFrame | None:
    spec = TABLES[table]
    if not any(r.parent == table for t in TABLES.values() for r in t.references):
        return None
    return reference_counts(tables, table).select(F.col(spec.key).alias("row_key")).distinct()


@dataclass
class Merge:
    table: DataFrame
    skipped: DataFrame
    removed: DataFrame  # (row_key, removed_at): keys deleted and when


def merge_changes(
    tables: Tables,
    change_log: DataFrame,
    table: str,
    as_of: dt.datetime | None = None,
    delete_gate: DataFrame | None = None,
    keep: bool = False,
) -> Merge:
    """The table after applying its logged changes, and the changes skipped (with reason).

    By default a key referred to by any child row can never be deleted.
    `delete_gate` (row_key, clear_at, never) replaces that rule when child
    rows are themselves removed over time: a delete takes effect only after
    `clear_at`, the moment the last referring row was removed, and never if
    some referring row stays.  With `keep` the changes are stored in the
    checkpoint folder once they have met the tables, for callers that use more
    than one part of the result.
    """
    spec = TABLES[table]
    editable = editable_columns(table)
    base = tables[table]
    changes = changes_for(change_log, table, as_of)
    existing = base.select(F.col(spec.key).alias("row_key"), F.lit(True).alias("_exists")).distinct()
    changes = changes.join(existing, "row_key", "left")
    free = F.col("_blocked").isNull()
    if delete_gate is not None:
        changes = changes.join(delete_gate.select("row_key", "clear_at", "never"), "row_key", "left").withColumn(
            "_blocked", F.when(F.col("never"), True))
        free = F.col("never").isNull() | (~F.col("never") & (F.struct(*_ORDER) > F.col("clear_at")))
    elif (blocked := _blocked_keys(tables, table)) is not None:
        changes = changes.join(blocked.withColumn("_blocked", F.lit(True)), "row_key", "left")
    else:
        changes = changes.withColumn("_blocked", F.lit(None).cast("boolean"))
    if keep:
        changes = changes.checkpoint()
    known = changes.filter("_exists")
    deletes = known.filter((F.col("op") == "delete") & free)
    removed = deletes.groupBy("row_key").agg(F.min(F.struct(*_ORDER)).alias("removed_at"))

    updates = known.filter((F.col("op") == "update") & F.col("column_name").isin(*editable))
    latest = updates.groupBy("row_key").agg(
        *[
            F.max(F.when((F.col("column_name") == c) & e.valid, F.struct(*_ORDER, e.value.alias("v")))).alias(c)
            for c, e in editable.items()
        ]
    )
    merged = _apply_latest(base, removed, latest, spec, editable)
    return Merge(merged, _skipped(changes, removed, editable), removed)


def _apply_latest(base: DataFrame, removed: DataFrame, latest: DataFrame, spec, editable) -> DataFrame:
    key = spec.key
    kept = base.join(removed.select(F.col("row_key").alias(key)), key, "left_anti")
    edits = latest.select(
        F.col("row_key").alias(key), *[F.col(c).alias(f"_new_{c}") for c in editable]
    )
    joined = kept.join(edits, key, "left")
    out = []
    for c in spec.columns:
        if c.name in editable:
            new = F.col(f"_new_{c.name}")
            out.append(F.when(new.isNotNull(), new["v"]).otherwise(F.col(c.name)).cast(c.output_type).alias(c.name))
        else:
            out.append(F.col(c.name))
    return joined.select(*out)


def _skipped(changes, removed, editable) -> DataFrame:
    """Every change that did not take effect, with the reason."""
    c = changes.join(removed, "row_key", "left")
    valid = F.lit(False)
    for name, e in editable.items():
        valid = valid | ((F.col("column_name") == name) & e.valid)
    after_removal = F.col("removed_at").isNotNull() & (F.struct(*_ORDER) > F.col("removed_at"))
    reason = (
        F.when(F.col("_exists").isNull(), F.lit("no such row"))
        .when(after_removal, F.lit("row already removed"))
        .when((F.col("op") == "delete") & F.col("_blocked").isNotNull(), F.lit("rows still refer to it"))
        .when((F.col("op") == "update") & ~F.col("column_name").isin(*editable), F.lit("column not editable"))
        .when((F.col("op") == "update") & ~valid, F.lit("value breaks a declared limit"))
        .when(~F.col("op").isin("update", "delete"), F.lit("unknown operation"))
    )
    return c.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "change_id", "target_table", "row_key", "op", "column_name", "new_value", "changed_at", "reason"
    )


def service_status_as_of(tables: Tables, change_log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each job's status and finish date as they stood at `as_of`."""
    return merge_changes(tables, change_log, "services", as_of).table.select(
        "service_id", "service_status", "finish_date"
    )


def apply_change_log(tables: Tables, change_log: DataFrame) -> dict[str, Merge]:
    """Apply the whole log to all seven edited tables, keeping references intact.

    Link tables are not edited, so deletes of jobs, bills, vehicles,
    mechanics and parts are blocked or not once and for all, and
    appointments are never blocked.  A customer is referred to by
    appointments, vehicles, bills and mechanics, which the log itself may
    delete earlier, so a customer delete takes effect once every referring
    row is gone by then.
    """
    checkpoint_root(change_log.sparkSession)
    merges = {name: merge_changes(tables, change_log, name, keep=True) for name in TARGET_OF if name != "customers"}
    referring = None
    for child in ("appointments", "vehicles", "bills", "mechanics"):
        rows = (
            tables[child].filter(F.col("customer_id").isNotNull())
            .select(F.col(TABLES[child].key).alias("row_key"), "customer_id")
            .join(merges[child].removed, "row_key", "left")
            .select(F.col("customer_id").alias("row_key"), "removed_at")
        )
        referring = rows if referring is None else referring.unionByName(rows)
    gate = referring.groupBy("row_key").agg(
        F.max("removed_at").alias("clear_at"),
        (F.count_if(F.col("removed_at").isNull()) > 0).alias("never"),
    )
    merges["customers"] = merge_changes(tables, change_log, "customers", delete_gate=gate, keep=True)
    return merges


__all__ = ["editable_columns", "Merge", "merge_changes", "changes_for", "service_status_as_of", "apply_change_log"]
