"""Batch inserts, updates and deletes that keep the declared constraints.

Parquet files cannot be updated in place, so every mutation returns a new
DataFrame (the whole table after the change) together with what happened.
Writing that table is a separate step (`wrenchbay.sources.store`), which
writes a new version and never overwrites the files being read.

* An update is one projection: `when(predicate, new).otherwise(old)` for each
  assigned column.  Parameter values are checked against the declared limits
  in the Spark driver before any job runs; a value that breaks one refuses the
  update and the table is returned unchanged.
* A delete first counts, per child table, the rows that still refer to a
  matched key (children are reduced to per-key counts, then joined to the
  matched keys).  Any referring row refuses the whole delete.
* An insert validates the whole batch (row rules, keys already stored,
  unknown customers) before anything is appended.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from decimal import Decimal, InvalidOperation
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wrenchbay.operators.conform import COLLAPSED, KEPT, STATUS, label_rows
from wrenchbay.operators.integrity import reference_counts
from wrenchbay.schema import MONEY_LIMIT, MONEY_TYPE, TABLES
from wrenchbay.functions.parse import DATE_TEXT, PRICE_TEXT

log = logging.getLogger("wrenchbay.mutations")

Tables = Mapping[str, DataFrame]


@dataclass
class Outcome:
    """The table after a mutation and an account of what happened."""

    table: DataFrame
    applied: bool
    reason: str | None = None
    details: dict = field(default_factory=dict)
    # Which rows the condition selects, which of them get another value or go, and the change for any part of the table.
    matched: Column | None = None
    changes: Column | None = None
    edit: Callable[[DataFrame], DataFrame] | None = None
    # The rows that an insert adds.
    added: DataFrame | None = None

    def __post_init__(self):
        if not self.applied:
            log.warning("mutation refused: %s %s", self.reason, self.details or "")


# --- parameter checks (they look at one literal value, not at data) ---

def _key(value: str | None) -> str | None:
    return None if value is None else value.strip().upper()


def _text(value: str | None) -> str | None:
    return None if value is None else value.strip()


def parse_day(text: str | None):
    """A YYYY-MM-DD or YYYY/MM/DD text naming a real day, else None."""
    import datetime as dt
    import re

    if text is None:
        return None
    t = text.strip()
    if not re.match(DATE_TEXT, t):
        return None
    try:
        return dt.date.fromisoformat(t.replace("/", "-"))
    except ValueError:
        return None


def parse_amount(text: str | None) -> Decimal | None:
    """A price text (optional minus, digits, up to two decimals) within decimal(7,2)."""
    import re

    if text is None:
        return None
    t = text.strip()
    if not re.match(PRICE_TEXT, t):
        return None
    try:
        value = Decimal(t)
    except InvalidOperation:
        return None
    if abs(value) > Decimal(MONEY_LIMIT):
        return None
    return value.quantize(Decimal("0.01"))


# --- generic update and delete ----------------------------------------------

def update_where(df: DataFrame, where: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Assign new values where `where` is true; all assignments read the old row."""
    hit = F.coalesce(where, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def _updated(df: DataFrame, where: Column, assignments: Mapping[str, Column]) -> Outcome:
    hit = F.coalesce(where, F.lit(False))
    other = reduce(Column.__or__, [~F.col(c).eqNullSafe(v) for c, v in assignments.items()])

    def edit(part: DataFrame) -> DataFrame:
        return update_where(part, where, assignments)

    return Outcome(edit(df), True, matched=hit, changes=hit & other, edit=edit)


def _refused(df: DataFrame, where: Column, reason: str, **details) -> Outcome:
    return Outcome(df, False, reason, details, matched=F.coalesce(where, F.lit(False)))


def delete_impact(tables: Tables, table: str, where: Column) -> DataFrame:
    """Per child table: rows that refer to a key matched by `where` in `table`."""
    spec = TABLES[table]
    matched = tables[table].filter(F.coalesce(where, F.lit(False))).select(spec.key)
    counts = reference_counts(tables, table, matched)
    return counts.groupBy("child_table").agg(F.sum("refs").alias("referring_rows"))


def delete_where(tables: Tables, table: str, where: Column) -> Outcome:
    """Remove the rows where `where` is true, unless any row still refers to them.

    All or nothing: one referring row anywhere refuses the whole delete.
    Rows where the predicate is null stay.
    """
    spec = TABLES[table]
    df = tables[table]
    blocking = {}
    if any(r.parent == table for t in TABLES.values() for r in t.references):
        blocking = {r.child_table: int(r.referring_rows) for r in delete_impact(tables, table, where).collect()
                    if r.referring_rows}
    if blocking:
        return _refused(df, where, f"rows of {sorted(blocking)} refer to the matched {spec.key}", **blocking)
    hit = F.coalesce(where, F.lit(False))

    def edit(part: DataFrame) -> DataFrame:
        return part.filter(~hit)

    return Outcome(edit(df), True, matched=hit, changes=hit, edit=edit)


# --- the shop's updates ----------------------------------------------------

def set_customer_phone(t: Tables, customer_id: str = "C-000000017", phone: str | None = "(801) 9581563") -> Outcome:
    phone = _text(phone)
    df, where = t["customers"], F.col("customer_id") == F.lit(_key(customer_id))
    if phone is not None and len(phone) > 13:
        return _refused(df, where, "telephone_number longer than 13", value=phone)
    return _updated(df, where, {"telephone_number": F.lit(phone).cast("string")})


def rename_mechanic(t: Tables, phone: str = "(499) 5731279", new_name: str | None = "Nayo Cöris Lind") -> Outcome:
    name = _text(new_name)
    df, where = t["mechanics"], F.col("phone_number") == F.lit(_text(phone))
    if name is None or len(name) > 20:
        return _refused(df, where, "mechanic_name is null or longer than 20", value=name)
    return _updated(df, where, {"mechanic_name": F.lit(name)})


def complete_service(t: Tables, service_id: str = "S-0000000013", finish_date: str = "2021/11/30") -> Outcome:
    day = parse_day(finish_date)
    df, where = t["services"], F.col("service_id") == F.lit(_key(service_id))
    if day is None:
        return _refused(df, where, "finish_date is not a valid date", value=finish_date)
    return _updated(df, where, {"service_status": F.lit("Complete"), "finish_date": F.lit(day)})


def discount_bill(t: Tables, bill_number: str = "B-0000000011", factor: str | Decimal = "0.80") -> Outcome:
    """Scale one bill by an exact factor, rounding half away from zero to cents.

    The product is computed in decimal arithmetic; if it does not fit
    decimal(7,2) the update is refused (checked by a one-row lookup).
    """
    df, key = t["bills"], _key(bill_number)
    factor = Decimal(str(factor))
    where = F.col("bill_number") == F.lit(key)
    scaled = F.round(F.col("total_bill") * F.lit(factor), 2)
    too_big = df.filter(where & ~(F.abs(scaled) <= F.lit(Decimal(MONEY_LIMIT)))).limit(1).count()
    if too_big:
        return _refused(df, where, "discounted total_bill exceeds 99999.99", bill_number=key)
    return _updated(df, where, {"total_bill": F.when(where, scaled).cast(MONEY_TYPE)})


def reschedule_appointment(t: Tables, appt_number: str = "A000000021", date: str = "2021-04-25") -> Outcome:
    day = parse_day(date)
    df, where = t["appointments"], F.col("appt_number") == F.lit(_key(appt_number))
    if day is None:
        return _refused(df, where, "appt_date is not a valid date", value=date)
    return _updated(df, where, {"appt_date": F.lit(day)})


def set_vehicle_year(t: Tables, vin: str = "1XA0TMYW8AA000718", year: str | None = "2007") -> Outcome:
    year = _text(year)
    df, where = t["vehicles"], F.col("vin") == F.lit(_key(vin))
    if year is not None and len(year) > 5:
        return _refused(df, where, "year longer than 5", value=year)
    return _updated(df, where, {"year": F.lit(year).cast("string")})


def set_part_price(t: Tables, part_id: str = "P-0000000047", price: str | None = "460.49") -> Outcome:
    df, where = t["parts"], F.col("part_id") == F.lit(_key(part_id))
    value = parse_amount(price) if price is not None else None
    if price is not None and value is None:
        return _refused(df, where, "purchase_price is not a valid amount within 99999.99", value=price)
    return _updated(df, where, {"purchase_price": F.lit(value).cast(MONEY_TYPE)})


# --- the shop's deletes ----------------------------------------------------

def delete_customer(t: Tables, customer_id: str = "C-000000006") -> Outcome:
    return delete_where(t, "customers", F.col("customer_id") == F.lit(_key(customer_id)))


def delete_mechanic(t: Tables, mechanic_id: str = "M-0000043") -> Outcome:
    return delete_where(t, "mechanics", F.col("mechanic_id") == F.lit(_key(mechanic_id)))


def delete_services_on(t: Tables, start_date: str = "2021-01-25") -> Outcome:
    day = parse_day(start_date)
    if day is None:
        return _refused(t["services"], F.lit(False), "start_date is not a valid date", value=start_date)
    return delete_where(t, "services", F.col("start_date") == F.lit(day))


def delete_bills_by_amount(t: Tables, amount: str = "40.41") -> Outcome:
    try:
        value = Decimal(amount.strip())
    except (InvalidOperation, AttributeError):
        return _refused(t["bills"], F.lit(False), "amount is not a number", value=amount)
    return delete_where(t, "bills", F.col("total_bill") == F.lit(value))


def delete_appointments_at(t: Tables, time: str = "4:42 PM") -> Outcome:
    return delete_where(t, "appointments", F.lower("appt_time") == F.lit(_text(time).lower()))


def delete_vehicles(t: Tables, make: str = "Mazda", model: str = "Griyo GT") -> Outcome:
    if make is None or model is None:  # nothing equals a null
        return delete_where(t, "vehicles", F.lit(False))
    where = (F.lower("make") == F.lit(_text(make).lower())) & (F.lower("model") == F.lit(_text(model).lower()))
    return delete_where(t, "vehicles", where)


def delete_part(t: Tables, part_id: str = "P-0000000021") -> Outcome:
    return delete_where(t, "parts", F.col("part_id") == F.lit(_key(part_id)))


# --- insert ----------------------------------------------------------------

def apply_defaults(batch_raw: DataFrame, table: str) -> DataFrame:
    """Bind a raw batch to the table's columns by name.

    A column the batch omits takes its declared default (a job's status
    defaults to the shop's 'incomeplete'); other omitted columns are null.
    A null the batch states explicitly stays null, and so still breaks a
    required column.
    """
    spec = TABLES[table]
    present = {c.lower(): c for c in batch_raw.columns}
    cols = []
    for c in spec.columns:
        if c.name in present:
            cols.append(F.col(present[c.name]).cast(c.raw_type).alias(c.name))
        elif c.name == "service_status" and spec.default_status is not None:
            cols.append(F.lit(spec.default_status).alias(c.name))
        else:
            cols.append(F.lit(None).cast(c.raw_type).alias(c.name))
    return batch_raw.select(*cols)


def insert_batch(stored: DataFrame, batch_raw: DataFrame, table: str, parents: Tables | None = None) -> Outcome:
    """Append a raw batch (columns bound by name) to a conformed table, all or nothing.

    The batch is conformed like the table.  It is rejected whole if any row
    would be quarantined, if it repeats a key already stored, or if a
    non-null reference names no row of its parent in `parents`.
    """
    spec = TABLES[table]
    batch = apply_defaults(batch_raw, table)
    labelled = label_rows(batch, spec)
    # One pass finds dropped rows and unknown parents. Keys are compared apart from it, as tasks would else hold
    # the stored keys beside whole rows.
    checked, problems = labelled, {"quarantined rows": ~F.col(STATUS).isin(KEPT, COLLAPSED)}
    if spec.key:  # link tables have none; their rows may repeat
        repeated = labelled.select(spec.key).join(stored.select(spec.key), spec.key, "left_semi").limit(1).count()
        problems["keys already stored"] = F.lit(repeated > 0)
    for ref in spec.references:
        if parents is not None and ref.parent in parents:
            found = f"_found_{ref.column}"
            known = parents[ref.parent].select(F.col(ref.parent_column).alias(ref.column), F.lit(True).alias(found))
            checked = checked.join(known, ref.column, "left")
            problems[f"unknown {ref.column}"] = F.col(ref.column).isNotNull() & F.col(found).isNull()
    seen = checked.agg(*[F.bool_or(problem).alias(name) for name, problem in problems.items()]).first()
    failed = [name for name in problems if seen[name]]
    if failed:
        return Outcome(stored, False, "batch rejected: " + ", ".join(failed))
    rows = labelled.filter(F.col(STATUS) == KEPT).select(*spec.column_names)
    return Outcome(stored.unionByName(rows), True, added=rows)


__all__ = [
    "Outcome", "update_where", "delete_where", "delete_impact", "insert_batch", "apply_defaults",
    "set_customer_phone", "rename_mechanic", "complete_service", "discount_bill",
    "reschedule_appointment", "set_vehicle_year", "set_part_price",
    "delete_customer", "delete_mechanic", "delete_services_on", "delete_bills_by_amount",
    "delete_appointments_at", "delete_vehicles", "delete_part",
]
