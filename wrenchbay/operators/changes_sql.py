"""Change-log merges, the as-of job status and the phone history written as
DuckDB SQL over the raw tables, for testing.

A merge keeps the conformed rows that no effective delete removed and sets
each editable column to its latest valid logged value, which is what applying
the log one change at a time leaves behind."""

from __future__ import annotations

from wrenchbay.operators.conform_sql import (
    APPOINTMENTS_CTE,
    BILLS_CTE,
    CUSTOMERS_CTE,
    MECHANIC_PERFORMS_CTE,
    MECHANIC_USES_CTE,
    MECHANICS_CTE,
    PARTS_CTE,
    SERVICE_COST_CTE,
    SERVICES_CTE,
    VEHICLE_RECEIVES_CTE,
    VEHICLES_CTE,
    date_sql,
    price_ok_sql,
)

_V = "trim(new_value)"


def _merge(ctes: str, base: str, target: str, key: str, columns: list[str], edits: dict, refs: str | None,
           as_of: str | None = None) -> str:
    """One merge query.  `edits` maps column -> (valid SQL, value SQL) over `v`."""
    when = f" AND changed_at <= TIMESTAMPTZ '{as_of}'" if as_of else ""
    refs_cte = f",\nrefs AS ({refs})" if refs else ""
    blocked = " AND k NOT IN (SELECT k FROM refs WHERE k IS NOT NULL)" if refs else ""
    latest = []
    for col, (valid, value) in edits.items():
        latest.append(
            f"""upd_{col} AS (
  SELECT k, val FROM (
    SELECT k, {value} AS val,
           row_number() OVER (PARTITION BY k ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM ch WHERE op = 'update' AND column_name = '{col}' AND {valid}) t
  WHERE rn = 1)"""
        )
    joins = "\n".join(f"LEFT JOIN upd_{c} ON upd_{c}.k = b.{key}" for c in edits)
    select = ", ".join(
        f"CASE WHEN upd_{c}.k IS NOT NULL THEN upd_{c}.val ELSE b.{c} END AS {c}" if c in edits else f"b.{c}"
        for c in columns
    )
    return f"""WITH {ctes},
ch AS (
  SELECT DISTINCT change_id, upper(trim(row_key)) AS k, op, column_name, {_V} AS v, changed_at
  FROM change_log WHERE target_table = '{target}'{when}){refs_cte},
removed AS (SELECT DISTINCT k FROM ch WHERE op = 'delete'{blocked}),
{", ".join(latest)}
SELECT {select}
FROM {base} b
{joins}
WHERE b.{key} NOT IN (SELECT k FROM removed)"""


MERGE_CUSTOMER_CHANGES_SQL = _merge(
    f"{CUSTOMERS_CTE}, {APPOINTMENTS_CTE}, {VEHICLES_CTE}, {BILLS_CTE}, {MECHANICS_CTE}",
    "customers_c", "customer", "customer_id", ["customer_id", "customer_name", "telephone_number"],
    {"telephone_number": ("(v IS NULL OR length(v) <= 13)", "v")},
    "SELECT customer_id AS k FROM appointments_c UNION SELECT customer_id FROM vehicles_c "
    "UNION SELECT customer_id FROM bills_c UNION SELECT customer_id FROM mechanics_c",
)

MERGE_MECHANIC_CHANGES_SQL = _merge(
    f"{MECHANICS_CTE}, {MECHANIC_USES_CTE}, {MECHANIC_PERFORMS_CTE}",
    "mechanics_c", "mechanic", "mechanic_id", ["mechanic_id", "customer_id", "mechanic_name", "phone_number"],
    {"mechanic_name": ("(v IS NOT NULL AND length(v) <= 20)", "v")},
    "SELECT mechanic_id AS k FROM mechanic_uses_c UNION SELECT mechanic_id FROM mechanic_performs_c",
)

MERGE_BILL_CHANGES_SQL = _merge(
    f"{BILLS_CTE}, {SERVICE_COST_CTE}",
    "bills_c", "bill", "bill_number", ["bill_number", "customer_id", "payment_date", "payment_type", "total_bill"],
    {"total_bill": (f"coalesce({price_ok_sql('v')}, false)", "CAST(CAST(v AS DECIMAL(38,2)) AS DECIMAL(7,2))")},
    "SELECT bill_number AS k FROM service_cost_c",
)

MERGE_APPOINTMENT_CHANGES_SQL = _merge(
    APPOINTMENTS_CTE,
    "appointments_c", "appointment", "appt_number", ["appt_number", "customer_id", "appt_date", "appt_time"],
    {"appt_date": (f"{date_sql('v')} IS NOT NULL", date_sql("v"))},
    None,
)

MERGE_VEHICLE_CHANGES_SQL = _merge(
    f"{VEHICLES_CTE}, {VEHICLE_RECEIVES_CTE}",
    "vehicles_c", "vehicle", "vin", ["vin", "customer_id", "make", "model", "year"],
    {"year": ("(v IS NULL OR length(v) <= 5)", "v")},
    "SELECT vin AS k FROM vehicle_receives_c",
)

MERGE_PART_CHANGES_SQL = _merge(
    f"{PARTS_CTE}, {MECHANIC_USES_CTE}",
    "parts_c", "part", "part_id", ["part_id", "part_category", "part_quantity", "purchase_price"],
    {"purchase_price": (f"(v IS NULL OR coalesce({price_ok_sql('v')}, false))",
                        "CAST(CAST(v AS DECIMAL(38,2)) AS DECIMAL(7,2))")},
    "SELECT part_id AS k FROM mechanic_uses_c",
)

_SERVICE_EDITS = {
    "service_status": ("(v IS NOT NULL AND length(v) <= 15)", "v"),
    "finish_date": (f"(v IS NULL OR {date_sql('v')} IS NOT NULL)", date_sql("v")),
}
_SERVICE_REFS = (
    "SELECT service_id AS k FROM service_cost_c UNION SELECT service_id FROM vehicle_receives_c "
    "UNION SELECT service_id FROM mechanic_performs_c"
)
_SERVICE_CTES = f"{SERVICES_CTE}, {SERVICE_COST_CTE}, {VEHICLE_RECEIVES_CTE}, {MECHANIC_PERFORMS_CTE}"

MERGE_SERVICE_CHANGES_SQL = _merge(
    _SERVICE_CTES, "services_c", "service", "service_id",
    ["service_id", "start_date", "finish_date", "service_status"], _SERVICE_EDITS, _SERVICE_REFS,
)

SERVICE_STATUS_AS_OF_SQL = f"""SELECT service_id, service_status, finish_date FROM (
{_merge(_SERVICE_CTES, "services_c", "service", "service_id",
        ["service_id", "start_date", "finish_date", "service_status"], _SERVICE_EDITS, _SERVICE_REFS,
        as_of="2022-12-31 23:59:59.999999+00")}
) t"""

CUSTOMER_PHONE_HISTORY_SQL = f"""WITH {CUSTOMERS_CTE},
ch AS (
  SELECT DISTINCT change_id, upper(trim(row_key)) AS customer_id, trim(new_value) AS phone, changed_at
  FROM change_log
  WHERE target_table = 'customer' AND op = 'update' AND column_name = 'telephone_number'
    AND (new_value IS NULL OR length(trim(new_value)) <= 13)),
ev AS (
  SELECT customer_id, telephone_number AS phone, CAST(NULL AS TIMESTAMPTZ) AS valid_from,
         CAST(NULL AS BIGINT) AS change_id
  FROM customers_c
  UNION ALL
  SELECT ch.customer_id, ch.phone, ch.changed_at, ch.change_id
  FROM ch JOIN customers_c c ON c.customer_id = ch.customer_id),
marked AS (
  SELECT *, lag(phone) OVER w AS prev_phone, row_number() OVER w AS rn FROM ev
  WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST, change_id NULLS FIRST)),
versions AS (SELECT * FROM marked WHERE rn = 1 OR phone IS DISTINCT FROM prev_phone)
SELECT customer_id, phone AS telephone_number, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST, change_id NULLS FIRST)"""
