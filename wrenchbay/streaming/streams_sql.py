"""What each stream holds once every row has arrived, written as DuckDB SQL
over the raw tables, for testing."""

from __future__ import annotations

from wrenchbay.operators.conform_sql import APPOINTMENTS_CTE, BILLS_CTE, CONFORM_BILLS_SQL

STREAM_BILLS_INGEST_SQL = CONFORM_BILLS_SQL

STREAM_DAILY_REVENUE_SQL = f"""WITH {BILLS_CTE}
SELECT payment_date, CAST(sum(total_bill) AS DECIMAL(17,2)) AS revenue, count(*) AS bill_count
FROM bills_c GROUP BY payment_date"""

STREAM_APPOINTMENT_DEMAND_SQL = f"""WITH {APPOINTMENTS_CTE}
SELECT appt_date, count(*) AS appointments,
       count(*) FILTER (WHERE customer_id = 'C-000000000') AS walk_in_appointments
FROM appointments_c GROUP BY appt_date"""

STREAM_CHANGE_LOG_DEDUPE_SQL = """SELECT DISTINCT change_id, target_table, row_key, op, column_name, new_value,
       changed_at
FROM change_log"""

STREAM_SERVICE_STATUS_SQL = """SELECT service_id, service_status, status_changed_at FROM (
  SELECT upper(trim(row_key)) AS service_id, trim(new_value) AS service_status, changed_at AS status_changed_at,
         row_number() OVER (PARTITION BY upper(trim(row_key)) ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM change_log
  WHERE target_table = 'service' AND op = 'update' AND column_name = 'service_status'
    AND new_value IS NOT NULL) t
WHERE rn = 1"""
