"""The customers after `wrenchbay.plans.privacy` as DuckDB SQL over the raw tables, for testing."""

from __future__ import annotations

from wrenchbay.operators.conform_sql import APPOINTMENTS_CTE, BILLS_CTE, CUSTOMERS_CTE

ANONYMISE_INACTIVE_CUSTOMERS_SQL = f"""WITH {CUSTOMERS_CTE}, {APPOINTMENTS_CTE}, {BILLS_CTE},
seen AS (SELECT customer_id, appt_date AS day FROM appointments_c UNION ALL SELECT customer_id, payment_date FROM bills_c),
inactive AS (
  SELECT customer_id FROM seen WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (day >= DATE '2022-01-01') = 0),
cleared AS (
  SELECT upper(trim(row_key)) AS customer_id, count(DISTINCT change_id) AS n
  FROM change_log WHERE target_table = 'customer' AND new_value IS NOT NULL GROUP BY 1)
SELECT c.customer_id, CASE WHEN i.customer_id IS NULL THEN c.customer_name ELSE 'removed' END AS customer_name,
       CASE WHEN i.customer_id IS NULL THEN c.telephone_number END AS telephone_number,
       CASE WHEN i.customer_id IS NULL THEN 0 ELSE coalesce(l.n, 0) END AS cleared_changes
FROM customers_c c LEFT JOIN inactive i ON i.customer_id = c.customer_id LEFT JOIN cleared l ON l.customer_id = c.customer_id"""
