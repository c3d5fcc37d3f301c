"""The analytics reports and constraint checks written as DuckDB SQL over the
raw tables, for testing.  Each constant is self-contained (it conforms what it
reads with the CTEs of `wrenchbay.operators.conform_sql`)."""

from __future__ import annotations

from wrenchbay.operators.conform_sql import (
    APPOINTMENTS_CTE,
    BILLS_CTE,
    CUSTOMERS_CTE,
    MECHANIC_PERFORMS_CTE,
    MECHANICS_CTE,
    PARTS_CTE,
    SERVICE_COST_CTE,
    SERVICES_CTE,
    VEHICLE_RECEIVES_CTE,
    VEHICLES_CTE,
    date_sql,
)

CUSTOMER_REVENUE_SUMMARY_SQL = f"""WITH {CUSTOMERS_CTE}, {BILLS_CTE}
SELECT c.customer_id, c.customer_name, count(*) AS bill_count,
       CAST(sum(b.total_bill) AS DECIMAL(17,2)) AS total_billed,
       CAST(sum(b.total_bill) AS DOUBLE) / count(*) AS avg_bill,
       min(b.payment_date) AS first_payment, max(b.payment_date) AS last_payment
FROM customers_c c JOIN bills_c b ON b.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""WITH {CUSTOMERS_CTE}, {BILLS_CTE},
per AS (
  SELECT c.customer_id, c.customer_name, CAST(sum(b.total_bill) AS DECIMAL(17,2)) AS total_billed,
         count(*) AS bill_count
  FROM customers_c c JOIN bills_c b ON b.customer_id = c.customer_id
  GROUP BY c.customer_id, c.customer_name)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_billed DESC, customer_id) AS INTEGER) AS revenue_rank,
         customer_id, customer_name, total_billed, bill_count
  FROM per) t
WHERE revenue_rank <= 20"""

MONTHLY_REVENUE_SQL = f"""WITH {BILLS_CTE}
SELECT strftime(payment_date, '%Y-%m') AS month, lower(payment_type) AS payment_type,
       CAST(sum(total_bill) AS DECIMAL(17,2)) AS revenue, count(*) AS bill_count
FROM bills_c GROUP BY 1, 2"""

MECHANIC_WORKLOAD_SQL = f"""WITH {MECHANICS_CTE}, {MECHANIC_PERFORMS_CTE}, {SERVICES_CTE},
jobs AS (
  SELECT DISTINCT mp.mechanic_id, s.service_id, lower(s.service_status) = 'complete' AS done,
         s.finish_date - s.start_date AS days
  FROM mechanic_performs_c mp JOIN services_c s ON s.service_id = mp.service_id)
SELECT m.mechanic_id, m.mechanic_name, count(j.service_id) AS jobs,
       count(*) FILTER (WHERE j.done) AS completed_jobs,
       avg(CASE WHEN j.done THEN j.days END) AS avg_days
FROM mechanics_c m LEFT JOIN jobs j ON j.mechanic_id = m.mechanic_id
GROUP BY m.mechanic_id, m.mechanic_name"""

OPEN_JOB_AGING_SQL = f"""WITH {SERVICES_CTE}
SELECT service_id, start_date, CAST(DATE '2023-12-31' - start_date AS INTEGER) AS age_days,
       CASE WHEN DATE '2023-12-31' - start_date <= 7 THEN '0-7'
            WHEN DATE '2023-12-31' - start_date <= 30 THEN '8-30'
            WHEN DATE '2023-12-31' - start_date <= 90 THEN '31-90'
            ELSE 'over 90' END AS age_bucket
FROM services_c
WHERE lower(service_status) = 'incomeplete' AND start_date <= DATE '2023-12-31'"""

SERVICES_WITHOUT_BILL_SQL = f"""WITH {SERVICES_CTE}, {SERVICE_COST_CTE}, {BILLS_CTE}
SELECT s.service_id, s.service_status, s.start_date, s.finish_date FROM services_c s
WHERE NOT EXISTS (
  SELECT 1 FROM service_cost_c sc JOIN bills_c b ON b.bill_number = sc.bill_number
  WHERE sc.service_id = s.service_id)"""

JOB_BILL_RECONCILIATION_SQL = f"""WITH {SERVICES_CTE}, {SERVICE_COST_CTE}, {BILLS_CTE},
links AS (SELECT service_id, count(*) AS bill_links FROM service_cost_c GROUP BY 1),
real AS (
  SELECT d.service_id, count(*) AS bills, CAST(sum(b.total_bill) AS DECIMAL(17,2)) AS billed_total
  FROM (SELECT DISTINCT service_id, bill_number FROM service_cost_c) d
  JOIN bills_c b ON b.bill_number = d.bill_number GROUP BY 1)
SELECT s.service_id, s.service_status, coalesce(l.bill_links, 0) AS bill_links,
       coalesce(r.bills, 0) AS bills, r.billed_total
FROM services_c s LEFT JOIN links l ON l.service_id = s.service_id
LEFT JOIN real r ON r.service_id = s.service_id"""

APPOINTMENT_GAPS_SQL = f"""WITH {APPOINTMENTS_CTE}
SELECT appt_number, customer_id, appt_date,
       lag(appt_date) OVER w AS previous_date,
       CAST(appt_date - lag(appt_date) OVER w AS INTEGER) AS gap_days
FROM appointments_c WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY appt_date, appt_number)"""

TOP_BILLS_PER_CUSTOMER_SQL = f"""WITH {BILLS_CTE}
SELECT customer_id, bill_number, total_bill, bill_rank FROM (
  SELECT customer_id, bill_number, total_bill,
         CAST(row_number() OVER (PARTITION BY customer_id ORDER BY total_bill DESC, bill_number) AS INTEGER)
           AS bill_rank
  FROM bills_c WHERE customer_id IS NOT NULL) t
WHERE bill_rank <= 3"""

DAILY_SHOP_KPIS_SQL = f"""WITH {APPOINTMENTS_CTE}, {SERVICES_CTE}, {BILLS_CTE},
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2020-01-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)),
a AS (SELECT appt_date AS day, count(*) AS n FROM appointments_c GROUP BY 1),
s AS (SELECT start_date AS day, count(*) AS n FROM services_c GROUP BY 1),
f AS (SELECT finish_date AS day, count(*) AS n FROM services_c WHERE finish_date IS NOT NULL GROUP BY 1),
b AS (SELECT payment_date AS day, sum(total_bill) AS revenue, count(*) AS n FROM bills_c GROUP BY 1)
SELECT days.day, coalesce(a.n, 0) AS appointments, coalesce(s.n, 0) AS jobs_started,
       coalesce(f.n, 0) AS jobs_finished, CAST(coalesce(b.revenue, 0) AS DECIMAL(17,2)) AS revenue,
       coalesce(b.n, 0) AS bill_count
FROM days LEFT JOIN a USING (day) LEFT JOIN s USING (day) LEFT JOIN f USING (day) LEFT JOIN b USING (day)"""

VEHICLES_NEVER_SERVICED_SQL = f"""WITH {VEHICLES_CTE}, {VEHICLE_RECEIVES_CTE}, {SERVICES_CTE}
SELECT v.vin, v.customer_id, v.make, v.model FROM vehicles_c v
WHERE NOT EXISTS (
  SELECT 1 FROM vehicle_receives_c vr JOIN services_c s ON s.service_id = vr.service_id
  WHERE vr.vin = v.vin)"""

CUSTOMERS_WITHOUT_APPOINTMENTS_SQL = f"""WITH {CUSTOMERS_CTE}, {APPOINTMENTS_CTE}
SELECT customer_id, customer_name, telephone_number FROM customers_c c
WHERE NOT EXISTS (SELECT 1 FROM appointments_c a WHERE a.customer_id = c.customer_id)"""

REPEAT_VISIT_RATE_BY_MAKE_SQL = f"""WITH {VEHICLES_CTE}, {VEHICLE_RECEIVES_CTE}, {SERVICES_CTE},
per_vin AS (
  SELECT vr.vin, count(DISTINCT vr.service_id) AS jobs
  FROM vehicle_receives_c vr JOIN services_c s ON s.service_id = vr.service_id GROUP BY 1)
SELECT lower(v.make) AS make, count(*) AS serviced_vehicles,
       count(*) FILTER (WHERE p.jobs >= 2) AS repeat_vehicles,
       count(*) FILTER (WHERE p.jobs >= 2) / count(*) AS repeat_rate
FROM vehicles_c v JOIN per_vin p ON p.vin = v.vin GROUP BY 1"""

# Medians in whole cents (DuckDB rounds decimal medians to the column's scale).
PART_PRICE_OUTLIERS_SQL = f"""WITH {PARTS_CTE},
priced AS (SELECT part_id, lower(part_category) AS part_category, purchase_price,
                  CAST(purchase_price * 100 AS BIGINT) AS cents
           FROM parts_c WHERE purchase_price IS NOT NULL),
m AS (SELECT part_category, quantile_cont(cents, 0.5) AS m FROM priced GROUP BY 1),
dev AS (SELECT p.*, m.m, abs(p.cents - m.m) AS dev FROM priced p JOIN m USING (part_category)),
d AS (SELECT part_category, quantile_cont(dev, 0.5) AS d FROM dev GROUP BY 1)
SELECT dev.part_id, dev.part_category, dev.purchase_price, dev.m / 100 AS category_median,
       dev.dev / d.d AS deviation_score
FROM dev JOIN d USING (part_category) WHERE d.d > 0 AND dev.dev > 5 * d.d"""

APPOINTMENT_HOUR_PROFILE_SQL = f"""WITH {APPOINTMENTS_CTE},
parsed AS (
  SELECT isodow(appt_date) AS weekday,
         regexp_extract(appt_time, '^\\s*([0-9]{{1,2}}):([0-5][0-9])\\s*([AaPp][Mm])\\s*$', 1) AS h,
         upper(regexp_extract(appt_time, '^\\s*([0-9]{{1,2}}):([0-5][0-9])\\s*([AaPp][Mm])\\s*$', 3)) AS half
  FROM appointments_c)
SELECT CAST(weekday AS INTEGER) AS weekday,
       CAST(CAST(h AS INTEGER) % 12 + CASE WHEN half = 'PM' THEN 12 ELSE 0 END AS INTEGER) AS hour,
       count(*) AS appointments
FROM parsed WHERE h <> '' AND CAST(h AS INTEGER) BETWEEN 1 AND 12 GROUP BY 1, 2"""

DELETE_IMPACT_CUSTOMERS_SQL = f"""WITH {CUSTOMERS_CTE}, {APPOINTMENTS_CTE}, {VEHICLES_CTE}, {BILLS_CTE}, {MECHANICS_CTE},
a AS (SELECT customer_id, count(*) AS n FROM appointments_c GROUP BY 1),
v AS (SELECT customer_id, count(*) AS n FROM vehicles_c GROUP BY 1),
b AS (SELECT customer_id, count(*) AS n FROM bills_c GROUP BY 1),
m AS (SELECT customer_id, count(*) AS n FROM mechanics_c GROUP BY 1)
SELECT c.customer_id, coalesce(a.n, 0) AS appointment_refs, coalesce(v.n, 0) AS vehicle_refs,
       coalesce(b.n, 0) AS bill_refs, coalesce(m.n, 0) AS mechanic_refs,
       coalesce(a.n, 0) + coalesce(v.n, 0) + coalesce(b.n, 0) + coalesce(m.n, 0) = 0 AS deletable
FROM customers_c c LEFT JOIN a USING (customer_id) LEFT JOIN v USING (customer_id)
LEFT JOIN b USING (customer_id) LEFT JOIN m USING (customer_id)"""

CHECK_NOT_NULL_SQL = """
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_count FROM customers
UNION ALL SELECT 'customers', 'customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM customers
UNION ALL SELECT 'appointments', 'appt_number', count(*) FILTER (WHERE appt_number IS NULL) FROM appointments
UNION ALL SELECT 'appointments', 'appt_date', count(*) FILTER (WHERE appt_date IS NULL) FROM appointments
UNION ALL SELECT 'appointments', 'appt_time', count(*) FILTER (WHERE appt_time IS NULL) FROM appointments
UNION ALL SELECT 'vehicles', 'vin', count(*) FILTER (WHERE vin IS NULL) FROM vehicles
UNION ALL SELECT 'vehicles', 'make', count(*) FILTER (WHERE make IS NULL) FROM vehicles
UNION ALL SELECT 'vehicles', 'model', count(*) FILTER (WHERE model IS NULL) FROM vehicles
UNION ALL SELECT 'bills', 'bill_number', count(*) FILTER (WHERE bill_number IS NULL) FROM bills
UNION ALL SELECT 'bills', 'payment_date', count(*) FILTER (WHERE payment_date IS NULL) FROM bills
UNION ALL SELECT 'bills', 'payment_type', count(*) FILTER (WHERE payment_type IS NULL) FROM bills
UNION ALL SELECT 'bills', 'total_bill', count(*) FILTER (WHERE total_bill IS NULL) FROM bills
UNION ALL SELECT 'services', 'service_id', count(*) FILTER (WHERE service_id IS NULL) FROM services
UNION ALL SELECT 'services', 'start_date', count(*) FILTER (WHERE start_date IS NULL) FROM services
UNION ALL SELECT 'services', 'service_status', count(*) FILTER (WHERE service_status IS NULL) FROM services
UNION ALL SELECT 'mechanics', 'mechanic_id', count(*) FILTER (WHERE mechanic_id IS NULL) FROM mechanics
UNION ALL SELECT 'mechanics', 'mechanic_name', count(*) FILTER (WHERE mechanic_name IS NULL) FROM mechanics
UNION ALL SELECT 'mechanics', 'phone_number', count(*) FILTER (WHERE phone_number IS NULL) FROM mechanics
UNION ALL SELECT 'parts', 'part_id', count(*) FILTER (WHERE part_id IS NULL) FROM parts
UNION ALL SELECT 'parts', 'part_category', count(*) FILTER (WHERE part_category IS NULL) FROM parts
UNION ALL SELECT 'parts', 'part_quantity', count(*) FILTER (WHERE part_quantity IS NULL) FROM parts"""

# Child column -> parent key, compared trimmed and upper-cased.
_REFERENCES = (
    ("appointments", "customer_id", "customers", "customer_id"),
    ("vehicles", "customer_id", "customers", "customer_id"),
    ("bills", "customer_id", "customers", "customer_id"),
    ("service_cost", "service_id", "services", "service_id"),
    ("service_cost", "bill_number", "bills", "bill_number"),
    ("vehicle_receives", "vin", "vehicles", "vin"),
    ("vehicle_receives", "service_id", "services", "service_id"),
    ("mechanics", "customer_id", "customers", "customer_id"),
    ("mechanic_uses", "mechanic_id", "mechanics", "mechanic_id"),
    ("mechanic_uses", "part_id", "parts", "part_id"),
    ("mechanic_performs", "mechanic_id", "mechanics", "mechanic_id"),
    ("mechanic_performs", "service_id", "services", "service_id"),
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{col}' AS child_column, upper(trim({col})) AS key_value,
       count(*) AS orphan_rows
FROM {child} WHERE {col} IS NOT NULL
  AND upper(trim({col})) NOT IN (SELECT upper(trim({pcol})) FROM {parent} WHERE {pcol} IS NOT NULL)
GROUP BY 3"""
    for child, col, parent, pcol in _REFERENCES
)

_KEYS = (
    ("customers", "customer_id", "trim(customer_id), trim(customer_name), trim(telephone_number)"),
    ("vehicles", "vin", "trim(vin), trim(customer_id), trim(make), trim(model), trim(year)"),
    ("appointments", "appt_number", "trim(appt_number), trim(customer_id), trim(appt_date), trim(appt_time)"),
    ("services", "service_id", "trim(service_id), trim(start_date), trim(finish_date), trim(service_status)"),
    ("bills", "bill_number", "trim(bill_number), trim(customer_id), trim(payment_date), trim(payment_type), total_bill"),
    ("mechanics", "mechanic_id", "trim(mechanic_id), trim(customer_id), trim(mechanic_name), trim(phone_number)"),
    ("parts", "part_id", "trim(part_id), trim(part_category), trim(part_quantity), trim(purchase_price)"),
)

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, upper(trim({key})) AS key_value, count(*) AS row_count,
       count(DISTINCT ({cols})) AS distinct_rows
FROM {table} GROUP BY 2 HAVING count(*) > 1 OR upper(trim({key})) IS NULL"""
    for table, key, cols in _KEYS
)

# (table, column, declared width) for every text column with a width.
_WIDTHS = (
    ("customers", "customer_id", 15), ("customers", "customer_name", 20), ("customers", "telephone_number", 13),
    ("appointments", "appt_number", 10), ("appointments", "customer_id", 15), ("appointments", "appt_time", 20),
    ("vehicles", "vin", 17), ("vehicles", "customer_id", 15), ("vehicles", "make", 20), ("vehicles", "model", 20),
    ("vehicles", "year", 5),
    ("bills", "bill_number", 20), ("bills", "customer_id", 15), ("bills", "payment_type", 15),
    ("services", "service_id", 15), ("services", "service_status", 15),
    ("mechanics", "mechanic_id", 15), ("mechanics", "customer_id", 15), ("mechanics", "mechanic_name", 20),
    ("mechanics", "phone_number", 13),
    ("parts", "part_id", 15), ("parts", "part_category", 25), ("parts", "part_quantity", 10),
)
# (table, column) of every text date.
_DATES = (("appointments", "appt_date"), ("services", "start_date"), ("services", "finish_date"),
          ("bills", "payment_date"))

_TYPE_PROBLEMS = (
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'too_long' AS problem, trim({c}) AS value "
     f"FROM {t} WHERE length(trim({c})) > {w}" for t, c, w in _WIDTHS]
    + [f"SELECT '{t}', '{c}', 'unparsable', trim({c}) FROM {t} "
       f"WHERE {c} IS NOT NULL AND ({date_sql(c)}) IS NULL" for t, c in _DATES]
    + ["SELECT 'bills', 'total_bill', 'out_of_range', CAST(total_bill AS VARCHAR) FROM bills "
       "WHERE abs(total_bill) > 99999.99",
       "SELECT 'parts', 'purchase_price', 'unparsable', trim(purchase_price) FROM parts "
       "WHERE purchase_price IS NOT NULL AND NOT regexp_matches(trim(purchase_price), '^-?[0-9]+([.][0-9]{1,2})?$')",
       "SELECT 'parts', 'purchase_price', 'out_of_range', trim(purchase_price) FROM parts "
       "WHERE regexp_matches(trim(purchase_price), '^-?[0-9]+([.][0-9]{1,2})?$') "
       "AND coalesce(abs(TRY_CAST(trim(purchase_price) AS DECIMAL(38,2))) > 99999.99, true)"]
)

CHECK_TYPES_SQL = (
    "SELECT table_name, column_name, problem, value, count(*) AS bad_rows FROM (\n"
    + "\nUNION ALL\n".join(_TYPE_PROBLEMS)
    + "\n) t GROUP BY ALL"
)

VALIDATE_SHOP_TABLES_SQL = f"""WITH
pk AS (SELECT table_name, count(*) AS n FROM ({CHECK_PRIMARY_KEYS_SQL}) t GROUP BY 1),
fk AS (SELECT child_table, child_column, sum(orphan_rows) AS n FROM ({CHECK_FOREIGN_KEYS_SQL}) t GROUP BY 1, 2),
nn AS ({CHECK_NOT_NULL_SQL}),
ty AS (SELECT table_name, column_name, CASE WHEN problem = 'too_long' THEN 'width' ELSE 'type' END AS rule,
              sum(bad_rows) AS n FROM ({CHECK_TYPES_SQL}) t GROUP BY ALL),
declared AS (
  SELECT * FROM (VALUES
    ('customers', 'primary_key', 'customer_id'), ('appointments', 'primary_key', 'appt_number'),
    ('vehicles', 'primary_key', 'vin'), ('bills', 'primary_key', 'bill_number'),
    ('services', 'primary_key', 'service_id'), ('mechanics', 'primary_key', 'mechanic_id'),
    ('parts', 'primary_key', 'part_id')) v(table_name, rule, column_name)
  UNION ALL SELECT table_name, 'not_null', column_name FROM nn
  UNION ALL SELECT table_name, 'width', column_name FROM (VALUES {", ".join(f"('{t}', '{c}')" for t, c, _ in _WIDTHS)}) w(table_name, column_name)
  UNION ALL SELECT table_name, 'type', column_name FROM (VALUES {", ".join(f"('{t}', '{c}')" for t, c in _DATES)},
      ('bills', 'total_bill'), ('parts', 'purchase_price')) d(table_name, column_name)
  UNION ALL SELECT DISTINCT child_table, 'foreign_key', child_column FROM (VALUES {", ".join(f"('{c}', '{col}')" for c, col, _, _ in _REFERENCES)}) r(child_table, child_column))
SELECT d.table_name, d.rule, d.column_name,
       CAST(coalesce(CASE d.rule
         WHEN 'primary_key' THEN (SELECT n FROM pk WHERE pk.table_name = d.table_name)
         WHEN 'foreign_key' THEN (SELECT n FROM fk WHERE fk.child_table = d.table_name AND fk.child_column = d.column_name)
         WHEN 'not_null' THEN (SELECT null_count FROM nn WHERE nn.table_name = d.table_name AND nn.column_name = d.column_name)
         ELSE (SELECT n FROM ty WHERE ty.table_name = d.table_name AND ty.column_name = d.column_name AND ty.rule = d.rule)
       END, 0) AS BIGINT) AS violations
FROM declared d"""

LAPSED_CUSTOMERS_SQL = f"""WITH {CUSTOMERS_CTE}, {APPOINTMENTS_CTE},
v AS (SELECT customer_id, count(*) AS appointments, max(appt_date) AS last_appointment
      FROM appointments_c WHERE customer_id IS NOT NULL AND appt_date <= DATE '2023-12-31' GROUP BY 1)
SELECT c.customer_id, c.customer_name, c.telephone_number, v.appointments, v.last_appointment,
       CAST(DATE '2023-12-31' - v.last_appointment AS INTEGER) AS days_since
FROM customers_c c JOIN v ON v.customer_id = c.customer_id
WHERE DATE '2023-12-31' - v.last_appointment > 365"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {CUSTOMERS_CTE}, {BILLS_CTE},
b AS (SELECT customer_id, payment_date, total_bill FROM bills_c
      WHERE customer_id IS NOT NULL AND payment_date IS NOT NULL AND payment_date <= DATE '2023-12-31'),
f AS (SELECT customer_id, min(payment_date) AS first_payment FROM b GROUP BY 1)
SELECT c.customer_id, c.customer_name, f.first_payment, strftime(f.first_payment, '%Y-%m') AS cohort_month,
       count(*) FILTER (WHERE b.payment_date < f.first_payment + INTERVAL 12 MONTH) AS window_bills,
       CAST(sum(b.total_bill) FILTER (WHERE b.payment_date < f.first_payment + INTERVAL 12 MONTH)
            AS DECIMAL(17,2)) AS window_revenue,
       count(*) AS lifetime_bills, CAST(sum(b.total_bill) AS DECIMAL(17,2)) AS lifetime_revenue,
       f.first_payment + INTERVAL 12 MONTH <= DATE '2024-01-01' AS window_complete
FROM customers_c c JOIN f ON f.customer_id = c.customer_id JOIN b ON b.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_name, f.first_payment"""

COHORT_RETENTION_SQL = f"""WITH {CUSTOMERS_CTE}, {BILLS_CTE},
m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', payment_date) AS DATE) AS month FROM bills_c
      WHERE customer_id IN (SELECT customer_id FROM customers_c)
        AND payment_date IS NOT NULL AND payment_date <= DATE '2023-12-31'),
a AS (SELECT month, min(month) OVER (PARTITION BY customer_id) AS cohort FROM m),
p AS (SELECT cohort, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since,
             count(*) AS active_customers FROM a GROUP BY 1, 2)
SELECT strftime(p.cohort, '%Y-%m') AS cohort_month, p.months_since, p.active_customers,
       s.active_customers AS cohort_customers,
       CAST(p.active_customers AS DOUBLE) / s.active_customers AS retention
FROM p JOIN p s ON s.cohort = p.cohort AND s.months_since = 0"""
