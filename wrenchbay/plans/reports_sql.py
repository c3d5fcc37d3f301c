"""The nineteen reports written as DuckDB SQL over the raw tables, for testing.

Each constant is self-contained: it conforms the raw tables it needs with the
CTEs of `wrenchbay.operators.conform_sql` and then states the report.  Money
means are computed in whole cents and rounded half away from zero to six
places, the rounding the DataFrame reports use.
"""

from __future__ import annotations

from wrenchbay.operators.conform_sql import (
    APPOINTMENTS_CTE,
    BILLS_CTE,
    CUSTOMERS_CTE,
    MECHANIC_PERFORMS_CTE,
    MECHANIC_USES_CTE,
    MECHANICS_CTE,
    PARTS_CTE,
    SERVICES_CTE,
    VEHICLE_RECEIVES_CTE,
    VEHICLES_CTE,
)

# Quantity text read as a number when it is a plain decimal number.
_QTY = r"CASE WHEN regexp_matches(part_quantity, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(part_quantity AS DOUBLE) END"
# Mean of a money column: the exact sum divided by the number of values.
_MONEY_AVG = "CAST(sum({c}) AS DOUBLE) / nullif(count({c}), 0)"

MECHANIC_PARTS_SPEND_SQL = f"""WITH {MECHANICS_CTE}, {MECHANIC_USES_CTE}, {PARTS_CTE}
SELECT m.mechanic_name, lower(p.part_category) AS part_category,
       sum({_QTY}) AS total_quantity, CAST(sum(p.purchase_price) AS DECIMAL(17,2)) AS total_cost
FROM mechanic_uses_c u JOIN mechanics_c m ON u.mechanic_id = m.mechanic_id
JOIN parts_c p ON u.part_id = p.part_id
GROUP BY m.mechanic_name, lower(p.part_category)
ORDER BY total_quantity DESC NULLS LAST, part_category"""

CATEGORY_AVG_PRICE_SQL = f"""WITH {PARTS_CTE}
SELECT lower(part_category) AS part_category, {_MONEY_AVG.format(c='purchase_price')} AS avg_price
FROM parts_c GROUP BY 1 ORDER BY avg_price DESC NULLS LAST"""

CATEGORY_AVG_PRICE_QUANTITY_SQL = f"""WITH {PARTS_CTE}
SELECT lower(part_category) AS part_category, {_MONEY_AVG.format(c='purchase_price')} AS avg_price,
       avg({_QTY}) AS avg_quantity
FROM parts_c GROUP BY 1 ORDER BY avg_price DESC NULLS LAST"""

CATEGORY_USAGE_SQL = f"""WITH {PARTS_CTE}
SELECT lower(part_category) AS part_category, count(*) AS part_count
FROM parts_c GROUP BY 1 ORDER BY part_count DESC, part_category"""

_JOBS_OF_MECHANIC_CUSTOMERS = f"""WITH {MECHANICS_CTE}, {MECHANIC_PERFORMS_CTE}, {SERVICES_CTE}, {CUSTOMERS_CTE}
SELECT m.mechanic_name, c.customer_name, s.service_status, s.start_date, s.finish_date
FROM mechanic_performs_c mp JOIN mechanics_c m ON mp.mechanic_id = m.mechanic_id
JOIN services_c s ON mp.service_id = s.service_id
JOIN customers_c c ON m.customer_id = c.customer_id"""

OPEN_SERVICES_SQL = f"""SELECT mechanic_name, customer_name, start_date, service_status FROM (
{_JOBS_OF_MECHANIC_CUSTOMERS}
WHERE lower(s.service_status) = 'incomeplete') t ORDER BY start_date"""

COMPLETED_SERVICES_SQL = f"""SELECT mechanic_name, customer_name, service_status, start_date, finish_date,
       CAST(finish_date - start_date AS INTEGER) AS days_to_complete FROM (
{_JOBS_OF_MECHANIC_CUSTOMERS}
WHERE lower(s.service_status) = 'complete') t ORDER BY start_date"""

_COMPLETE_LINKS = f"""WITH {VEHICLES_CTE}, {VEHICLE_RECEIVES_CTE}, {SERVICES_CTE}
SELECT lower(v.make) AS make, s.finish_date - s.start_date AS days
FROM vehicle_receives_c vr JOIN services_c s ON vr.service_id = s.service_id
JOIN vehicles_c v ON vr.vin = v.vin
WHERE lower(s.service_status) = 'complete'"""

AVG_TURNAROUND_SQL = f"SELECT avg(days) AS avg_days FROM ({_COMPLETE_LINKS}) t"

TURNAROUND_BY_MAKE_SQL = f"""SELECT make, avg(days) AS avg_days FROM ({_COMPLETE_LINKS}) t
GROUP BY make ORDER BY avg_days DESC NULLS LAST"""

_USAGE_COMBINATIONS = f"""WITH {MECHANICS_CTE}, {MECHANIC_USES_CTE}, {PARTS_CTE}, {CUSTOMERS_CTE}, {VEHICLES_CTE}, {BILLS_CTE}
SELECT m.mechanic_name, p.part_category, p.part_quantity, p.purchase_price, v.make, c.customer_name, b.total_bill
FROM mechanic_uses_c u JOIN mechanics_c m ON u.mechanic_id = m.mechanic_id
JOIN parts_c p ON u.part_id = p.part_id
JOIN customers_c c ON m.customer_id = c.customer_id
JOIN vehicles_c v ON v.customer_id = c.customer_id
JOIN bills_c b ON b.customer_id = c.customer_id"""

PARTS_USAGE_DETAIL_SQL = f"""SELECT mechanic_name, part_category, part_quantity, make, customer_name, total_bill
FROM ({_USAGE_COMBINATIONS}) t ORDER BY total_bill DESC"""

SERVICE_MARGIN_SQL = f"""SELECT purchase_price, total_bill,
       CAST(total_bill - purchase_price AS DECIMAL(8,2)) AS margin
FROM ({_USAGE_COMBINATIONS}) t ORDER BY margin DESC NULLS LAST"""

MAKE_FREQUENCY_SQL = f"""WITH {VEHICLES_CTE}
SELECT lower(make) AS make, count(*) AS vehicle_count FROM vehicles_c GROUP BY 1 ORDER BY 2 DESC"""

REVENUE_BY_MAKE_SQL = f"""WITH {CUSTOMERS_CTE}, {VEHICLES_CTE}, {BILLS_CTE}
SELECT lower(v.make) AS make, CAST(sum(b.total_bill) AS DECIMAL(17,2)) AS total_billed
FROM customers_c c JOIN vehicles_c v ON v.customer_id = c.customer_id
JOIN bills_c b ON b.customer_id = c.customer_id
GROUP BY 1 ORDER BY total_billed DESC NULLS LAST"""

CATEGORY_SPEND_SQL = f"""WITH {PARTS_CTE}
SELECT lower(part_category) AS part_category, CAST(sum(purchase_price) AS DECIMAL(17,2)) AS total_cost
FROM parts_c GROUP BY 1 ORDER BY total_cost DESC NULLS LAST"""

PAYMENT_MIX_SQL = f"""WITH {BILLS_CTE}
SELECT lower(payment_type) AS payment_type, CAST(sum(total_bill) AS DECIMAL(17,2)) AS total_amount,
       count(*) AS payment_count
FROM bills_c GROUP BY 1 ORDER BY total_amount DESC"""

APPOINTMENT_SCHEDULE_SQL = f"""WITH {CUSTOMERS_CTE}, {VEHICLES_CTE}, {APPOINTMENTS_CTE}
SELECT a.appt_date, c.customer_name, c.telephone_number, v.make, v.model, v.year
FROM customers_c c JOIN vehicles_c v ON v.customer_id = c.customer_id
JOIN appointments_c a ON a.customer_id = c.customer_id
WHERE a.appt_date BETWEEN DATE '2021-01-01' AND DATE '2021-04-30'
ORDER BY a.appt_date"""

LARGE_BILLS_SQL = f"""WITH {BILLS_CTE}
SELECT payment_type, total_bill FROM bills_c WHERE total_bill >= 500.00 ORDER BY total_bill DESC"""

APPOINTMENTS_BETWEEN_SQL = f"""WITH {APPOINTMENTS_CTE}
SELECT appt_number, customer_id, appt_date, appt_time FROM appointments_c
WHERE appt_date BETWEEN DATE '2021-08-01' AND DATE '2021-12-07' ORDER BY appt_date"""

VEHICLES_BY_MAKE_YEAR_SQL = rf"""WITH {VEHICLES_CTE}
SELECT make, year FROM vehicles_c
WHERE (CASE WHEN regexp_matches(year, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(year AS DOUBLE) END > 2000
       AND lower(make) = 'honda')
   OR lower(make) = 'toyota'
ORDER BY year NULLS FIRST"""

APPOINTMENTS_AFTER_SQL = f"""WITH {CUSTOMERS_CTE}, {APPOINTMENTS_CTE}
SELECT a.appt_date, c.customer_name
FROM customers_c c JOIN appointments_c a ON a.customer_id = c.customer_id
WHERE a.appt_date > DATE '2021-08-01' ORDER BY a.appt_date DESC"""

REPORTS_SQL = {
    "mechanic_parts_spend": MECHANIC_PARTS_SPEND_SQL,
    "category_avg_price": CATEGORY_AVG_PRICE_SQL,
    "category_avg_price_quantity": CATEGORY_AVG_PRICE_QUANTITY_SQL,
    "category_usage": CATEGORY_USAGE_SQL,
    "open_services": OPEN_SERVICES_SQL,
    "avg_turnaround": AVG_TURNAROUND_SQL,
    "parts_usage_detail": PARTS_USAGE_DETAIL_SQL,
    "service_margin": SERVICE_MARGIN_SQL,
    "turnaround_by_make": TURNAROUND_BY_MAKE_SQL,
    "make_frequency": MAKE_FREQUENCY_SQL,
    "revenue_by_make": REVENUE_BY_MAKE_SQL,
    "category_spend": CATEGORY_SPEND_SQL,
    "completed_services": COMPLETED_SERVICES_SQL,
    "payment_mix": PAYMENT_MIX_SQL,
    "appointment_schedule": APPOINTMENT_SCHEDULE_SQL,
    "large_bills": LARGE_BILLS_SQL,
    "appointments_between": APPOINTMENTS_BETWEEN_SQL,
    "vehicles_by_make_year": VEHICLES_BY_MAKE_YEAR_SQL,
    "appointments_after": APPOINTMENTS_AFTER_SQL,
}
