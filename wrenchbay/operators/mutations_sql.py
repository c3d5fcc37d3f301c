"""The shop's updates and deletes with their default arguments, written as
DuckDB SQL over the raw tables, for testing.  Each returns the whole table
after the change, as `wrenchbay.operators.mutations` does."""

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
)

SET_CUSTOMER_PHONE_SQL = f"""WITH {CUSTOMERS_CTE}
SELECT customer_id, customer_name,
       CASE WHEN customer_id = 'C-000000017' THEN '(801) 9581563' ELSE telephone_number END AS telephone_number
FROM customers_c"""

RENAME_MECHANIC_SQL = f"""WITH {MECHANICS_CTE}
SELECT mechanic_id, customer_id,
       CASE WHEN phone_number = '(499) 5731279' THEN 'Nayo Cöris Lind' ELSE mechanic_name END AS mechanic_name,
       phone_number
FROM mechanics_c"""

COMPLETE_SERVICE_SQL = f"""WITH {SERVICES_CTE}
SELECT service_id, start_date,
       CASE WHEN service_id = 'S-0000000013' THEN DATE '2021-11-30' ELSE finish_date END AS finish_date,
       CASE WHEN service_id = 'S-0000000013' THEN 'Complete' ELSE service_status END AS service_status
FROM services_c"""

DISCOUNT_BILL_SQL = f"""WITH {BILLS_CTE}
SELECT bill_number, customer_id, payment_date, payment_type,
       CASE WHEN bill_number = 'B-0000000011' THEN CAST(round(total_bill * 0.80, 2) AS DECIMAL(7,2))
            ELSE total_bill END AS total_bill
FROM bills_c"""

RESCHEDULE_APPOINTMENT_SQL = f"""WITH {APPOINTMENTS_CTE}
SELECT appt_number, customer_id,
       CASE WHEN appt_number = 'A000000021' THEN DATE '2021-04-25' ELSE appt_date END AS appt_date, appt_time
FROM appointments_c"""

SET_VEHICLE_YEAR_SQL = f"""WITH {VEHICLES_CTE}
SELECT vin, customer_id, make, model,
       CASE WHEN vin = '1XA0TMYW8AA000718' THEN '2007' ELSE year END AS year
FROM vehicles_c"""

SET_PART_PRICE_SQL = f"""WITH {PARTS_CTE}
SELECT part_id, part_category, part_quantity,
       CASE WHEN part_id = 'P-0000000047' THEN CAST(460.49 AS DECIMAL(7,2)) ELSE purchase_price END
         AS purchase_price
FROM parts_c"""

DELETE_CUSTOMER_SQL = f"""WITH {CUSTOMERS_CTE}, {APPOINTMENTS_CTE}, {VEHICLES_CTE}, {BILLS_CTE}, {MECHANICS_CTE},
refs AS (SELECT customer_id FROM appointments_c UNION ALL SELECT customer_id FROM vehicles_c
         UNION ALL SELECT customer_id FROM bills_c UNION ALL SELECT customer_id FROM mechanics_c)
SELECT * FROM customers_c
WHERE NOT (customer_id = 'C-000000006'
           AND NOT EXISTS (SELECT 1 FROM refs WHERE refs.customer_id = 'C-000000006'))"""

DELETE_MECHANIC_SQL = f"""WITH {MECHANICS_CTE}, {MECHANIC_USES_CTE}, {MECHANIC_PERFORMS_CTE},
refs AS (SELECT mechanic_id FROM mechanic_uses_c UNION ALL SELECT mechanic_id FROM mechanic_performs_c)
SELECT * FROM mechanics_c
WHERE NOT (mechanic_id = 'M-0000043' AND NOT EXISTS (SELECT 1 FROM refs WHERE refs.mechanic_id = 'M-0000043'))"""

DELETE_SERVICES_ON_SQL = f"""WITH {SERVICES_CTE}, {SERVICE_COST_CTE}, {VEHICLE_RECEIVES_CTE}, {MECHANIC_PERFORMS_CTE},
refs AS (SELECT service_id FROM service_cost_c UNION ALL SELECT service_id FROM vehicle_receives_c
         UNION ALL SELECT service_id FROM mechanic_performs_c),
blocked AS (SELECT count(*) > 0 AS b FROM services_c s JOIN refs r ON r.service_id = s.service_id
            WHERE s.start_date = DATE '2021-01-25')
SELECT * FROM services_c WHERE NOT (start_date = DATE '2021-01-25' AND NOT (SELECT b FROM blocked))"""

DELETE_BILLS_BY_AMOUNT_SQL = f"""WITH {BILLS_CTE}, {SERVICE_COST_CTE},
blocked AS (SELECT count(*) > 0 AS b FROM bills_c JOIN service_cost_c sc ON sc.bill_number = bills_c.bill_number
            WHERE total_bill = 40.41)
SELECT * FROM bills_c WHERE NOT (total_bill = 40.41 AND NOT (SELECT b FROM blocked))"""

DELETE_APPOINTMENTS_AT_SQL = f"""WITH {APPOINTMENTS_CTE}
SELECT * FROM appointments_c WHERE lower(appt_time) <> '4:42 pm'"""

DELETE_VEHICLES_SQL = f"""WITH {VEHICLES_CTE}, {VEHICLE_RECEIVES_CTE},
hit AS (SELECT vin FROM vehicles_c WHERE lower(make) = 'mazda' AND lower(model) = 'griyo gt'),
blocked AS (SELECT count(*) > 0 AS b FROM hit JOIN vehicle_receives_c vr ON vr.vin = hit.vin)
SELECT * FROM vehicles_c WHERE NOT (vin IN (SELECT vin FROM hit) AND NOT (SELECT b FROM blocked))"""

DELETE_PART_SQL = f"""WITH {PARTS_CTE}, {MECHANIC_USES_CTE}
SELECT * FROM parts_c
WHERE NOT (part_id = 'P-0000000021'
           AND NOT EXISTS (SELECT 1 FROM mechanic_uses_c WHERE part_id = 'P-0000000021'))"""
