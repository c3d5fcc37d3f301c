"""The conform rules written as plain SQL (DuckDB dialect), for testing.

Each constant defines one common table expression named `<table>_c` over a
view of the raw table with the same name; tests and the report SQL build on
them.  They state the same rules as `wrenchbay.operators.conform` in a second,
independent form: trimmed text, upper-case keys, strict dates and prices,
identical rows once, and keys with disagreeing versions left out.
"""

from __future__ import annotations

# Text date -> DATE: YYYY-MM-DD or YYYY/MM/DD naming a real day, else NULL.
_DATE = (
    "CASE WHEN regexp_matches(trim({c}), '^[0-9]{{4}}(-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}}$') "
    "THEN CAST(try_strptime(replace(trim({c}), '/', '-'), '%Y-%m-%d') AS DATE) END"
)


def date_sql(c: str) -> str:
    """SQL for a text date: DATE when it is YYYY-MM-DD or YYYY/MM/DD naming a real day."""
    return _DATE.format(c=c)


def price_ok_sql(c: str) -> str:
    """SQL that is true when a (trimmed) text is a price within decimal(7,2)."""
    return (
        f"(regexp_matches({c}, '^-?[0-9]+([.][0-9]{{1,2}})?$') "
        f"AND abs(TRY_CAST({c} AS DECIMAL(38,2))) <= 99999.99)"
    )


_date = date_sql


CUSTOMERS_CTE = """customers_c AS (
  WITH typed AS (
    SELECT upper(trim(customer_id)) AS customer_id, trim(customer_name) AS customer_name,
           trim(telephone_number) AS telephone_number
    FROM customers),
  valid AS (
    SELECT DISTINCT * FROM typed
    WHERE customer_id IS NOT NULL AND length(customer_id) <= 15
      AND customer_name IS NOT NULL AND length(customer_name) <= 20
      AND (telephone_number IS NULL OR length(telephone_number) <= 13))
  SELECT * FROM valid
  WHERE customer_id IN (SELECT customer_id FROM valid GROUP BY customer_id HAVING count(*) = 1))"""

APPOINTMENTS_CTE = f"""appointments_c AS (
  WITH typed AS (
    SELECT upper(trim(appt_number)) AS appt_number, upper(trim(customer_id)) AS customer_id,
           {_date('appt_date')} AS appt_date, trim(appt_time) AS appt_time
    FROM appointments),
  valid AS (
    SELECT DISTINCT * FROM typed
    WHERE appt_number IS NOT NULL AND length(appt_number) <= 10
      AND (customer_id IS NULL OR length(customer_id) <= 15)
      AND appt_date IS NOT NULL
      AND appt_time IS NOT NULL AND length(appt_time) <= 20)
  SELECT * FROM valid
  WHERE appt_number IN (SELECT appt_number FROM valid GROUP BY appt_number HAVING count(*) = 1))"""

VEHICLES_CTE = """vehicles_c AS (
  WITH typed AS (
    SELECT upper(trim(vin)) AS vin, upper(trim(customer_id)) AS customer_id, trim(make) AS make,
           trim(model) AS model, trim(year) AS year
    FROM vehicles),
  valid AS (
    SELECT DISTINCT * FROM typed
    WHERE vin IS NOT NULL AND length(vin) <= 17
      AND (customer_id IS NULL OR length(customer_id) <= 15)
      AND make IS NOT NULL AND length(make) <= 20
      AND model IS NOT NULL AND length(model) <= 20
      AND (year IS NULL OR length(year) <= 5))
  SELECT * FROM valid
  WHERE vin IN (SELECT vin FROM valid GROUP BY vin HAVING count(*) = 1))"""

SERVICES_CTE = f"""services_c AS (
  WITH typed AS (
    SELECT upper(trim(service_id)) AS service_id, {_date('start_date')} AS start_date,
           {_date('finish_date')} AS finish_date, finish_date IS NULL AS no_finish,
           trim(service_status) AS service_status
    FROM services),
  valid AS (
    SELECT DISTINCT service_id, start_date, finish_date, service_status FROM typed
    WHERE service_id IS NOT NULL AND length(service_id) <= 15
      AND start_date IS NOT NULL
      AND (no_finish OR finish_date IS NOT NULL)
      AND service_status IS NOT NULL AND length(service_status) <= 15)
  SELECT * FROM valid
  WHERE service_id IN (SELECT service_id FROM valid GROUP BY service_id HAVING count(*) = 1))"""

BILLS_CTE = f"""bills_c AS (
  WITH typed AS (
    SELECT upper(trim(bill_number)) AS bill_number, upper(trim(customer_id)) AS customer_id,
           {_date('payment_date')} AS payment_date, trim(payment_type) AS payment_type, total_bill
    FROM bills),
  valid AS (
    SELECT DISTINCT bill_number, customer_id, payment_date, payment_type,
           CAST(total_bill AS DECIMAL(7,2)) AS total_bill
    FROM typed
    WHERE bill_number IS NOT NULL AND length(bill_number) <= 20
      AND (customer_id IS NULL OR length(customer_id) <= 15)
      AND payment_date IS NOT NULL
      AND payment_type IS NOT NULL AND length(payment_type) <= 15
      AND total_bill IS NOT NULL AND abs(total_bill) <= 99999.99)
  SELECT * FROM valid
  WHERE bill_number IN (SELECT bill_number FROM valid GROUP BY bill_number HAVING count(*) = 1))"""

MECHANICS_CTE = """mechanics_c AS (
  WITH typed AS (
    SELECT upper(trim(mechanic_id)) AS mechanic_id, upper(trim(customer_id)) AS customer_id,
           trim(mechanic_name) AS mechanic_name, trim(phone_number) AS phone_number
    FROM mechanics),
  valid AS (
    SELECT DISTINCT * FROM typed
    WHERE mechanic_id IS NOT NULL AND length(mechanic_id) <= 15
      AND (customer_id IS NULL OR length(customer_id) <= 15)
      AND mechanic_name IS NOT NULL AND length(mechanic_name) <= 20
      AND phone_number IS NOT NULL AND length(phone_number) <= 13)
  SELECT * FROM valid
  WHERE mechanic_id IN (SELECT mechanic_id FROM valid GROUP BY mechanic_id HAVING count(*) = 1))"""

PARTS_CTE = r"""parts_c AS (
  WITH typed AS (
    SELECT upper(trim(part_id)) AS part_id, trim(part_category) AS part_category,
           trim(part_quantity) AS part_quantity, trim(purchase_price) AS price_text
    FROM parts),
  checked AS (
    SELECT *, regexp_matches(price_text, '^-?[0-9]+(\.[0-9]{1,2})?$')
              AND abs(TRY_CAST(price_text AS DECIMAL(38,2))) <= 99999.99 AS price_ok
    FROM typed),
  valid AS (
    SELECT DISTINCT part_id, part_category, part_quantity,
           CASE WHEN price_ok THEN CAST(CAST(price_text AS DECIMAL(38,2)) AS DECIMAL(7,2)) END
             AS purchase_price
    FROM checked
    WHERE part_id IS NOT NULL AND length(part_id) <= 15
      AND part_category IS NOT NULL AND length(part_category) <= 25
      AND part_quantity IS NOT NULL AND length(part_quantity) <= 10
      AND (price_text IS NULL OR price_ok))
  SELECT * FROM valid
  WHERE part_id IN (SELECT part_id FROM valid GROUP BY part_id HAVING count(*) = 1))"""

SERVICE_COST_CTE = """service_cost_c AS (
  SELECT * FROM (
    SELECT upper(trim(service_id)) AS service_id, upper(trim(bill_number)) AS bill_number
    FROM service_cost) t
  WHERE (service_id IS NULL OR length(service_id) <= 15)
    AND (bill_number IS NULL OR length(bill_number) <= 20))"""

VEHICLE_RECEIVES_CTE = """vehicle_receives_c AS (
  SELECT * FROM (
    SELECT upper(trim(vin)) AS vin, upper(trim(service_id)) AS service_id
    FROM vehicle_receives) t
  WHERE (vin IS NULL OR length(vin) <= 17)
    AND (service_id IS NULL OR length(service_id) <= 15))"""

MECHANIC_USES_CTE = """mechanic_uses_c AS (
  SELECT * FROM (
    SELECT upper(trim(mechanic_id)) AS mechanic_id, upper(trim(part_id)) AS part_id
    FROM mechanic_uses) t
  WHERE (mechanic_id IS NULL OR length(mechanic_id) <= 15)
    AND (part_id IS NULL OR length(part_id) <= 15))"""

MECHANIC_PERFORMS_CTE = """mechanic_performs_c AS (
  SELECT * FROM (
    SELECT upper(trim(mechanic_id)) AS mechanic_id, upper(trim(service_id)) AS service_id
    FROM mechanic_performs) t
  WHERE (mechanic_id IS NULL OR length(mechanic_id) <= 15)
    AND (service_id IS NULL OR length(service_id) <= 15))"""

CONFORM_CUSTOMERS_SQL = f"WITH {CUSTOMERS_CTE} SELECT * FROM customers_c"
CONFORM_APPOINTMENTS_SQL = f"WITH {APPOINTMENTS_CTE} SELECT * FROM appointments_c"
CONFORM_VEHICLES_SQL = f"WITH {VEHICLES_CTE} SELECT * FROM vehicles_c"
CONFORM_SERVICES_SQL = f"WITH {SERVICES_CTE} SELECT * FROM services_c"
CONFORM_BILLS_SQL = f"WITH {BILLS_CTE} SELECT * FROM bills_c"
CONFORM_MECHANICS_SQL = f"WITH {MECHANICS_CTE} SELECT * FROM mechanics_c"
CONFORM_PARTS_SQL = f"WITH {PARTS_CTE} SELECT * FROM parts_c"
CONFORM_SERVICE_COST_SQL = f"WITH {SERVICE_COST_CTE} SELECT * FROM service_cost_c"
CONFORM_VEHICLE_RECEIVES_SQL = f"WITH {VEHICLE_RECEIVES_CTE} SELECT * FROM vehicle_receives_c"
CONFORM_MECHANIC_USES_SQL = f"WITH {MECHANIC_USES_CTE} SELECT * FROM mechanic_uses_c"
CONFORM_MECHANIC_PERFORMS_SQL = f"WITH {MECHANIC_PERFORMS_CTE} SELECT * FROM mechanic_performs_c"
