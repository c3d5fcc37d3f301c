"""The reports of `wrenchbay.plans.operations` as DuckDB SQL over the raw tables, for testing."""

from __future__ import annotations

from wrenchbay.operators.conform_sql import (
    APPOINTMENTS_CTE,
    BILLS_CTE,
    MECHANIC_PERFORMS_CTE,
    MECHANICS_CTE,
    PARTS_CTE,
    SERVICE_COST_CTE,
    SERVICES_CTE,
    VEHICLE_RECEIVES_CTE,
    VEHICLES_CTE,
)

JOB_MARGINS_SQL = f"""WITH {SERVICES_CTE}, {SERVICE_COST_CTE}, {BILLS_CTE}, {PARTS_CTE},
billed AS (
  SELECT l.service_id, sum(b.total_bill) AS total
  FROM (SELECT DISTINCT service_id, bill_number FROM service_cost_c) l JOIN bills_c b USING (bill_number) GROUP BY 1),
issued AS (
  SELECT i.service_id, count(*) AS n, count(*) - count(p.purchase_price) AS unpriced, sum(p.purchase_price) AS cost
  FROM (SELECT DISTINCT issue_id, upper(trim(service_id)) AS service_id, upper(trim(part_id)) AS part_id FROM part_issues) i
  LEFT JOIN parts_c p ON p.part_id = i.part_id GROUP BY 1)
SELECT s.service_id, b.total AS billed_total, coalesce(i.n, 0) AS issues, coalesce(i.unpriced, 0) AS unpriced_issues,
       coalesce(i.cost, 0) AS parts_cost, b.total - coalesce(i.cost, 0) AS margin
FROM services_c s LEFT JOIN billed b ON b.service_id = s.service_id LEFT JOIN issued i ON i.service_id = s.service_id"""

APPOINTMENT_OUTCOMES_SQL = f"""WITH {APPOINTMENTS_CTE}, {VEHICLES_CTE}, {VEHICLE_RECEIVES_CTE}, {SERVICES_CTE},
jobs AS (
  SELECT DISTINCT v.customer_id, s.service_id, s.start_date
  FROM vehicle_receives_c r JOIN vehicles_c v ON v.vin = r.vin JOIN services_c s ON s.service_id = r.service_id)
SELECT a.appt_number, a.customer_id, a.appt_date, j.service_id, CAST(j.start_date - a.appt_date AS INTEGER) AS wait_days
FROM appointments_c a LEFT JOIN jobs j ON j.customer_id = a.customer_id AND j.start_date BETWEEN a.appt_date AND a.appt_date + 7
QUALIFY row_number() OVER (PARTITION BY a.appt_number ORDER BY j.start_date, j.service_id) = 1"""

MECHANIC_PEAK_JOBS_SQL = f"""WITH {MECHANICS_CTE}, {MECHANIC_PERFORMS_CTE}, {SERVICES_CTE},
jobs AS (
  SELECT DISTINCT p.mechanic_id, s.service_id, s.start_date, s.finish_date
  FROM mechanic_performs_c p JOIN services_c s ON s.service_id = p.service_id WHERE s.finish_date >= s.start_date),
days AS (
  SELECT mechanic_id, day, count(*) AS n
  FROM (SELECT mechanic_id, CAST(unnest(generate_series(start_date, finish_date, INTERVAL 1 DAY)) AS DATE) AS day FROM jobs)
  GROUP BY ALL),
peaks AS (SELECT mechanic_id, max(n) AS n FROM days GROUP BY 1)
SELECT m.mechanic_id, coalesce(max(d.n), 0) AS peak_jobs, min(d.day) AS peak_day, count(d.day) AS days_at_peak
FROM mechanics_c m LEFT JOIN (days d JOIN peaks p ON p.mechanic_id = d.mechanic_id AND p.n = d.n) ON d.mechanic_id = m.mechanic_id
GROUP BY 1"""


_NEEDS = """needs AS (
  SELECT DISTINCT upper(trim(i.service_id)) AS service_id, lower(p.part_category) AS category
  FROM part_issues i JOIN parts_c p ON p.part_id = upper(trim(i.part_id)) WHERE i.service_id IS NOT NULL)"""

JOB_PART_KITS_SQL = f"""WITH RECURSIVE {PARTS_CTE}, {_NEEDS},
total AS (SELECT count(DISTINCT service_id) AS n FROM needs),
subsets AS (
  SELECT service_id, [category] AS kit, category AS last FROM needs
  UNION ALL
  SELECT s.service_id, list_append(s.kit, n.category), n.category
  FROM subsets s JOIN needs n ON n.service_id = s.service_id AND n.category > s.last),
counted AS (SELECT kit, count(*) AS jobs FROM subsets GROUP BY kit),
frequent AS (SELECT kit, jobs, n FROM counted, total WHERE jobs * 500 >= n)
SELECT array_to_string(f.kit, ' + ') AS categories, len(f.kit) AS set_size, f.jobs,
       f.jobs / f.n / (SELECT product(c.jobs / f.n) FROM counted c WHERE len(c.kit) = 1 AND list_contains(f.kit, c.kit[1])) AS lift
FROM frequent f WHERE len(f.kit) > 1"""

VEHICLE_SERVICE_BOOKS_SQL = f"""WITH {VEHICLES_CTE}, {VEHICLE_RECEIVES_CTE}, {SERVICES_CTE}, {MECHANIC_PERFORMS_CTE}, {MECHANICS_CTE},
{PARTS_CTE}, {SERVICE_COST_CTE}, {BILLS_CTE}, {_NEEDS},
crew AS (
  SELECT service_id, list(mechanic_name ORDER BY mechanic_id) AS names
  FROM (SELECT DISTINCT service_id, mechanic_id FROM mechanic_performs_c) JOIN mechanics_c USING (mechanic_id) GROUP BY 1),
kinds AS (SELECT service_id, list(category ORDER BY category) AS names FROM needs GROUP BY 1),
billed AS (
  SELECT l.service_id, sum(b.total_bill) AS total
  FROM (SELECT DISTINCT service_id, bill_number FROM service_cost_c) l JOIN bills_c b USING (bill_number) GROUP BY 1),
books AS (
  SELECT r.vin, list({{'service_id': s.service_id, 'start_date': s.start_date, 'finish_date': s.finish_date,
                      'service_status': s.service_status, 'mechanics': coalesce(c.names, []), 'part_categories': coalesce(k.names, []),
                      'billed_total': b.total}} ORDER BY s.start_date, s.service_id) AS jobs
  FROM (SELECT DISTINCT vin, service_id FROM vehicle_receives_c) r JOIN services_c s ON s.service_id = r.service_id
  LEFT JOIN crew c ON c.service_id = s.service_id LEFT JOIN kinds k ON k.service_id = s.service_id
  LEFT JOIN billed b ON b.service_id = s.service_id GROUP BY 1)
SELECT v.vin, v.make, v.model, v.year, coalesce(j.jobs, []) AS jobs FROM vehicles_c v LEFT JOIN books j ON j.vin = v.vin"""
