"""Analytics reports and raw-table checks agree with independent SQL."""

import pytest

from tests.oracle import assert_same_rows, duck
from wrenchbay.operators import integrity
from wrenchbay.plans import analytics
from wrenchbay.plans import analytics_sql as sql
from wrenchbay.plans.shop import Shop

CASES = {
    "customer_revenue_summary": (analytics.customer_revenue_summary, sql.CUSTOMER_REVENUE_SUMMARY_SQL),
    "top_customers_by_revenue": (analytics.top_customers_by_revenue, sql.TOP_CUSTOMERS_BY_REVENUE_SQL),
    "monthly_revenue": (analytics.monthly_revenue, sql.MONTHLY_REVENUE_SQL),
    "mechanic_workload": (analytics.mechanic_workload, sql.MECHANIC_WORKLOAD_SQL),
    "open_job_aging": (analytics.open_job_aging, sql.OPEN_JOB_AGING_SQL),
    "services_without_bill": (analytics.services_without_bill, sql.SERVICES_WITHOUT_BILL_SQL),
    "job_bill_reconciliation": (analytics.job_bill_reconciliation, sql.JOB_BILL_RECONCILIATION_SQL),
    "appointment_gaps": (analytics.appointment_gaps, sql.APPOINTMENT_GAPS_SQL),
    "top_bills_per_customer": (analytics.top_bills_per_customer, sql.TOP_BILLS_PER_CUSTOMER_SQL),
    "daily_shop_kpis": (analytics.daily_shop_kpis, sql.DAILY_SHOP_KPIS_SQL),
    "vehicles_never_serviced": (analytics.vehicles_never_serviced, sql.VEHICLES_NEVER_SERVICED_SQL),
    "customers_without_appointments": (
        analytics.customers_without_appointments, sql.CUSTOMERS_WITHOUT_APPOINTMENTS_SQL),
    "repeat_visit_rate_by_make": (analytics.repeat_visit_rate_by_make, sql.REPEAT_VISIT_RATE_BY_MAKE_SQL),
    "part_price_outliers": (analytics.part_price_outliers, sql.PART_PRICE_OUTLIERS_SQL),
    "appointment_hour_profile": (analytics.appointment_hour_profile, sql.APPOINTMENT_HOUR_PROFILE_SQL),
    "delete_impact_customers": (integrity.delete_impact_customers, sql.DELETE_IMPACT_CUSTOMERS_SQL),
    "lapsed_customers": (analytics.lapsed_customers, sql.LAPSED_CUSTOMERS_SQL),
    "customer_lifetime_value": (analytics.customer_lifetime_value, sql.CUSTOMER_LIFETIME_VALUE_SQL),
    "cohort_retention": (analytics.cohort_retention, sql.COHORT_RETENTION_SQL),
}

RAW_CASES = {
    "check_not_null": (integrity.check_not_null, sql.CHECK_NOT_NULL_SQL),
    "check_foreign_keys": (integrity.check_foreign_keys, sql.CHECK_FOREIGN_KEYS_SQL),
    "check_primary_keys": (integrity.check_primary_keys, sql.CHECK_PRIMARY_KEYS_SQL),
    "check_types": (integrity.check_types, sql.CHECK_TYPES_SQL),
    "validate_shop_tables": (integrity.validate_shop_tables, sql.VALIDATE_SHOP_TABLES_SQL),
}


@pytest.fixture(scope="module")
def shop(spark, data_dir):
    return Shop(spark, f"{data_dir}/sf0.01")


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(f"{data_dir}/sf0.01")


@pytest.mark.parametrize("name", list(CASES))
def test_analytics_match_sql(shop, con, name):
    job, query = CASES[name]
    assert assert_same_rows(job(shop), con, query) > 0


@pytest.mark.parametrize("name", list(RAW_CASES))
def test_checks_match_sql(shop, con, name):
    job, query = RAW_CASES[name]
    raw = {n: shop.raw(n) for n in shop}
    assert assert_same_rows(job(raw), con, query) > 0
