"""Every report agrees with the same report written independently in SQL."""

import pytest

from tests.oracle import assert_same_rows, duck
from wrenchbay.plans.reports import REPORTS
from wrenchbay.plans.reports_sql import REPORTS_SQL
from wrenchbay.plans.shop import Shop


@pytest.fixture(scope="module")
def shop(spark, data_dir):
    return Shop(spark, f"{data_dir}/sf0.01")


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(f"{data_dir}/sf0.01")


@pytest.mark.parametrize("name", list(REPORTS))
def test_report_matches_sql(shop, con, name):
    assert assert_same_rows(REPORTS[name](shop), con, REPORTS_SQL[name]) > 0


@pytest.mark.parametrize(
    "name", ["open_services", "completed_services", "parts_usage_detail", "appointment_schedule", "appointments_after"]
)
def test_reports_with_hot_keys_split(spark, shop, con, name):
    """Without broadcasts and with a low threshold, the rows of the walk-in account and busy mechanics are split."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        assert assert_same_rows(REPORTS[name](shop), con, REPORTS_SQL[name]) > 0
    finally:
        for key in settings:
            spark.conf.unset(key)
