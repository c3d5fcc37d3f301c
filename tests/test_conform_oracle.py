"""Conformed tables agree with the conform rules written independently in SQL."""

import pytest

from tests.oracle import assert_same_rows, duck
from wrenchbay.operators import conform_sql
from wrenchbay.plans.shop import Shop
from wrenchbay.schema import TABLES


@pytest.fixture(scope="module")
def shop(spark, data_dir):
    return Shop(spark, f"{data_dir}/sf0.01")


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(f"{data_dir}/sf0.01")


@pytest.mark.parametrize("name", list(TABLES))
def test_conform_matches_sql(shop, con, name):
    sql = getattr(conform_sql, f"CONFORM_{name.upper()}_SQL")
    assert assert_same_rows(shop[name], con, sql) > 0
