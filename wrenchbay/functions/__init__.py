"""Column expressions shared by every job: cleaning, parsing and comparing.

All of them are built from `pyspark.sql.functions`, so they stay inside the
JVM and whole-stage code generation; none is a Python UDF.
"""

from wrenchbay.functions.parse import (
    DATE_TEXT,
    PRICE_TEXT,
    PLAIN_NUMBER,
    clean_key,
    clean_text,
    equals_ignore_case,
    fits_money,
    label,
    parse_date,
    parse_number,
    parse_price,
    price_problem,
    whole_days,
)
from wrenchbay.functions.clock import hour_of_day, iso_weekday

__all__ = [
    "DATE_TEXT",
    "PRICE_TEXT",
    "PLAIN_NUMBER",
    "clean_key",
    "clean_text",
    "equals_ignore_case",
    "fits_money",
    "label",
    "parse_date",
    "parse_number",
    "parse_price",
    "price_problem",
    "whole_days",
    "hour_of_day",
    "iso_weekday",
]
