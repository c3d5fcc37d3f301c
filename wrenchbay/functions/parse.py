"""Cleaning and parsing of the shop's text values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from wrenchbay.schema import MONEY_LIMIT, MONEY_TYPE

# A date is written YYYY-MM-DD or YYYY/MM/DD (one separator throughout) and must
# name a real calendar day.
DATE_TEXT = r"^[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}$"
# A price: optional minus sign, digits, optionally a point and one or two digits.
PRICE_TEXT = r"^-?[0-9]+([.][0-9]{1,2})?$"
# A quantity read as a number: optional minus, digits, optional decimal part.
PLAIN_NUMBER = r"^-?[0-9]+([.][0-9]+)?$"

_WIDE_DECIMAL = "decimal(38,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Text as entered, without the spaces around it; null stays null."""
    return F.trim(_col(c))


def clean_key(c: Column | str) -> Column:
    """Key text compared the way the shop means it: trimmed and upper case."""
    return F.upper(F.trim(_col(c)))


def label(c: Column | str) -> Column:
    """A grouping label that ignores case, shown in lower case."""
    return F.lower(F.trim(_col(c)))


def equals_ignore_case(c: Column | str, value: str) -> Column:
    return F.lower(_col(c)) == F.lit(value.lower())


def parse_date(c: Column | str) -> Column:
    """Text date to DateType; null for anything that is not a real day."""
    text = _col(c)
    return F.when(
        text.rlike(DATE_TEXT),
        F.try_to_date(F.translate(text, "/", "-"), "yyyy-MM-dd"),
    )


def parse_number(c: Column | str) -> Column:
    """Quantity text read as a double; null unless it is a plain decimal number."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def fits_money(amount: Column) -> Column:
    """True when a decimal amount fits decimal(7,2)."""
    return F.abs(amount) <= F.lit(Decimal(MONEY_LIMIT))


def price_problem(c: Column | str) -> Column:
    """'unparsable', 'out_of_range' or null for a (trimmed) price text."""
    text = _col(c)
    wide = text.try_cast(_WIDE_DECIMAL)
    return (
        F.when(text.isNull(), F.lit(None))
        .when(~text.rlike(PRICE_TEXT), F.lit("unparsable"))
        .when(wide.isNull() | ~fits_money(wide), F.lit("out_of_range"))
    )


def parse_price(c: Column | str) -> Column:
    """Price text to decimal(7,2); null when invalid or too large."""
    text = _col(c)
    return F.when(price_problem(text).isNull(), text.try_cast(_WIDE_DECIMAL).cast(MONEY_TYPE))


def whole_days(finish: Column | str, start: Column | str) -> Column:
    """Days from start to finish: 0 on the same day, negative if reversed."""
    return F.datediff(_col(finish), _col(start))
