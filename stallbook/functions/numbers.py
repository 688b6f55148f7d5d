"""Parsers for marketplace number formats. Unparseable text returns null.

The currency parsers are deliberately naive about kopecks, signs and decimal points: historical data
was parsed with the same rules, and new rows must remain comparable with it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_number,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    trim,
    try_divide,
    when,
)

from stallbook.functions.text import WHITE_SPACE


def parse_digits(text: Column, data_type: str = "bigint") -> Column:
    """Parse a string containing only ASCII digits."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast(data_type))


def parse_plain_decimal(text: Column) -> Column:
    """Parse a decimal such as '12', '-3' or '4.5', with no exponent or thousands separators."""
    return when(
        text.rlike(r"\A *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"), text.try_cast("double")
    )


def sku_to_long(text: Column) -> Column:
    """Parse a digits-only catalogue SKU as a long, allowing leading and trailing spaces."""
    return parse_digits(trim(text))


def sku_to_text(number: Column) -> Column:
    """Truncate a spreadsheet number to a plain integer string: 123.9 becomes '123' and 1.5e3 becomes '1500'."""
    decimal_fallback = number.try_cast("decimal(38,0)")
    return coalesce(
        number.try_cast("bigint").cast("string"), decimal_fallback.cast("string")
    )


def parse_revenue(text: Column) -> Column:
    """Parse the first run of digits and spaces directly before a ruble sign: '1 234' -> 1234, '1 234,56' -> 56."""
    digit_or_space = f"[0-9{WHITE_SPACE}]"
    amount = regexp_extract(text, f"(?<!{digit_or_space})({digit_or_space}++)₽", 1)
    return regexp_replace(amount, "[^0-9]+", "").try_cast("bigint")


def parse_decimal_comma(text: Column) -> Column:
    """Parse the first run of digits and commas, with a comma as decimal separator: '<0,1%' -> 0.1, '12.5' -> 12."""
    return replace(regexp_extract(text, "[0-9,]+", 0), lit(","), lit(".")).try_cast(
        "double"
    )


def parse_price(text: Column) -> Column:
    """Parse all digits and minus signs as one integer: '1 299 ₽' -> 1299, '1 299,50 ₽' -> 129950."""
    return regexp_replace(text, "[^0-9-]+", "").try_cast("bigint")


def cofinancing_ratio(my_price: Column, shown_price: Column) -> Column:
    """Return the marketplace-funded share of the seller's price to four decimal places, or null if that price is 0.

    Rounding is half-even on the exact binary value, whereas ``round`` and ``bround`` use the decimal
    representation. ``format_number`` is correct except at ±0.00005, which lies just beyond a tie.
    """
    subsidy = (my_price.cast("decimal(19,0)") - shown_price).cast("double")
    fraction = try_divide(subsidy, my_price)
    rounded = replace(format_number(fraction, 4), lit(",")).cast("double")
    return when(F.abs(fraction) == 0.00005, fraction * 2).otherwise(rounded)
