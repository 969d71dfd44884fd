"""Monetary amounts as exact decimals, so that sums do not depend on task completion order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    try_divide,
    when,
)

# Amounts are below 1e18, but may round up to exactly 1e18.
AMOUNT_TYPE = "decimal(25,6)"
BOUNDED_AMOUNT_TYPE = "decimal(24,6)"
TOTAL_TYPE = "decimal(38,6)"

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_PLAIN_NUMBER_PATTERN = rf"\A\s*+{_MANTISSA}\s*+\z"
_SCIENTIFIC_NUMBER_PATTERN = rf"\A\s*+({_MANTISSA})[eE]([+-]?\d++)\s*+\z"
_LEADING_NINE_PATTERN = r"\A[^1-9]*+9"
_AMOUNT_DIGITS, _LIMIT = 24, 10**18


def to_amount(value: Column) -> Column:
    """Parse ``value`` as a decimal rounded to six places; null if it is invalid or its magnitude is 1e18 or more.

    Accepts a sign, a decimal point, an exponent and surrounding ASCII whitespace. ``NaN``, ``1,5`` and ``0x1A``
    are invalid. ``value`` may be a string or any numeric type.
    """
    text = value.cast("string")
    mantissa = regexp_extract(text, _SCIENTIFIC_NUMBER_PATTERN, 1)
    exponent = regexp_extract(text, _SCIENTIFIC_NUMBER_PATTERN, 2).try_cast("double")
    # Beyond this exponent the value overflows or underflows the type, and casting would expand the full power of ten.
    max_exponent = length(mantissa) + _AMOUNT_DIGITS
    is_zero = ~mantissa.rlike("[1-9]") | (exponent < -max_exponent)
    scientific = when(is_zero, lit(0).cast(AMOUNT_TYPE)).when(
        exponent <= max_exponent, _enforce_amount_limit(text)
    )
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), _enforce_amount_limit(text)).when(
        text.rlike(_SCIENTIFIC_NUMBER_PATTERN), scientific
    )


def _enforce_amount_limit(number: Column) -> Column:
    """Return the rounded number, or null unless its magnitude was below the limit before rounding.

    A number that rounds up to the limit is identified by its leading nine.
    """
    rounded = number.try_cast(AMOUNT_TYPE)
    rounded_up = when(
        number.rlike(_LEADING_NINE_PATTERN) & (F.abs(rounded) == _LIMIT), rounded
    )
    return coalesce(number.try_cast(BOUNDED_AMOUNT_TYPE), rounded_up)


def total(amount: Column) -> Column:
    """Aggregate function: sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount.cast(TOTAL_TYPE)), lit(0).cast(TOTAL_TYPE))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or 0 if ``denominator`` is 0."""
    return coalesce(
        try_divide(numerator.cast("double"), denominator.cast("double")), lit(0.0)
    )


def format_amount(amount: Column) -> Column:
    """Format whole amounts with no decimal places and others with two: 200 as ``200``, 199.999 as ``200.00``."""
    return _format_decimal(amount, is_whole=floor(amount).cast(TOTAL_TYPE) == amount)


def format_average(amount: Column, count: Column) -> Column:
    """Format the exact quotient of a non-negative amount and a positive count, like ``format_amount``.

    Decimal division rounds to six places first, which would turn 0.0049999 into 0.01. Handling the
    remainder separately avoids this double rounding.
    """
    remainder = amount % count
    units = ((amount - remainder) / count).cast("decimal(30,0)")
    cents = call_function("div", remainder * 200 + count, count * 2).cast(
        "decimal(3,0)"
    )
    return _format_decimal(units + cents / 100, is_whole=remainder == 0)


def format_plain(amount: Column) -> Column:
    """Format the amount at full precision, without trailing fractional zeros or a trailing decimal point."""
    return regexp_replace(amount.cast(TOTAL_TYPE).cast("string"), r"\.?0+\z", "")


def _format_decimal(amount: Column, is_whole: Column) -> Column:
    without_cents, with_cents = (
        amount.cast(f"decimal(38,{scale})").cast("string") for scale in (0, 2)
    )
    return when(is_whole, without_cents).otherwise(with_cents)
