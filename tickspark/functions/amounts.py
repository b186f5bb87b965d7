"""Exact arithmetic on prices and quantities.

Amounts are decimals so that sums do not depend on partitioning. Only statistics are computed
in floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickspark.functions import as_column

SCALE = 8
AMOUNT_TYPE = f"decimal(28,{SCALE})"
TOTAL_TYPE = f"decimal(38,{SCALE})"

# Matches a finite number in ASCII digits. The exponent length is capped so "1e-999999999" never reaches the cast.
_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,4})?\s*$"


def parse_amount(text: Column | str) -> Column:
    """Parse a string as a decimal amount, rounding half away from zero. Return null if invalid or on overflow."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(AMOUNT_TYPE))


def to_plain_string(amount: Column | str) -> Column:
    """Format a decimal at full scale without scientific notation, regardless of ANSI mode."""
    return as_column(amount).try_cast("string")


def as_double(amount: Column | str) -> Column:
    """Cast an amount to double."""
    return as_column(amount).cast("double")


def exact_subtract(left: Column | str, right: Column | str) -> Column:
    """Return ``left - right`` exactly. Operands are narrowed because Spark reduces the scale at maximum precision."""
    operand_type = f"decimal(37,{SCALE})"
    return as_column(left).cast(operand_type) - as_column(right).cast(operand_type)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def exact_floor_div(dividend: Column | str, divisor: Column | str) -> Column:
    """Floor-divide exactly by a positive divisor. Slow decimal division is used only for near-integer quotients."""
    estimate = as_double(dividend) / as_double(divisor)
    is_safe_to_floor = F.abs(estimate - F.rint(estimate)) > estimate * 1e-12
    return F.when(is_safe_to_floor, F.floor(estimate)).otherwise(
        F.call_function("div", as_column(dividend), as_column(divisor))
    )


def relative_change(start: Column | str, end: Column | str) -> Column:
    """Return ``end / start - 1``, subtracting first to preserve precision for small changes."""
    return safe_divide(exact_subtract(end, start), start)


def notional(
    price: Column | str = "price", quantity: Column | str = "quantity"
) -> Column:
    """Return the value of a trade in its quote asset."""
    return as_double(price) * as_double(quantity)


def truncate_significant_digits(amount: Column | str, digits: int) -> Column:
    """Truncate a positive amount to the given number of significant digits, without rounding."""
    unscaled_str = (as_column(amount) * 10**SCALE).cast("decimal(28,0)").cast("string")
    exponent = F.greatest(F.length(unscaled_str) - digits, F.lit(0)) - SCALE
    return F.concat(
        F.substring(unscaled_str, 1, digits), F.lit("E"), exponent.cast("string")
    ).cast(AMOUNT_TYPE)
