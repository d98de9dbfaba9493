"""Exact parsing of monetary amounts from strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    left,
    length,
    lit,
    ltrim,
    regexp_extract,
    when,
)

AMOUNT_TYPE = "decimal(12,2)"
WHOLE_DIGITS, DECIMALS = 10, 2

_PLAIN_DECIMAL_PATTERN = r"^-?\d{1,10}(?:\.\d{1,9})?\z"
_NUMBER_PATTERN = r"^([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"


def amount(text: Column) -> Column:
    """Parse ``text`` as a decimal rounded half up to two places; null if invalid or over ten integer digits.

    The cost of a cast is proportional to the number's exponent, so the magnitude is first derived from the
    string and only the digits needed for rounding are cast.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in range(1, 5)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    magnitude = (
        length(digits)
        - length(fraction)
        + coalesce(exponent.try_cast("double"), lit(0))
    )
    mantissa = left(digits, lit(WHOLE_DIGITS + DECIMALS + 1))
    normalized = (
        when(text.isNull() | text.rlike(_PLAIN_DECIMAL_PATTERN), text)
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when((digits == "") | (magnitude < -DECIMALS), "0")
        .when(
            magnitude <= WHOLE_DIGITS,
            format_string("%s0.%se%s", sign, mantissa, magnitude.try_cast("int")),
        )
    )
    return normalized.try_cast(AMOUNT_TYPE)
