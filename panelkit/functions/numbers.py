"""Parse, truncate and scale numbers. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    nullifzero,
    regexp_replace,
    substring_index,
    try_divide,
    when,
)

from panelkit.functions.missing import finite_or_null
from panelkit.functions.syntax import ColumnOrName, as_column

# Matches ASCII digits with an optional sign, fractional part and surrounding spaces.
# Stricter than Spark's casts, which also accept '1e3', '5d', 'NaN' and tabs.
NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def to_int(value: ColumnOrName) -> Column:
    """Cast to int, truncating toward zero; null outside the 32-bit range."""
    return as_column(value).try_cast("int")


def parse_double(text: ColumnOrName) -> Column:
    """Parse ``text`` as a double; null for non-numeric text, decimal commas and empty strings."""
    text = as_column(text)
    return when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_int(text: ColumnOrName) -> Column:
    """Parse the integer part of the number in ``text``, so '3.7' returns 3."""
    text = as_column(text)
    return when(text.rlike(NUMBER_PATTERN), to_int(substring_index(text, ".", 1)))


def per_unit(amount: ColumnOrName, units: ColumnOrName, factor: float = 1.0) -> Column:
    """Compute ``factor * amount / units``, such as a dose per kilogram; null if ``units`` is 0."""
    return finite_or_null(
        try_divide(as_column(amount) * float(factor), as_column(units))
    )


def binarise(value: ColumnOrName) -> Column:
    """Map positive values to 1 and leave all others, including null, unchanged."""
    value = as_column(value)
    return when(value > 0, 1).otherwise(value)


def positive_flag(value: ColumnOrName) -> Column:
    """Return 1 for positive values and 0 for all others, preserving nulls."""
    return (as_column(value) > 0).cast("int")


def clip_upper(value: ColumnOrName, top: float = 1) -> Column:
    """Cap ``value`` at ``top``. Unlike ``least``, this preserves nulls."""
    value = as_column(value)
    return when(value > top, top).otherwise(value)


def rescale(value: ColumnOrName, low: ColumnOrName, high: ColumnOrName) -> Column:
    """Min-max scale ``value`` so ``low`` maps to 0 and ``high`` to 1; null if they are equal."""
    low = as_column(low).cast("double")
    return try_divide(as_column(value) - low, as_column(high) - low)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``; null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, as_column(total))


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform exact integer division, truncating toward zero; null if ``divisor`` is 0."""
    return call_function("div", as_column(dividend), nullifzero(as_column(divisor)))


def format_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Format the ratio of two counts as a percentage like '12.5 %', with up to three decimals.

    Rounds half up, using integer arithmetic so that floating-point error cannot affect ties.
    """
    total = as_column(total).cast("bigint")
    thousandths = integer_divide(
        as_column(part).cast("decimal(20)") * 200_000 + total, total * 2
    )
    formatted = (
        (thousandths.cast("decimal(20)") / 1000).cast("decimal(23, 3)").cast("string")
    )
    return concat(regexp_replace(formatted, r"\.?0+$", ""), lit(" %"))
