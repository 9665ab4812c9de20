"""Expressions for converting values to null and filling nulls."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ifnull, lit, nullif, trim, when

from panelkit.functions.syntax import ColumnOrName, Scalar, as_column


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def na_if(value: ColumnOrName, sentinel: Scalar) -> Column:
    """Replace ``sentinel`` with null."""
    return nullif(as_column(value), lit(sentinel))


def replace_na(value: ColumnOrName, default: Scalar = 0) -> Column:
    """Replace null with ``default``."""
    return ifnull(as_column(value), lit(default))


def label_missing(value: ColumnOrName, label: str = "missing") -> Column:
    """Cast to string and replace null with ``label``, so nulls form their own category."""
    return replace_na(as_column(value).cast("string"), label)


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return na_if(trim(as_column(text)), "")


def if_else(
    condition: Column, if_true: Column | Scalar, if_false: Column | Scalar
) -> Column:
    """Like ``when/otherwise``, but a null condition returns null instead of ``if_false``."""
    return when(condition, if_true).when(~condition, if_false)
