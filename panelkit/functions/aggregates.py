"""Aggregates that treat null differently from the built-in ones."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, struct

from panelkit.functions.missing import replace_na
from panelkit.functions.syntax import ColumnOrName, as_column


def sum_or_zero(value: ColumnOrName) -> Column:
    """The sum of the known values; 0 if there are none."""
    return replace_na(F.sum(as_column(value)))


def count_nonzero(value: ColumnOrName) -> Column:
    """How many values are neither null nor 0."""
    return count_if(as_column(value) != 0)


def count_distinct_with_null(value: ColumnOrName) -> Column:
    """The number of distinct values, null counting as one."""
    return count_distinct(struct(as_column(value)))
