"""Assign values to buckets whose boundaries are literals in the query plan."""

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, reduce, when


def bucket_index(value: Column, boundaries: Column, max_boundaries: int) -> Column:
    """Count the ``boundaries`` that are less than or equal to ``value``; 0 if ``value`` is null.

    ``boundaries`` must be sorted and have at most ``max_boundaries`` elements. Uses binary search,
    so thousands of buckets need only about a dozen comparisons per row.
    """

    def search_step(index: Column, step: Column) -> Column:
        return when(get(boundaries, index + step - 1) <= value, index + step).otherwise(
            index
        )

    steps = lit([2**power for power in range(max_boundaries.bit_length(), -1, -1)])
    return reduce(steps, lit(0), search_step)
