"""Tests for the binary search in ``bucket_index``, using ``bisect`` as the reference."""

from bisect import bisect_right

import pytest
from pyspark.sql.functions import col, lit

from panelkit.functions.ranges import bucket_index


@pytest.mark.parametrize(
    "ends", [[], [3], [2, 2, 5], list(range(8)), list(range(1, 18, 2))]
)
def test_bucket_index_matches_bisect_right(table, ends):
    df = table("value int", (None,), *[(value,) for value in range(-1, 20)])
    bucket = bucket_index(col("value"), lit(ends).cast("array<int>"), len(ends))
    for value, actual in df.select("value", bucket).collect():
        assert actual == (0 if value is None else bisect_right(ends, value))
