"""Test unpivoting a range of columns."""

import math

import pytest

from panelkit.operators.tidy import unpivot_column_range
from tests.support import rows

SCHEMA = "before int, `a.1` double, b double, id int"


def test_drops_rows_with_no_values_in_column_range(table):
    df = table(SCHEMA, (1, 0.0, None, 1), (1, math.nan, None, 2))
    long_df = unpivot_column_range(
        df, ["id"], "a.1", "b", ["x--1", "y"], ["kind", "visit"], default="none"
    )
    assert rows(long_df) == [(1, "a.1", "x", "1", 0), (1, "b", "y", "none", None)]


def test_reports_missing_boundary_column_and_name_count_mismatch(table):
    with pytest.raises(ValueError, match="absent: c"):
        unpivot_column_range(table(SCHEMA), ["id"], "b", "c", ["x"], ["kind"])
    with pytest.raises(ValueError, match="1 names for the 2 columns"):
        unpivot_column_range(table(SCHEMA), ["id"], "a.1", "b", ["x"], ["kind"])
