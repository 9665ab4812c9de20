"""Tests for row-wise arithmetic across columns."""

from fractions import Fraction

import pytest

from panelkit.functions import rowwise
from tests.support import values

INT_MAX = 2**31 - 1


@pytest.fixture
def df(table):
    return table(
        "a int, b int, c int",
        (1, 2, 4),
        (1, None, -4),
        (None, None, None),
        (INT_MAX, INT_MAX, 0),
    )


@pytest.mark.parametrize(
    ("nulls", "expected"),
    [
        ("skip", [7, -3, None, 2 * INT_MAX]),
        ("zero", [7, -3, 0, 2 * INT_MAX]),
        ("propagate", [7, None, None, 2 * INT_MAX]),
    ],
)
def test_row_sum(df, nulls, expected):
    assert values(df, rowwise.row_sum(df.columns, nulls)) == expected


def test_row_sum_rejects_unknown_null_policy(df):
    with pytest.raises(ValueError, match="ignore"):
        rowwise.row_sum(df.columns, "ignore")


def test_composite_score_truncates_each_term_toward_zero(df):
    assert values(df, rowwise.composite_score({"a": 1, "c": Fraction(2, 3)})) == [
        3,
        -1,
        None,
        INT_MAX,
    ]


def test_row_null_count_and_null_column_names(df):
    assert values(df, rowwise.row_null_count(df.columns)) == [0, 1, 3, 0]
    assert values(df, rowwise.null_column_names(df.columns)) == ["", "b", "a,b,c", ""]


def test_row_max_difference_and_reconcile_total(df):
    assert values(df, rowwise.row_max("b", "c")) == [4, -4, None, INT_MAX]
    assert values(df, rowwise.difference("a", "b")) == [1, None, None, 0]
    assert values(df, rowwise.reconcile_total("c", ["a", "b"])) == [
        4,
        -4,
        None,
        2 * INT_MAX,
    ]


def test_dominant_measure_counts_null_and_picks_last_on_tie(table):
    df = table(
        "k1 double, k2 double, f1 double, f2 double",
        (1.0, None, None, None),
        (1.0, 2.0, 3.0, None),
        (0.0, -0.0, None, None),
    )
    label = rowwise.dominant_measure({"K": ["k1", "k2"], "F": ["f1", "f2"]})
    assert values(df, label) == ["K", "F", "F"]
