"""Test column profiling, pruning, imputation and scaling."""

import datetime
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from panelkit.operators import impute, profile, prune
from tests.support import rows


@pytest.fixture
def df(table):
    return table(
        "k string, n double, `t.x` string, d date, none int",
        ("a", 0.0, "0", datetime.date(1970, 1, 1), None),
        ("a", None, "", None, None),
        ("b", 8.0, "0.0", None, None),
        ("b", 4.0, None, None, None),
    )


def test_counts_nulls_and_zeros_across_data_types(df):
    ranked_df = profile.rank_columns(profile.profile_missing(df), "n_null_or_zero")
    actual = ranked_df.select(
        "column_label", "n_null", "n_null_or_zero", "pct_text", "place"
    )
    assert [tuple(row) for row in actual.collect()] == [
        ("none", 4, 4, "100 %", 1),
        ("d", 3, 3, "75 %", 2),
        ("n", 1, 2, "50 %", 3),
        ("t.x", 1, 2, "50 %", 3),
        ("k", 0, 0, "0 %", 5),
    ]


def test_numeric_profiles(df):
    assert rows(profile.profile_numeric(df, bins=2)) == [
        ("n", 25, 4, 4, 1, 2),
        ("none", 100, None, None, 0, 0),
    ]
    assert rows(profile.profile_extended(df, ["n"])) == [
        ("n", 0, 2, 4, 6, 8, 4, 4, 25, 50, 200)
    ]


def test_stddev_is_exact_for_constant_and_large_values(table):
    df = table("a double, b double", *[(0.1, 1e9 + n) for n in range(3)])
    assert rows(profile.profile_numeric(df, bins=2)) == [
        ("a", 0, 0.1, 0, 3, 0),
        ("b", 0, 1e9 + 1, 1, 1, 2),
    ]


@pytest.mark.parametrize(
    ("rule", "limit", "kept"),
    [
        (prune.empty_percent_at_most, 50, ["k", "n", "t.x", "none"]),
        (prune.empty_share_below, Fraction(1, 2), ["k", "none"]),
        (prune.empty_count_below, 3, ["k", "n", "t.x", "none"]),
        (prune.non_null_count_above, 3, ["k", "none"]),
    ],
)
def test_prune_columns_at_threshold(df, rule, limit, kept):
    assert prune.prune_columns(df, rule(limit), always=["none"]).columns == kept


def test_categories_are_pruned_independently(df):
    parts = prune.split_and_prune(df, "k", prune.non_null_count_above(1))
    assert {k: part.columns for k, part in parts.items()} == {
        "a": ["k", "t.x"],
        "b": ["k", "n"],
    }
    assert rows(parts["b"]) == [("b", 4), ("b", 8)]


def test_impute_mean_globally_and_by_group(df):
    numeric_df = df.select("k", "n", "none")
    assert rows(impute.impute_mean(numeric_df, ["n", "none"]))[1] == ("a", 4, None)
    assert rows(impute.impute_mean(numeric_df, ["n"], by=["k"]))[1] == ("a", 0, None)


def test_min_max_scale_returns_null_for_constant_group(df):
    numeric_df = df.select("k", "n")
    assert [n for _, n in rows(impute.min_max_scale(numeric_df, ["n"]))] == [
        None,
        0,
        0.5,
        1,
    ]
    assert [n for _, n in rows(impute.min_max_scale(numeric_df, ["n"], ["k"]))] == [
        None,
        None,
        0,
        1,
    ]


def test_fill_partially_null_and_nullify_where(table):
    df = table("a int, b int", (None, None), (None, 1), (2, 3))
    assert rows(impute.fill_partially_null(df, ["a", "b"])) == [
        (None, None),
        (0, 1),
        (2, 3),
    ]
    assert rows(impute.nullify_where(df, ["b"], col("a") > 0)) == [
        (None, None),
        (None, 1),
        (2, None),
    ]
