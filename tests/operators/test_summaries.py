"""Exact quantiles, statistics and flattening against NumPy, with whole and with sliced groups."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import count

from panelkit.operators.contrasts import contrast_summary, paired_differences
from panelkit.operators.flatten import flatten_days, flatten_days_and_slots
from panelkit.operators.prune import empty_count_below
from panelkit.operators.quantiles import approximate_quantiles, describe
from panelkit.operators.summaries import (
    STATISTICS,
    Feature,
    statistic_features,
    summarise,
)
from tests.support import rows

rng = random.Random(3)
GROUPS = {
    "hot": [rng.gauss(0, 9) for _ in range(300)] + [1.0] * 100,
    None: [float(rng.randrange(5)) for _ in range(61)] + [None],
    "pair": [1.0, 2.0],
    "single": [-4.0],
    "empty": [None, None],
}


@pytest.fixture
def df(table):
    records = [(key, value) for key, group in GROUPS.items() for value in group]
    return table("key string, x double", *records).repartition(3)


def expected_statistics(values):
    non_null = [value for value in values if value is not None]
    if not non_null:
        return dict.fromkeys(STATISTICS) | {"sum": 0 if values else None}
    low, high = min(non_null), max(non_null)
    null_propagating = {"strict_min": low, "strict_max": high, "range": high - low}
    null_skipping = {
        "min": low,
        "max": high,
        "median": np.median(non_null),
        "sum": sum(non_null),
    }
    return null_skipping | (
        null_propagating if non_null == values else dict.fromkeys(null_propagating)
    )


def test_exact_quantiles(df, both_plans):
    probabilities = {"p0": 0, "p10": 0.1, "p50": 0.5, "p100": 1}
    actual = {
        row.key: row for row in describe(df, ["key"], "x", probabilities).collect()
    }
    assert actual.keys() == GROUPS.keys()
    for key, row in actual.items():
        non_null = [value for value in GROUPS[key] if value is not None]
        expected = (
            np.quantile(non_null, list(probabilities.values())).tolist()
            if non_null
            else [None] * 4
        )
        assert [row[name] for name in probabilities] == pytest.approx(expected)
        assert (row.n_rows, row.n_values) == (len(GROUPS[key]), len(non_null))


def test_approximate_quantiles_stay_within_rank_error(spark):
    df = spark.range(1, 50_001, numPartitions=7).selectExpr(
        "double(id * 7919 % 50001) AS x"
    )
    row = approximate_quantiles(df, [], "x").first()
    assert row.n_values == 50_000
    assert [row.p25, row.p50, row.p75] == pytest.approx([12_500, 25_000, 37_500], abs=6)


def test_summarise_computes_all_statistics(df, both_plans):
    features = statistic_features(["x"], list(STATISTICS)) + [
        Feature("x_count", count, "x")
    ]
    features += statistic_features(
        ["x"], list(STATISTICS), where={"x": 1.0}, suffix="_ones"
    )
    summary_df = summarise(df, ["key"], features)
    assert summary_df.columns == ["key", *(feature.name for feature in features)]
    actual = {row.key: row.asDict() for row in summary_df.collect()}
    assert actual.keys() == GROUPS.keys()
    for key, values in GROUPS.items():
        ones = [value for value in values if value == 1]
        expected = {"key": key, "x_count": len(values) - values.count(None)}
        expected |= {
            f"x_{name}": value for name, value in expected_statistics(values).items()
        }
        expected |= {
            f"x_{name}_ones": value for name, value in expected_statistics(ones).items()
        }
        assert actual[key] == pytest.approx(expected)


def test_global_summary_does_not_overflow(table):
    low, high = -(2**31), 2**31 - 1
    df = table("x int", low, high, high)
    assert rows(summarise(df, [], statistic_features(["x"]))) == [
        (low, high, high, high - 1, 2**32 - 1)
    ]


def test_flatten_days_infers_days_and_prunes_columns(table):
    df = table("id int, d int, x int", (1, 0, 4), (1, 5, 1), (2, 0, None), (2, 5, 3))
    flat_df = flatten_days(df, ["id"], "d")
    assert flat_df.columns[1:] == [
        f"x_{suffix}" for suffix in "min median max sum range day0 day5".split()
    ]
    assert rows(flat_df) == [(1, 1, 2.5, 4, 5, 3, 4, 1), (2, 3, 3, 3, 3, None, None, 3)]
    pruned_df = flatten_days(df, ["id"], "d", keep_if=empty_count_below(1))
    assert set(flat_df.columns) - set(pruned_df.columns) == {"x_range", "x_day0"}


def test_unlisted_days_and_slots_contribute_only_to_aggregates(table):
    df = table(
        "id int, d int, s int, x int", (1, 0, 0, 2), (1, 0, None, 4), (1, 3, 0, 9)
    )
    row = flatten_days_and_slots(
        df, ["id"], "d", "s", days=[0, 1], slots=[0, 1]
    ).first()
    assert (row.x_sum, row.x_sum_day0, row.x_sum_day1) == (15, 6, None)
    assert (row.x_0_0, row.x_0_1) == (2, None)


def test_contrasts_require_values_under_both_conditions(table):
    paired_rows = [(None, 0, 1), (None, 0, 2), (None, 1, 7), (None, 2, 99)]
    df = table("id int, given int, x int", *paired_rows, (1, 0, 3), (1, 1, None))
    summary_df = contrast_summary(df, ["id"], "given", "x")
    assert rows(summary_df) == [(None, 0, 2, 1, 1.5, 2), (None, 1, 1, 7, 7, 7)]
    assert rows(paired_differences(summary_df, ["id"], "given", {"median": "d"})) == [
        (None, 5.5)
    ]
