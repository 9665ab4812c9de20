"""Test frequency counts, ranking and sampling."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from panelkit.operators import counts, ranking
from tests.support import rows


@pytest.fixture
def df(table):
    observations = [(1, 0, 2), (1, 0, 2), (1, 1, 5), (2, 0, 3), (2, 1, None)]
    return table("id int, given int, x int", *observations)


def test_unweighted_and_weighted_counts(df):
    assert rows(counts.count_by(df, ["given"])) == [(0, 3), (1, 2)]
    assert rows(counts.count_by(df, ["id", "given"], weight="x"))[2:] == [
        (2, 0, 3),
        (2, 1, 0),
    ]


def test_entity_counts(df):
    conditions = {"all": lit(True), "high": col("x") > 4}
    frequencies = counts.entity_count_frequencies(df, ["id"], conditions)
    assert rows(frequencies) == [("all", 2, 1), ("all", 3, 1), ("high", 1, 1)]
    assert rows(counts.count_rows_and_entities(df, ["id"], conditions)) == [
        (5, 2, 1, 1)
    ]


def test_distribution_labels_missing_values(df):
    assert rows(counts.value_distribution(df, "x"))[::3] == [
        ("2", 2, 0.4),
        ("missing", 1, 0.2),
    ]


def test_compare_distribution_aligns_values_across_conditions(df):
    conditions = {"no": col("given") == 0, "yes": col("given") == 1}
    comparison_df = counts.compare_distribution(df, "x", conditions)
    assert [row[3] for row in rows(comparison_df)] == [66, 0, 33, 0, 0, 100]
    baseline_df = counts.compare_distribution(
        df, "x", conditions, list_if=col("no") > 0
    )
    assert [row[3] for row in rows(baseline_df)] == [66, None, 33, None]


def test_rank_and_top_fraction_preserve_ties(table, both_plans):
    scores = [None] * 10 + [n // 2 for n in range(90)]
    df = table("x int", *scores)
    ranks = {x: x if x is None else 1 + sum(y > x for y in scores[10:]) for x in scores}
    assert rows(ranking.add_rank(df, "x")) == [(x, ranks[x]) for x in scores]
    # 0.29 * 100 is just below 29 in floating point.
    assert rows(ranking.top_fraction(df, "x", 0.29)) == [
        (x, ranks[x]) for x in scores[-30:]
    ]
    assert ranking.top_fraction(df.limit(9), "x", 0.1).isEmpty()


def test_top_n_per_group(df):
    top_df = ranking.top_n_per_group(df, ["given"], ["id", "x"], 1)
    assert rows(top_df) == [(1, 0, 2, 1), (1, 1, 5, 1)]


def test_sampling_is_frequency_weighted_and_independent_of_partitioning(table):
    df = table(
        "id int, x int", *[(key, x) for key in range(500) for x in (1, 1, 1, None)]
    )
    samples = rows(ranking.sample_per_group(df, ["id"], seed=4, draws=2))
    assert [row[:3] for row in samples] == [
        (key, draw, 4) for key in range(500) for draw in (1, 2)
    ]
    assert Counter(row[3] for row in samples)[None] == pytest.approx(250, abs=55)
    assert samples == rows(
        ranking.sample_per_group(df.repartition(7), ["id"], seed=4, draws=2)
    )
    assert samples != rows(ranking.sample_per_group(df, ["id"], seed=5, draws=2))
