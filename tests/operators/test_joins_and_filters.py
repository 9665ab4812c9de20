"""Test joins and filters, with a focus on null handling."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelkit.operators import filters, joins, sizes
from tests.support import rows


@pytest.fixture
def left(table):
    return table("id int, slot int, a int", (1, None, 10), (1, 0, 11))


@pytest.fixture
def right(table):
    return table("slot int, id int, b int", (None, 1, 20), (None, 2, None))


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(1, None, 10, 20)]),
        ("left", [(1, None, 10, 20), (1, 0, 11, None)]),
        ("right", [(1, None, 10, 20), (2, None, None, None)]),
        ("full", [(1, None, 10, 20), (1, 0, 11, None), (2, None, None, None)]),
        ("semi", [(1, None, 10)]),
        ("anti", [(1, 0, 11)]),
    ],
)
def test_natural_join_is_null_safe(left, right, how, expected):
    assert rows(joins.natural_join(left, right, how)) == expected


def test_self_join_with_filtered_subset(left):
    assert rows(joins.natural_join(left, left.where("a = 10"), "anti")) == [(1, 0, 11)]


def test_natural_join_rejects_tables_without_common_columns(left, table):
    with pytest.raises(ValueError, match="no column in common"):
        joins.natural_join(left, table("z int", 1))


def test_merge_panels_matches_full_join_of_deduplicated_rows(left, right):
    merged_df = joins.merge_panels({"l": left.union(left), "r": right.union(right)})
    assert rows(merged_df.drop("in_l", "in_r")) == rows(
        joins.natural_join_all([left, right])
    )
    assert [row[-2:] for row in rows(merged_df)] == [
        (True, True),
        (True, False),
        (False, True),
    ]


@pytest.mark.parametrize("few_groups", [False, True])
def test_joins_group_aggregates_to_each_row(table, few_groups):
    df = table("k string, v int", (None, 1), (None, 2), ("a", 4))
    aggs = {"total": F.sum("v")}
    assert [
        row[2] for row in rows(joins.join_group_aggregates(df, ["k"], aggs, few_groups))
    ] == [3, 3, 4]
    assert [row[2] for row in rows(joins.join_group_aggregates(df, [], aggs))] == [
        7,
        7,
        7,
    ]


def test_broadcasts_only_below_size_threshold(spark, monkeypatch, capsys):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 1000)
    for n_rows, should_broadcast in [(10, True), (1000, False)]:
        sizes.broadcast_if_small(spark.range(n_rows)).explain(extended=True)
        assert ("broadcast" in capsys.readouterr().out) == should_broadcast


def test_filters_on_missing_values(table):
    df = table("a int, b int", (None, None), (0, None), (2, -1))
    assert rows(filters.drop_incomplete(df)) == [(2, -1)]
    assert rows(filters.drop_incomplete(df, ["a"])) == [(0, None), (2, -1)]
    assert rows(filters.drop_empty_rows(df)) == [(0, None), (2, -1)]
    assert rows(filters.filter_row_sum(df, ["a", "b"])) == [(2, -1)]
    assert rows(filters.filter_partially_null(df, ["a", "b"])) == [(0, None, 1, "b")]
    assert rows(filters.exclude_where(df, col("a") == 0)) == [(None, None), (2, -1)]


def test_keeps_entities_with_both_levels(table):
    df = table("id int, level int", (None, 0), (None, 1), (1, 0), (1, 0), (1, None))
    assert rows(filters.keep_entities_with_levels(df, ["id"], "level")) == [
        (None, 0),
        (None, 1),
    ]


def test_latest_per_key_preserves_nulls(table):
    df = table("id int, nr int, x int", (1, 2, None), (1, 1, 5), (2, 1, 6))
    assert rows(filters.latest_per_key(df, ["id"], ["nr"], "n")) == [
        (1, 2, None, 2),
        (2, 1, 6, 1),
    ]
