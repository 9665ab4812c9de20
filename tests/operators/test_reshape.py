"""Test reshaping between wide and long formats."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from panelkit.operators import reshape, sizes
from tests.support import sort_nulls_first, rows

CELLS = st.none() | st.integers(-3, 3)


@settings(max_examples=6, deadline=None, database=None)
@given(st.dictionaries(CELLS, st.tuples(CELLS, CELLS)))
def test_pivot_longer_and_wider_round_trip(table, values_by_id):
    wide_rows = [(key, *values) for key, values in values_by_id.items()]
    long_df = reshape.pivot_longer(
        table("id int, a int, `b.c` int", *wide_rows), ["id"]
    )
    assert long_df.count() == 2 * len(wide_rows)
    wide_df = reshape.pivot_wider(long_df, ["id"], ["name"], ["value"], ["a", "b.c"])
    assert (wide_df.columns, rows(wide_df)) == (
        ["id", "a", "b.c"],
        sort_nulls_first(wide_rows),
    )


def test_pivot_longer_casts_mixed_types_and_handles_empty_column_list(table):
    df = table("id int, a int, b string", (1, 2, "x"))
    assert rows(reshape.pivot_longer(df, ["id"], value_type="int")) == [
        (1, "a", 2),
        (1, "b", None),
    ]
    empty_df = reshape.pivot_longer(df, ["id"], [], value_type="int")
    assert empty_df.dtypes == [("id", "int"), ("name", "string"), ("value", "int")]
    assert empty_df.isEmpty()


def test_unpivots_column_sets(table):
    column_sets = {(0, "am"): {"x": "a", "y": None}, (1, "pm"): {"x": "b", "y": "c"}}
    df = table("id int, a int, b int, c int", (9, 1, 2, 3))
    long_df = reshape.pivot_longer_sets(df, ["id"], ["day", "time"], column_sets)
    assert long_df.columns == ["id", "day", "time", "x", "y"]
    assert rows(long_df) == [(9, 0, "am", 1, None), (9, 1, "pm", 2, 3)]


def test_pivot_wider_infers_levels_with_multiple_keys_and_values(table):
    df = table(
        "id int, d int, t int, x int, y int", (1, 0, 1, 5, 6), (2, 0, None, 7, None)
    )
    wide_df = reshape.pivot_wider(df, ["id"], ["d", "t"], ["x", "y"], prefix="at")
    assert wide_df.columns == ["id", "x_at0_NA", "x_at0_1", "y_at0_NA", "y_at0_1"]
    assert rows(wide_df) == [(1, None, 5, None, 6), (2, 7, None, None, None)]


def test_pivot_wider_duplicate_handling(table):
    df = table(
        "id int, k string, v int, at int",
        (1, "a", 5, 2),
        (1, "a", 3, 1),
        (1, "a", None, 3),
    )
    for rule, expected in {"max": 5, "sum": 8, "first": 3}.items():
        wide_df = reshape.pivot_wider(
            df, ["id"], ["k"], ["v"], ["a"], on_duplicate=rule, order="at"
        )
        assert rows(wide_df) == [(1, expected)]
    with pytest.raises(
        SparkRuntimeException, match="Several rows fall into one cell of a"
    ):
        reshape.pivot_wider(df, ["id"], ["k"], ["v"], ["a"]).collect()
    with pytest.raises(ValueError, match="needs an order"):
        reshape.pivot_wider(df, ["id"], ["k"], ["v"], on_duplicate="first")
    assert rows(reshape.find_duplicate_cells(df, ["id", "k"], "v")) == [
        (1, "a", 3, 3, 5, 8)
    ]


def test_pivot_wider_rejects_high_cardinality_key(spark):
    with pytest.raises(ValueError, match="not a category"):
        reshape.pivot_wider(spark.range(sizes.MAX_LEVELS + 1), [], ["id"], ["id"])


def test_split_column_pads_missing_parts(table):
    codes_df = table("time string", "0_1", "2#0_second_x")
    split_df = reshape.split_column(
        codes_df, "time", ["day", "time", "reading"], default="first"
    )
    assert rows(split_df) == [("0", "1", "first"), ("2", "0", "second")]


def test_union_with_source_aligns_columns_by_name(table):
    sources = {"p": table("a int, b int", (1, 2)), "q": table("c int, a int", (3, 4))}
    assert rows(reshape.union_with_source(sources, "source")) == [
        ("p", 1, 2, None),
        ("q", 4, None, 3),
    ]


def test_split_by_keeps_null_category(table):
    df = table("k string, v int", ("a", 1), (None, 2), ("a", 3))
    assert {k: part.count() for k, part in reshape.split_by(df, "k").items()} == {
        None: 1,
        "a": 2,
    }
    totals_df = reshape.apply_per_category(
        df, "k", lambda part: part.selectExpr("sum(v) AS total")
    )
    assert rows(totals_df) == [(2, None), (4, "a")]
