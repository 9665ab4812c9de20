"""Tests for the missing-value, numeric, key and time code functions."""

import datetime
import math

import pytest
from pyspark.sql.functions import col, lit

from panelkit.functions import aggregates, keys, missing, numbers
from panelkit.functions.syntax import as_column, sql_literal
from tests.support import values


def test_literals_and_identifiers_round_trip(spark, table):
    scalars = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "a\nb",
        "ü",
        -3,
        2**40,
        0.1,
        True,
        None,
    ]
    scalars += [
        datetime.date(2022, 2, 3),
        datetime.datetime(2022, 2, 3, 4, 5, 6),
        math.inf,
    ]
    assert (
        list(spark.range(1).selectExpr(*map(sql_literal, scalars)).first()) == scalars
    )
    assert values(table("a int", 1).toDF("a.b `c`"), as_column("a.b `c`")) == [1]


def test_sentinels_and_defaults(table):
    df = table("x double", 0.0, None, math.nan, -math.inf, 2.5)
    assert values(df, missing.finite_or_null("x")) == [0, None, None, None, 2.5]
    df = table("x int", 0, None, 7)
    assert values(df, missing.na_if("x", 0)) == [None, None, 7]
    assert values(df, missing.replace_na("x", 9)) == [0, 9, 7]
    assert values(df, missing.label_missing("x")) == ["0", "missing", "7"]
    assert values(table("x string", " a ", " ", "\t"), missing.trim_to_null("x")) == [
        "a",
        None,
        "\t",
    ]


def test_null_condition_returns_null(table):
    df = table("x int", 5, 1, 0, -2, None)
    assert values(df, missing.if_else(col("x") > 0, "y", "n")) == [
        "y",
        "y",
        "n",
        "n",
        None,
    ]
    assert values(df, numbers.binarise("x")) == [1, 1, 0, -2, None]
    assert values(df, numbers.positive_flag("x")) == [1, 1, 0, 0, None]
    assert values(df, numbers.clip_upper("x", 3)) == [3, 1, 0, -2, None]


def test_to_int_truncates_toward_zero_and_returns_null_on_overflow(table):
    df = table("x double", 3.7, -3.7, 2**31 - 0.5, 2.0**31, math.inf, math.nan, None)
    assert values(df, numbers.to_int("x")) == [3, -3, 2**31 - 1, None, None, None, None]


def test_parses_only_plain_decimals(table):
    df = table("x string", " 3.7 ", "+2", "-0.5", "007", "88888888888")
    assert values(df, numbers.parse_double("x")) == [3.7, 2, -0.5, 7, 88888888888]
    assert values(df, numbers.parse_int("x")) == [3, 2, 0, 7, None]
    invalid_inputs = [
        "",
        "N",
        "2,5",
        "3.",
        ".5",
        "1e3",
        "5d",
        "NaN",
        "\t1",
        "1\n",
        "１",
        "9" * 400,
        None,
    ]
    for parse in (numbers.parse_double, numbers.parse_int):
        assert set(values(table("x string", *invalid_inputs), parse("x"))) == {None}


def test_division_by_zero_is_null(table):
    df = table("a double, b int", (1.5, 20), (1.5, 0), (1.5, None), (None, 20))
    assert values(df, numbers.per_unit("a", "b", 1000)) == [75, None, None, None]
    assert values(df, numbers.percent("a", "b")) == [7.5, None, None, None]
    assert values(df, numbers.rescale("a", lit(0), "b")) == [0.075, None, None, None]


def test_format_percent_rounds_half_up_and_strips_trailing_zeros(table):
    df = table(
        "a long, b long", (1, 8), (0, 5), (5, 5), (2, 3), (1, 64), (1, 200_000), (0, 0)
    )
    expected = ["12.5 %", "0 %", "100 %", "66.667 %", "1.563 %", "0.001 %", None]
    assert values(df, numbers.format_percent("a", "b")) == expected


def test_aggregates_handle_nulls(table):
    def summarise(*inputs):
        agg_funcs = [aggregates.sum_or_zero, aggregates.count_nonzero]
        agg_funcs.append(aggregates.count_distinct_with_null)
        return tuple(
            table("x int", *inputs)
            .agg(*[agg_func("x") for agg_func in agg_funcs])
            .first()
        )

    assert summarise(None, None) == (0, 0, 1)
    assert summarise(2, 2, -1, 0, None) == (3, 3, 4)


def test_composite_key_encodes_nulls_as_na(table):
    df = table("a string, b date", ("k ", datetime.date(2022, 1, 2)), (None, None))
    assert values(df, keys.composite_key(["a", "b"])) == ["k ::2022-01-02", "NA::NA"]


def test_month_start_is_null_for_invalid_dates(table):
    df = table("y int, m int", (2014, 12), (2014, 0), (2014, 13), (1899, 1), (None, 1))
    assert (
        values(df, keys.month_start("y", "m"))
        == [datetime.date(2014, 12, 1)] + [None] * 4
    )


@pytest.mark.parametrize(
    ("code", "time"),
    [
        ("D12", (1, 2, 5)),
        ("postOP", (0, 1, 1)),
        ("D102", (1, 0, 3)),
        ("1D2", (1, 2, 5)),
        ("DD12", (None, 1, None)),
        ("D1", (1, None, None)),
        (None, (None, None, None)),
    ],
)
def test_decodes_time_codes(table, code, time):
    digits = keys.replace_first("x", {"D": "", "postOP": "01"})
    assert (
        tuple(table("x string", code).select(*keys.decode_slot(digits)).first()) == time
    )


def test_row_hashes_depend_on_null_position_and_are_uniform(spark, table):
    df = table("a int, b int", (1, None), (None, 1))
    assert len(set(values(df, keys.row_hash(["a", "b"], seed=1)))) == 2
    samples = values(spark.range(4000), keys.row_uniform(["id"], seed=1))
    assert 0 < min(samples) and max(samples) < 1
    assert sum(samples) / len(samples) == pytest.approx(0.5, abs=0.02)
    assert samples != values(spark.range(4000), keys.row_uniform(["id"], seed=2))
