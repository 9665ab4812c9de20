"""Running totals and fills against plain loops, with whole and with sliced groups."""

import datetime
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from panelkit.operators.ordered import fill_down_up, add_running_total, add_row_number
from tests.support import sort_nulls_first, rows, temporary_conf

SCHEMA = "key string, day int, slot int, x int, y string"


def make_panel():
    """Build time-ordered groups: a hot key with sparse values, a null key and two small groups."""
    rng, groups = random.Random(1), []
    for key, n_days, fill_rate in [
        ("hot", 90, 0.02),
        (None, 20, 0.5),
        ("a", 2, 0.3),
        ("b", 1, 0),
    ]:
        times = itertools.product(
            [*range(-5, n_days - 5), None], [-(2**31), 0, 2**31 - 1, None]
        )
        groups.append(
            [
                (
                    key,
                    day,
                    slot,
                    *[v if rng.random() < fill_rate else None for v in (n, str(n))],
                )
                for n, (day, slot) in enumerate(times)
            ]
        )
    return groups


def make_shuffled_df(table, groups):
    all_rows = [row for group in groups for row in group]
    return table(SCHEMA, *random.Random(2).sample(all_rows, len(all_rows))).repartition(
        3
    )


def expected_forward_fill(values):
    last = next((value for value in values if value is not None), None)
    return [last := (last if value is None else value) for value in values]


def test_fill_down_up(table, both_plans):
    expected = []
    for group in make_panel():
        *keys, x, y = zip(*group, strict=True)
        expected += zip(
            *keys, expected_forward_fill(x), expected_forward_fill(y), strict=True
        )
    actual = fill_down_up(
        make_shuffled_df(table, make_panel()), ["x", "y"], ["key"], ["day", "slot"]
    )
    assert rows(actual) == sort_nulls_first(expected)


def test_running_total(table, both_plans):
    expected = []
    for group in make_panel():
        totals = list(itertools.accumulate(row[3] or 0 for row in group))
        expected += [
            (*row, total, totals[-1]) for row, total in zip(group, totals, strict=True)
        ]
    df = make_shuffled_df(table, make_panel())
    actual = add_running_total(
        df, ["key"], ["day", "slot"], expr("nvl(x, 0)"), "so_far", "all"
    )
    assert rows(actual) == sort_nulls_first(expected)


@pytest.mark.parametrize("kind", ["date", "timestamp", "timestamp_ntz"])
def test_global_row_number_follows_chronological_order(table, sliced, kind):
    days = [datetime.date(1960, 1, 1) + datetime.timedelta(97 * n) for n in range(120)]
    df = table("day date", *reversed(days)).select(col("day").cast(kind))
    assert [seq for _, seq in rows(add_row_number(df, [], ["day"]))] == list(
        range(1, 121)
    )


@pytest.mark.parametrize(
    ("leading", "second"),
    [
        ("id", "0"),
        ("7L", "id + 4611686018427387904"),
        ("DATE '2020-01-01'", "int(id)"),
        ("'text'", "timestamp_micros(id)"),
    ],
)
def test_hot_key_is_spread_across_partitions(spark, sliced, leading, second):
    order_exprs = [f"{leading} AS leading_key", f"{second} AS second_key"]
    df = spark.range(3000).selectExpr(
        "IF(id < 1000, -1, id div 10) AS key", "id", *order_exprs
    )
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        numbered_df = add_row_number(df, ["key"], df.columns[2:])
        hot_rows = (
            numbered_df.withColumn("task", spark_partition_id())
            .where("key = -1")
            .collect()
        )
    assert all(row.seq == row.id + 1 for row in hot_rows)
    assert max(Counter(row.task for row in hot_rows).values()) < 500
