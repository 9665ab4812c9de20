"""Test column selection, renaming and ordering."""

import math

import pytest
from pyspark.sql.types import StringType

from panelkit.operators import columns
from tests.support import rows


@pytest.fixture
def df(table):
    return table(
        "id string, Dipi_1 int, `kuss.2` double, dipi_0 int, Age int",
        ("a", 1, 2.9, 3, 4),
    )


def test_finds_columns_by_pattern_range_and_type(df):
    assert columns.columns_matching(df, "dipi") == ["Dipi_1", "dipi_0"]
    assert columns.columns_between(df, "Dipi_1", "dipi_0") == [
        "Dipi_1",
        "kuss.2",
        "dipi_0",
    ]
    assert columns.columns_between(df, "Dipi_1", "id") == ["Dipi_1", "id"]
    assert columns.columns_of_type(df) == df.columns[1:]
    assert columns.columns_of_type(df, StringType) == ["id"]


def test_selects_and_drops_columns(df):
    assert columns.select_any(df, ["kuss.2", "absent", "id"]).columns == [
        "kuss.2",
        "id",
    ]
    assert columns.select_matching(df, "KUSS|id", keep=["id"]).columns == [
        "id",
        "kuss.2",
    ]
    assert rows(columns.drop_matching(df, r"\d")) == [("a", 4)]


def test_orders_columns_by_group_and_code_point(df):
    assert columns.order_columns(df).columns == [
        "Age",
        "Dipi_1",
        "dipi_0",
        "id",
        "kuss.2",
    ]
    ordered_df = columns.order_columns(df, ["id"], ["kuss", r"\d"], sort=False)
    assert ordered_df.columns == ["id", "kuss.2", "Dipi_1", "dipi_0", "Age"]


def test_renames_columns(df):
    assert (
        columns.rename(df, {"id": "Age", "Age": "id", "absent": "x"}).first()["Age"]
        == "a"
    )
    assert columns.rename_with(df, str.capitalize).columns[2:4] == ["Kuss.2", "Dipi_0"]
    assert columns.rename_regex(df, [("i", "y"), ("y_", "#")]).columns[1] == "Dyp#1"
    assert columns.rename_regex(df, [("i", "")], first_only=True).columns[1] == "Dpi_1"
    assert columns.rename_at(df, 0, "case").columns[0] == "case"
    assert columns.add_affix(df, ["Age"], "nr_", "_m").columns[-1] == "nr_Age_m"
    assert columns.clean_names(df).columns == [
        "id",
        "dipi_1",
        "kuss_2",
        "dipi_0",
        "age",
    ]


def test_rename_rejects_column_name_collisions(df):
    with pytest.raises(ValueError, match="Dipi_1 -> Dipi, dipi_0 -> dipi"):
        columns.rename_regex(df, [(r"_\d", "")])


def test_transforms_multiple_columns(df, table):
    assert rows(columns.transform_columns(df, ["kuss.2", "Age"], lambda x: -x)) == [
        ("a", 1, -2.9, 3, -4)
    ]
    assert rows(columns.cast_columns(df, ["id", "kuss.2"], "int")) == [
        (None, 1, 2, 3, 4)
    ]
    non_finite_df = table("a double, b float, c double", (math.nan, math.inf, 1.5))
    assert rows(columns.nullify_non_finite(non_finite_df)) == [(None, None, 1.5)]
