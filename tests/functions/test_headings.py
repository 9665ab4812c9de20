"""Tests for column name normalisation in Python and Spark."""

from hypothesis import example, given, settings
from hypothesis import strategies as st

from panelkit.functions.headings import clean_name_array, clean_name_list
from tests.support import values

HEADER_ROWS = st.lists(
    st.lists(st.text("aB2_ %#ßÄé\n", max_size=3), max_size=8), max_size=40
)


def test_names_are_snake_case():
    headers = ["reaI_ID", "Größe (cm)", "SpO2 %", "# Gaben", "2. Messung", "---"]
    expected = [
        "rea_i_id",
        "grosse_cm",
        "sp_o2_percent",
        "number_gaben",
        "x2_messung",
        "x",
    ]
    assert clean_name_list(headers) == expected


def test_suffix_collision_adds_another_suffix():
    assert clean_name_list(["a", "A", "a_2", "a"]) == ["a", "a_2", "a_2_2", "a_3"]


@settings(max_examples=8, deadline=None, database=None)
@given(HEADER_ROWS)
@example([["a", "a", "a_2", "a_2_2", "a_2_2_2"], [], [""] * 8])
def test_spark_matches_python(table, header_rows):
    cleaned = values(
        table("line array<string>", *header_rows), clean_name_array("line")
    )
    assert cleaned == [clean_name_list(headers) for headers in header_rows]
    assert all(len(set(names)) == len(names) for names in cleaned)
