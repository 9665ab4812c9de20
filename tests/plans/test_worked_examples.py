"""Test the study tables against hand-computed rows. All cases and children are synthetic."""

import datetime

import pytest

from panelkit.plans.cohort import daily, flat
from panelkit.plans.cohort.tables import (
    SCHEMAS,
    Cohort,
    merge_drugs_and_fluids,
    merge_scores_and_doses,
)
from panelkit.plans.registry import panels
from panelkit.plans.registry.export import EXPORT_SCHEMA
from panelkit.plans.registry.forms import get_latest_forms
from panelkit.plans.sheets.cells import ITEMS, SHEET_SCHEMA, parse_cells
from panelkit.plans.sheets.scores import scores_by_sequence, scores_by_slot
from panelkit.session import materialise
from tests.support import rows


def make_sparse_df(table, schema, *records):
    """Build a DataFrame from dicts, setting omitted fields to null."""
    return table(schema, *[tuple(map(record.get, schema.names)) for record in records])


def collect_columns(df, columns):
    return rows(df.select(*columns.split()))


@pytest.fixture(scope="module")
def forms(table):
    case_key = {"pseudonym": "K1", "datum": datetime.date(2022, 5, 1)}
    superseded = {"nr": 1, "gewicht": 10.0, "x2_tag_a_dipi_mg": 9.0}
    doses = {
        **{
            "awr_dipi_mg_nach_score2": 0.5,
            "awr_dipi_mg_pflege": 0.75,
            "awr_15_dipi_mg": 1.0,
        },
        **{"x4h_dipi_mg": 0.0, "x4h_dipi_gabe_ja_nein": 1.0, "x4h_15_dipi_mg": 0.5},
        **{"x8h_dipi_gabe_ja_nein": 1.0, "x8h_15_dipi_mg": 1.0},
    }
    drugs = {
        **{
            "awr_metamizol_mg": 250.0,
            "awr_novalgin_mg": " 310 ",
            "op_tag_ibu_mg": 199.0,
        },
        **{"op_tag_station_novalgin_mg": 310.0, "x2_tag_paracetamol_mg": 500.0},
        **{"novalgin_tag_1_mg": 400.0, "x1_tag_novalgin_mg": 600.0},
    }
    scores = {"awr_kuss": 6.0, "awr_kuss_15": 2.5, "x4h_kuss": 3.0, "x4h_faces": "2,5"}
    scores |= {"x8h_faces": 4.0, "x8h_15_faces": 4.0, "x8h_ppmd": 7.0}
    latest = {"nr": 2, "gewicht": 20.9, **doses, **drugs, **scores}
    export_df = make_sparse_df(
        table, EXPORT_SCHEMA, case_key | latest, case_key | superseded
    )
    return materialise(get_latest_forms(export_df))


def test_dose_panel_computes_doses_per_kg_and_repeats(forms):
    null_rows = [(day, slot, None, None) for day in (1, 2) for slot in range(3)]
    expected = [(0, 0, 37, 1), (0, 1, 0, 1), (0, 2, None, 0), *null_rows]
    assert rows(panels.build_dose_panel(forms)) == [
        ("K1::2022-05-01", *row) for row in expected
    ]


def test_drug_doses_are_truncated_per_source_column(forms):
    expected = [(0, 15 + 15, 0, 9), (1, 30, 0, 0), (2, 0, 25, 0)]
    for drugs in (
        panels.build_daily_drugs(forms),
        panels.build_daily_drugs_and_fluids(forms),
    ):
        assert (
            collect_columns(drugs, "day_no metamizol paracetamol ibuprofen") == expected
        )


def test_case_is_assigned_scale_with_most_distinct_readings(forms):
    assert [row[2:] for row in rows(panels.build_score_panel(forms))[:3]] == [
        (0, "KUSS", 6, -3.5, None, None, None),
        (1, "KUSS", 3, None, None, None, None),
        (2, "KUSS", None, None, 4, 0, 7),
    ]


@pytest.fixture(scope="module")
def cohort(table):
    """Build a cohort where case 1 has three ratings on day 0 (one duplicated) and case 2 has none."""
    ratings = [(0, 5, -2, None, None, None), (1, None, None, None, None, 2**31 - 1)]
    ratings += [(2, 2, None, None, None, 3)] * 2
    scores = table(
        SCHEMAS["scores"], *[(1, 0, slot, "KUSS", *values) for slot, *values in ratings]
    )
    doses = table(
        SCHEMAS["doses"], (1, 0, 0, 50, 1), (1, 0, 1, None, 0), (2, 0, 0, 70, 0)
    )
    drugs = table(SCHEMAS["drugs"], (1, 0, 15, 0, None), (1, 1, 0, 0, 10))
    fluids = table(SCHEMAS["fluids"], (1, 0, 9.0, 0.4, 9.4, 1, 3))
    case_records = [{"case_id": 1, "age_in_months": 40}, {"case_id": 2, "weight": 14}]
    cases = make_sparse_df(
        table, SCHEMAS["cases"], *case_records, {"case_id": 3, "weight": 17}
    )
    return Cohort(
        cases,
        *map(
            materialise,
            (
                merge_scores_and_doses(scores, doses),
                merge_drugs_and_fluids(drugs, fluids),
            ),
        )
    )


def test_daily_table_has_one_row_per_case_and_day(cohort):
    (row,) = rows(daily.once_daily(cohort))
    assert row[:3] == (1, "KUSS", 0)
    assert row[3:11] == (2, 3, 5, 7, None, 5, None, 2)
    assert row[11:19] == (None, None, None, 0, None, None, None, None)
    assert row[19:27] == (3, 2**30 + 1, 2**31 - 1, 2**31 + 2, None, None, 2**31 - 1, 3)
    assert row[27:] == (2, 2, 2, 2, None, 2, None, None, 1, 0, None, 1, 3)
    int32_df = daily.once_daily(cohort._replace(whole_range="int"))
    assert collect_columns(int32_df, "ppmd_max ppmd_sum") == [(2**31 - 1, None)]


def test_flat_features_without_imputation(cohort):
    features = flat.build_flat_table(cohort).first().asDict()
    expected = {
        "kuss_0_0": 5,
        "kuss_median_day_0": 3,
        "kuss_sum": 7,
        "kuss_repeat_min": -2,
    }
    expected |= {
        "dipi_0_0": 1,
        "metamizol_range": 1,
        "ponv_day0": 1,
        "nr_age_in_months": 40,
    }
    assert expected.items() <= features.items()
    assert not {"kuss_0_1", "kuss_range", "metamizol_median", "nr_weight"} & set(
        features
    )


def test_flat_features_with_imputation(cohort):
    features = flat.flat_imputed(cohort)["KUSS"].first().asDict()
    expected = {"kuss_0_1": 5, "kuss_median": 5, "kuss_sum_day0": 12, "kuss_range": 3}
    expected |= {
        "ppmd_0_0": 2**31 - 1,
        "dipi_max": 1,
        "ibuprofen_range": 1,
        "nr_weight": 15,
    }
    assert expected.items() <= features.items()
    assert not {"kuss_repeat_min", "dipi_min", "dipi_range", "faces_sum"} & set(
        features
    )


@pytest.fixture(scope="module")
def sheet(table):
    child = {"real_id": "7", "pseudo_id": " K1 "}
    records = [
        {
            "time_code": "postOP",
            "p1": "1",
            "p2": "6",
            "kuss": "3.7",
            "w": "2",
            "faces": "N",
        },
        {
            **child,
            "time_code": "D02",
            "p1": "1",
            "kuss": "1",
            "w": "2",
            "g": "2",
            "interv": "1",
        },
        *[
            {
                **child,
                "time_code": "D12",
                "p1": "2",
                "p2": "N",
                "kuss": "N",
                "w": "N",
                "g": "1",
            }
        ]
        * 2,
        {**child, "time_code": "D13", "interv": "1"},
        {**child, "time_code": "D51", "faces": "4", **dict.fromkeys(ITEMS, "N")},
        {"time_code": "D21"},
    ]
    numbered = [
        {"file_name": "a", "row_no": n, **record} for n, record in enumerate(records, 1)
    ]
    return materialise(parse_cells(make_sparse_df(table, SHEET_SCHEMA, *numbered)))


def test_get_scores_by_slot(sheet):
    columns = "time_axis pseudo_id kuss ppmd kuss_sum weighted_score"
    assert collect_columns(scores_by_slot(sheet), columns) == [
        (1, "K1", 3, None, 2, 3 + 1),
        (2, "K1", 1, 1, 4, 1 + 0),
        (5, "K1", None, 1, 1, 0),
    ]


def test_get_scores_by_sequence(sheet):
    assert collect_columns(
        scores_by_sequence(sheet), "seq kuss g p1 p2 ppmd faces"
    ) == [
        (1, 4, 2, None, None, None, 0),
        (2, None, None, 1, 0, 1, 0),
        (3, None, None, 1, 0, 1, 0),
        (4, 0, 0, 0, 0, 0, 0),
        (5, 0, 0, None, None, None, 4),
    ]
