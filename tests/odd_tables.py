"""Edge-case variants of the sample tables that preserve only the invariants jobs may rely on.

The identifiers and malformed text in this module are synthetic test data.
"""

import datetime
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from panelkit.plans.sheets.cells import MEASURES

INT_MAX = 2**31 - 1
EDGE_CASE_INTEGERS = [None, 0, -1, -7, INT_MAX, -INT_MAX - 1]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, -0.0, 0.4, -0.6, -2.5, 3e9]
EDGE_CASE_NUMERIC_STRINGS = [
    *["+2", "-0.5", "3.", ".5", "1e3", "5d", "NaN", "0", "007", "1.50", "2.000", "- 1"],
    *["\t1", "1\n", " 1", "２", " ", "", " N ", "-3"],
    *[str(INT_MAX), f"{INT_MAX}.9", str(INT_MAX + 1), str(-INT_MAX - 1)],
]
EDGE_CASE_TIME_CODES = [
    "D00",
    "D49",
    "1D2",
    "DpostOP",
    "posDtOP",
    "1postOP",
    "D1",
    "D１2",
    "D+1",
    "D0\n",
]
EDGE_CASE_MATERIALS = [
    None,
    "",
    " ",
    'a "b",\nc',
    "\\",
    "#1",
    "007",
    "x\r\ny",
    "x\ry",
    '"',
    "NULL",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "\n",
    "Pseudo;Time\nK1;D11\n",
    "real id;PSEUDO;time",
    "﻿reaI_ID;Pseudo;Time;KUSS;kuss\r\n7;K1;D11;3;9\r\n\r\n7;K1\r\n;;;4;;;;\r",
    "Time;Pseudo;reaI_ID;real_id;Größe;%;#;;;a;a;a_2;1x;aB\nD12;K2;1;2\n\n\n",
    ";" * 24 + "real_id;Pseudo;Time\n" + ";" * 24 + "1;K3;D11\n",
]
TABLES = [
    "survey_wide",
    "value_labels",
    "sheet_rows",
    "sheet_uploads",
    "brewing_materials",
    *(f"cohort_{name}" for name in ("cases", "scores", "doses", "drugs", "fluids")),
]


def write_empty_tables(source_dir, output_dir):
    for name in TABLES:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(source_dir, output_dir):
    corruptors = {
        "survey_wide": _corrupt_export,
        "value_labels": _corrupt_code_book,
        "sheet_rows": _corrupt_sheets,
        "sheet_uploads": _corrupt_uploads,
        "brewing_materials": _corrupt_reports,
        "cohort_cases": _corrupt_cases,
    }
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rng = random.Random(name)
        rows = corruptors.get(name, _corrupt_details)(
            table.to_pylist(), table.schema, rng
        )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _inject_values(rows, columns, choices, probability, chance):
    for row in rows:
        for column in columns:
            if chance.random() < probability:
                row[column] = chance.choice(choices)


def _get_columns_of_type(schema, data_type):
    return [field.name for field in schema if field.type == data_type]


def _corrupt_export(rows, schema, chance):
    _inject_values(
        rows,
        _get_columns_of_type(schema, pa.float64()),
        EDGE_CASE_DOUBLES,
        0.02,
        chance,
    )
    _inject_values(
        rows,
        ["x4h_faces", "awr_novalgin_mg", "abweichung"],
        EDGE_CASE_NUMERIC_STRINGS,
        0.4,
        chance,
    )
    _inject_values(rows, ["pseudonym"], ["", " ", "NA", "0"], 0.05, chance)
    for row in rows[::3]:
        row.update(pseudonym=None, datum=None)
    return rows


def _corrupt_code_book(rows, schema, chance):
    invalid_labels = ["x4h_faces", "nr", "Fieber"]
    return rows + [
        {"column_label": name, "code_value": 1.0, "code_text": "?"}
        for name in invalid_labels
    ]


def _corrupt_sheets(rows, schema, chance):
    _inject_values(rows, MEASURES, EDGE_CASE_NUMERIC_STRINGS, 0.01, chance)
    _inject_values(rows, ["time_code"], EDGE_CASE_TIME_CODES, 0.05, chance)
    _inject_values(
        rows, ["real_id", "pseudo_id"], [None, "", "  ", "\t", "é", "é"], 0.2, chance
    )
    third = len(rows) // 3
    for i, row in enumerate(rows[:third]):
        row.update(file_name="one long file", row_no=(i - 50) * 100_003)
        if i % 400 < 250:
            row.update(real_id=None, pseudo_id=None)
    for row in rows[third : 2 * third]:
        row["pseudo_id"] = "K00000000"
    rows[-1]["saved_at"] = datetime.datetime(2022, 3, 1)
    return rows


def _corrupt_uploads(rows, schema, chance):
    saved_at = datetime.datetime(2030, 1, 1)
    for row in rows[::3]:
        row.update(file_name="one long file", saved_at=saved_at)
    for i, text in enumerate(EDGE_CASE_TEXTS, start=1):
        rows.append(
            dict(zip(schema.names, [-i, f"odd {i}", saved_at, text], strict=True))
        )
    return rows + rows[::4]


def _corrupt_reports(rows, schema, chance):
    _inject_values(rows, ["month_current"], EDGE_CASE_DOUBLES[:-1], 0.03, chance)
    _inject_values(
        rows,
        ["report_year", "report_month"],
        [*EDGE_CASE_INTEGERS, 1899, 1900],
        0.03,
        chance,
    )
    _inject_values(rows, ["material"], EDGE_CASE_MATERIALS, 0.05, chance)
    return rows + [rows[0]] * (len(rows) // 2)


def _corrupt_cases(rows, schema, chance):
    _inject_values(
        rows, _get_columns_of_type(schema, pa.int32()), EDGE_CASE_INTEGERS, 0.03, chance
    )
    for row in rows:
        row["nachblutung"] = None
    return rows


def _corrupt_details(rows, schema, chance):
    key_columns = [
        name for name in ("case_id", "day_no", "slot") if name in schema.names
    ]
    int_columns = [
        name
        for name in _get_columns_of_type(schema, pa.int32())
        if name not in key_columns
    ]
    _inject_values(rows, int_columns, EDGE_CASE_INTEGERS, 0.03, chance)
    _inject_values(
        rows,
        _get_columns_of_type(schema, pa.float64()),
        EDGE_CASE_DOUBLES,
        0.05,
        chance,
    )
    _inject_values(
        rows,
        _get_columns_of_type(schema, pa.string()),
        ["KUSS", "FACES", "other/1"],
        0.01,
        chance,
    )
    for row in rows:
        if row["case_id"] % 3 == 0:
            row.update(case_id=3, day_no=row["day_no"] + 2 * (row["case_id"] - 30))
    deduplicated = list(
        {tuple(row[key] for key in key_columns): row for row in rows}.values()
    )
    return deduplicated + [deduplicated[0]] * (len(deduplicated) // 2)
