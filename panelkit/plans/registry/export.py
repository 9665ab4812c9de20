"""Schema and column mappings for the registry export. Misspelt names match the source data."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from panelkit.sources.tables import read_table, build_schema

# Case attributes, mapped from export column name to analysis column name.
ATTRIBUTES = {
    "alter_monate": "age_in_months",
    "geschlecht": "gender",
    "gewicht": "weight",
    "groesse_cm": "groesse_cm",
    "op_art": "op_art",
    "op_dauer_min": "op_dauer_min",
    "anz_der_umstechungen": "umstechungen",
    "dipi_0nein_1ja": "dipidolor_01",
    "haufigkeit_der_dipigabe": "sum_dipigabe",
    "indikation_fur_dipi_aber_nicht_erhalten": "indikation_aber_nicht",
    "fa_assistenzarzt": "fa_assistenzarzt",
    "fieber": "fieber",
    "nachblutung": "nachblutung",
    "entlassungtag_post_op": "entlassungtag",
}

# The column prefix for each (day_no, slot): the recovery room, 4 and 8 hours after the operation,
# then morning, midday and evening of the next two days.
SLOT_PREFIXES = {
    (0, 0): "awr",
    (0, 1): "x4h",
    (0, 2): "x8h",
    (1, 0): "x1_tag_mo",
    (1, 1): "x1_tag_mi",
    (1, 2): "x1_tag_a",
    (2, 0): "x2_tag_mo",
    (2, 1): "x2_tag_mi",
    (2, 2): "x2_tag_a",
}

# Column suffixes mapped to (measure, reading). The second reading is taken 15 minutes later.
RECOVERY_ROOM_SUFFIXES = {
    "kuss": ("kuss", "first"),
    "kuss_15": ("kuss", "second"),
    "faces": ("faces", "first"),
    "faces_15": ("faces", "second"),
    "dipi_mg_nach_score2": ("dipi_mg", "first"),
    "dipi_mg_pflege": ("dipi_mg", "first"),
    "15_dipi_mg": ("dipi_mg", "second"),
    "dipi_1ja": ("dipi_given", "first"),
    "15_dipi_1ja": ("dipi_given", "second"),
}
WARD_SUFFIXES = {
    "kuss": ("kuss", "first"),
    "15_kuss": ("kuss", "second"),
    "faces": ("faces", "first"),
    "15_faces": ("faces", "second"),
    "ppmd": ("ppmd", "first"),
    "dipi_mg": ("dipi_mg", "first"),
    "15_dipi_mg": ("dipi_mg", "second"),
    "dipi_gabe_ja_nein": ("dipi_given", "first"),
    "15_dipi_gabe_ja_nein": ("dipi_given", "second"),
}

# Dose columns by day and painkiller. Columns in the same inner list record the same dose.
DRUG_DOSES = {
    0: {
        "metamizol": [
            ["awr_metamizol_mg", "awr_novalgin_mg", "novalgin_perioperativ_ja1"],
            ["op_tag_station_novalgin_mg"],
        ],
        "paracetamol": [["op_tag_paractamol_mg"]],
        "ibuprofen": [["op_tag_ibu_mg"]],
    },
    1: {
        "metamizol": [["novalgin_tag_1_mg", "x1_tag_novalgin_mg"]],
        "paracetamol": [["x1_tag_paracetamol_mg"]],
        "ibuprofen": [["x1_tag_ibu_mg"]],
    },
    2: {
        "metamizol": [["x2_tag_novalgin_mg"]],
        "paracetamol": [["x2_tag_paracetamol_mg"]],
        "ibuprofen": [["x2_tag_ibu_mg"]],
    },
}

# Oral intake (ml), infusion (ml), vomiting episodes and anti-emetic doses per day.
FLUID_MEASURES = ("trinkmenge", "infusion", "erbrechen", "vomex")
FLUID_COLUMNS = {
    0: ("op_tag_trinkmennge_ml", "op_tag_infusion_ml", "erbrechen_op", "vome"),
    1: ("x1_tag_trinkmenge_ml", "x1_tag_infusion_ml", "erbrechen_1", "vome1"),
    2: ("x2_tag_trinkmenge_ml", "x2_tag_infusion_ml", "erbrechen_2_uhrzeit", "vome2"),
}

# Numeric columns that the export stores as strings.
NUMERIC_STRING_COLUMNS = ("x4h_faces", "awr_novalgin_mg")


class SlotCell(NamedTuple):
    """A column that holds one reading of one measure in one time slot."""

    source_column: str
    day_no: int
    slot: int
    reading: str
    measure: str


def _iter_slot_cells() -> Iterator[SlotCell]:
    for (day_no, slot), prefix in SLOT_PREFIXES.items():
        suffixes = RECOVERY_ROOM_SUFFIXES if prefix == "awr" else WARD_SUFFIXES
        for suffix, (measure, reading) in suffixes.items():
            yield SlotCell(f"{prefix}_{suffix}", day_no, slot, reading, measure)


SLOT_CELLS = tuple(_iter_slot_cells())
DRUG_SOURCE_COLUMNS = tuple(
    column
    for drugs in DRUG_DOSES.values()
    for doses in drugs.values()
    for equivalent_columns in doses
    for column in equivalent_columns
)
FLUID_SOURCE_COLUMNS = tuple(
    column for columns in FLUID_COLUMNS.values() for column in columns
)
ANALYSED_COLUMNS = (
    *ATTRIBUTES,
    *(cell.source_column for cell in SLOT_CELLS),
    *DRUG_SOURCE_COLUMNS,
    *FLUID_SOURCE_COLUMNS,
)

# Columns excluded from the analyses: later days, a third reading, a parent's score and notes.
OTHER_NUMERIC_COLUMNS = (
    "awr_kuss_1515",
    "x1_tag_faces_elternteil",
    *(
        f"x{day}_tag_{name}"
        for day in (4, 5)
        for name in ("kuss", "faces", "dipi_mg", "ibu_mg")
    ),
    "novalgin_perioperativ_mg",
    "x1_tag_voltaren_mg",
    "nw_zeit",
)

EXPORT_SCHEMA = build_schema(
    {"nr": LongType(), "pseudonym": StringType(), "datum": DateType()}
    | dict.fromkeys([*ANALYSED_COLUMNS, *OTHER_NUMERIC_COLUMNS], DoubleType())
    | dict.fromkeys([*NUMERIC_STRING_COLUMNS, "abweichung"], StringType())
)
CODE_BOOK_SCHEMA = build_schema(
    {
        "column_label": StringType(),
        "code_value": DoubleType(),
        "code_text": StringType(),
    }
)


def slot_columns(*measures: str) -> list[str]:
    """Return the source columns for the given measures across all slots and readings."""
    return [cell.source_column for cell in SLOT_CELLS if cell.measure in measures]


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the export, raising an error that names any missing or wrongly typed column."""
    return read_table(spark, path, EXPORT_SCHEMA)
