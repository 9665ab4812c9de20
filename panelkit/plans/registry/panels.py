"""Long-format case tables. Each case's values come from one form, so no shuffle is needed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from panelkit.functions.missing import if_else, replace_na
from panelkit.functions.numbers import per_unit, to_int
from panelkit.functions.rowwise import difference, dominant_measure, row_max, row_sum
from panelkit.operators.prune import non_null_count_above, split_and_prune
from panelkit.operators.reshape import pivot_longer_sets
from panelkit.operators.tidy import unpivot_column_range
from panelkit.plans.registry.export import (
    DRUG_DOSES,
    FLUID_COLUMNS,
    FLUID_MEASURES,
    SLOT_CELLS,
    SLOT_PREFIXES,
    SlotCell,
    slot_columns,
)
from panelkit.plans.registry.forms import parse_numeric_strings

MICROGRAMS_PER_MILLIGRAM = 1000
PAIN_SCALES = ("KUSS", "FACES")
PANEL_KEYS = ("id", "day_no", "slot", "pain_scale")

# A score column with at most this many non-null values for a scale is treated as data entry noise.
SPARSE_SCORE_THRESHOLD = 10

# The export's first and last fluid columns, and a day_category[_unit] name for each in that range.
FLUID_BLOCK = ("op_tag_trinkmennge_ml", "vome2")
FLUID_BLOCK_NAMES = (
    *(
        f"{day}_{fluid}_ml"
        for day in FLUID_COLUMNS
        for fluid in ("trinkmenge", "infusion")
    ),
    *(f"{day}_{event}" for event in ("erbrechen", "vomex") for day in FLUID_COLUMNS),
)

# Per-day mappings from measure name to source column.
_DRUG_SETS = {
    (day,): {drug: f"{drug}_{day}" for drug in DRUG_DOSES[day]} for day in DRUG_DOSES
}
_FLUID_SETS = {
    (day,): dict(zip(FLUID_MEASURES, FLUID_COLUMNS[day], strict=True))
    for day in FLUID_COLUMNS
}


def unpivot_measures(export: DataFrame) -> DataFrame:
    """Unpivot to one row per form and slot column, with the fields encoded in the column name."""
    column_sets = {cell: {"cell_value": cell.source_column} for cell in SLOT_CELLS}
    return pivot_longer_sets(
        parse_numeric_strings(export), ["nr"], SlotCell._fields, column_sets
    )


def unpivot_fluids(export: DataFrame) -> DataFrame:
    """Unpivot the fluid columns by day, category and unit, skipping forms with no fluid entries."""
    keys = ["day_no", "category", "unit"]
    long_df = unpivot_column_range(
        export, ["nr"], *FLUID_BLOCK, FLUID_BLOCK_NAMES, keys, default="count"
    )
    return long_df.withColumn("day_no", to_int("day_no"))


def build_dose_panel(forms: DataFrame) -> DataFrame:
    """Build nine rows per case with ``dipi`` (first opioid dose in µg/kg) and ``dipi_repeat``.

    A dose counts as given if its amount is positive. An amount of 0 falls back to the yes/no
    column, and a null amount means unknown.
    """
    slots = _unpivot_slots(
        forms,
        ["id", "weight"],
        {
            "first_mg": ("dipi_mg", "first"),
            "second_mg": ("dipi_mg", "second"),
            "first_given": ("dipi_given", "first"),
            "second_given": ("dipi_given", "second"),
        },
    )
    amounts = {
        dose: to_int(per_unit(f"{dose}_mg", "weight", MICROGRAMS_PER_MILLIGRAM))
        for dose in ("first", "second")
    }
    given_flags = {
        dose: if_else(amounts[dose] > 0, 1, to_int(f"{dose}_given")) for dose in amounts
    }
    return slots.withColumns(given_flags).select(
        "id",
        "day_no",
        "slot",
        amounts["first"].alias("dipi"),
        (row_sum(list(given_flags)) > 1).cast("int").alias("dipi_repeat"),
    )


def build_score_panel(forms: DataFrame) -> DataFrame:
    """Build nine rows per case with first readings, changes at the second, and the pain scale.

    The export does not record a child's scale, so it is inferred as the one whose readings vary.
    """
    pain_scale = dominant_measure(
        {scale: slot_columns(scale.lower()) for scale in PAIN_SCALES}
    )
    slots = _unpivot_slots(
        forms.withColumn("pain_scale", pain_scale),
        ["id", "pain_scale"],
        {
            "kuss": ("kuss", "first"),
            "kuss_second": ("kuss", "second"),
            "faces": ("faces", "first"),
            "faces_second": ("faces", "second"),
            "ppmd": ("ppmd", "first"),
        },
    )
    return slots.select(
        *PANEL_KEYS,
        "kuss",
        difference("kuss", "kuss_second").alias("kuss_repeat"),
        "faces",
        difference("faces", "faces_second").alias("faces_repeat"),
        "ppmd",
    )


def split_scores_by_scale(panel: DataFrame) -> dict[str, DataFrame]:
    """Split the score panel by pain scale and drop sparse score columns from each table."""
    tables = split_and_prune(
        panel, "pain_scale", non_null_count_above(SPARSE_SCORE_THRESHOLD), PANEL_KEYS
    )
    empty_df = panel.select(*PANEL_KEYS).limit(0)
    return {scale: tables.get(scale, empty_df) for scale in PAIN_SCALES}


def build_daily_drugs(forms: DataFrame) -> DataFrame:
    """Build three rows per case with each analgesic's daily total in whole mg/kg (0 if unknown)."""
    return pivot_longer_sets(_add_drug_totals(forms), ["id"], ["day_no"], _DRUG_SETS)


def build_daily_fluids(forms: DataFrame) -> DataFrame:
    """Build three rows per case with fluids in ml/kg. Vomiting and anti-emetics default to 0."""
    daily_df = pivot_longer_sets(forms, ["id", "weight"], ["day_no"], _FLUID_SETS)
    return daily_df.select("id", "day_no", *_fluid_expressions())


def build_daily_drugs_and_fluids(forms: DataFrame) -> DataFrame:
    """Build the columns of :func:`build_daily_drugs` and :func:`build_daily_fluids` with no join."""
    column_sets = {day: drugs | _FLUID_SETS[day] for day, drugs in _DRUG_SETS.items()}
    daily_df = pivot_longer_sets(
        _add_drug_totals(forms), ["id", "weight"], ["day_no"], column_sets
    )
    return daily_df.select("id", "day_no", *DRUG_DOSES[0], *_fluid_expressions())


def _add_drug_totals(forms: DataFrame) -> DataFrame:
    return forms.withColumns(
        {
            _DRUG_SETS[day,][drug]: sum(
                map(_truncated_mg_per_kg, doses), lit(0).cast("bigint")
            )
            for day, drugs in DRUG_DOSES.items()
            for drug, doses in drugs.items()
        }
    )


def _fluid_expressions() -> list[Column]:
    oral_intake, infusion = (
        per_unit(to_int(name), "weight") for name in ("trinkmenge", "infusion")
    )
    return [
        oral_intake.alias("trinkmenge"),
        infusion.alias("infusion"),
        (oral_intake + infusion).alias("total_fluids"),
        *[replace_na(to_int(name)).alias(name) for name in ("erbrechen", "vomex")],
    ]


def _truncated_mg_per_kg(synonyms: list[str]) -> Column:
    return replace_na(to_int(per_unit(row_max(*synonyms), "weight")))


def _unpivot_slots(
    forms: DataFrame, id_columns: list[str], readings: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Unpivot to one row per case and slot, with a named column per requested (measure, reading).

    If a reading has several source columns, their maximum is used.
    """
    column_sets = {day_slot: dict.fromkeys(readings) for day_slot in SLOT_PREFIXES}
    merged_columns = {}
    for day_slot, sources in column_sets.items():
        for name, reading in readings.items():
            columns = [
                cell.source_column
                for cell in SLOT_CELLS
                if (cell.day_no, cell.slot) == day_slot
                and (cell.measure, cell.reading) == reading
            ]
            if columns:
                sources[name] = columns[0]
            if len(columns) > 1:
                merged_columns[columns[0]] = row_max(*columns)
    return pivot_longer_sets(
        forms.withColumns(merged_columns), id_columns, ["day_no", "slot"], column_sets
    )
