"""Schemas and readers for the five long-format cohort tables.

``cases`` has one row per case. In the other tables, rows with the same key are duplicates and are
counted once.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType

from panelkit.operators.columns import cast_columns
from panelkit.operators.joins import merge_panels
from panelkit.sources.tables import read_table, build_schema, table_path

CASE = "case_id"
DAY = "day_no"
SLOT = "slot"
SCALE = "pain_scale"

# The postoperative days and time slots that are pivoted into columns.
STUDY_DAYS = (0, 1, 2)
DAY_SLOTS = (0, 1, 2)

ATTRIBUTES = (
    "age_in_months",
    "gender",
    "weight",
    "height_cm",
    "op_minutes",
    "fieber",
    "nachblutung",
    "entlassungtag",
    "dipidolor_01",
    "sum_dipigabe",
    "indikation_aber_nicht",
)
FIRST_READINGS = ("kuss", "faces", "ppmd")
SCORES = ("kuss", "kuss_repeat", "faces", "faces_repeat", "ppmd")
DOSES = ("dipi", "dipi_repeat")
DRUGS = ("metamizol", "paracetamol", "ibuprofen")
FLUIDS = ("trinkmenge", "infusion", "total_fluids")
NAUSEA = ("erbrechen", "vomex")


def _integer_fields(names: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, IntegerType())


COLUMNS = {
    "cases": _integer_fields(ATTRIBUTES),
    "scores": _integer_fields([DAY, SLOT])
    | {SCALE: StringType()}
    | _integer_fields(SCORES),
    "doses": _integer_fields([DAY, SLOT, *DOSES]),
    "drugs": _integer_fields([DAY, *DRUGS]),
    "fluids": _integer_fields([DAY])
    | dict.fromkeys(FLUIDS, DoubleType())
    | _integer_fields(NAUSEA),
}
SCHEMAS = {
    name: build_schema({CASE: LongType()} | columns)
    for name, columns in COLUMNS.items()
}


class Cohort(NamedTuple):
    """The input tables for the cohort analyses.

    ``slots`` comes from :func:`merge_scores_and_doses` and ``days`` from
    :func:`merge_drugs_and_fluids`. A feature value whose integer part overflows the
    ``whole_range`` type becomes null.
    """

    cases: DataFrame | None
    slots: DataFrame
    days: DataFrame
    whole_range: str = "bigint"

    def truncated(self, table: DataFrame, features: list[str]) -> DataFrame:
        """Return ``table`` with its ``features`` truncated toward zero."""
        return cast_columns(
            cast_columns(table, features, self.whole_range), features, "bigint"
        )


def merge_scores_and_doses(scores: DataFrame, doses: DataFrame) -> DataFrame:
    """Left join deduplicated scores to doses by slot; ``in_doses`` flags a matching dose row."""
    return merge_panels({"scores": scores, "doses": doses}).where("in_scores")


def merge_drugs_and_fluids(drugs: DataFrame, fluids: DataFrame) -> DataFrame:
    """Full outer join drugs and fluids into one row per case and day."""
    return merge_panels({"drugs": drugs, "fluids": fluids})


def read_cohort_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``cohort_{name}.parquet`` and validate its schema."""
    schema = SCHEMAS[name]
    table = read_table(spark, table_path(data_dir, f"cohort_{name}"), schema)
    return table.selectExpr(*schema.names)


def read_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores and doses and combine them with :func:`merge_scores_and_doses`."""
    return merge_scores_and_doses(
        *[read_cohort_table(spark, data_dir, name) for name in ("scores", "doses")]
    )


def read_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the drugs and fluids and combine them with :func:`merge_drugs_and_fluids`."""
    return merge_drugs_and_fluids(
        *[read_cohort_table(spark, data_dir, name) for name in ("drugs", "fluids")]
    )


def read_cohort(spark: SparkSession, data_dir: str, with_cases: bool = True) -> Cohort:
    """Read all five tables, or only the four detail tables if ``with_cases`` is false."""
    cases = read_cohort_table(spark, data_dir, "cases") if with_cases else None
    return Cohort(cases, read_slots(spark, data_dir), read_days(spark, data_dir))
