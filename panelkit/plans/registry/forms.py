"""Deduplicate submitted forms to the latest per case and extract the case attributes."""

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelkit.functions.keys import composite_key
from panelkit.functions.numbers import parse_double, to_int
from panelkit.operators.columns import transform_columns, cast_columns, rename
from panelkit.operators.filters import latest_per_key
from panelkit.operators.profile import LABEL_COLUMN, count_missing, rank_columns
from panelkit.operators.prune import empty_share_below, prune_columns
from panelkit.plans.registry.export import (
    ANALYSED_COLUMNS,
    ATTRIBUTES,
    NUMERIC_STRING_COLUMNS,
)

# The study drops an attribute that is null or 0 in at least 125 of 158 cases.
EMPTY_ATTRIBUTE_THRESHOLD = Fraction(125, 158)


def add_case_id(export: DataFrame) -> DataFrame:
    """Prepend ``id``, a composite key of the patient pseudonym and the operation date."""
    return export.select(composite_key(["pseudonym", "datum"]).alias("id"), "*")


def parse_numeric_strings(forms: DataFrame) -> DataFrame:
    """Parse the numeric columns stored as strings into doubles."""
    return transform_columns(
        forms, set(NUMERIC_STRING_COLUMNS) & set(forms.columns), parse_double
    )


def get_latest_forms(
    export: DataFrame, columns: Iterable[str] = ANALYSED_COLUMNS
) -> DataFrame:
    """Return the latest form for each case.

    The result includes ``id``, ``nr``, ``n_forms``, ``weight`` (integer kg) and ``columns``. A
    resubmitted form is a correction, so it replaces earlier ones entirely, even where it has nulls.
    """
    required = dict.fromkeys(["id", "nr", "gewicht", *columns])
    latest = latest_per_key(
        add_case_id(export).selectExpr(*required), ["id"], ["nr"], "n_forms"
    )
    return parse_numeric_strings(latest).withColumn("weight", to_int("gewicht"))


def case_attributes(forms: DataFrame) -> DataFrame:
    """Return the case attributes, cast to integers and renamed, with sparse ones dropped."""
    keep_if = empty_share_below(EMPTY_ATTRIBUTE_THRESHOLD)
    return prune_columns(_select_attributes(forms), keep_if, always=["id"])


def profile_attribute_sparsity(forms: DataFrame) -> DataFrame:
    """Rank attributes by null-or-zero count, sparsest first, and flag those that are retained."""
    counts = count_missing(_select_attributes(forms).drop("id"))
    return rank_columns(counts, "n_null_or_zero").select(
        col(LABEL_COLUMN).alias("attribute"),
        "n_null_or_zero",
        "place",
        empty_share_below(EMPTY_ATTRIBUTE_THRESHOLD).alias("kept"),
    )


def _select_attributes(forms: DataFrame) -> DataFrame:
    return rename(
        cast_columns(forms.select("id", *ATTRIBUTES), ATTRIBUTES, "int"), ATTRIBUTES
    )
