"""Build the two longitudinal score tables, indexed by time code or by row order."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, when

from panelkit.functions.keys import decode_slot, replace_first
from panelkit.functions.numbers import clip_upper
from panelkit.functions.rowwise import composite_score, reconcile_total, row_sum
from panelkit.functions.syntax import array_sql
from panelkit.operators.columns import transform_columns, columns_except
from panelkit.operators.filters import exclude_where, filter_row_sum
from panelkit.operators.impute import fill_partially_null, nullify_where
from panelkit.operators.ordered import fill_down_up, add_row_number
from panelkit.plans.sheets.cells import (
    CELL_COLUMNS,
    IDENTIFIERS,
    ITEMS,
    MEASURES,
    PAIN_SCORES,
    SIGNS,
    has_identifiers,
)

TIME_COLUMNS = ("day_no", "slot", "time_axis")
SUM_COLUMNS = ("ppmd", "kuss_sum", "weighted_score")

# Time codes have the format 'D<day><slot>'; 'postOP' is the recovery room (day 0, slot 1).
TIME_CODE_SPELLINGS = {"D": "", "postOP": "01"}

# Index of the first observation on either time axis. PPMD is not rated in the recovery room.
RECOVERY_ROOM = 1

# Cutoff for the analysis, since later interventions are rare.
LAST_TIME_AXIS = 14

# Weights that normalise the three scales to a common range of 0 to 10.
SCORE_WEIGHTS = {"kuss": 1, "faces": 1, "ppmd": Fraction(2, 3)}


def build_scored_observations(parsed_df: DataFrame) -> DataFrame:
    """Return deduplicated, scored observations on the time axis, before exclusions are applied.

    Identifiers often appear on only one row of a file, so they are forward- and back-filled.
    Rows without any entry are dropped and do not contribute identifiers to the fill.
    """
    has_entry = row_sum(MEASURES, nulls="zero") > 0
    df = nullify_where(
        parsed_df.withColumn("_entered", has_entry), IDENTIFIERS, ~col("_entered")
    )
    df = _with_scores(
        _with_time_columns(transform_columns(df, ITEMS, clip_upper))
    ).withColumns(
        {
            "_usable": col("_entered")
            & has_entry
            & (col("time_axis") <= LAST_TIME_AXIS),
            # Pack the measures into one array for both shuffles; it is half the size of 23 columns.
            "_measures": expr(array_sql(MEASURES)),
        }
    )
    measure_exprs = [
        f"get(_measures, {index}) AS {name}" for index, name in enumerate(MEASURES)
    ]
    # Filter only after the fill. An earlier filter would be pushed down into the scan,
    # causing every cell to be parsed twice.
    return (
        fill_down_up(df, IDENTIFIERS, by=["file_name"], order=["row_no"])
        .where("_usable")
        .selectExpr(*IDENTIFIERS, *TIME_COLUMNS, "_measures", *SUM_COLUMNS)
        .distinct()
        .selectExpr(*IDENTIFIERS, *TIME_COLUMNS, *measure_exprs, *SUM_COLUMNS)
    )


def get_exclusion_conditions() -> dict[str, Column]:
    """Return the conditions for excluding uninformative observations, keyed by reason."""
    return {
        "intervention_without_pain": expr("interv = 1 AND weighted_score = 0"),
        "no_score": expr(" AND ".join(f"{score} IS NULL" for score in PAIN_SCORES)),
    }


def scores_by_slot(parsed_df: DataFrame) -> DataFrame:
    """Return the scored observations for the intervention analysis, with exclusions applied."""
    observations_df = build_scored_observations(parsed_df)
    for condition in get_exclusion_conditions().values():
        observations_df = exclude_where(observations_df, condition)
    return observations_df


def get_excluded_observations(parsed_df: DataFrame) -> DataFrame:
    """Return the observations excluded by :func:`scores_by_slot`, once per ``reason``."""
    reasons = [
        when(condition, reason)
        for reason, condition in get_exclusion_conditions().items()
    ]
    output_columns = [
        *IDENTIFIERS,
        "time_axis",
        *PAIN_SCORES,
        "weighted_score",
        "interv",
    ]
    exploded_df = build_scored_observations(parsed_df).select(
        *output_columns, explode(array(*reasons)).alias("reason")
    )
    return exploded_df.where("reason IS NOT NULL")


def scores_by_sequence(parsed_df: DataFrame) -> DataFrame:
    """Return corrected scores for rows with identifiers, numbered by ``seq`` within each file.

    KUSS is at least the sum of its sign scores. Items are capped at 1 (yes), and missing items in a
    partially completed questionnaire count as no. Extra columns in ``parsed_df`` are passed through.
    """
    df = parsed_df.where(has_identifiers()).withColumn(
        "kuss", reconcile_total("kuss", SIGNS)
    )
    df = nullify_where(df, SIGNS, col("kuss").isNull())
    df = fill_partially_null(transform_columns(df, ITEMS, clip_upper), ITEMS)
    df = df.withColumn("ppmd", row_sum(ITEMS, nulls="propagate"))
    df = add_row_number(df, by=["file_name"], order=["row_no"])
    passthrough_columns = columns_except(
        parsed_df, ["file_name", "row_no", *CELL_COLUMNS]
    )
    return nullify_where(df, [*ITEMS, "ppmd"], col("seq") == RECOVERY_ROOM).selectExpr(
        "file_name",
        "int(seq) AS seq",
        *IDENTIFIERS,
        *MEASURES,
        "ppmd",
        *passthrough_columns,
    )


def with_sum_of_scales(scores_df: DataFrame) -> DataFrame:
    """Add ``sum_scales``, the sum of the three pain scores; a positive value indicates pain."""
    return scores_df.withColumn("sum_scales", row_sum(PAIN_SCORES, nulls="zero"))


def positive_subset(scores_df: DataFrame) -> DataFrame:
    """Keep the observations with a positive pain score and add ``sum_scales``."""
    return with_sum_of_scales(filter_row_sum(scores_df, PAIN_SCORES))


def _with_time_columns(df: DataFrame) -> DataFrame:
    normalised_df = df.withColumn(
        "time_code", replace_first("time_code", TIME_CODE_SPELLINGS)
    )
    return normalised_df.withColumns(
        dict(zip(TIME_COLUMNS, decode_slot("time_code"), strict=True))
    )


def _with_scores(df: DataFrame) -> DataFrame:
    """Add score totals. Recovery room PPMD is nulled but still counts in the weighted score."""
    totals_df = df.withColumns({"ppmd": row_sum(ITEMS), "kuss_sum": row_sum(SIGNS)})
    scored_df = totals_df.withColumn("weighted_score", composite_score(SCORE_WEIGHTS))
    return nullify_where(scored_df, ["ppmd"], col("time_axis") == RECOVERY_ROOM)
