"""Tables for the data quality and distribution report.

``parsed_df`` holds the parsed sheet rows, and ``scores`` is the scores-by-sequence table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from panelkit.functions.missing import trim_to_null
from panelkit.functions.numbers import percent
from panelkit.functions.rowwise import row_max, row_sum
from panelkit.operators.columns import rename
from panelkit.operators.counts import (
    count_by,
    entity_count_frequencies,
    count_where,
    value_distribution,
    count_rows_and_entities,
)
from panelkit.operators.filters import filter_partially_null
from panelkit.operators.profile import (
    LABEL_COLUMN,
    count_missing,
    profile_numeric,
    rank_columns,
    value_domain,
)
from panelkit.operators.ranking import top_n_per_group
from panelkit.operators.reshape import union_by_name, union_with_source, pivot_longer
from panelkit.plans.sheets.cells import (
    CHILD_ID,
    ITEMS,
    MEASURES,
    PAIN_SCORES,
    SIGNS,
    has_identifiers,
)
from panelkit.plans.sheets.scores import with_sum_of_scales
from panelkit.session import run_concurrently

INSPECTION_ROW_LIMIT = 20


def missing_share(parsed_df: DataFrame) -> DataFrame:
    """Rank measures by null rate (not available or unparseable), highest first."""
    counts = count_missing(parsed_df.where(has_identifiers()), MEASURES).select(
        col(LABEL_COLUMN).alias("measure"), "n_rows", "n_null"
    )
    return rank_columns(
        counts.withColumn("pct_null", percent("n_null", "n_rows")), "n_null"
    )


def numeric_profile(parsed_df: DataFrame, scores: DataFrame) -> DataFrame:
    """Profile every measure as imported, and the signs on rows that have a KUSS score."""
    imported_profile, signs_profile = run_concurrently(
        parsed_df.sparkSession,
        lambda: profile_numeric(parsed_df.where(has_identifiers()), MEASURES),
        lambda: profile_numeric(scores.where("kuss IS NOT NULL"), SIGNS),
    )
    profiles = union_with_source(
        {"imported": imported_profile, "kuss_known": signs_profile}, "population"
    )
    return rename(profiles, {LABEL_COLUMN: "measure"})


def item_domain(parsed_df: DataFrame) -> DataFrame:
    """List the distinct values of the yes/no items. Anything but 0, 1 or null is an entry error."""
    domain = value_domain(parsed_df.where(has_identifiers()), ITEMS)
    return rename(domain, {"value": "item_value", "n_columns": "n_items"})


def partly_missing_items(parsed_df: DataFrame) -> DataFrame:
    """Find questionnaires where some, but not all, items are null."""
    incomplete_df = filter_partially_null(parsed_df.where(has_identifiers()), ITEMS)
    return incomplete_df.select(
        "file_name", "row_no", CHILD_ID, "n_missing", "missing_items"
    )


def audit_kuss_totals(parsed_df: DataFrame) -> DataFrame:
    """Count rows and children by recorded KUSS total, sum of signs and reconciled total."""
    totals = [
        col("kuss").alias("recorded"),
        row_sum(SIGNS, nulls="propagate").alias("sign_sum"),
    ]
    return (
        parsed_df.where(has_identifiers())
        .select(CHILD_ID, *totals)
        .groupBy(
            "recorded", "sign_sum", row_max("recorded", "sign_sum").alias("reconciled")
        )
        .agg(count("*").alias("n_rows"), count_distinct(CHILD_ID).alias("n_children"))
    )


def score_shares(scores: DataFrame) -> DataFrame:
    """Compute the KUSS and PPMD distributions, with missing scores as their own category."""
    long_df = pivot_longer(scores, [], ["kuss", "ppmd"], "measure", "score")
    return rename(
        value_distribution(long_df, "score", by=["measure"]), {"label": "score_label"}
    )


def child_count_frequencies(scores: DataFrame) -> DataFrame:
    """Compute the frequency distributions of observation and intervention counts per child."""
    conditions = {"observations": lit(True), "interventions": col("interv") == 1}
    frequencies = entity_count_frequencies(scores, [CHILD_ID], conditions)
    return rename(
        frequencies, {"n_per_entity": "n_per_child", "n_entities": "n_children"}
    )


def first_pain_free_rows(scores: DataFrame) -> DataFrame:
    """Return the first pain-free observations per intervention status, for manual review."""
    pain_free_df = with_sum_of_scales(scores).where("sum_scales < 1")
    first_rows = top_n_per_group(
        pain_free_df, ["interv"], ["file_name", "seq"], INSPECTION_ROW_LIMIT
    )
    return first_rows.select(
        "interv", "place", "file_name", "seq", CHILD_ID, *PAIN_SCORES, "sum_scales"
    )


def score_counts(scores: DataFrame) -> DataFrame:
    """Count observations by pain score, intervention status and value, including nulls."""
    long_df = pivot_longer(scores, ["interv"], PAIN_SCORES, "measure", "score")
    return count_by(long_df, ["measure", "interv", "score"])


def find_children_on_both_scales(scores: DataFrame) -> DataFrame:
    """Find children with both a KUSS and a FACES rating, which violates the study protocol."""
    has_kuss = col("kuss").isNotNull()
    has_faces = col("faces").isNotNull()
    conditions = {
        "n_kuss": has_kuss,
        "n_faces": has_faces,
        "n_both": has_kuss & has_faces,
    }
    return (
        count_where(scores, [CHILD_ID, "file_name"], conditions)
        .groupBy(CHILD_ID)
        .agg(
            *[F.sum(name).alias(name) for name in conditions],
            count("*").alias("n_files")
        )
        .where("n_kuss > 0 AND n_faces > 0")
    )


def headline_metrics(scores: DataFrame) -> DataFrame:
    """Return a single row of observation, child and intervention counts."""
    conditions = {
        "any": lit(True),
        "treated": col("interv") == 1,
        "untreated": col("interv") == 0,
        "positive": col("sum_scales") > 0,
    }
    return count_rows_and_entities(
        with_sum_of_scales(scores), [CHILD_ID], conditions
    ).selectExpr(
        "any_rows AS n_observations",
        "treated_rows AS n_with",
        "untreated_rows AS n_without",
        "any_rows - treated_rows - untreated_rows AS n_other",
        "any_entities AS n_children",
        "treated_entities AS n_children_treated",
        "positive_rows AS n_positive",
    )


def source_coverage(export: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Count each child's registry forms and bedside sheets, and label the sources it appears in."""
    forms = export.select(
        trim_to_null("pseudonym").alias("child"), lit(1).alias("n_forms")
    )
    file_row_counts = count_by(
        sheet_rows.withColumn("child", trim_to_null(CHILD_ID)), ["child", "file_name"]
    )
    return (
        union_by_name([forms, file_row_counts])
        .where("child IS NOT NULL")
        .groupBy("child")
        .agg(
            expr("count(n_forms) AS n_forms"),
            expr("coalesce(sum(n_rows), 0) AS n_sheet_rows"),
            expr("count(file_name) AS n_files"),
        )
        .withColumn(
            "found_in",
            expr("IF(n_files = 0, 'survey', IF(n_forms = 0, 'sheets', 'both'))"),
        )
    )
