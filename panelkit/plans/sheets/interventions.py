"""Analysis of pain scores against rescue opioid use. ``scores`` is the scores-by-slot table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from panelkit.functions.syntax import array_sql, sql_literal, struct_sql
from panelkit.models.logistic import fit_logit
from panelkit.operators import contrasts
from panelkit.operators.columns import rename
from panelkit.operators.counts import (
    compare_distribution,
    count_by,
    count_where,
    add_share_of_total,
)
from panelkit.operators.quantiles import QUARTILES, describe
from panelkit.operators.ranking import sample_per_group
from panelkit.operators.reshape import (
    union_with_source,
    create_label_table,
    pivot_longer,
)
from panelkit.operators.summaries import (
    DEFAULT_STATISTICS,
    Feature,
    statistic_features,
    summarise,
)
from panelkit.plans.sheets.cells import CHILD_ID, IDENTIFIERS, PAIN_SCORES
from panelkit.plans.sheets.scores import RECOVERY_ROOM
from panelkit.session import run_concurrently, materialise_as_parquet

SAMPLE_SEED = 1

# HyperLogLog sketches with 2^15 buckets estimate a distinct count with a standard error of 0.6%.
SKETCH_BITS = 15

DIFFERENCE_COLUMNS = {
    "min_score": "min_diff",
    "med_score": "med_diff",
    "max_score": "max_diff",
}


def score_distributions(scores: DataFrame) -> DataFrame:
    """Compute each pain score's distribution with and without an intervention, in whole percent.

    PPMD is limited to observations after the recovery room and to values seen without intervention.
    """
    long_df = _unpivot_scores(scores, "interv", "time_axis")
    distributions = compare_distribution(
        long_df.where(f"measure <> 'ppmd' OR time_axis > {RECOVERY_ROOM}"),
        "score",
        {"without_interv": col("interv") == 0, "with_interv": col("interv") == 1},
        by=["measure"],
        list_if=F.expr("measure <> 'ppmd' OR without_interv > 0"),
    )
    return rename(distributions, {"condition": "intervention"})


def contrast_summary(scores: DataFrame) -> DataFrame:
    """Summarise each pain score per child and condition, for children observed under both."""
    long_df = _unpivot_scores(scores, CHILD_ID, "interv")
    return contrasts.contrast_summary(
        long_df, ["measure", CHILD_ID], "interv", "score"
    ).selectExpr(
        "measure",
        CHILD_ID,
        "interv",
        "n_rows",
        "min AS min_score",
        "bigint(median) AS med_score",
        "max AS max_score",
    )


def contrast_differences(summary: DataFrame) -> DataFrame:
    """Compute each child's paired score differences (with intervention minus without)."""
    return contrasts.paired_differences(
        summary, ["measure", CHILD_ID], "interv", DIFFERENCE_COLUMNS
    )


def contrast_quartiles(summary: DataFrame) -> DataFrame:
    """Compute exact quartiles of the paired differences, weighting all children equally."""
    differences = contrast_differences(summary)
    long_df = pivot_longer(
        differences, ["measure"], list(DIFFERENCE_COLUMNS.values()), "difference"
    )
    stats = describe(long_df, ["measure", "difference"], "value")
    return stats.selectExpr("measure", "difference", "n_rows AS n_children", *QUARTILES)


def fit_intervention_logit(summary: DataFrame) -> DataFrame:
    """Fit a logistic regression of intervention on the child's median score, per pain score."""
    return fit_logit(summary, "interv", "med_score", category="measure", term="med")


def sample_one_row_per_child(scores: DataFrame, seed: int = SAMPLE_SEED) -> DataFrame:
    """Sample one random observation per child so that the rows are independent."""
    value_columns = ["faces", "kuss", "ppmd", "interv"]
    return sample_per_group(
        scores, [CHILD_ID], seed, value_columns, rows_are_distinct=True
    ).drop("draw")


def interventions_over_time(scores: DataFrame) -> DataFrame:
    """Count observations and interventions at each time point."""
    conditions = {"n_rows": lit(True), "n_interventions": col("interv") == 1}
    counts = count_where(scores, ["time_axis"], conditions)
    return add_share_of_total(
        counts, "n_interventions", name="pct_of_interventions", whole=100
    )


def children_over_time(scores: DataFrame) -> DataFrame:
    """Estimate distinct children observed and treated per time point and overall (null time)."""
    child_id_exprs = {
        "n_children": col(CHILD_ID),
        "n_children_treated": when(col("interv") == 1, col(CHILD_ID)),
    }
    sketches = scores.groupBy("time_axis").agg(
        count("*").alias("n_rows"),
        *[
            hll_sketch_agg(expr, SKETCH_BITS).alias(name)
            for name, expr in child_id_exprs.items()
        ],
    )
    return sketches.rollup("time_axis").agg(
        F.sum("n_rows").alias("n_rows"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in child_id_exprs
        ],
    )


def find_identifier_conflicts(scores: DataFrame) -> DataFrame:
    """Find record numbers that map to multiple pseudonyms, and vice versa."""
    pair_counts = count_by(scores, IDENTIFIERS)
    return (
        pivot_longer(pair_counts, ["n_rows"], IDENTIFIERS, "id_kind", "id_value")
        .groupBy("id_kind", "id_value")
        .agg(count("*").alias("n_partners"), F.sum("n_rows").alias("n_rows"))
        .where("n_partners > 1")
    )


def rollup_scores(scores: DataFrame) -> DataFrame:
    """Compute five statistics for each pain score per child and day, per child, and overall.

    Scores are aggregated in wide format. Only the aggregates are unpivoted to a row per measure.
    """
    wide_df = materialise_as_parquet(
        scores.select(CHILD_ID, "day_no", *PAIN_SCORES), "pain-scores"
    )
    features = [
        Feature("n_rows", lambda _: count("*"), "day_no"),
        *statistic_features(PAIN_SCORES),
    ]
    grains = {"child_day": [CHILD_ID, "day_no"], "child": [CHILD_ID], "overall": []}
    tasks = [
        partial(summarise, wide_df, group_keys, features)
        for group_keys in grains.values()
    ]
    summaries = dict(
        zip(grains, run_concurrently(wide_df.sparkSession, *tasks), strict=True)
    )
    fields = ["measure", "n_rows", *(f"{name}_score" for name in DEFAULT_STATISTICS)]
    measures_sql = array_sql(
        struct_sql(
            fields,
            [
                sql_literal(score),
                "n_rows",
                *(f"{score}_{stat}" for stat in DEFAULT_STATISTICS),
            ],
        )
        for score in PAIN_SCORES
    )
    combined_df = union_with_source(summaries, "grain")
    return combined_df.selectExpr(
        "grain", CHILD_ID, "day_no", f"inline({measures_sql})"
    )


def build_digest(
    scores: DataFrame, quartiles: DataFrame, coefficients: DataFrame
) -> DataFrame:
    """Build one row per pain score with the key metrics of the analysis."""
    observations = _unpivot_scores(scores, "interv").where("score IS NOT NULL")
    conditions = {"n_observations": lit(True), "n_interventions": col("interv") == 1}
    medians = quartiles.where("difference = 'med_diff'")
    slopes = coefficients.where("term = 'med'")
    return (
        create_label_table(scores.sparkSession, "measure", PAIN_SCORES)
        .join(count_where(observations, ["measure"], conditions), "measure", "left")
        .join(
            medians.selectExpr("measure", "n_children", "p50 AS median_diff"),
            "measure",
            "left",
        )
        .join(
            slopes.selectExpr("measure", "estimate AS log_odds", "std_error"),
            "measure",
            "left",
        )
        .fillna(0, [*conditions, "n_children"])
    )


def _unpivot_scores(scores: DataFrame, *id_columns: str) -> DataFrame:
    return pivot_longer(scores, id_columns, PAIN_SCORES, "measure", "score")
