"""Tables with one row per case and time slot, or per case and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from panelkit.functions.aggregates import count_nonzero
from panelkit.functions.numbers import binarise, clip_upper, positive_flag, to_int
from panelkit.functions.rowwise import row_max
from panelkit.operators.impute import min_max_scale
from panelkit.operators.joins import merge_panels
from panelkit.operators.ordered import fill_down_up
from panelkit.operators.ranking import top_fraction
from panelkit.operators.reshape import union_by_name, create_label_table, pivot_longer
from panelkit.operators.summaries import statistic_features, summarise, value_feature
from panelkit.plans.cohort.tables import (
    CASE,
    DAY,
    DAY_SLOTS,
    DOSES,
    DRUGS,
    FIRST_READINGS,
    NAUSEA,
    SCALE,
    SCORES,
    SLOT,
    Cohort,
)

FLAGS = (*DRUGS, "infusion", "ponv")


def outer_join_scores_and_doses(scores: DataFrame, doses: DataFrame) -> DataFrame:
    """Full outer join scores and doses by slot; ``found_in`` gives each row's source."""
    found_in = "CASE WHEN NOT in_doses THEN 'scores' WHEN in_scores THEN 'both' ELSE 'doses' END"
    merged = merge_panels({"scores": scores, "doses": doses})
    return merged.selectExpr(
        CASE, DAY, SLOT, f"{found_in} AS found_in", SCALE, *SCORES, *DOSES
    )


def scores_with_doses(slots: DataFrame) -> DataFrame:
    """Select each slot's scores and doses, and add the bolus count as ``dipi_boli``."""
    bolus_count = clip_upper("dipi").cast("bigint") + col("dipi_repeat")
    return slots.select(
        CASE, DAY, SLOT, SCALE, *SCORES, *DOSES, bolus_count.alias("dipi_boli")
    )


def fill_score_gaps(scores: DataFrame) -> DataFrame:
    """Forward-fill, then backward-fill, the first readings within each case."""
    readings = scores.select(CASE, DAY, SLOT, SCALE, *FIRST_READINGS).distinct()
    return fill_down_up(readings, FIRST_READINGS, by=[CASE], order=[DAY, SLOT])


def exposure_flags(days: DataFrame, case: str = CASE) -> DataFrame:
    """Flag each painkiller, infusion, and nausea or vomiting per case and day."""
    return days.select(
        case,
        DAY,
        *[positive_flag(name).alias(name) for name in (*DRUGS, "infusion")],
        positive_flag(row_max(*NAUSEA)).alias("ponv"),
    )


def once_daily(cohort: Cohort) -> DataFrame:
    """Aggregate to one row per scored case and day, with features truncated to integers.

    Each score, and the bolus count as ``dipi``, gets five summary statistics and a column per slot.
    Painkillers and infusion are flagged 1 if given, and ``ponv`` is the greater of the vomiting
    and anti-emetic counts.
    """
    slots = scores_with_doses(cohort.slots).withColumn("dipi", col("dipi_boli"))
    features = []
    for measure in (*FIRST_READINGS, "dipi"):
        features += statistic_features([measure])
        features += [
            value_feature(measure, {SLOT: slot}, f"_time{slot}") for slot in DAY_SLOTS
        ]
    daily_stats = summarise(
        slots, [CASE, DAY], features, positions=[SLOT], labels=[SCALE]
    )
    flags = cohort.days.select(
        CASE,
        DAY,
        *[to_int(binarise(name)).alias(name) for name in (*DRUGS, "infusion")],
        row_max(*NAUSEA).alias("ponv"),
    )
    feature_names = [feature.name for feature in features]
    joined = cohort.truncated(daily_stats, feature_names).join(
        flags, [CASE, DAY], "left"
    )
    return joined.selectExpr(CASE, SCALE, DAY, *feature_names, *FLAGS)


def drug_use(drugs: DataFrame) -> DataFrame:
    """Count the rows, non-zero doses and distinct treated cases for each painkiller."""
    doses = pivot_longer(drugs.distinct(), [CASE], DRUGS, "drug", "dose")
    # Union with the label table so every painkiller has a row even if the input is empty.
    return (
        union_by_name([doses, create_label_table(drugs.sparkSession, "drug", DRUGS)])
        .groupBy("drug")
        .agg(
            count(CASE).alias("n_rows"),
            count_nonzero("dose").alias("n_nonzero"),
            count_distinct(when(col("dose") != 0, col(CASE))).alias("n_cases"),
        )
    )


def scale_fluids(fluids: DataFrame) -> DataFrame:
    """Min-max scale oral intake and infusion overall (``_scaled``) and per day (``_in_day``)."""
    columns = ["trinkmenge", "infusion"]
    intake = fluids.select(CASE, DAY, *columns).distinct()
    scaled_by_day = min_max_scale(intake, columns, by=[DAY], suffix="_in_day")
    scaled = min_max_scale(scaled_by_day, columns, suffix="_scaled")
    return scaled.select(
        CASE, DAY, *[name + s for s in ("_scaled", "_in_day") for name in columns]
    )


def top_cases_by_dose(doses: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Return the top ``fraction`` of cases by ``total_dipi``, including ties."""
    slots = doses.select(CASE, DAY, SLOT, "dipi").distinct()
    totals = slots.groupBy(CASE).agg(F.sum("dipi").alias("total_dipi"))
    return top_fraction(totals, "total_dipi", fraction)
