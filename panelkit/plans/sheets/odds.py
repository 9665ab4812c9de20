"""Multivariable intervention models and bootstrap confidence intervals for pain score effects."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, when

from panelkit.models.bootstrap import confidence_bounds
from panelkit.models.design import INTERCEPT
from panelkit.models.logistic import fit_logistic
from panelkit.models.poisson import PoissonBootstrap
from panelkit.operators.reshape import union_with_source
from panelkit.plans.sheets.cells import CHILD_ID, ITEMS
from panelkit.plans.sheets.scores import RECOVERY_ROOM
from panelkit.session import materialise, run_concurrently
from panelkit.sources.tables import repartition_for_parallelism

RATED_SCALES = ("kuss", "faces")
ITEM_PREDICTORS = ("score", "time_axis", *ITEMS)

N_RESAMPLES = 1000
SEED = 123


def fit_item_models(
    scores: DataFrame,
    target: str = "interv",
    predictors: Sequence[str] = ITEM_PREDICTORS,
) -> DataFrame:
    """Fit one logistic regression of ``target`` per pain scale, using the scores-by-slot table.

    The ``score`` predictor is the scale's own rating, and rows where it is null are dropped.
    Recovery room observations are excluded because parents give no ratings there.
    """
    post_recovery_df = materialise(scores.where(col("time_axis") > RECOVERY_ROOM))

    def fit_scale(scale: str) -> DataFrame:
        rated_df = post_recovery_df.withColumn("score", col(scale)).where(
            "score IS NOT NULL"
        )
        return fit_logistic(rated_df, target, predictors)

    fits = run_concurrently(
        scores.sparkSession, *[partial(fit_scale, scale) for scale in RATED_SCALES]
    )
    return union_with_source(dict(zip(RATED_SCALES, fits, strict=True)), "measure")


def child_bootstrap(
    summary: DataFrame, n_resamples: int, seed: int
) -> PoissonBootstrap:
    """Create a cluster bootstrap of a contrast summary, where a child's rows share one weight."""
    return PoissonBootstrap(
        repartition_for_parallelism(summary, [CHILD_ID]), [CHILD_ID], n_resamples, seed
    )


def fit_replicates(bootstrap: PoissonBootstrap) -> DataFrame:
    """Fit a logistic regression of intervention on median score, per pain score and replicate.

    ``intercept`` and the slope ``log_odds`` are null if the likelihood has no unique finite
    maximum. ``n_drawn`` is the total weight of all ``n_children``.
    """
    group_keys = ["measure", "replicate"]
    counts = bootstrap.counts(["measure", "med_score", "interv"])
    fits = fit_logistic(counts, "interv", ["med_score"], group_keys, weight="draws")
    estimates = [
        expr(
            f"IF(any(aliased), NULL, max(estimate) FILTER (WHERE term = '{term}')) AS {name}"
        )
        for term, name in ((INTERCEPT, "intercept"), ("med_score", "log_odds"))
    ]
    # Halve the row count: each child has one row with an intervention and one without.
    coefficients = fits.groupBy(group_keys).agg(
        expr("max(n_rows) div 2 AS n_drawn"), *estimates
    )
    n_children = min_by("n_drawn", "replicate").over(Window.partitionBy("measure"))
    return coefficients.select(
        *group_keys, n_children.alias("n_children"), "n_drawn", "intercept", "log_odds"
    )


def log_odds_intervals(replicates: DataFrame, level: float = 0.95) -> DataFrame:
    """Return each pain score's ``log_odds`` and percentile interval over ``n_fits`` resamples."""
    resampled_log_odds = when(col("replicate") > 0, col("log_odds"))
    return replicates.groupBy("measure").agg(
        F.max("n_children").alias("n_children"),
        min_by("log_odds", "replicate").alias("log_odds"),
        count(resampled_log_odds).alias("n_fits"),
        *[
            bound.alias(name)
            for name, bound in confidence_bounds(resampled_log_odds, level).items()
        ],
    )
