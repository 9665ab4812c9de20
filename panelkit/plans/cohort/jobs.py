"""Jobs that write the analysis tables of a saved cohort."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelkit.models.importance import leading_features, square_matrix
from panelkit.models.least_squares import COEFFICIENT_COLUMNS, model_summaries
from panelkit.operators.reshape import union_with_source, split_by
from panelkit.plans.cohort import daily, discharge, flat, learning
from panelkit.plans.cohort.tables import SCALE, Cohort, read_cohort, read_cohort_table
from panelkit.session import materialise, run_concurrently
from panelkit.sources.releases import Release, create_release, save_tables


def split_by_scale(name: str, table: DataFrame) -> dict[str, DataFrame]:
    """Split a table by pain scale, keyed by ``{name}_{scale}``, or by ``name`` if it is empty."""
    table = materialise(table)
    parts = {f"{name}_{scale}": part for scale, part in split_by(table, SCALE).items()}
    return parts or {name: table}


def flat_tables(cohort: Cohort) -> dict[str, DataFrame]:
    """Return the flat table, keyed by output name."""
    return {"flat": flat.build_flat_table(cohort)}


def flat_imputed_tables(cohort: Cohort) -> dict[str, DataFrame]:
    """Return the imputed flat tables, keyed by output name."""
    return {
        f"flat_imputed_{scale}": table
        for scale, table in flat.flat_imputed(cohort).items()
    }


def write_once_daily(spark: SparkSession, cohort_dir: str, output: str) -> Release:
    """Write the daily table for each pain scale."""
    table = daily.once_daily(read_cohort(spark, cohort_dir, with_cases=False))
    return save_tables(spark, split_by_scale("once_daily", table), output)


def write_flat(spark: SparkSession, cohort_dir: str, output: str) -> Release:
    """Write the flat table: one row per case, one column per feature."""
    return save_tables(spark, flat_tables(read_cohort(spark, cohort_dir)), output)


def write_flat_imputed(spark: SparkSession, cohort_dir: str, output: str) -> Release:
    """Write one imputed flat table per pain scale, each with its own feature set."""
    return save_tables(
        spark, flat_imputed_tables(read_cohort(spark, cohort_dir)), output
    )


def write_discharge_models(
    spark: SparkSession,
    cohort_dir: str,
    output: str,
    target: str = discharge.DISCHARGE_DAY,
    predictors: Sequence[str] | None = None,
) -> Release:
    """Regress a case attribute on each pain scale's imputed features and write the models.

    ``coefficients`` has one row per scale and term; ``summaries`` has one row per scale.
    """
    cohort = read_cohort(spark, cohort_dir)
    tables = flat.flat_imputed(cohort)
    known_features = {
        name for table in tables.values() for name in flat.feature_names(table)
    }
    if tables and (unknown_features := set(predictors or ()) - known_features):
        raise ValueError(f"No pain scale has the features {sorted(unknown_features)}.")

    def fit(table: DataFrame) -> DataFrame:
        return discharge.fit_attribute_model(table, cohort.cases, target, predictors)

    fits = run_concurrently(spark, *[partial(fit, table) for table in tables.values()])
    by_scale = dict(zip(tables, fits, strict=True)) or {
        "": fit(_empty_flat_table(cohort)).limit(0)
    }
    models = union_with_source(by_scale, SCALE).coalesce(1)
    coefficients = models.select(SCALE, *COEFFICIENT_COLUMNS)
    summaries = model_summaries(models, [SCALE])
    return save_tables(
        spark, {"coefficients": coefficients, "summaries": summaries}, output
    )


def write_forest_imputed(
    spark: SparkSession, cohort_dir: str, output: str, **forest: int
) -> Release:
    """Write ``cases`` and ``fluids`` with missing values imputed by chained random forests."""
    cases, fluids = (
        read_cohort_table(spark, cohort_dir, name) for name in ("cases", "fluids")
    )
    tables = {
        "cases": learning.imputed_cases(cases, **forest),
        "fluids": learning.imputed_fluids(fluids, cases, **forest),
    }
    return save_tables(spark, tables, output)


def write_importance(
    spark: SparkSession,
    cohort_dir: str,
    output: str,
    scale: str = "KUSS",
    **test: int | str,
) -> Release:
    """Write the pairwise importance of one scale's imputed features as ``pairs`` and ``matrix``."""
    cohort = read_cohort(spark, cohort_dir)
    table = flat.flat_imputed(cohort).get(scale, _empty_flat_table(cohort))
    with create_release(spark, output) as release:
        pairs = release.save("pairs", learning.feature_importance(table, **test))
        release.save("matrix", square_matrix(pairs, flat.feature_names(table)))
    return release


def write_feature_selection(
    spark: SparkSession,
    cohort_dir: str,
    output: str,
    fraction: float = 0.25,
    **test: int | str,
) -> Release:
    """Select and write each scale's top features by importance as both predictor and target.

    ``selection`` lists them with their weights. Each scale's square importance matrix and imputed
    flat table are also written, restricted to the selected features.
    """
    cohort = read_cohort(spark, cohort_dir)
    tables = flat.flat_imputed(cohort) or {"KUSS": _empty_flat_table(cohort)}

    def select_features(release: Release, scale: str) -> DataFrame:
        pairs = release.save(
            f"pairs_{scale}", learning.feature_importance(tables[scale], **test)
        )
        top_features = leading_features(pairs, fraction)
        selected = [
            row.feature for row in top_features.orderBy("place", "feature").collect()
        ]
        release.save_all(
            {
                f"matrix_{scale}": square_matrix(
                    pairs.where(pairs.target.isin(selected)), selected
                ),
                f"flat_reduced_{scale}": tables[scale].select(*flat.KEYS, *selected),
            }
        )
        return top_features

    with create_release(spark, output) as release:
        selections = run_concurrently(
            spark, *[partial(select_features, release, scale) for scale in tables]
        )
        release.save(
            "selection",
            union_with_source(dict(zip(tables, selections, strict=True)), SCALE),
        )
    return release


def _empty_flat_table(cohort: Cohort) -> DataFrame:
    return cohort.slots.select(*flat.KEYS).limit(0)
