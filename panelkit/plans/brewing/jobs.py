"""Jobs for the sugar-per-malt study, from report ingestion to bootstrap estimates."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.models.bootstrap import Bootstrap, fit_replicates, percentile_interval
from panelkit.models.linear import fit_through_origin, trend_line
from panelkit.plans.brewing import materials
from panelkit.plans.brewing.materials import MALT, MONTH_KEY, SUGAR
from panelkit.sources.releases import Release, create_release

N_RESAMPLES = 1000
SEED = 123


def monthly_bootstrap(monthly_df: DataFrame) -> Bootstrap:
    """Create the study's bootstrap over brewery-month rows."""
    return Bootstrap(monthly_df, MONTH_KEY, N_RESAMPLES, SEED)


def fit_sugar_trend(monthly_df: DataFrame) -> DataFrame:
    """Regress sugar on malt and return the trend line with standard errors for plotting."""
    return trend_line(monthly_df, SUGAR, MALT).withColumnRenamed("x", "malt")


def run_study(
    spark: SparkSession, reports_path: str, output: str, **reading
) -> Release:
    """Write the material totals, the monthly table, its regression fits and the bootstrap fits."""
    reports = materials.read_reports(spark, reports_path, **reading)
    with create_release(spark, output) as release:
        monthly_df = release.save(
            "material_monthly_wide", materials.monthly_wide(reports)
        )
        release.save_all(
            {
                "replicates": lambda: fit_replicates(
                    monthly_bootstrap(monthly_df), SUGAR, MALT
                ),
                "material_totals": lambda: materials.totals(reports),
                "sugar_malt_trend_line": lambda: fit_sugar_trend(monthly_df),
                "sugar_malt_origin_fit": lambda: fit_through_origin(
                    monthly_df, SUGAR, MALT
                ),
            }
        )
        release.save("slope_interval", percentile_interval(release["replicates"]))
    return release


def write_resamples(
    spark: SparkSession, reports_path: str, output: str, **reading
) -> Release:
    """Write the bootstrap resamples by replicate number so other models can be fitted to them.

    ``resamples`` contains the keys and ``draws`` for each ``replicate``, with the original rows as
    replicate 0. ``months`` holds those rows' values, and ``draw_counts`` summarises the resamples.
    """
    reports = materials.read_reports(spark, reports_path, **reading)
    with create_release(spark, output) as release:
        monthly_df = release.save("months", materials.monthly_wide(reports))
        bootstrap = monthly_bootstrap(monthly_df.select(*MONTH_KEY))
        resamples = release.save("resamples", bootstrap.resamples())
        release.save("draw_counts", bootstrap.draw_counts(resamples))
    return release
