"""Queries over the brewing reports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.models.bootstrap import fit_replicates, percentile_interval
from panelkit.models.linear import (
    COEFFICIENT_COLUMNS,
    fit_through_origin,
    origin_fit_diagnostics,
)
from panelkit.models.poisson import PoissonBootstrap
from panelkit.operators.quantiles import approximate_quantiles
from panelkit.plans.brewing import jobs, materials
from panelkit.plans.brewing.materials import MALT, MONTH_KEY, SUGAR
from panelkit.session import materialise, make_scratch_path
from panelkit.sources.tables import repartition_for_parallelism, table_path

REPORT_TABLE = "brewing_materials"


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw report records and validate their schema."""
    return materials.read_reports(spark, table_path(data_dir, REPORT_TABLE))


def material_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank materials by the total amount used."""
    return materials.totals(reports(spark, data_dir))


def material_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each material's monthly amounts."""
    return approximate_quantiles(
        reports(spark, data_dir), ["material"], "month_current"
    )


def contested_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (brewery, month, material) keys with more than one report record."""
    return materials.find_duplicate_report_cells(reports(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malt, sugar and hops records for comparable periods, with ``month_start`` dates."""
    return materials.monthly_series(reports(spark, data_dir))


def monthly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per brewery and month, with columns for malt, sugar and hops."""
    return materials.monthly_wide(reports(spark, data_dir))


def origin_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sugar on malt through the origin, pooling all breweries."""
    return fit_through_origin(monthly_wide(spark, data_dir), SUGAR, MALT)


def fit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjusted R-squared, F statistic and residual quartiles of the no-intercept fit."""
    return origin_fit_diagnostics(monthly_wide(spark, data_dir), SUGAR, MALT)


def brewery_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sugar on malt through the origin, separately for each brewery."""
    # A brewery has one row per month, so groups are small and both passes can share one shuffle.
    monthly_df = monthly_wide(spark, data_dir)
    fits = fit_through_origin(
        monthly_df, SUGAR, MALT, by=["brewery_id"], small_groups=True
    )
    return fits.select("brewery_id", *COEFFICIENT_COLUMNS)


def trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress sugar on malt with an intercept and return 80 fitted points with standard errors."""
    return jobs.fit_sugar_trend(monthly_wide(spark, data_dir))


def draw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 1000 resamples and return how often each brewery-month is sampled or left out."""
    path = table_path(data_dir, REPORT_TABLE)
    return jobs.write_resamples(spark, path, make_scratch_path(spark, "resamples"))[
        "draw_counts"
    ]


def study_replicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study and return fits for the original data (replicate 0) and each resample."""
    path = table_path(data_dir, REPORT_TABLE)
    return jobs.run_study(spark, path, make_scratch_path(spark, "brewing"))[
        "replicates"
    ]


def slope_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sugar-per-malt slope and its 95% bootstrap percentile interval."""
    monthly_df = monthly_wide(spark, data_dir).select(*MONTH_KEY, SUGAR, MALT)
    return percentile_interval(
        fit_replicates(jobs.monthly_bootstrap(monthly_df), SUGAR, MALT)
    )


def poisson_slope_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the slope interval by Poisson bootstrap, in one aggregation with no Python UDFs."""
    monthly_df = materialise(
        monthly_wide(spark, data_dir).select(*MONTH_KEY, SUGAR, MALT)
    )
    repartitioned = repartition_for_parallelism(monthly_df, MONTH_KEY)
    bootstrap = PoissonBootstrap(repartitioned, MONTH_KEY, jobs.N_RESAMPLES, jobs.SEED)
    return percentile_interval(fit_replicates(bootstrap, SUGAR, MALT))
