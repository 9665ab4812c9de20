"""Simple linear regression using plain aggregations, for a whole table or millions of groups.

Each fit makes two passes: one for the coefficients and one for the residuals. The one-pass formula
for the residual sum of squares suffers catastrophic cancellation when the fit is close. A result
is null if its formula divides by zero.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    regr_intercept,
    regr_slope,
    sqrt,
    struct,
    try_divide,
)

from panelkit.functions.syntax import quote_identifiers, as_column
from panelkit.functions.tails import student_p_value
from panelkit.operators.joins import join_group_aggregates
from panelkit.operators.quantiles import QUARTILES, describe
from panelkit.session import materialise

COEFFICIENT_COLUMNS = ("n_rows", "estimate", "std_error", "statistic", "p_value")


def fit_through_origin(
    df: DataFrame, y: str, x: str, by: Sequence[str] = (), small_groups: bool = False
) -> DataFrame:
    """Fit ``y = estimate * x`` on the rows where both are non-null.

    Each group gets ``COEFFICIENT_COLUMNS``, the residual standard error ``sigma`` and ``r_squared``.
    If every group is known to fit in one task, set ``small_groups`` to scan the input only once.
    """
    pairs = _select_complete_pairs(df, y, x, by)
    xy = expr("sum(_x * _y)")
    xx = expr("sum(_x * _x)")
    if small_groups:
        window = Window.partitionBy(*quote_identifiers(by))
        with_slope = pairs.withColumn(
            "_slope", try_divide(xy.over(window), xx.over(window))
        )
    else:
        with_slope = join_group_aggregates(pairs, by, {"_slope": try_divide(xy, xx)})
    sums = with_slope.groupBy(*quote_identifiers(by)).agg(
        expr("count(1) AS n_rows"),
        expr("max(_slope) AS estimate"),
        expr("sum(_x * _x) AS xx"),
        expr("sum(_y * _y) AS yy"),
        expr("sum(pow(_y - _slope * _x, 2)) AS rss"),
    )
    return with_slope_test(sums).selectExpr(
        *quote_identifiers(by),
        *COEFFICIENT_COLUMNS,
        "sigma",
        "1 - try_divide(rss, yy) AS r_squared",
    )


def origin_fit_diagnostics(df: DataFrame, y: str, x: str) -> DataFrame:
    """Return one row of diagnostics for :func:`fit_through_origin`.

    It contains ``n_rows``, ``adj_r_squared``, ``f_statistic``, and the minimum, maximum and exact
    quartiles of the residuals, which reveal skew and outliers.
    """
    pairs = materialise(_select_complete_pairs(df, y, x, ()))
    fit = materialise(fit_through_origin(pairs, "_y", "_x"))
    residual = col("_y") - fit.select("estimate").scalar() * col("_x")
    residual_stats = describe(pairs.select(residual.alias("residual")), [], "residual")
    stat_cols = [
        col(name).alias(f"residual_{name}") for name in ("min", *QUARTILES, "max")
    ]
    return fit.withColumn(
        "_spread", residual_stats.select(struct(*stat_cols)).scalar()
    ).selectExpr(
        "n_rows",
        "1 - try_divide((1 - r_squared) * n_rows, n_rows - 1) AS adj_r_squared",
        "statistic * statistic AS f_statistic",
        "_spread.*",
    )


def with_slope_test(sums: DataFrame, n_coefficients: int = 1) -> DataFrame:
    """Add ``sigma``, ``std_error``, ``statistic`` and ``p_value`` for a t-test of the slope.

    Requires ``n_rows``, the slope ``estimate``, the predictor's sum of squares ``xx`` and ``rss``.
    """
    degrees_of_freedom = col("n_rows") - n_coefficients
    return (
        sums.withColumn("sigma", sqrt(try_divide("rss", degrees_of_freedom)))
        .withColumn("std_error", expr("try_divide(sigma, sqrt(xx))"))
        .withColumn("statistic", expr("try_divide(estimate, std_error)"))
        .withColumn("p_value", student_p_value("statistic", degrees_of_freedom))
    )


def fit_line(df: DataFrame, y: str, x: str, by: Sequence[str] = ()) -> DataFrame:
    """Fit ``y = intercept + estimate * x``.

    Returns the columns of :func:`fit_through_origin` plus ``intercept``.
    """
    return _fit_line(df, y, x, by).select(
        *quote_identifiers(by), *COEFFICIENT_COLUMNS, "intercept", "sigma", "r_squared"
    )


def trend_line(
    df: DataFrame, y: str, x: str, by: Sequence[str] = (), points: int = 80
) -> DataFrame:
    """Evaluate the :func:`fit_line` model at evenly spaced ``x`` from its minimum to its maximum.

    Each ``point_no`` has ``x``, ``fitted``, its standard error ``se_fit``, ``intercept`` and
    ``slope``. Groups with fewer than three rows or a constant predictor produce no points.
    """
    return (
        _fit_line(df, y, x, by)
        .where("n_rows >= 3 AND x_min < x_max")
        .selectExpr("*", f"explode(sequence(0, {points - 1})) AS point_no")
        .selectExpr(
            "*", f"x_min + (x_max - x_min) * point_no / {max(points - 1, 1)} AS x"
        )
        .selectExpr(
            *quote_identifiers(by),
            "point_no",
            "x",
            "intercept + estimate * x AS fitted",
            "sigma * sqrt(1 / n_rows + try_divide(pow(x - x_mean, 2), xx)) AS se_fit",
            "intercept",
            "estimate AS slope",
        )
    )


def _fit_line(df: DataFrame, y: str, x: str, by: Sequence[str]) -> DataFrame:
    coefficients = {
        "_slope": regr_slope("_y", "_x"),
        "_intercept": regr_intercept("_y", "_x"),
    }
    sums = (
        join_group_aggregates(_select_complete_pairs(df, y, x, by), by, coefficients)
        .groupBy(*quote_identifiers(by))
        .agg(
            expr("count(1) AS n_rows"),
            expr("max(_slope) AS estimate"),
            expr("max(_intercept) AS intercept"),
            expr("min(_x) AS x_min"),
            expr("avg(_x) AS x_mean"),
            expr("max(_x) AS x_max"),
            expr("regr_sxx(_y, _x) AS xx"),
            expr("regr_syy(_y, _x) AS yy"),
            expr("sum(pow(_y - _intercept - _slope * _x, 2)) AS rss"),
        )
    )
    fits = with_slope_test(sums, n_coefficients=2)
    return fits.withColumn("r_squared", expr("1 - try_divide(rss, yy)"))


def _select_complete_pairs(
    df: DataFrame, y: str, x: str, by: Sequence[str]
) -> DataFrame:
    pairs = df.select(
        *quote_identifiers(by),
        as_column(x).cast("double").alias("_x"),
        as_column(y).cast("double").alias("_y"),
    )
    return pairs.where("_x IS NOT NULL AND _y IS NOT NULL")
