"""Single-pass least squares regression with any number of predictors, dropping collinear terms."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from panelkit.functions.syntax import quote_identifiers
from panelkit.functions.tails import f_test_p_value, student_p_value
from panelkit.models.design import (
    Sample,
    Summary,
    expand_to_all_terms,
    build_design_rows,
    fit_models,
    gram_factor,
    independent_column_mask,
    term_names,
)

COEFFICIENT_COLUMNS = (
    "term",
    "aliased",
    "estimate",
    "std_error",
    "statistic",
    "p_value",
)
GOODNESS_OF_FIT_COLUMNS = ("n_rows", "df_residual", "sigma", "r_squared")
F_TEST_COLUMNS = ("adj_r_squared", "f_statistic", "f_p_value")

# A residual norm below this fraction of the target's norm is treated as rounding error.
_EXACT_FIT_TOLERANCE = 1e-13


def fit_linear(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    by: Sequence[str] = (),
    intercept: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Regress ``target`` on all ``predictors``, using only complete rows.

    Returns one row per term for each group, or for the whole table, with ``COEFFICIENT_COLUMNS``
    and the model's ``GOODNESS_OF_FIT_COLUMNS`` and ``F_TEST_COLUMNS``. A term is ``aliased``, and
    has no estimate, if it is all zero or a linear combination of the preceding terms. With no
    rows, every term is aliased.

    ``weight`` names a column of frequency weights. Without an intercept, R-squared is measured
    against 0 rather than the mean. A statistic is null if its formula divides by zero.
    """
    model_factory = partial(LeastSquares, term_names(predictors, intercept), intercept)
    fits = fit_models(
        build_design_rows(df, target, predictors, by, intercept, weight),
        by,
        model_factory,
    )
    unexplained_ratio = "try_divide(rss, tss)"
    stat_exprs = {
        "sigma": "sqrt(try_divide(rss, df_residual))",
        "std_error": "sigma * unit_error",
        "statistic": "try_divide(estimate, std_error)",
        "r_squared": f"1 - {unexplained_ratio}",
        "adj_r_squared": f"1 - {unexplained_ratio} * try_divide(df_residual + df_model, df_residual)",
        "f_statistic": "try_divide(tss - rss, df_model * sigma * sigma)",
    }
    return (
        fits.selectExpr("*", *[f"{sql} AS {name}" for name, sql in stat_exprs.items()])
        .withColumn("p_value", student_p_value("statistic", "df_residual"))
        .withColumn(
            "f_p_value", f_test_p_value("f_statistic", "df_model", "df_residual")
        )
        .select(
            *quote_identifiers(by),
            *COEFFICIENT_COLUMNS,
            *GOODNESS_OF_FIT_COLUMNS,
            *F_TEST_COLUMNS,
        )
    )


def model_summaries(fits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate :func:`fit_linear` output to one row per model, with ``n_terms`` and ``n_aliased``."""
    return fits.groupBy(
        *quote_identifiers(by), *GOODNESS_OF_FIT_COLUMNS, *F_TEST_COLUMNS
    ).agg(count("*").alias("n_terms"), count_if("aliased").alias("n_aliased"))


class LeastSquares:
    """A linear model fitted from the R factor of its terms and target instead of the raw rows."""

    columns = pa.schema(
        {"term": pa.string(), "aliased": pa.bool_()}
        | dict.fromkeys(["n_rows", "df_model", "df_residual"], pa.int64())
        | dict.fromkeys(["estimate", "unit_error", "rss", "tss"], pa.float64())
    )

    def __init__(self, terms: Sequence[str], intercept: bool):
        self.terms = terms
        self.intercept = intercept
        self.finished = False
        self.summary: Summary | None = None

    def summarise(self, sample: Sample) -> Summary:
        """Compute the R factor of the weighted terms and target, and the weighted row count."""
        weighted = (
            np.column_stack([sample.x, sample.y]) * np.sqrt(sample.weight)[:, None]
        )
        return Summary(gram_factor(weighted), sample.weight.sum(keepdims=True))

    def update(self, summary: Summary) -> None:
        """Store the summary and mark the fit as finished, since only one pass is needed."""
        self.summary, self.finished = summary, True

    def coefficients(self) -> Mapping[str, object]:
        """Solve for the coefficients. ``unit_error`` is a term's standard error when sigma is 1."""
        r_factor, (n_rows,), _ = self.summary
        fitted_mask = independent_column_mask(r_factor[:, :-1])
        r_factor = gram_factor(r_factor[:, [*fitted_mask, True]])
        r_inverse = np.linalg.inv(r_factor[:-1, :-1])
        effects = r_factor[:, -1]
        # The effects are the target's components along each orthogonalised term, then its residual.
        sums_of_squares = np.array(
            [effects[-1] ** 2, math.fsum(effects[int(self.intercept) :] ** 2)]
        )
        rss, tss = np.where(
            sums_of_squares > _EXACT_FIT_TOLERANCE**2 * (effects @ effects),
            sums_of_squares,
            0,
        )
        return {
            "term": self.terms,
            "aliased": ~fitted_mask,
            "n_rows": round(n_rows),
            "df_model": fitted_mask[int(self.intercept) :].sum(),
            "df_residual": round(n_rows) - fitted_mask.sum(),
            "estimate": expand_to_all_terms(
                np.linalg.solve(r_factor[:-1, :-1], effects[:-1]), fitted_mask
            ),
            "unit_error": expand_to_all_terms(
                np.linalg.norm(r_inverse, axis=1), fitted_mask
            ),
            "rss": rss,
            "tss": tss,
        }
