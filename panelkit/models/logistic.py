"""Unregularised maximum likelihood logistic regression with any number of predictors.

Identical rows are first aggregated into counts. Each Newton iteration is one pass over the counts.

The iterations also detect separation. If a step increases no row's log odds of its observed outcome
by 1 or more, the rows can be balanced with positive weights, so by Stiemke's lemma no combination
of terms separates the outcomes. A step that increases some and decreases none does separate them.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from panelkit.functions.syntax import quote_identifiers, as_column, quote_identifier
from panelkit.functions.tails import normal_p_value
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
from panelkit.operators.impute import nullify_where
from panelkit.session import materialise

COEFFICIENT_STAT_COLUMNS = ("estimate", "std_error", "statistic", "p_value")

MAX_ITERATIONS = 300

# Convergence threshold for a step's predicted log-likelihood gain per row.
TOLERANCE = 1e-13

# Minimum changes in log odds that count as an increase and a decrease, respectively.
_RAISED, _LOWERED = 0.5, 1e-11

# Rows whose observed outcome reaches these log odds add nothing to any sum in double precision.
_SATURATED_LOGIT = 100


def fit_logistic(
    df: DataFrame,
    outcome: str,
    predictors: Sequence[str],
    by: Sequence[str] = (),
    intercept: bool = True,
    weight: str | None = None,
) -> DataFrame:
    """Fit a logistic regression of the 0/1 ``outcome`` on the ``n_rows`` complete rows.

    Returns one row per group (if any) and ``term`` with the ``COEFFICIENT_STAT_COLUMNS``. These are
    null for an ``aliased`` term: one that is all zero or a linear combination of earlier terms.
    They are null for all terms if the likelihood has no finite maximum, due to a constant outcome
    or complete or quasi-complete separation. ``weight`` names a column of frequency weights.
    """
    label = as_column(outcome).cast("double")
    binary_df = df.withColumn("_outcome", when(label.isin(0, 1), label))
    counts_df = (
        build_design_rows(binary_df, "_outcome", predictors, by, intercept, weight)
        .groupBy(*quote_identifiers(by), "_values")
        .agg(F.sum("_weight").alias("_weight"))
    )
    return (
        fit_models(
            materialise(counts_df),
            by,
            partial(LogisticSolver, term_names(predictors, intercept)),
        )
        .withColumn("statistic", try_divide("estimate", "std_error"))
        .withColumn("p_value", normal_p_value("statistic"))
    )


def fit_logit(
    df: DataFrame, outcome: str, x: str, category: str, term: str | None = None
) -> DataFrame:
    """Fit a univariate logistic regression on ``x`` for each category that has a valid row.

    Returns two rows per category, with ``term`` set to 'intercept' and the slope's name (default
    ``x``), plus ``n_rows`` and the ``COEFFICIENT_STAT_COLUMNS``. The statistics are null if ``x``
    is constant or separates the outcomes.
    """
    input_df = df.select(
        quote_identifier(category),
        quote_identifier(outcome),
        as_column(x).alias(term or x),
    )
    fits_df = fit_logistic(input_df, outcome, [term or x], [category]).where(
        "n_rows > 0"
    )
    fits_df = fits_df.withColumn(
        "aliased", F.max("aliased").over(Window.partitionBy(quote_identifier(category)))
    )
    return nullify_where(fits_df, COEFFICIENT_STAT_COLUMNS, col("aliased")).drop(
        "aliased"
    )


class LogisticSolver:
    """Newton solver that starts from zero and backtracks when a step decreases the likelihood."""

    columns = pa.schema(
        {"term": pa.string(), "n_rows": pa.int64(), "aliased": pa.bool_()}
        | dict.fromkeys(["estimate", "std_error"], pa.float64())
    )

    def __init__(self, terms: Sequence[str]):
        self.terms, self.finished = terms, False
        self.fitted = np.ones(len(terms), bool)
        self.start, self.step = np.zeros((2, len(terms)))
        self.estimates, self.errors = np.full((2, len(terms)), np.nan)
        self.n_rows, self.n_steps = 0.0, 0
        self.log_likelihood = -math.inf
        self.promise = math.inf

    def summarise(self, sample: Sample) -> Summary:
        """Evaluate the model on ``sample`` after the proposed step.

        Returns the information matrix factor, weighted row count, log-likelihood, gradient, and
        the largest increase and decrease in log odds.
        """
        x, y, weight = sample
        signed_x = x * (2 * y - 1)[:, None]
        logits = signed_x @ (self.start + self.step)
        logit_deltas = signed_x @ self.step
        log_p_observed = -np.logaddexp(0, -logits)
        log_p_other = -np.logaddexp(0, logits)
        info_factor = gram_factor(
            x * np.sqrt(weight * np.exp(log_p_observed + log_p_other))[:, None]
        )
        gradient = (weight * np.exp(log_p_other)) @ signed_x
        logit_deltas = logit_deltas[logits < _SATURATED_LOGIT]
        max_deltas = np.array(
            [logit_deltas.max(initial=0), -logit_deltas.min(initial=0)]
        )
        return Summary(
            info_factor,
            np.array([weight.sum(), weight @ log_p_observed, *gradient]),
            max_deltas,
        )

    def update(self, summary: Summary) -> None:
        """Accept or backtrack the last step, then stop or compute the next Newton step."""
        (
            info_factor,
            (self.n_rows, log_likelihood, *gradient),
            (max_increase, max_decrease),
        ) = summary
        self.n_steps += 1
        if self.n_steps > MAX_ITERATIONS:
            raise ArithmeticError(
                f"The logistic fit did not converge in {MAX_ITERATIONS} steps."
            )
        if self.n_steps == 1:
            self.fitted = independent_column_mask(info_factor)
        if log_likelihood < self.log_likelihood * (1 + 1e-9):
            # An outlier can make a step overshoot by many powers of two.
            self.step /= max(2, math.sqrt(max_decrease))
            return
        info_factor = gram_factor(info_factor[:, self.fitted])
        plateaued = self.promise < TOLERANCE * self.n_rows
        separated = plateaued and max_increase >= _RAISED and max_decrease < _LOWERED
        if separated or not (self.fitted.any() and info_factor.diagonal().all()):
            self.finished = True
            return
        inverse = np.linalg.inv(info_factor)
        self.start, self.log_likelihood = self.start + self.step, log_likelihood
        if plateaued and max_increase < _RAISED:
            self.estimates = expand_to_all_terms(self.start[self.fitted], self.fitted)
            self.errors, self.finished = (
                expand_to_all_terms(np.linalg.norm(inverse, axis=1), self.fitted),
                True,
            )
        else:
            scaled_gradient = np.compress(self.fitted, gradient) @ inverse
            self.step[self.fitted], self.promise = (
                inverse @ scaled_gradient,
                scaled_gradient @ scaled_gradient / 2,
            )

    def coefficients(self) -> Mapping[str, object]:
        """Return the estimates, with standard errors from the information matrix at the maximum."""
        values = [
            self.terms,
            round(self.n_rows),
            ~self.fitted,
            self.estimates,
            self.errors,
        ]
        return dict(zip(self.columns.names, values, strict=True))
