"""Single-machine reference implementations used to verify the distributed models."""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np


def round_tiny_p_value(p_value):
    return 0.0 if p_value < 1e-9 else p_value


def student_t_p_value(statistic, dof):
    """Return the two-sided p-value by numerically integrating the Student's t density.

    Substituting t = sqrt(dof) * tan(angle) reduces the integrand to cos(angle)^(dof - 1).
    """

    def integrate_tail(start):
        edges = np.linspace(start, math.pi / 2, 2_000_001)
        midpoint_values = np.cos((edges[1:] + edges[:-1]) / 2) ** (dof - 1)
        edge_values = np.cos(edges) ** (dof - 1)
        return (4 * midpoint_values + edge_values[1:] + edge_values[:-1]).sum() * (
            math.pi / 2 - start
        )

    return round_tiny_p_value(
        integrate_tail(math.atan(abs(statistic) / math.sqrt(dof))) / integrate_tail(0)
    )


def origin_fit(x, y):
    """Fit y = estimate * x and return n_rows, estimate, std_error, statistic and p_value."""
    x, y = np.asarray(x, float), np.asarray(y, float)
    if not x.any():
        return len(x), None, None, None, None
    (estimate,), *_ = np.linalg.lstsq(x[:, None], y, rcond=None)
    if len(x) == 1:
        return 1, estimate, None, None, None
    std_error = math.sqrt(((y - estimate * x) ** 2).sum() / (len(x) - 1) / (x @ x))
    return (
        len(x),
        estimate,
        std_error,
        estimate / std_error,
        student_t_p_value(estimate / std_error, len(x) - 1),
    )


def logit(x, y):
    """Fit a logistic regression.

    Return (estimate, std_error, statistic, p_value) for the intercept and for each slope.
    """
    design = np.column_stack([np.ones(len(x)), x])
    coefficients = np.zeros(design.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-design @ coefficients))
        covariance = np.linalg.inv(design.T * (p * (1 - p)) @ design)
        coefficients += covariance @ design.T @ (y - p)
    return [
        (
            b,
            std_error,
            b / std_error,
            round_tiny_p_value(math.erfc(abs(b / std_error) / math.sqrt(2))),
        )
        for b, std_error in zip(coefficients, np.sqrt(np.diag(covariance)), strict=True)
    ]


def exact_least_squares(design, y):
    """Fit least squares to integer data using exact rational arithmetic.

    Return each term's (estimate, std_error), or None if the term is collinear, and the RSS.
    """
    augmented = np.column_stack([design, y]).astype(np.int64).astype(object)
    swept = (augmented.T @ augmented) * Fraction(1)
    squared_norms = swept.diagonal().copy()
    fitted_terms = []
    for term in range(len(swept) - 1):
        if (pivot := swept[term, term]) > squared_norms[term] * Fraction(1, 10**14):
            row = swept[term] / pivot
            swept -= np.outer(row, swept[term])
            swept[term], swept[:, term], swept[term, term] = row, row, -1 / pivot
            fitted_terms.append(term)
    variance = swept[-1, -1] / (len(y) - len(fitted_terms))
    term_stats = {
        i: (float(swept[i, -1]), math.sqrt(-swept[i, i] * variance))
        for i in fitted_terms
    }
    return [term_stats.get(i) for i in range(len(swept) - 1)], float(swept[-1, -1])


def is_separable(x, y):
    """Return whether the outcomes are linearly separable, allowing points on the boundary.

    The points in ``x`` must not all be collinear.
    """
    signed = (
        np.column_stack([np.ones(len(x), int), x]).astype(object) * (2 * y - 1)[:, None]
    )
    candidate_margins = (
        signed @ np.cross(first, second) for first, second in combinations(signed, 2)
    )
    return any(
        any(margins) and (all(margins >= 0) or all(margins <= 0))
        for margins in candidate_margins
    )
