"""Test linear and logistic regression against reference implementations."""

import numpy as np
import pytest

from panelkit.models.linear import fit_line, fit_through_origin, trend_line
from panelkit.models.logistic import fit_logit
from tests import brute_force
from tests.support import rows

SCHEMA = "k string, x double, y double"


def make_rows(key, x, y):
    return [(key, float(a), float(b)) for a, b in zip(x, y, strict=True)]


def test_fit_through_origin_handles_regular_and_degenerate_groups(table):
    x, y = [1, 2, 3, 5, 8], [3, 1, 4, 1, 9]
    df = table(
        SCHEMA,
        *make_rows(None, x, y),
        (None, None, 7.0),
        *make_rows("exact", [1, 2], [2, 4]),
        *make_rows("one", [2], [3]),
        *make_rows("zeros", [0, 0], [1, 2]),
        ("unusable", 1.0, None),
    )
    regular_fit, *degenerate_fits = rows(fit_through_origin(df, "y", "x", ["k"]))
    assert regular_fit[1:6] == pytest.approx(brute_force.origin_fit(x, y))
    assert degenerate_fits == [
        ("exact", 2, 2, 0, None, None, 0, 1),
        ("one", 1, 1.5, None, None, None, None, 1),
        ("zeros", 2, None, None, None, None, None, None),
    ]
    assert rows(fit_through_origin(df.limit(0), "y", "x")) == [(0, *[None] * 6)]


def test_near_perfect_fit_is_numerically_stable(table):
    x = np.arange(1, 41) * 1e7
    y = 3 * x + np.tile([1e-2, -1e-2], 20)
    row = fit_through_origin(table(SCHEMA, *make_rows("a", x, y)), "y", "x").first()
    assert row.std_error == pytest.approx(
        brute_force.origin_fit(x, y)[2], rel=1e-4, abs=0
    )


def test_linear_fit_with_intercept(table):
    x = np.array([1, 2, 3, 5, 8.0])
    y = np.array([3, 1, 4, 1, 9.0])
    df = table(SCHEMA, *make_rows("a", x, y), *make_rows("flat", [2, 2, 2], [1, 2, 3]))
    coefficients, covariance = np.polyfit(x, y, 1, cov=True)
    fit = fit_line(df, "y", "x", ["k"]).where("k = 'a'").first()
    assert (fit.estimate, fit.intercept) == pytest.approx(coefficients)
    assert fit.std_error == pytest.approx(covariance[0, 0] ** 0.5)
    assert fit.r_squared == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2)
    trend_points = rows(
        trend_line(df, "y", "x", ["k"], points=3).select("x", "fitted", "se_fit")
    )
    grid = np.array([[1, 1], [4.5, 1], [8, 1]])
    std_errors = np.sqrt(np.diag(grid @ covariance @ grid.T))
    np.testing.assert_allclose(
        trend_points, np.column_stack([grid[:, 0], grid @ coefficients, std_errors])
    )


def test_logit_per_category(table, both_plans):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 11, 300)
    samples = {
        None: (x, rng.random(300) < 1 / (1 + np.exp(2 - 0.5 * x))),
        "continuous": (5000 + rng.normal(size=80), rng.random(80) < 0.2),
        "nearly separated": (
            [0] * 40 + [1, 2, 3] + [4] * 40,
            [0] * 40 + [1, 0, 1] + [1] * 40,
        ),
    }
    invalid_rows = [(None, None, 1.0), (None, 3.0, None), (None, 3.0, 2.0)]
    df = table(
        SCHEMA,
        *invalid_rows,
        *[row for key, xy in samples.items() for row in make_rows(key, *xy)],
    )
    actual = {
        (row.k, row.term): row[2:] for row in fit_logit(df, "y", "x", "k").collect()
    }
    assert len(actual) == 2 * len(samples)
    for key, (x, y) in samples.items():
        for term, expected in zip(
            ["intercept", "x"], brute_force.logit(x, y), strict=True
        ):
            assert actual[key, term] == pytest.approx((len(x), *expected), rel=1e-6)


def test_logit_handles_extreme_outlier(table, both_plans):
    x = [0, 0, 1, 1, 2, 2, 3, 3]
    y = [0, 0, 0, 1, 0, 1, 1, 1]
    df = table(SCHEMA, *make_rows("a", [*x, 2e9], [*y, 1]))
    for row, expected in zip(
        rows(fit_logit(df, "y", "x", "k")), brute_force.logit(x, y)
    ):
        assert row[3:] == pytest.approx(expected, rel=1e-6)


def test_separated_outcomes_have_no_estimate(table, both_plans):
    df = table(
        SCHEMA,
        *make_rows("apart", [1, 2, 3, 4], [0, 0, 1, 1]),
        *make_rows("constant", [1, 1], [0, 1]),
        *make_rows("one outcome", [1, 2], [1, 1]),
        *make_rows("touching", [1, 2, 2, 3], [1, 1, 0, 0]),
    )
    actual = rows(fit_logit(df, "y", "x", "k"))
    assert [row[2:] for row in actual] == [
        (n, *[None] * 4) for n in (4, 4, 2, 2, 2, 2, 4, 4)
    ]
