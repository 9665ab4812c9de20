"""Test multiple regression against exact arithmetic and reference implementations."""

import numpy as np
import pytest

from panelkit.models import design
from panelkit.models.design import Sample, fit_sample
from panelkit.models.least_squares import LeastSquares, fit_linear, model_summaries
from panelkit.models.logistic import LogisticSolver, fit_logistic
from tests import brute_force
from tests.support import rows

PREDICTORS = ["a", "zero", "b", "a_plus_b", "constant", "c"]
SCHEMA = ", ".join(
    ["k string", *(f"{name} double" for name in [*PREDICTORS, "y", "n"])]
)
INVALID_ROWS = [
    (None, *[1.0] * 7),
    (*[1.0] * 6, None, 1.0),
    (np.inf, *[1.0] * 7),
    (*[1.0] * 7, 0.0),
]


def make_collinear_predictors(rng, n_rows):
    a, b, c = rng.integers(-9, 10, (3, n_rows))
    return np.column_stack([a, 0 * a, b, a + b, 0 * a + 7, c])


def make_rows(key, x, y, weights):
    return [(key, *map(float, row)) for row in np.column_stack([x, y, weights])]


def fit_locally(solver_factory, x, y):
    x = np.column_stack([np.ones(len(y)), x])
    terms = [str(i) for i in range(x.shape[1])]
    return fit_sample(
        solver_factory(terms), Sample(x, np.array(y, float), np.ones(len(y)))
    ).to_pydict()


def test_weighted_least_squares_per_group(table, both_plans):
    rng = np.random.default_rng(0)
    input_rows = [("unusable", *row) for row in INVALID_ROWS]
    expected = {}
    for key, n_rows in ((None, 200), ("few", 12), ("many", 90)):
        x = make_collinear_predictors(rng, n_rows)
        weights = rng.integers(4, size=n_rows)
        y = x @ [1, 0, -2, 0, 0, 0] + rng.integers(30, size=n_rows)
        input_rows += make_rows(key, x, y, weights) + [
            (key, *row) for row in INVALID_ROWS
        ]
        x = np.insert(x, 0, 1, axis=1).repeat(weights, axis=0)
        y = y.repeat(weights)
        expected[key] = (*brute_force.exact_least_squares(x, y), y)
    fits = fit_linear(table(SCHEMA, *input_rows), "y", PREDICTORS, ["k"], weight="n")
    actual = {(row.k, row.term): row for row in fits.collect()}

    assert len(actual) == 4 * 7
    assert actual["unusable", "a"][2:] == (True, *[None] * 4, 0, 0, *[None] * 5)
    for key, (terms, rss, y) in expected.items():
        for name, term in zip(["intercept", *PREDICTORS], terms, strict=True):
            assert actual[key, name].aliased == (
                name in ("zero", "a_plus_b", "constant")
            )
            assert actual[key, name][3:5] == pytest.approx(term or (None, None))
        fit = actual[key, "c"]
        dof = len(y) - 4
        tss = len(y) * y.var()
        assert fit.p_value == pytest.approx(
            brute_force.student_t_p_value(fit.statistic, dof)
        )
        fit_stats = (len(y), dof, (rss / dof) ** 0.5, 1 - rss / tss)
        adj_r2_and_f_stat = (
            1 - rss / dof / y.var(ddof=1),
            (tss - rss) / 3 / (rss / dof),
        )
        assert fit[7:13] == pytest.approx((*fit_stats, *adj_r2_and_f_stat))


def test_tree_aggregation_merges_partition_summaries(table, monkeypatch):
    monkeypatch.setattr(design, "FAN_IN", 2)
    x = make_collinear_predictors(np.random.default_rng(1), 300)
    y = np.sin(x[:, 0]) + 0.1 * x[:, 5]
    df = table(SCHEMA, *make_rows("all", x, y, np.ones(300))).repartition(7)
    fits = fit_linear(df, "y", ["a", "b", "c"], intercept=False)
    estimates, (rss,), *_ = np.linalg.lstsq(x[:, [0, 2, 5]], y, rcond=None)
    assert [row[2] for row in rows(fits)] == pytest.approx(estimates)
    summary = model_summaries(fits).first()
    assert (summary.n_terms, summary.r_squared) == (3, pytest.approx(1 - rss / (y @ y)))
    univariate_fit = fit_linear(df, "y", ["b"]).where("term = 'b'").first()
    assert 0 < univariate_fit.f_p_value == pytest.approx(univariate_fit.p_value)


def test_empty_input_constant_target_and_saturated_model(table):
    def fit_slope(*points):
        return rows(fit_linear(table("x int, y int", *points), "y", ["x"]))[1][1:10]

    assert fit_slope() == (True, *[None] * 4, 0, 0, None, None)
    assert fit_slope((1, 3), (2, 3), (4, 3)) == (
        False,
        pytest.approx(0),
        0,
        None,
        None,
        3,
        1,
        0,
        None,
    )
    assert fit_slope((1, 3), (2, 5)) == (
        False,
        pytest.approx(2),
        None,
        None,
        None,
        2,
        0,
        None,
        1,
    )
    with pytest.raises(ValueError, match="its own name"):
        fit_linear(table("x int, y int"), "y", ["x", "x"])


@pytest.mark.parametrize(("departure", "aliased"), [(0.9e-7, True), (1.1e-7, False)])
def test_aliasing_at_tolerance_boundary(departure, aliased):
    x = np.tile([1, -1, 1, -1], 500)
    orthogonal = np.tile([1, 1, -1, -1], 500)
    columns = np.column_stack([x, x + departure * orthogonal])
    fit = fit_locally(lambda terms: LeastSquares(terms, True), columns, np.arange(2000))
    assert fit["aliased"] == [False, False, aliased]


def test_weighted_logistic_models_per_group(table, both_plans):
    rng = np.random.default_rng(2)
    x = make_collinear_predictors(rng, 300)
    weights = rng.integers(4, size=300)
    y = rng.random(300) < 1 / (1 + np.exp(1 - 0.3 * x[:, 0] + 0.1 * x[:, 2]))
    input_rows = make_rows(None, x, y, weights) + make_rows(
        "apart", x[:30], x[:30, 3] > 0, np.ones(30)
    )
    input_rows += [
        (key, *row) for key in (None, "unusable") for row in [*INVALID_ROWS, (2.0,) * 8]
    ]
    fits = fit_logistic(table(SCHEMA, *input_rows), "y", PREDICTORS, ["k"], weight="n")
    actual = {(row.k, row.term): row[2:] for row in fits.collect()}

    expected = brute_force.logit(
        x[:, [0, 2, 5]].repeat(weights, axis=0), y.repeat(weights)
    )
    for name, term_stats in zip(["intercept", "a", "b", "c"], expected, strict=True):
        assert actual[None, name] == pytest.approx(
            (weights.sum(), False, *term_stats), rel=1e-8
        )
        assert actual["apart", name] == (30, False, *[None] * 4)
        assert actual["unusable", name] == (0, True, *[None] * 4)
    assert actual[None, "a_plus_b"] == (weights.sum(), True, *[None] * 4)


@pytest.mark.parametrize("extreme", [3, 1000, 2**31 - 1, -(2**31)])
def test_univariate_mle_exists_iff_classes_overlap(extreme):
    rng = np.random.default_rng(3)
    for n_rows in np.repeat(range(2, 14), 25):
        x, y = rng.integers(4, size=n_rows), rng.integers(2, size=n_rows)
        x[:2] = extreme, 0
        has_overlap = all(
            max(x[y == v], default=-np.inf) > min(x[y != v], default=0) for v in (0, 1)
        )
        assert (
            fit_locally(LogisticSolver, x, y)["estimate"][1] is not None
        ) == has_overlap, (x, y)


def test_detects_two_predictor_separation_with_ties():
    rng, outcomes = np.random.default_rng(4), set()
    for n_rows in np.repeat(range(3, 13), 25):
        x = rng.integers(3, size=(n_rows, 2))
        y = rng.integers(2, size=n_rows)
        x[:3] = [0, 0], [1, 0], [0, 1]
        outcomes.add(separable := brute_force.is_separable(x, y))
        assert (
            fit_locally(LogisticSolver, x, y)["estimate"][0] is None
        ) == separable, (x, y)
    assert outcomes == {True, False}


def test_quasi_separation_in_large_sample_has_no_mle():
    rng = np.random.default_rng(5)
    x = rng.integers(10, size=(50_000, 1)).repeat(2, axis=1)
    y = rng.integers(2, size=50_000)
    x[:2, 1] += 1
    y[:2] = 1, 1
    assert fit_locally(LogisticSolver, x, y)["estimate"] == [None] * 3
    y[:2] = 1, 0
    assert None not in fit_locally(LogisticSolver, x, y)["estimate"]
