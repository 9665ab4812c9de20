"""Test that resamples are n uniform draws with replacement, consistent with draw counts and fits."""

import numpy as np
import pytest

from panelkit.models import bootstrap as bootstrap_module
from panelkit.models.bootstrap import Bootstrap, fit_replicates, percentile_interval
from tests import brute_force
from tests.support import rows

N_ROWS, TIMES = 60, 400


@pytest.fixture
def df(table):
    rng = np.random.default_rng(2)
    x = rng.uniform(1, 9, N_ROWS)
    y = [None if n % 10 == 0 else 0.3 * x[n] + rng.normal() for n in range(N_ROWS)]
    return table("id int, x double, y double", *zip(range(N_ROWS), x, y, strict=True))


@pytest.fixture
def many_blocks(monkeypatch):
    """Force blocks of about five rows in a three-level tree."""
    monkeypatch.setattr(bootstrap_module, "MAX_BLOCK_CELLS", 5 * (TIMES + 1))
    monkeypatch.setattr(bootstrap_module, "FAN_OUT", 3)


def collect_draws(bootstrap):
    draws = np.zeros((TIMES + 1, N_ROWS), int)
    resamples = bootstrap.resamples().toArrow()
    np.add.at(draws, (resamples["replicate"], resamples["id"]), resamples["draws"])
    return draws


def test_draws_are_multinomial_and_independent_of_partitioning(df, many_blocks):
    draws = collect_draws(Bootstrap(df, ["id"], TIMES))
    assert (draws[0] == 1).all() and (draws.sum(axis=1) == N_ROWS).all()
    assert draws[1:].var() == pytest.approx(1 - 1 / N_ROWS, abs=0.04)
    assert (draws[1:] == 0).mean() == pytest.approx(
        (1 - 1 / N_ROWS) ** N_ROWS, abs=0.01
    )
    assert np.abs(draws[1:].mean(axis=0) - 1).max() < 4.5 / TIMES**0.5
    assert (
        draws == collect_draws(Bootstrap(df.orderBy("x").repartition(7), ["id"], TIMES))
    ).all()
    assert (draws != collect_draws(Bootstrap(df, ["id"], TIMES, seed=1))).any()


def test_draw_counts_and_fits_match_resamples(df, many_blocks):
    bootstrap = Bootstrap(df, ["id"], TIMES)
    draws = collect_draws(bootstrap)
    draw_counts = [
        row[-2:] for row in rows(bootstrap.draw_counts(bootstrap.resamples()))
    ]
    assert draw_counts == list(
        zip(draws[1:].sum(axis=0), (draws[1:] == 0).sum(axis=0), strict=True)
    )

    _, x, y = np.array(rows(df), float).T
    replicates = fit_replicates(bootstrap, "y", "x")
    fits = rows(replicates)
    for replicate in (0, 1, TIMES):
        indices = np.repeat(np.arange(N_ROWS), draws[replicate] * ~np.isnan(y))
        expected = (replicate, N_ROWS, *brute_force.origin_fit(x[indices], y[indices]))
        assert fits[replicate] == pytest.approx(expected)

    slopes = np.array([fit[3] for fit in fits[1:]])
    summary = (slopes.mean(), slopes.std(ddof=1), *np.quantile(slopes, [0.025, 0.975]))
    assert tuple(percentile_interval(replicates).first()) == pytest.approx(
        fits[0][2:4] + summary
    )


def test_resample_of_single_repeated_row_fits_exactly(table):
    df = table("id int, x double, y double", (1, 0.3, 0.7), (2, 1.1, 0.1))
    fits = fit_replicates(Bootstrap(df, ["id"], 30), "y", "x").where(
        "abs(estimate - 7 / 3) < 1e-9"
    )
    assert {(row.std_error, row.statistic) for row in fits.collect()} == {(0, None)}


def test_empty_input_returns_all_replicates(df):
    replicates = fit_replicates(Bootstrap(df.limit(0), ["id"], 3), "y", "x")
    assert rows(replicates) == [(n, 0, 0, None, None, None, None) for n in range(4)]
    assert rows(percentile_interval(replicates)) == [(0, None, None, None, None, None)]
