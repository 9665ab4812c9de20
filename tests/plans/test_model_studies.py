"""Test multiple regression and bootstrap jobs against reference fits on the expected SQL output."""

import numpy as np
import pandas as pd
import pytest

from panelkit import cli
from panelkit.plans.brewing import queries as brewing
from panelkit.plans.cohort import queries as cohort
from panelkit.plans.sheets import queries as sheets
from panelkit.plans.sheets.cells import ITEMS
from panelkit.sources.releases import load_tables
from tests import brute_force
from tests.plans.test_statistical_results import to_indexed_pandas, run_expected_sql
from tests.support import rows


def load_complete_cases(data_dir, target, predictors=None):
    """Yield (scale, features, target) for the complete cases of each pain scale.

    Predictors default to all features except the target.
    """
    target_values = pd.read_parquet(f"{data_dir}/cohort_cases.parquet").set_index(
        "case_id"
    )[target]
    for scale, group in run_expected_sql(data_dir, "flat_imputed_cells").groupby(
        "pain_scale"
    ):
        wide = group.pivot(index="case_id", columns="feature", values="feature_value")
        complete = (
            wide[predictors or wide.columns.drop(f"nr_{target}")]
            .join(target_values)
            .dropna()
        )
        yield scale, complete.drop(columns=target), complete[target]


def test_discharge_models_with_all_features(spark, larger_data_dir):
    actual = to_indexed_pandas(
        cohort.discharge_models(spark, larger_data_dir), "pain_scale", "term"
    )
    for scale, features, y in load_complete_cases(larger_data_dir, "entlassungtag"):
        fit = actual.loc[scale].loc[["intercept", *sorted(features)]]
        x = np.column_stack([np.ones(len(y)), features[sorted(features)]])
        ranks = [np.linalg.matrix_rank(x[:, : n + 1]) for n in range(len(fit))]
        assert len(fit) == len(actual.loc[scale]) and fit.aliased.any()
        assert list(fit.aliased) == list(np.diff(ranks, prepend=0) == 0)
        assert fit.estimate.isna().equals(fit.aliased)

        x, fit = x[:, ~fit.aliased], fit[~fit.aliased]
        estimates, (rss,), *_ = np.linalg.lstsq(x, y, rcond=None)
        sigma = np.sqrt(rss / (len(y) - len(fit)))
        np.testing.assert_allclose(fit.estimate, estimates, 1e-7, 1e-10)
        np.testing.assert_allclose(
            fit.std_error, sigma * np.linalg.norm(np.linalg.pinv(x), axis=1)
        )
        fit_stats = [
            len(y),
            len(y) - len(fit),
            sigma,
            1 - rss / (len(y) * y.var(ddof=0)),
        ]
        assert list(fit.iloc[0, -4:]) == pytest.approx(fit_stats)


def test_discharge_models_with_custom_target_and_predictors(spark, data_dir, tmp_path):
    predictors = ["nr_height_cm", "nr_age_in_months"]
    options = ["--target", "weight", "--predictors", *predictors]
    cli.main(["discharge-models", data_dir, str(tmp_path), *options], spark)
    outputs = load_tables(spark, str(tmp_path))
    actual = to_indexed_pandas(outputs["coefficients"], "pain_scale", "term")
    summaries = rows(outputs["summaries"])
    expected = load_complete_cases(data_dir, "weight", predictors)
    for (scale, features, y), summary in zip(expected, summaries, strict=True):
        terms, _ = brute_force.exact_least_squares(
            features[predictors].assign(intercept=1), y
        )
        fit = actual.loc[scale].loc[[*predictors, "intercept"]]
        np.testing.assert_allclose(fit[["estimate", "std_error"]], terms)
        assert summary[:3] + summary[-2:] == (scale, len(y), len(y) - 3, 3, 0)


def test_item_logit_matches_reference_for_each_measure(spark, larger_data_dir):
    scores = run_expected_sql(larger_data_dir, "scores_by_slot").query(
        "time_axis > 1 and interv in (0, 1)"
    )
    actual = to_indexed_pandas(
        sheets.item_logit(spark, larger_data_dir), "measure", "term"
    )
    assert len(actual) == 36 and not actual.aliased.any()
    for measure in ("kuss", "faces"):
        complete = (
            scores[[measure, "time_axis", *ITEMS, "interv"]].dropna().to_numpy(float)
        )
        fit = actual.loc[measure].loc[["intercept", "score", "time_axis", *ITEMS]]
        assert set(fit.n_rows) == {len(complete)}
        expected = brute_force.logit(complete[:, :-1], complete[:, -1])
        np.testing.assert_allclose(fit.iloc[:, 2:], expected, 1e-7)


def test_cluster_bootstrap_matches_cluster_robust_standard_error(
    spark, larger_data_dir, tmp_path
):
    input_path = f"{larger_data_dir}/sheet_rows.parquet"
    cli.main(["bootstrap-interventions", input_path, str(tmp_path)], spark)
    outputs = load_tables(spark, str(tmp_path))
    replicates = to_indexed_pandas(outputs["replicates"], "measure", "replicate")
    weights = to_indexed_pandas(outputs["weights"])
    intervals = to_indexed_pandas(outputs["intervals"], "measure")
    for measure, summary in run_expected_sql(
        larger_data_dir, "contrast_summary"
    ).groupby("measure"):
        fits = replicates.loc[measure]
        n = len(summary) // 2
        assert list(fits.index) == list(range(1001)) and set(fits.n_children) == {n}
        for replicate in (0, 1, 1000):
            weighted = summary.merge(weights[weights.replicate == replicate])
            resample = weighted.loc[weighted.index.repeat(weighted.draws)]
            (intercept, *_), (slope, *_) = brute_force.logit(
                resample.med_score, resample.interv.to_numpy()
            )
            assert list(fits.loc[replicate])[1:] == pytest.approx(
                [len(resample) // 2, intercept, slope]
            )

        x = np.column_stack([np.ones(2 * n), summary.med_score])
        p = 1 / (1 + np.exp(-x @ fits.loc[0, ["intercept", "log_odds"]].to_numpy()))
        influence = (x @ np.linalg.inv(x.T * (p * (1 - p)) @ x))[:, 1] * (
            summary.interv - p
        )
        std_error = np.linalg.norm(
            influence.groupby(summary.pseudo_id, dropna=False).sum()
        )
        slopes = fits.log_odds[1:]
        sizes = fits.n_drawn[1:]
        assert slopes.mean() == pytest.approx(fits.log_odds[0], abs=std_error / 2)
        assert (slopes.std(), sizes.std()) == pytest.approx(
            (std_error, n**0.5), rel=0.15
        )
        ci_bounds = intervals.loc[measure, ["ci_low", "ci_high"]]
        assert list(ci_bounds) == pytest.approx(list(slopes.quantile([0.025, 0.975])))


def test_poisson_bootstrap_interval_matches_exact_bootstrap(spark, larger_data_dir):
    exact = brewing.slope_interval(spark, larger_data_dir).first()
    poisson = brewing.poisson_slope_interval(spark, larger_data_dir).first()
    assert poisson[:2] == pytest.approx(exact[:2])
    assert poisson.boot_sd == pytest.approx(exact.boot_sd, rel=0.1)
    assert poisson[4:] == pytest.approx(exact[4:], abs=0.4 * exact.boot_sd)


def test_extreme_and_malformed_values_do_not_drop_output_rows(spark, odd_dir):
    assert sheets.item_logit(spark, odd_dir).count() == 36
    assert sheets.resampled_logits(spark, odd_dir).count() == 3003
    assert (
        cohort.discharge_models(spark, odd_dir).where("term = 'intercept'").count() >= 2
    )


def test_empty_tables(spark, empty_dir):
    assert rows(cohort.discharge_models(spark, empty_dir)) == []
    assert rows(sheets.resampled_logits(spark, empty_dir)) == []
    terms = rows(sheets.item_logit(spark, empty_dir))
    assert [row[2:] for row in terms] == [(0, True, *[None] * 4)] * 36
