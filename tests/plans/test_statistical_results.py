"""Test models, samples and estimates that cannot be expressed in SQL, using the sample tables."""

import numpy as np
import pandas as pd
import pytest

from panelkit.expected import expected_sql
from panelkit.operators.columns import select_matching
from panelkit.plans.brewing import jobs as brewing_jobs
from panelkit.plans.brewing import queries as brewing
from panelkit.plans.brewing.materials import MALT, MONTH_KEY, SUGAR
from panelkit.plans.cohort import flat
from panelkit.plans.cohort import jobs as cohort_jobs
from panelkit.plans.cohort.tables import read_cohort
from panelkit.plans.sheets import jobs as sheet_jobs
from panelkit.plans.sheets import queries as sheets
from tests import brute_force
from tests.support import rows, run_sql


def run_expected_sql(data_dir, name):
    return run_sql(data_dir, expected_sql(name)).to_pandas()


def to_indexed_pandas(df, *index_cols):
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(list(index_cols)).sort_index() if index_cols else pdf


def test_intervention_analysis(spark, larger_data_dir, tmp_path):
    outputs = sheet_jobs.analyse_interventions(
        sheets.stored_rows(spark, larger_data_dir), tmp_path
    )
    scores = run_expected_sql(larger_data_dir, "scores_by_slot")
    summaries = run_expected_sql(larger_data_dir, "contrast_summary").groupby("measure")
    differences = (
        run_expected_sql(larger_data_dir, "contrast_differences")
        .groupby("measure")
        .med_diff
    )
    digest = rows(outputs["digest"])
    for (measure, summary), actual in zip(summaries, digest, strict=True):
        observed = scores[scores[measure].notna()]
        _, slope = brute_force.logit(
            summary.med_score.to_numpy(), summary.interv.to_numpy()
        )
        counts = (len(observed), (observed.interv == 1).sum(), len(summary) // 2)
        assert actual == pytest.approx(
            (measure, *counts, differences.median()[measure], *slope[:2])
        )

    sample = to_indexed_pandas(outputs["sample_one_per_child"])
    children = scores.groupby("pseudo_id", dropna=False)
    assert sorted(sample.n_rows) == sorted(children.size())
    assert len(
        sample.merge(scores[sample.columns.drop("n_rows")].drop_duplicates())
    ) == len(sample)
    probabilities = children.interv.agg(lambda flags: (flags == 1).mean())
    tolerance = 4 * np.sqrt((probabilities * (1 - probabilities)).sum())
    assert (sample.interv == 1).sum() == pytest.approx(
        probabilities.sum(), abs=tolerance
    )


def test_approximate_distinct_child_counts(spark, larger_data_dir):
    scores = run_expected_sql(larger_data_dir, "scores_by_slot")
    groups = [(None, scores), *scores.groupby("time_axis")]
    actual = rows(sheets.children_over_time(spark, larger_data_dir))
    for (time, group), row in zip(groups, actual, strict=True):
        child_counts = (
            group.pseudo_id.nunique(),
            group.pseudo_id[group.interv == 1].nunique(),
        )
        assert row[:2] == (time, len(group))
        assert row[2:] == pytest.approx(child_counts, rel=0.02)


def test_approximate_quartiles(spark, odd_dir):
    lines = run_expected_sql(odd_dir, "report_lines").dropna(subset="month_current")
    actual = brewing.material_quartiles(spark, odd_dir).collect()
    assert len(actual) == lines.material.nunique(dropna=False)
    for material, n_values, *quartiles in actual:
        amounts = np.sort(lines.month_current[lines.material.isin([material])])
        assert n_values == len(amounts)
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            ranks = np.flatnonzero(amounts == quartile) + 1
            assert np.abs(ranks - probability * n_values).min() <= 1 + n_values / 1000


def test_brewery_fits(spark, data_dir):
    months = run_expected_sql(data_dir, "monthly_wide").dropna(subset=[MALT, SUGAR])
    actual = rows(brewing.brewery_fits(spark, data_dir))
    for (brewery, group), row in zip(months.groupby("brewery_id"), actual, strict=True):
        assert row == pytest.approx(
            (brewery, *brute_force.origin_fit(group[MALT], group[SUGAR]))
        )


def test_bootstrap_matches_robust_standard_error(spark, larger_data_dir, tmp_path):
    months = run_expected_sql(larger_data_dir, "monthly_wide")
    x, y = months[[MALT, SUGAR]].dropna().to_numpy().T
    fit = brute_force.origin_fit(x, y)
    slope = fit[1]
    std_error = np.linalg.norm(x * (y - fit[1] * x)) / (x @ x)

    outputs = brewing_jobs.run_study(
        spark, f"{larger_data_dir}/brewing_materials.parquet", tmp_path
    )
    replicates = rows(outputs["replicates"])
    assert [row[:2] for row in replicates] == [
        (replicate, len(months)) for replicate in range(1001)
    ]
    assert replicates[0][2:] == pytest.approx(fit)
    assert rows(outputs["sugar_malt_origin_fit"])[0][:5] == pytest.approx(fit)
    interval = brewing.slope_interval(spark, larger_data_dir).first()
    assert tuple(interval) == pytest.approx(tuple(outputs["slope_interval"].first()))
    assert interval.boot_sd == pytest.approx(std_error, rel=0.15)
    ci_bounds = [slope - 1.96 * std_error, slope + 1.96 * std_error]
    assert [interval.ci_low, interval.ci_high] == pytest.approx(
        ci_bounds, abs=0.5 * std_error
    )

    draws = to_indexed_pandas(brewing.draw_counts(spark, larger_data_dir))
    assert draws.times_drawn.sum() == 1000 * len(months)
    assert draws.times_left_out.mean() == pytest.approx(1000 / np.e, abs=2)


def test_writes_resamples_and_draw_counts(spark, data_dir, tmp_path):
    outputs = brewing_jobs.write_resamples(
        spark, f"{data_dir}/brewing_materials.parquet", tmp_path
    )
    months = (
        run_expected_sql(data_dir, "monthly_wide")
        .set_index(list(MONTH_KEY))
        .sort_index()
    )
    draws = to_indexed_pandas(
        outputs["resamples"], *MONTH_KEY, "replicate"
    ).draws.unstack(fill_value=0)
    assert draws.index.equals(months.index) and list(draws.columns) == list(range(1001))
    assert (draws[0] == 1).all() and (draws.sum() == len(months)).all()
    counts = to_indexed_pandas(outputs["draw_counts"], *MONTH_KEY)
    bootstrap_draws = draws.drop(columns=0)
    assert (counts.times_drawn == bootstrap_draws.sum(axis=1)).all()
    assert (counts.times_left_out == (bootstrap_draws == 0).sum(axis=1)).all()


@pytest.fixture(scope="module")
def few_features(spark, larger_data_dir):
    """Limit job inputs to about a dozen features per scale so that all trials can run."""
    pattern = "^(kuss|faces|ppmd)_(sum|max|median)$|^nr_(age|weight|height|gender|op_)"
    tables = flat.flat_imputed(read_cohort(spark, larger_data_dir))
    reduced_tables = {
        scale: select_matching(df, pattern, flat.KEYS) for scale, df in tables.items()
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(flat, "flat_imputed", lambda _: reduced_tables)
        yield {scale: flat.feature_names(df) for scale, df in reduced_tables.items()}


def test_writes_square_importance_matrix(
    spark, larger_data_dir, few_features, tmp_path
):
    outputs = cohort_jobs.write_importance(spark, larger_data_dir, tmp_path)
    pairs = to_indexed_pandas(outputs["pairs"], "target", "predictor")
    features = few_features["KUSS"]
    assert all(pairs.decision[name, name] == "Confirmed" for name in features)
    assert pairs.decision["nr_weight", "nr_age_in_months"] == "Confirmed"
    assert pairs.decision["kuss_sum", "kuss_max"] == "Confirmed"
    unrelated = pairs.loc["nr_weight", "nr_gender"]
    assert (unrelated.decision, unrelated.raw_score) == ("Rejected", 0)
    matrix = to_indexed_pandas(outputs["matrix"], "target")
    assert list(matrix.columns) == features
    np.testing.assert_array_equal(matrix, pairs.score.unstack()[features])


def test_feature_selection_reduces_matrix_and_table(
    spark, larger_data_dir, few_features, tmp_path
):
    outputs = cohort_jobs.write_feature_selection(
        spark, larger_data_dir, tmp_path, max_trials=40
    )
    selection = (
        to_indexed_pandas(outputs["selection"])
        .sort_values(["place", "feature"])
        .groupby("pain_scale")
    )
    for (scale, candidates), (_, selected) in zip(
        few_features.items(), selection, strict=True
    ):
        pairs = to_indexed_pandas(outputs[f"pairs_{scale}"])
        weights = (
            pairs.groupby("target").score.mean()
            * pairs.groupby("predictor").score.mean()
        )
        assert len(pairs) == len(candidates) ** 2
        assert {"Confirmed", "Rejected"} <= set(pairs.decision)
        assert list(selected.feature) == list(
            weights.nlargest(len(candidates) // 4).index
        )
        assert outputs[f"flat_reduced_{scale}"].columns[2:] == list(selected.feature)
        assert to_indexed_pandas(outputs[f"matrix_{scale}"], "target").shape == (
            len(selected),
            len(selected),
        )
