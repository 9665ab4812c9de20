"""Test the distribution of Poisson bootstrap weights and the models fitted with them."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id

from panelkit.models.bootstrap import fit_replicates
from panelkit.models.least_squares import fit_linear
from panelkit.models.poisson import PoissonBootstrap
from tests import brute_force
from tests.support import rows


def collect_weight_matrix(bootstrap):
    return (
        bootstrap.weights().toPandas().pivot(index="id", columns="replicate").to_numpy()
    )


def test_weights_are_independent_and_poisson_distributed(spark):
    weights = collect_weight_matrix(
        PoissonBootstrap(spark.range(500), ["id"], times=400)
    )
    assert (weights[:, 0] == 1).all()
    draws = weights[:, 1:]
    for weight in range(6):
        prob = 1 / (math.e * math.factorial(weight))
        assert (draws == weight).mean() == pytest.approx(
            prob, abs=4 * (prob / draws.size) ** 0.5
        )
    for matrix in (draws, draws.T):
        correlations = np.corrcoef(matrix)[np.triu_indices(len(matrix), 1)]
        assert correlations.std() == pytest.approx(matrix.shape[1] ** -0.5, rel=0.05)
        assert matrix.sum(axis=1).var() == pytest.approx(matrix.shape[1], rel=0.25)


def test_weights_depend_only_on_key_and_seed(table):
    df = table("id string, x int", ("a", 1), ("a", 2), (None, 3), (None, 4), ("b", 5))

    def collect_weights(source_df, seed=123):
        return rows(
            PoissonBootstrap(source_df, ["id"], 30, seed)
            .resamples()
            .drop("x")
            .distinct()
        )

    assert len(collect_weights(df)) == 3 * 31
    assert (
        collect_weights(df)
        == collect_weights(df.orderBy(desc("x")).repartition(3))
        != collect_weights(df, seed=1)
    )
    assert collect_weights(df.where("x = 5")) == collect_weights(df)[-31:]


def test_per_replicate_fits_match_reference(table):
    x, z, y = np.random.default_rng(6).integers(1, 50, (3, 40))
    df = table("id int, x int, z int, y int", *zip(range(40), x, z, y, strict=True))
    bootstrap = PoissonBootstrap(df, ["id"], times=5)
    origin_fits = rows(fit_replicates(bootstrap, "y", "x"))
    linear_fits = fit_linear(
        bootstrap.resamples(), "y", ["x", "z"], ["replicate"], weight="draws"
    )
    linear_fits = rows(linear_fits.where("term = 'z'"))
    for draws, origin_fit, linear_fit in zip(
        collect_weight_matrix(bootstrap).T, origin_fits, linear_fits, strict=True
    ):
        resample = np.column_stack([np.ones(40), x, z, y]).repeat(draws, axis=0)
        assert origin_fit[2:] == pytest.approx(
            brute_force.origin_fit(resample[:, 1], resample[:, 3])
        )
        terms, _ = brute_force.exact_least_squares(resample[:, :3], resample[:, 3])
        assert linear_fit[3:5] == pytest.approx(terms[2])


def test_empty_input_returns_all_replicates(spark):
    sums = PoissonBootstrap(spark.range(0), ["id"], times=2).sums({"n": lit(1)})
    assert rows(sums) == [(0, 0), (1, 0), (2, 0)]


def test_resampling_plan_has_no_shuffle_or_python_udf(spark, capsys):
    PoissonBootstrap(spark.range(9), ["id"]).resamples().explain()
    assert not re.search("Exchange|Python|Arrow|Join", capsys.readouterr().out)


def test_weight_generation_uses_all_cores(spark):
    weights = PoissonBootstrap(spark.range(200), ["id"], times=3).weights()
    partition_ids = {
        pid for pid, _ in weights.select(spark_partition_id(), "draws").collect()
    }
    assert len(partition_ids) >= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("times", [0, 16, 37])
def test_counts_match_aggregated_resamples(spark, times):
    df = spark.range(300).selectExpr(
        "nullif(id div 2, 7) AS id", "nullif(id % 5, 0) AS x"
    )
    bootstrap = PoissonBootstrap(df, ["id"], times)
    expected = (
        bootstrap.resamples()
        .groupBy("x", "replicate")
        .agg(F.sum("draws").alias("draws"))
    )
    counts = bootstrap.counts(["x"])
    assert counts.dtypes == expected.dtypes and rows(counts) == rows(expected)
