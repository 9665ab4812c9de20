"""Fit models with many predictors from mergeable per-partition summaries.

A summary stores the Gram matrix X^T X as its triangular factor R. Two factors are merged by
stacking them and taking a QR decomposition (Demmel et al., 2012). This keeps twice as many digits
as adding the matrices, which is needed to distinguish collinear terms from nearly collinear ones.
Only summaries are shuffled or collected, and their size depends only on the number of terms.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from panelkit.functions.syntax import quote_identifiers, array_sql, quote_identifier
from panelkit.models.blocks import max_task_count
from panelkit.operators.groups import split_by_size
from panelkit.operators.joins import natural_join
from panelkit.operators.sizes import distinct_levels

INTERCEPT = "intercept"

# A term is aliased if the preceding terms leave at most this fraction of its norm unexplained.
ALIAS_TOLERANCE = 1e-7

# Maximum number of partial summaries per model that a task or the driver merges.
FAN_IN = 32

_SUMMARY_SCHEMA = (
    "model int, root array<double>, sums array<double>, peaks array<double>"
)


class Summary(NamedTuple):
    """Mergeable statistics: a Gram matrix factor (``root``), ``sums`` and maxima (``peaks``)."""

    root: np.ndarray
    sums: np.ndarray
    peaks: np.ndarray = np.zeros(0)

    def merged(self, other: "Summary") -> "Summary":
        """Return a summary covering the rows of both summaries."""
        r_factor = gram_factor(np.vstack([self.root, other.root]))
        return Summary(
            r_factor, self.sums + other.sums, np.maximum(self.peaks, other.peaks)
        )


class Sample(NamedTuple):
    """The design matrix, target and frequency weights of complete rows within a task."""

    x: np.ndarray
    y: np.ndarray
    weight: np.ndarray


class IterativeModel(Protocol):
    """A model that is repeatedly updated from a summary of all its rows until ``finished``."""

    terms: Sequence[str]
    finished: bool
    columns: pa.Schema

    def summarise(self, sample: Sample) -> Summary:
        """Compute the statistics needed by the next update for a subset of the rows."""

    def update(self, summary: Summary) -> None:
        """Update the model from the merged summary of all rows."""

    def coefficients(self) -> Mapping[str, object]:
        """Return a scalar or per-term values for each of ``columns``. NaN represents null."""


def term_names(predictors: Sequence[str], intercept: bool) -> list[str]:
    """Return the model's term names in order."""
    terms = [INTERCEPT] * intercept + list(predictors)
    if not terms or len(set(terms)) < len(terms):
        raise ValueError(
            "A model needs at least one term, and each under its own name."
        )
    return terms


def build_design_rows(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    by: Sequence[str],
    intercept: bool,
    weight: str | None,
) -> DataFrame:
    """Return the ``by`` columns, an array ``_values`` of the terms and target, and ``_weight``.

    Rows with a null or non-finite value, or without a positive weight, get weight 0 rather than
    being dropped, so that their group is preserved.
    """
    values = ["1D"] * intercept + [
        f"double({name})" for name in quote_identifiers([*predictors, target])
    ]
    weight_sql = f"double({quote_identifier(weight)})" if weight else "1D"
    is_valid_sql = "_weight > 0 AND forall(array_append(_values, _weight), v -> abs(v) < double('inf'))"
    return (
        df.selectExpr(
            *quote_identifiers(by),
            f"{array_sql(values)} AS _values",
            f"{weight_sql} AS _weight",
        )
        .withColumn("_weight", expr(f"IF({is_valid_sql}, _weight, 0)"))
        .withColumn("_values", expr("IF(_weight > 0, _values, NULL)"))
    )


def fit_models(
    rows: DataFrame, by: Sequence[str], model_factory: Callable[[], IterativeModel]
) -> DataFrame:
    """Fit one model per group, or one overall, on the output of :func:`build_design_rows`.

    Returns the coefficients. There can be any number of small groups, each fitted within a single
    task. Ungrouped tables and large groups are summarised without shuffling their rows, and all
    their models share one pass per update.
    """
    if not by:
        return _fit_distributed(rows, by, model_factory)
    return split_by_size(rows, by).apply(
        lambda small_df: _fit_in_tasks(small_df, by, model_factory),
        lambda large_df: _fit_distributed(large_df, by, model_factory),
    )


def fit_sample(model: IterativeModel, sample: Sample) -> pa.Table:
    """Fit a model on an in-memory sample and return its coefficient table."""
    while not model.finished:
        model.update(model.summarise(sample))
    return _coefficient_table(model)


def gram_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the square, upper triangular R such that R^T R is the columns' Gram matrix."""
    n_cols = matrix.shape[1]
    return np.linalg.qr(
        np.vstack([matrix, np.zeros((max(n_cols - len(matrix), 0), n_cols))]), "r"
    )


def independent_column_mask(matrix: np.ndarray) -> np.ndarray:
    """Flag the columns that are nonzero and linearly independent of earlier flagged columns."""
    basis = np.zeros((len(matrix), 0))
    independent = []
    for column in matrix.T:
        residual = column - basis @ (column @ basis)
        # Reorthogonalise to remove the rounding error left by the first projection.
        residual -= basis @ (residual @ basis)
        residual_norm = np.linalg.norm(residual)
        independent.append(residual_norm > ALIAS_TOLERANCE * np.linalg.norm(column))
        if independent[-1]:
            basis = np.column_stack([basis, residual / residual_norm])
    return np.array(independent)


def expand_to_all_terms(values: np.ndarray, fitted_mask: np.ndarray) -> np.ndarray:
    """Expand the values of the fitted terms to all terms, filling the rest with NaN."""
    expanded = np.full(len(fitted_mask), np.nan)
    expanded[fitted_mask] = values
    return expanded


def _fit_in_tasks(
    rows: DataFrame, by: Sequence[str], model_factory: Callable[[], IterativeModel]
) -> DataFrame:
    def fit_group(group: pa.Table) -> pa.Table:
        model = model_factory()
        table = fit_sample(model, _to_sample(group, model))
        for name in by:
            table = table.append_column(name, pa.repeat(group[name][0], len(table)))
        return table

    keys = quote_identifiers(by)
    schema = StructType(
        [*rows.select(keys).schema, *from_arrow_schema(model_factory().columns)]
    )
    return (
        rows.repartition(max_task_count(rows), *keys)
        .groupBy(keys)
        .applyInArrow(fit_group, schema)
    )


def _fit_distributed(
    rows: DataFrame, by: Sequence[str], model_factory: Callable[[], IterativeModel]
) -> DataFrame:
    spark = rows.sparkSession
    if not by:
        return _fit_indexed_models(
            rows.withColumn("_model", lit(0)), [model_factory()]
        ).drop("_model")
    levels = [
        (*level, model_id) for model_id, level in enumerate(distinct_levels(rows, by))
    ]
    schema = StructType(list(rows.select(quote_identifiers(by)).schema)).add(
        "_model", "integer"
    )
    groups = broadcast(spark.createDataFrame(levels, schema))
    fits = _fit_indexed_models(
        natural_join(rows, groups, "inner"), [model_factory() for _ in levels]
    )
    return groups.join(fits, "_model").drop("_model")


def _fit_indexed_models(rows: DataFrame, models: list[IterativeModel]) -> DataFrame:
    rows = rows.select("_model", "_values", "_weight")
    n_partitions = rows.rdd.getNumPartitions()
    while unfinished := {
        i: model for i, model in enumerate(models) if not model.finished
    }:
        summaries = _aggregate_summaries(rows, n_partitions, unfinished)
        for model_id, model in unfinished.items():
            empty_sample = Sample(
                np.zeros((0, len(model.terms))), np.zeros(0), np.zeros(0)
            )
            model.update(summaries.get(model_id) or model.summarise(empty_sample))
    table = pa.concat_tables(map(_coefficient_table, models))
    model_ids = np.arange(len(models), dtype=np.int32).repeat(len(models[0].terms))
    return rows.sparkSession.createDataFrame(
        table.append_column("_model", pa.array(model_ids))
    )


def _aggregate_summaries(
    rows: DataFrame, n_partitions: int, models: Mapping[int, IterativeModel]
) -> dict[int, Summary]:
    """Summarise each partition in a single pass and merge the results by tree aggregation."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = _Totals()
        for batch in batches:
            model_ids = batch["_model"].to_numpy()
            for model_id in models.keys() & np.unique(model_ids).tolist():
                model = models[model_id]
                model_rows = batch.filter(model_ids == model_id)
                totals.add(model_id, model.summarise(_to_sample(model_rows, model)))
        yield from totals.batches()

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _Totals.read(batches).batches()

    partials = rows.mapInArrow(summarise_partition, _SUMMARY_SCHEMA)
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        bucketed = partials.withColumn("lane", spark_partition_id() % n_partitions)
        partials = bucketed.repartitionById(n_partitions, "lane").mapInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
    return _Totals.read(partials.toArrow().to_batches())


class _Totals(dict[int, Summary]):
    """Merged summaries keyed by model id."""

    def add(self, model_id: int, summary: Summary) -> None:
        """Merge a partial summary into the model's running total."""
        self[model_id] = self[model_id].merged(summary) if model_id in self else summary

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Serialise the summaries as one single-row record batch per model."""
        for model_id, summary in self.items():
            arrays = {
                name: [array.ravel()] for name, array in summary._asdict().items()
            }
            yield pa.record_batch({"model": pa.array([model_id], pa.int32()), **arrays})

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> "_Totals":
        """Deserialise and merge the summaries produced by :meth:`batches`."""
        totals = cls()
        for batch in batches:
            for row_idx, model_id in enumerate(batch["model"].to_pylist()):
                r_factor, *rest = (
                    batch[name][row_idx].values.to_numpy() for name in Summary._fields
                )
                totals.add(
                    model_id,
                    Summary(r_factor.reshape(math.isqrt(len(r_factor)), -1), *rest),
                )
        return totals


def _to_sample(rows: pa.Table | pa.RecordBatch, model: IterativeModel) -> Sample:
    weight = rows["_weight"].to_numpy()
    values = (
        pc.list_flatten(rows["_values"]).to_numpy().reshape(-1, len(model.terms) + 1)
    )
    return Sample(values[:, :-1], values[:, -1], weight[weight > 0])


def _coefficient_table(model: IterativeModel) -> pa.Table:
    values = model.coefficients()
    columns = [
        pa.array(
            np.resize(values[field.name], len(model.terms)),
            field.type,
            from_pandas=True,
        )
        for field in model.columns
    ]
    return pa.table(columns, model.columns)
