"""Exact bootstrap resampling without a global row index or a shuffle of individual draws.

A resample is n independent uniform draws from n rows. The rows are partitioned into blocks, the n
draws are allocated to blocks by a multinomial distribution, and each block samples its allocation
from its own rows. The result has exactly the distribution of n uniform draws. A resample is only
represented as per-row draw counts, inside the task that holds the block.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    count,
    lit,
    percentile,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from panelkit.functions.missing import replace_na
from panelkit.functions.syntax import quote_identifiers, as_column
from panelkit.models.blocks import assign_block, count_blocks, distribute_groups
from panelkit.models.linear import COEFFICIENT_COLUMNS, with_slope_test
from panelkit.session import materialise

# Draws are allocated top-down through a tree, so no task handles more than this many blocks.
FAN_OUT = 1_024

# Maximum number of cells (replicates times rows) in a block's draw count matrix.
MAX_BLOCK_CELLS = 2**22

# A residual sum of squares below this fraction of the sums it was derived from is rounding error.
RELATIVE_PRECISION = 1e-13


class Resampling(Protocol):
    """Interface for a set of resamples of ``rows``, independent of the sampling method."""

    rows: DataFrame

    def sums(self, terms: Mapping[str, Column]) -> DataFrame:
        """Sum each named term per ``replicate``, treating nulls as 0."""


class Bootstrap:
    """``times`` resamples of a table, numbered from 1; replicate 0 is the original table.

    ``key`` must be unique. All methods use the same resamples, which depend only on the seed
    and the keys, not on row order or partitioning.
    """

    def __init__(
        self, df: DataFrame, key: Sequence[str], times: int = 1000, seed: int = 123
    ):
        self.rows = materialise(df)
        self.key = list(key)
        self.times = times
        self.seed = seed
        rows_per_block = max(1, MAX_BLOCK_CELLS // (times + 1))
        self._n_blocks = count_blocks(self.rows.count(), rows_per_block)

    def resamples(self) -> DataFrame:
        """Return the rows of each ``replicate`` with their draw count, ``draws`` (at least 1).

        Any model that accepts frequency weights can be fitted on the result, grouped by replicate.
        """

        def select_drawn_rows(block: pa.Table, draws: np.ndarray) -> pa.Table:
            replicate, row_idx = np.nonzero(draws)
            drawn = block.take(row_idx).append_column(
                "replicate", pa.array(replicate, pa.int32())
            )
            return drawn.append_column("draws", pa.array(draws[replicate, row_idx]))

        schema = StructType(
            [*self.rows.schema, *StructType.fromDDL("replicate int, draws int")]
        )
        return self._per_block(self.rows, select_drawn_rows, schema)

    def draw_counts(self, resamples: DataFrame) -> DataFrame:
        """Compute ``times_drawn`` and ``times_left_out`` per key from :meth:`resamples` output."""
        # Replicate 0 contains every row once, so rows that were never drawn are still included.
        return resamples.groupBy(*quote_identifiers(self.key)).agg(
            (F.sum("draws") - 1).alias("times_drawn"),
            (self.times + 1 - count("*")).alias("times_left_out"),
        )

    def sums(self, terms: Mapping[str, Column]) -> DataFrame:
        """Sum each named term over the draws of each ``replicate``, treating nulls as 0."""
        names = list(terms)

        def sum_block(block: pa.Table, draws: np.ndarray) -> pa.Table:
            totals = draws @ np.column_stack([block[name].to_numpy() for name in names])
            replicate = np.arange(len(draws), dtype=np.int32)
            return pa.table(
                {"replicate": replicate, **dict(zip(names, totals.T, strict=True))}
            )

        term_cols = [
            replace_na(term.cast("double")).alias(name) for name, term in terms.items()
        ]
        schema = ", ".join(
            ["replicate int", *(f"{name} double" for name in quote_identifiers(names))]
        )
        partial_sums = self._per_block(
            self.rows.select(*quote_identifiers(self.key), *term_cols),
            sum_block,
            schema,
        )
        return sum_by_replicate(partial_sums, self.times)

    def _per_block(
        self,
        rows: DataFrame,
        block_fn: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and its draw count matrix (replicates by rows)."""
        seed = self.seed
        sort_keys = [(name, "ascending") for name in self.key]

        def resample_block(block: pa.Table, allocation: pa.Table) -> pa.Table:
            rng = np.random.default_rng([seed, 0, allocation["_node"][0].as_py()])
            draws = _draw_row_counts(
                rng, block.num_rows, allocation["draws"][0].values.to_numpy()
            )
            return block_fn(block.sort_by(sort_keys).drop_columns("_block"), draws)

        block_id = assign_block(self.key, self._n_blocks, seed)
        block_sizes = rows.groupBy(block_id.alias("_node")).agg(
            count("*").alias("size")
        )
        allocations = self._share_out(block_sizes, self._n_blocks, level=1)
        blocks = distribute_groups(
            rows.withColumn("_block", block_id), "_block", self._n_blocks
        )
        cogrouped = blocks.cogroup(
            distribute_groups(allocations, "_node", self._n_blocks)
        )
        return cogrouped.applyInArrow(resample_block, schema)

    def _share_out(self, node_sizes: DataFrame, n_nodes: int, level: int) -> DataFrame:
        """Allocate each resample's ``draws`` to every ``_node`` at one level of the tree."""
        if n_nodes == 1:
            return node_sizes.select(
                "_node", array_repeat("size", self.times).alias("draws")
            )
        seed = self.seed

        def allocate_to_children(children: pa.Table, parent: pa.Table) -> pa.Table:
            rng = np.random.default_rng([seed, level, parent["_node"][0].as_py()])
            children = children.sort_by("_node")
            sizes = children["size"].to_numpy()
            draws = rng.multinomial(
                parent["draws"][0].values.to_numpy(), sizes / sizes.sum()
            )
            return pa.table(
                {"_node": children["_node"], "draws": pa.array(list(draws.T))}
            )

        children = node_sizes.selectExpr("*", f"int(_node div {FAN_OUT}) AS _parent")
        parents = children.groupBy(col("_parent").alias("_node")).agg(
            F.sum("size").alias("size")
        )
        parent_allocations = self._share_out(
            parents, math.ceil(n_nodes / FAN_OUT), level + 1
        )
        cogrouped = children.groupBy("_parent").cogroup(
            parent_allocations.groupBy("_node")
        )
        return cogrouped.applyInArrow(
            allocate_to_children, "_node int, draws array<bigint>"
        )


def sum_by_replicate(partial_sums: DataFrame, times: int) -> DataFrame:
    """Sum the columns after ``replicate``, returning every replicate even for empty input."""
    replicates = partial_sums.sparkSession.range(times + 1, numPartitions=1)
    return (
        partial_sums.unionByName(replicates.selectExpr("int(id) AS replicate"), True)
        .groupBy("replicate")
        .agg(
            *[
                replace_na(F.sum(as_column(name))).alias(name)
                for name in partial_sums.columns[1:]
            ]
        )
    )


def fit_replicates(bootstrap: Resampling, y: str, x: str) -> DataFrame:
    """Fit ``y = estimate * x`` per replicate, returning ``n_drawn`` and the coefficient columns.

    Rows with a null ``x`` or ``y`` are resampled as usual but excluded from the fit.
    """
    is_complete = as_column(x).isNotNull() & as_column(y).isNotNull()
    x, y = (when(is_complete, as_column(name).cast("double")) for name in (x, y))
    slope = bootstrap.rows.agg(try_divide(F.sum(x * y), F.sum(x * x))).first()[0] or 0.0
    # Residuals of the original fit are close to each replicate's, which keeps the sums small.
    residual = y - slope * x
    products = {"xx": x * x, "xy": x * y, "xe": x * residual, "ee": residual * residual}
    fits = bootstrap.sums(
        {"drawn": lit(1), "used": is_complete, **products}
    ).selectExpr(
        "replicate",
        "bigint(drawn) AS n_drawn",
        "bigint(used) AS n_rows",
        "try_divide(xy, xx) AS estimate",
        "xx",
        "ee - try_divide(xe * xe, xx) AS remainder",
        f"IF(remainder <= {RELATIVE_PRECISION} * ee, 0, remainder) AS rss",
    )
    return with_slope_test(fits).select("replicate", "n_drawn", *COEFFICIENT_COLUMNS)


def percentile_interval(replicates: DataFrame, level: float = 0.95) -> DataFrame:
    """Return the original fit's ``n_rows`` and ``estimate`` with bootstrap summary statistics.

    ``boot_mean``, ``boot_sd``, ``ci_low`` and ``ci_high`` are null with fewer than two estimates.
    """
    is_original = col("replicate") == 0
    boot_estimate = when(~is_original, col("estimate"))
    moments = {"boot_mean": avg(boot_estimate), "boot_sd": stddev_samp(boot_estimate)}
    summary = moments | confidence_bounds(boot_estimate, level)
    return replicates.agg(
        *[
            F.max(when(is_original, col(name))).alias(name)
            for name in ("n_rows", "estimate")
        ],
        *[
            when(count(boot_estimate) >= 2, value).alias(name)
            for name, value in summary.items()
        ],
    )


def confidence_bounds(estimates: Column, level: float) -> dict[str, Column]:
    """Build ``ci_low`` and ``ci_high`` as linearly interpolated percentiles of the estimates."""
    tail = (1 - level) / 2
    # There is one row per replicate, so the built-in exact percentile is safe here.
    return {
        "ci_low": percentile(estimates, tail),
        "ci_high": percentile(estimates, 1 - tail),
    }


def _draw_row_counts(
    rng: np.random.Generator, n_rows: int, allocations: np.ndarray
) -> np.ndarray:
    """Sample per-row draw counts for a block, given its number of draws in each resample."""
    draws = np.ones((len(allocations) + 1, n_rows), np.int32)
    for replicate, n_draws in enumerate(allocations, start=1):
        draws[replicate] = np.bincount(
            rng.integers(n_rows, size=n_draws), minlength=n_rows
        )
    return draws
