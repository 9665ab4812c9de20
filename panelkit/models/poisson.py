"""Poisson bootstrap, where each sampling unit gets an independent weight in every replicate.

In n draws from n units, each unit's count is approximately Poisson(1). Drawing these counts
independently (Hanley and MacGibbon, 2006) lets a weight be derived from a hash of the seed, the
unit's key and the replicate. This needs no counts, row numbers, joins, shuffles or Python UDFs,
and all rows of a unit get the same weight across partitions and tables.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from panelkit.functions.keys import row_hash
from panelkit.functions.syntax import quote_identifiers, array_sql, as_column
from panelkit.models.blocks import max_task_count
from panelkit.models.bootstrap import sum_by_replicate

# The probability of a larger weight is below 1e-14.
MAX_WEIGHT = 16

# Looking up a row's group costs far more than a draw, so do it once per batch of replicates.
_REPLICATES_PER_BATCH = 16


class PoissonBootstrap:
    """Generate ``times`` replicates numbered from 1; replicate 0 gives every unit a weight of 1.

    Rows with the same ``key``, including nulls, form one unit, such as a child's observations.
    A unit's weights are independent of other rows, row order and partitioning.
    """

    def __init__(
        self, df: DataFrame, key: Sequence[str], times: int = 1000, seed: int = 123
    ):
        self.rows = df
        self.key = list(key)
        self.times = times
        self.seed = seed

    def resamples(self) -> DataFrame:
        """Return each row once per ``replicate``, with its weight (possibly 0) in ``draws``.

        Any model that supports frequency weights can be fitted on the result, grouped by replicate.
        """
        return self._weighted(self.rows)

    def weights(self) -> DataFrame:
        """Return one row per unit and ``replicate``, with its weight in ``draws``."""
        key_cols = quote_identifiers(self.key)
        # Repartition explicitly: Spark would size partitions by the keys' bytes before the explode.
        units_df = (
            self.rows.select(key_cols).distinct().repartition(max_task_count(self.rows))
        )
        return self._weighted(units_df)

    def counts(self, by: Sequence[str]) -> DataFrame:
        """Sum ``draws`` per ``replicate`` and ``by`` group.

        For a model with few distinct rows, only these totals are shuffled, not the full resamples.
        """
        group_cols = quote_identifiers(by)
        offsets = range(_REPLICATES_PER_BATCH)
        batch_starts = F.expr(
            f"explode(sequence(0, {self.times}, {_REPLICATES_PER_BATCH}))"
        )
        hash_exprs = [
            f"xxhash64(_lot, _first + {offset}) AS _lot{offset}" for offset in offsets
        ]
        weight_exprs = [
            _replicate_weight_sql(f"_lot{offset}", f"_first + {offset}")
            for offset in offsets
        ]
        return (
            self.rows.select(*group_cols, row_hash(self.key, self.seed).alias("_lot"))
            .withColumn("_first", batch_starts)
            .selectExpr(*group_cols, "_first", *hash_exprs)
            .groupBy(*group_cols, "_first")
            .agg(
                F.expr(array_sql(f"sum({expr})" for expr in weight_exprs)).alias(
                    "_sums"
                )
            )
            .selectExpr(*group_cols, "_first", "posexplode(_sums) AS (_step, draws)")
            .selectExpr(*group_cols, "_first + _step AS replicate", "draws")
            .where(f"replicate <= {self.times}")
        )

    def sums(self, terms: Mapping[str, Column]) -> DataFrame:
        """Return the weighted sum of each named term per ``replicate``, treating null as 0."""
        term_cols = [term.cast("double").alias(name) for name, term in terms.items()]
        resampled_df = self._weighted(
            self.rows.select(*quote_identifiers(self.key), *term_cols)
        )
        weighted_cols = [(as_column(name) * col("draws")).alias(name) for name in terms]
        return sum_by_replicate(
            resampled_df.select("replicate", *weighted_cols), self.times
        )

    def _weighted(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_lot", row_hash(self.key, self.seed))
            .withColumn("replicate", F.expr(f"explode(sequence(0, {self.times}))"))
            .withColumn("_lot", xxhash64("_lot", "replicate"))
            .withColumn("draws", F.expr(_replicate_weight_sql("_lot", "replicate")))
            .drop("_lot")
        )


def poisson_sql(hash_expr: str) -> str:
    """Build SQL that maps a uniform signed 64-bit integer to a Poisson(1) variate."""
    cdf = accumulate(
        1 / (math.e * math.factorial(weight)) for weight in range(MAX_WEIGHT)
    )
    thresholds = (int(probability * 2**64) - 2**63 for probability in cdf)
    cases = " ".join(
        f"WHEN {hash_expr} < {threshold} THEN {weight}"
        for weight, threshold in enumerate(thresholds)
    )
    return f"CASE {cases} ELSE {MAX_WEIGHT} END"


def _replicate_weight_sql(hash_expr: str, replicate_expr: str) -> str:
    return f"IF({replicate_expr} = 0, 1, {poisson_sql(hash_expr)})"
