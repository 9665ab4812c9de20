"""Ranking, top-N selection and sampling without a single-partition sort."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    log,
    row_number,
    sequence,
    struct,
)

from panelkit.functions.keys import row_uniform
from panelkit.functions.syntax import quote_identifiers, as_column, quote_identifier
from panelkit.operators.columns import columns_except
from panelkit.operators.ordered import add_running_total
from panelkit.operators.quantiles import value_counts
from panelkit.operators.sizes import broadcast_if_small
from panelkit.session import materialise


def add_rank(df: DataFrame, column: str) -> DataFrame:
    """Add the rank ``place``: 1 plus the number of rows with a greater value, or null for nulls."""
    df = materialise(df)
    return _join_ranks(df, column, _rank_distinct_values(df, column), "left")


def top_fraction(df: DataFrame, column: str, fraction: float | Fraction) -> DataFrame:
    """Return the rows whose rank (``place``) is at most ``fraction`` of the total row count.

    Tied rows are kept or dropped together. Nulls count towards the total but are never returned.
    """
    exact_fraction = Fraction(str(fraction))
    df = materialise(df)
    max_rank = int(exact_fraction * df.count())
    ranks = _rank_distinct_values(df, column).where(col("place") <= max_rank)
    return _join_ranks(df, column, ranks, "inner")


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with the row number in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), each task limits its
    groups to ``n`` rows before the shuffle, so large groups do not cause skew.
    """
    window = Window.partitionBy(*quote_identifiers(by)).orderBy(
        *quote_identifiers(order)
    )
    return df.withColumn("place", row_number().over(window)).where(col("place") <= n)


def sample_per_group(
    df: DataFrame,
    by: Sequence[str],
    seed: int,
    columns: Sequence[str] | None = None,
    draws: int = 1,
    rows_are_distinct: bool = False,
) -> DataFrame:
    """Sample rows uniformly with replacement from each group.

    Returns the group keys, a 1-based ``draw``, the group's ``n_rows`` and the sampled row's
    ``columns``. The result depends only on the seed and the data, not on row order or partitioning.
    Set ``rows_are_distinct`` if the input has no duplicates to skip the shuffle that counts them.
    """
    columns = columns_except(df, by) if columns is None else columns
    if rows_are_distinct:
        distinct_rows = df.withColumn("_copies", lit(1))
    else:
        distinct_rows = df.groupBy(*quote_identifiers(df.columns)).agg(
            count("*").alias("_copies")
        )
    # Weighted sampling: pick the smallest exponential variate, with the duplicate count as rate.
    sampling_key = -log(row_uniform([*df.columns, "draw"], seed)) / col("_copies")
    return (
        distinct_rows.withColumn("draw", explode(sequence(lit(1), lit(draws))))
        .select(
            *quote_identifiers([*by, *columns]),
            "draw",
            "_copies",
            sampling_key.alias("_wait"),
        )
        .groupBy(*quote_identifiers(by), "draw")
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.min(struct("_wait", *quote_identifiers(columns))).alias("_winner"),
        )
        .select(*quote_identifiers(by), "draw", "n_rows", "_winner.*")
        .drop("_wait")
    )


def _rank_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Rank the distinct non-null values of ``column`` in descending order."""
    counts = value_counts(df.where(as_column(column).isNotNull()), [], column)
    cumulative_counts = add_running_total(counts, [], ["value"], col("n"), "_up_to")
    return cumulative_counts.selectExpr(
        "value AS _ranked", "_total - _up_to + 1 AS place"
    )


def _join_ranks(df: DataFrame, column: str, ranks: DataFrame, how: str) -> DataFrame:
    join_condition = expr(f"{quote_identifier(column)} = _ranked")
    return df.join(broadcast_if_small(ranks), join_condition, how).drop("_ranked")
