"""Size checks before broadcasting a DataFrame or collecting it to the driver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct

from panelkit.functions.syntax import quote_identifiers
from panelkit.session import materialise

MAX_BROADCAST_BYTES = 16 * 2**20
MAX_LEVELS = 10_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and add a broadcast hint if its estimated size is within the limit.

    Broadcasting avoids shuffling the other side of the join on keys that may be low-cardinality
    and skewed. A larger DataFrame falls back to a shuffle join.
    """
    df = materialise(df)
    row_bytes = octet_length(struct("*").cast("string")) + 8 * (len(df.columns) + 1)
    n_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(df) if n_bytes <= MAX_BROADCAST_BYTES else df


def distinct_levels(df: DataFrame, columns: Sequence[str]) -> list[tuple]:
    """Collect the sorted distinct values of categorical columns for pivoting or splitting."""
    names = quote_identifiers(columns)
    return [
        tuple(row)
        for row in collect_levels(df.select(*names).distinct().orderBy(*names))
    ]


def collect_levels(levels_df: DataFrame) -> list:
    """Collect a DataFrame with one row per category, raising if it exceeds ``MAX_LEVELS`` rows."""
    rows = levels_df.limit(MAX_LEVELS + 1).collect()
    if len(rows) > MAX_LEVELS:
        raise ValueError(
            f"{levels_df.columns[0]} has over {MAX_LEVELS} values: not a category."
        )
    return rows
