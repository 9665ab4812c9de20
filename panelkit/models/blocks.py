"""Partition a table into random blocks, each small enough to process with NumPy in one task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod

from panelkit.functions.keys import row_hash


def count_blocks(n_rows: int, rows_per_block: int) -> int:
    """Return the number of blocks needed at about ``rows_per_block`` rows each."""
    return max(1, math.ceil(n_rows / rows_per_block))


def assign_block(key: Sequence[str], n_blocks: int, seed: int) -> Column:
    """Return each row's zero-based block id.

    The id is a hash of ``key``, which must be unique. Blocks are therefore evenly sized random
    samples of the table regardless of skew, and are deterministic across runs.
    """
    return pmod(row_hash(key, seed), lit(n_blocks)).cast("int")


def distribute_groups(df: DataFrame, group_id_col: str, n_groups: int) -> GroupedData:
    """Group by a zero-based integer id column, spreading the groups evenly across partitions.

    These groups are small but compute-heavy. By default, Spark would size partitions by bytes
    and coalesce all the groups into a single task.
    """
    return df.repartitionById(min(n_groups, max_task_count(df)), group_id_col).groupBy(
        group_id_col
    )


def max_task_count(df: DataFrame) -> int:
    """Return a task count high enough to saturate the cluster, regardless of input size."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(4 * spark.sparkContext.defaultParallelism, shuffle_partitions)
