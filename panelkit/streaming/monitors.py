"""Running counts over a stream of sheet rows.

There is no watermark because files can arrive months late and must still be counted. The results
are small, so each micro-batch writes them in full to the ``counts`` table in ``output/current``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from panelkit.operators.counts import count_by, count_where
from panelkit.operators.reshape import pivot_longer
from panelkit.plans.sheets.cells import CHILD_ID, has_identifiers, parse_cells
from panelkit.sources.releases import load_tables, save_tables
from panelkit.streaming.runner import start


def aggregate_daily_intake(rows: DataFrame) -> DataFrame:
    """Count total rows, rows missing an identifier or score, and interventions per save date."""
    parsed = parse_cells(rows, keep=("saved_at",)).withColumn(
        "saved_day", to_date("saved_at")
    )
    conditions = {
        "n_rows": lit(True),
        "n_without_id": ~has_identifiers(),
        "n_unscored": expr("kuss IS NULL AND faces IS NULL"),
        "n_interventions": col("interv") == 1,
    }
    return count_where(parsed, ["saved_day"], conditions)


def aggregate_score_counts(rows: DataFrame) -> DataFrame:
    """Count occurrences of each KUSS and FACES value with and without an intervention.

    Rows entered twice or copied to another file are deduplicated. On a stream, this requires one
    state entry per distinct row, partitioned evenly across the cluster by all of its cells.
    """
    valid_df = parse_cells(rows, keep=()).where(
        f"{CHILD_ID} IS NOT NULL AND interv IN (0, 1)"
    )
    long_df = pivot_longer(
        valid_df.distinct(), ["interv"], ["kuss", "faces"], "measure", "score"
    )
    return count_by(long_df.where("score IS NOT NULL"), ["measure", "score", "interv"])


def start_counts_stream(
    counts: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that writes a streaming aggregate to ``output`` in complete mode."""

    def write_batch(batch_df: DataFrame) -> None:
        save_tables(batch_df.sparkSession, {"counts": batch_df}, f"{output}/current")

    return start(counts, write_batch, output, every, mode="complete")


def read_current_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest counts written by :func:`start_counts_stream`."""
    return load_tables(spark, f"{output}/current")["counts"]
