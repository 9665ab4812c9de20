"""Shared streaming helpers: a schema-validated Parquet source and a checkpointed sink."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from panelkit.operators.columns import nullify_non_finite
from panelkit.sources.files import SharedPath, escape_glob
from panelkit.sources.tables import check_schema

# Split a backlog into micro-batches of this many files, so a restart reprocesses only one batch.
FILES_PER_BATCH = 1000

# Without a watermark, state is unbounded. Unless the session overrides these settings, store it
# in RocksDB on disk instead of on the heap, and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count metric would cost an extra lookup for each new state entry.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from ``path``, which is a folder or a single file.

    Existing files are validated against ``schema``, and their extra columns are preserved.
    """
    source = SharedPath(spark, path)
    if any(not name.startswith(("_", ".")) for name in source.entries()):
        actual_schema = spark.read.parquet(escape_glob(source.location)).schema
        check_schema(actual_schema, schema, path)
        schema = actual_schema
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Spark rejects a single file path as a streaming source, but accepts a glob that matches it.
    parent, slash, name = escape_glob(source.location).rpartition("/")
    return nullify_non_finite(reader.parquet(f"{parent}{slash}{{{name}}}"))


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame], None],
    output: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``write_batch``, checkpointing to ``output/checkpoint``.

    ``every`` is the trigger interval, such as '1 minute'. If omitted, the query processes the
    available files and terminates. On restart it resumes from the checkpoint and may replay the
    last batch, so ``write_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(lambda batch_df, _: write_batch(batch_df))
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
    )
    # The query copies the session config on start, so the config can be restored immediately.
    conf = stream.sparkSession.conf
    unset_keys = [key for key in STATE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, STATE_SETTINGS[key])
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)
