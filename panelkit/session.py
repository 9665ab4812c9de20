"""Set up the Spark session and the shared checkpoint directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.files import escape_glob

T = TypeVar("T")

# Tuned for wide tables and long-running streams. None of these settings affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # The JVM won't JIT-compile larger methods; whole-stage codegen on wide rows easily exceeds this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a call site for each expression triples the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full job generates several hundred classes; the default cache size would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Panel rows compress so well that the 1 MB default would coalesce a heavy stage into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("panelkit")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="panelkit-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise_as_parquet(
    df: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Like :func:`materialise`, but use Parquet for smaller files and column pruning."""
    spark = df.sparkSession
    path = make_scratch_path(spark, prefix)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], T], max_workers: int = 8
) -> list[T]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(_inherit_job_group(spark, step)) for step in steps]
        return [future.result() for future in futures]


def _inherit_job_group(spark: SparkSession, step: Callable[[], T]) -> Callable[[], T]:
    decorator = inheritable_thread_target(spark)
    # Without pinned thread mode, PySpark has nothing to propagate and returns its argument as is.
    return step if decorator is spark else decorator(step)
