"""Read a directory into a DataFrame with one row per file."""

from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from panelkit.sources.files import SharedPath, escape_glob

_FILE_SCHEMA = pa.schema(
    {"path": pa.string(), "saved": pa.timestamp("us", "UTC"), "content": pa.binary()}
)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with ``path``, ``file_name``, ``saved_at`` and binary ``content``.

    Spark's reader skips empty files and names that start with '_' or '.', so tasks fetch those
    through Arrow. If Arrow cannot access the file system, their timestamp and content are null.
    """
    binary_df = spark.read.format("binaryFile").load(escape_glob(str(folder)))
    loaded_df = binary_df.selectExpr(
        "_metadata.file_path AS path", "modificationTime AS saved", "content"
    )
    paths = [
        *binary_df.inputFiles(),
        *SharedPath(spark, folder).files_matching("[_.]*"),
    ]
    # Normalise URIs, since 'file:/a' and 'file:///a' refer to the same file.
    normalised_path = regexp_replace("path", ":///", ":/")
    loaded_df = loaded_df.withColumn("path", normalised_path)
    all_paths_df = spark.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    )
    skipped_df = all_paths_df.select(normalised_path.alias("path")).subtract(
        loaded_df.select("path")
    )
    return loaded_df.union(
        skipped_df.mapInArrow(_fetch_files, loaded_df.schema.toNullable())
    ).selectExpr(
        "path",
        "url_decode(replace(substring_index(path, '/', -1), '+', '%2B')) AS file_name",
        "CAST(saved AS timestamp_ntz) AS saved_at",
        "content",
    )


def _fetch_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        record = {"path": path}
        with suppress(OSError, pa.ArrowException):
            fs, location = FileSystem.from_uri(quote(unquote(path), safe="/:@"))
            with fs.open_input_file(location) as stream:
                record |= {
                    "saved": fs.get_file_info(location).mtime,
                    "content": stream.read(),
                }
        yield pa.RecordBatch.from_pylist([record], _FILE_SCHEMA)
