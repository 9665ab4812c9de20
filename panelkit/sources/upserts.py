"""Versioned, merge-on-read upserts on plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from panelkit.functions.syntax import quote_identifiers, as_column
from panelkit.operators.sizes import broadcast_if_small
from panelkit.session import materialise
from panelkit.sources.files import escape_glob
from panelkit.sources.releases import (
    Release,
    load_tables,
    create_release,
    iter_published_releases,
)

# Above this many delta releases, they are compacted into one. The large base is not rewritten.
MAX_CHANGE_SETS = 32


class UpsertTable:
    """A table in which a newer version of a key replaces all of that key's rows.

    A merge appends one release with two tables: ``versions``, with one row per changed key, and
    ``rows``, with the new rows for those keys. It scans the stored versions but not the stored
    rows. Reads filter out rows whose key is superseded by a later release.

    Versions are compared column by column, with nulls first. Merging an equal version is a no-op,
    so merges are idempotent and safe to retry after an interruption. Keys must not be null.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str, version: Sequence[str]
    ):
        self.spark = spark
        self.folder = folder
        self.key = key
        self.version = list(version)

    def exists(self) -> bool:
        """Return whether any release has been published."""
        return next(iter_published_releases(self.spark, self.folder), None) is not None

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current("rows", self._releases())

    def replace(self, rows: DataFrame, versions: DataFrame) -> None:
        """Overwrite the table with ``rows``. ``versions`` must have one row per key."""
        self._write(rows, self._key_and_version(versions), on_top_of=None)

    def merge(self, rows: DataFrame, versions: DataFrame | None = None) -> None:
        """Upsert the rows of keys that are new or newer than their stored version.

        ``versions`` has one row per incoming key; a newer key with no rows has its stored rows
        deleted. It may be omitted if ``rows`` has one row per key and includes the version columns.
        """
        if versions is None:
            rows = versions = materialise(rows)
        incoming = self._key_and_version(versions)
        if not self.exists():
            self.replace(rows, incoming)
            return
        releases = self._releases()
        with create_release(
            self.spark, self.folder, on_top_of=releases[0].number
        ) as release:
            new_versions = release.save(
                "versions",
                _with_release_number(self._newer(incoming, releases), release),
            )
            new_rows = rows.join(new_versions, self.key, "semi").select(
                *quote_identifiers(rows.columns)
            )
            release.save("rows", _with_release_number(new_rows, release))
        *deltas, base = release, *releases
        if len(deltas) > MAX_CHANGE_SETS:
            self._fold(deltas, on_top_of=base.number)

    def compact(self) -> None:
        """Rewrite the current snapshot as one release, so earlier releases are no longer read."""
        self._fold(self._releases(), on_top_of=None)

    def _newer(self, incoming: DataFrame, releases: Sequence[Release]) -> DataFrame:
        key = as_column(self.key)
        version = struct(*quote_identifiers(self.version))
        # Broadcast a small batch's keys to filter the stored versions on read, before any shuffle.
        incoming_keys = broadcast_if_small(incoming.select(key))
        matched = self._stacked("versions", releases).join(
            incoming_keys, self.key, "semi"
        )
        existing = matched.select(key.alias("_held_key"), version.alias("_held"))
        return incoming.join(
            existing, (key == col("_held_key")) & (version <= col("_held")), "anti"
        )

    def _fold(self, releases: Sequence[Release], on_top_of: int | None) -> None:
        self._write(
            self._current("rows", releases),
            self._current("versions", releases),
            on_top_of,
        )

    def _write(
        self, rows: DataFrame, versions: DataFrame, on_top_of: int | None
    ) -> None:
        with create_release(self.spark, self.folder, on_top_of=on_top_of) as release:
            tables = {"rows": rows, "versions": versions}
            release.save_all(
                {name: _with_release_number(df, release) for name, df in tables.items()}
            )

    def _releases(self) -> list[Release]:
        """Return the table's releases, newest first, by following each one's link to its parent."""
        releases = [load_tables(self.spark, self.folder)]
        while parent_number := releases[-1].notes["on_top_of"]:
            releases.append(load_tables(self.spark, self.folder, parent_number))
        return releases

    def _stacked(self, name: str, releases: Sequence[Release]) -> DataFrame:
        reader = self.spark.read.schema(releases[0].schemas[name])
        return reader.parquet(
            *[escape_glob(release.path(name)) for release in releases]
        )

    def _current(self, name: str, releases: Sequence[Release]) -> DataFrame:
        df = self._stacked(name, releases)
        if len(releases) > 1:
            key = as_column(self.key)
            changes_by_key = self._stacked("versions", releases[:-1]).groupBy(
                key.alias("_changed_key")
            )
            latest_changes = broadcast_if_small(
                changes_by_key.agg(F.max("_release").alias("_changed_in"))
            )
            is_superseded = (key == col("_changed_key")) & expr(
                "_release < _changed_in"
            )
            df = df.join(latest_changes, is_superseded, "anti")
        return df.drop("_release")

    def _key_and_version(self, df: DataFrame) -> DataFrame:
        return df.select(*quote_identifiers([self.key, *self.version]))


def _with_release_number(df: DataFrame, release: Release) -> DataFrame:
    return df.withColumn("_release", lit(release.number))
