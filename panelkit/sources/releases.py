"""Publish a set of named tables atomically.

Each run writes plain Parquet to a new numbered subdirectory of the output directory, then commits
it by writing a manifest::

    output/release-000002/doses/part-*.parquet
    output/release-000002/_tables.json

Readers use the latest release that has a manifest. A rerun therefore replaces earlier results
atomically, an interrupted run has no visible effect, and no job ever deletes a file. Only one job
may write to an output directory at a time.
"""

import json
import logging
import re
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelkit.functions.syntax import quote_identifiers
from panelkit.session import run_concurrently
from panelkit.sources.files import SharedPath, escape_glob

log = logging.getLogger(__name__)

MANIFEST_FILE = "_tables.json"

# Streams add releases indefinitely, so a directory is listed at most once per TTL. In between,
# lookups probe forward from the cached release number. Do not remove releases younger than the TTL.
LISTING_TTL_SECONDS = 3600
_latest_release_cache: dict[str, tuple[int, float]] = {}

# Tables keyed by name. If building a table triggers Spark jobs, pass it as a callable so that those
# jobs run concurrently with the others.
Tables = Mapping[str, DataFrame | Callable[[], DataFrame]]


class Release(Mapping[str, DataFrame]):
    """The output tables of one run, keyed by name, with run metadata in ``notes``."""

    def __init__(self, folder: SharedPath, number: int, notes: Mapping[str, object]):
        self.number = number
        self.notes = dict(notes)
        self.schemas: dict[str, StructType] = {}
        self._home = _get_release_path(folder, number)

    def __getitem__(self, name: str) -> DataFrame:
        schema = self.schemas[name]
        df = self._home.spark.read.schema(schema).parquet(escape_glob(self.path(name)))
        # Restore the column order, since Spark moves partition columns to the end.
        return (
            df
            if df.columns == schema.names
            else df.select(quote_identifiers(schema.names))
        )

    def __iter__(self) -> Iterator[str]:
        return iter(sorted(self.schemas))

    def __len__(self) -> int:
        return len(self.schemas)

    def path(self, name: str) -> str:
        """Return the Parquet directory of a table."""
        return f"{self._home.location}/{quote(name, safe='')}"

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        df.write.options(**options).partitionBy(*partition_by).parquet(self.path(name))
        self.schemas[name] = df.schema
        return self[name]

    def save_all(self, tables: Tables) -> None:
        """Write tables concurrently."""

        def save_table(name: str) -> None:
            table = tables[name]
            self.save(name, table if isinstance(table, DataFrame) else table())

        run_concurrently(
            self._home.spark, *[partial(save_table, name) for name in tables]
        )

    def publish(self) -> None:
        """Write the manifest to make the release visible to readers."""
        schemas = {name: schema.jsonValue() for name, schema in self.schemas.items()}
        (self._home / MANIFEST_FILE).publish_text(
            json.dumps({"notes": self.notes, "tables": schemas})
        )
        log.info("Published %s: %s", self._home.location, ", ".join(self))

    @classmethod
    def open(cls, folder: SharedPath, number: int) -> "Release | None":
        """Return the release with this number, or None if it has not been published."""
        release = cls(folder, number, {})
        manifest_path = release._home / MANIFEST_FILE
        if not manifest_path.exists():
            return None
        manifest = json.loads(manifest_path.read_text())
        release.notes = manifest["notes"]
        release.schemas = {
            name: StructType.fromJson(s) for name, s in manifest["tables"].items()
        }
        return release


@contextmanager
def create_release(
    spark: SparkSession, folder: str, **notes: object
) -> Iterator[Release]:
    """Yield a new release and publish it if the block exits without an exception."""
    base_path = SharedPath(spark, folder)
    release = Release(base_path, _get_latest_release_number(base_path) + 1, notes)
    yield release
    release.publish()


def iter_published_releases(spark: SparkSession, folder: str) -> Iterator[Release]:
    """Yield the published releases, newest first."""
    base_path = SharedPath(spark, folder)
    for number in _iter_release_numbers_desc(base_path):
        release = Release.open(base_path, number)
        if release is not None:
            yield release


def save_tables(spark: SparkSession, tables: Tables, folder: str) -> Release:
    """Save named tables as a new release that supersedes any earlier release in ``folder``."""
    with create_release(spark, folder) as release:
        release.save_all(tables)
    return release


def load_tables(spark: SparkSession, folder: str, number: int | None = None) -> Release:
    """Load release ``number`` from ``folder``, defaulting to the latest published release."""
    if number is None:
        release = next(iter_published_releases(spark, folder), None)
    else:
        release = Release.open(SharedPath(spark, folder), number)
    if release is None:
        raise FileNotFoundError(f"No finished set of tables in {folder}")
    return release


def run_stage(
    spark: SparkSession, folder: str, source: str, build_tables: Callable[[], Tables]
) -> Release:
    """Build and save the tables, unless the latest release in ``folder`` matches ``source``."""
    latest_release = next(iter_published_releases(spark, folder), None)
    if latest_release is not None and latest_release.notes.get("source") == source:
        log.info("%s is up to date", folder)
        return latest_release
    with create_release(spark, folder, source=source) as release:
        release.save_all(build_tables())
    return load_tables(spark, folder)


def _get_release_path(folder: SharedPath, number: int) -> SharedPath:
    return folder / f"release-{number:06d}"


def _get_latest_release_number(folder: SharedPath) -> int:
    """Return the highest release number, published or not, or 0 if there are no releases."""
    number, listed_at = _latest_release_cache.get(folder.location, (0, 0.0))
    if (
        time.monotonic() - listed_at > LISTING_TTL_SECONDS
        or not _get_release_path(folder, number).exists()
    ):
        number = max(_list_release_numbers(folder), default=0)
        listed_at = time.monotonic()
    while _get_release_path(folder, number + 1).exists():
        number += 1
    _latest_release_cache[folder.location] = (number, listed_at)
    return number


def _iter_release_numbers_desc(folder: SharedPath) -> Iterator[int]:
    """Yield release numbers newest first, listing lazily since most callers need only the first."""
    if latest := _get_latest_release_number(folder):
        yield latest
        yield from sorted(
            (number for number in _list_release_numbers(folder) if number < latest),
            reverse=True,
        )


def _list_release_numbers(folder: SharedPath) -> list[int]:
    matches = (re.fullmatch(r"release-(\d+)", name) for name in folder.entries())
    return [int(match[1]) for match in matches if match]
