"""Utilities for processing text in size-bounded chunks, with vectorised word splitting."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

# Approximate amount of text a task processes at once. A longer text forms its own chunk, unsplit.
CHUNK_BYTES = 2**22

# Spark's default 64 MB batch would be held in memory several times, across the JVM and Python.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

# Added to each row's size so that a chunk of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 64

# Replaces invalid byte sequences with U+FFFD, so tasks always receive valid UTF-8.
VALID_TEXT_SQL = "make_valid_utf8(string(text))"

# Parquet options for rows of up to several MB: the writer must check its buffers after every row.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}

_ARROW_TYPES = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def balanced_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous row slices of similar total size, each at most ``max_size`` plus one row."""
    ends = np.cumsum(sizes.astype(np.int64) + _ROW_OVERHEAD_BYTES)
    if len(ends):
        target_offsets = np.linspace(0, ends[-1], -(-ends[-1] // max_size) + 1)
        split_points = np.unique(
            np.searchsorted(ends, target_offsets, "right")
        ).tolist()
        yield from map(slice, split_points, split_points[1:])


def chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Split texts into :func:`balanced_slices` by byte length."""
    return balanced_slices(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_text_column(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of the ``text`` column, returning a column of ``return_type``."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[chunk]) for chunk in chunk_slices(texts, chunk_bytes)
            )

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(map_chunks, return_type)(expr(VALID_TEXT_SQL))


def map_documents(
    docs: DataFrame,
    func: Callable[[pa.Array, pa.Array], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the ids and texts of each chunk of documents and return its output rows."""

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in (batch.columns for batch in batches):
            yield from (
                func(ids[chunk], texts[chunk])
                for chunk in chunk_slices(texts, chunk_bytes)
            )

    limit_arrow_batch_size(docs.sparkSession)
    return docs.selectExpr("bigint(doc_id)", VALID_TEXT_SQL).mapInArrow(
        map_chunks, schema
    )


def iter_arrow_rows(table: pa.Table) -> Iterator[tuple]:
    """Iterate over the rows of an Arrow table as tuples."""
    return zip(*(column.to_pylist() for column in table.columns), strict=True)


def rows_to_arrow(rows: Sequence[tuple], schema: str) -> pa.Table:
    """Convert tuples to an Arrow table with a schema such as ``"tree long, digest string"``.

    Only int, long and string columns are supported.
    """
    fields = [
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    return pa.table(
        [[row[i] for row in rows] for i in range(len(fields))], pa.schema(fields)
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` along its first axis and return each slice as binary."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    byte_offsets = np.asarray(offsets, np.int64) * row_bytes
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).ravel()),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the positions ``start`` to ``start + length - 1`` of every run."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit hash of each string."""
    hashes = map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(strings))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two arrays of unsigned 64-bit hashes element-wise. The result is order-sensitive."""
    mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + right
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """The words of a chunk. ``spelled`` concatenates their bytes, with a space after each word."""

    spelled: np.ndarray
    offsets: np.ndarray
    per_text: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words into ids and a vocabulary, which keeps trailing spaces."""
        encoded = binary_slices(self.spelled, self.offsets).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary


def split_words(texts: pa.Array, separators: bytes = NOT_ALPHANUMERIC) -> Words:
    """Lower-case A-Z and split on runs of the ASCII ``separators``. Null texts have no words."""
    data, text_offsets = flatten_text_bytes(texts)
    translation = bytes(
        SPACE if code in separators else code for code in range(256)
    ).lower()
    data = np.frombuffer(
        np.insert(data, text_offsets[1:], SPACE).tobytes().translate(translation),
        np.uint8,
    )
    in_word = data != SPACE
    is_word_end = ~in_word & np.roll(in_word, 1)
    word_bytes = data[in_word | is_word_end]
    word_offsets = np.concatenate([[0], np.flatnonzero(word_bytes == SPACE) + 1])
    cumulative_words = np.searchsorted(
        np.flatnonzero(is_word_end), text_offsets + np.arange(len(text_offsets))
    )
    return Words(word_bytes, word_offsets, np.diff(cumulative_words))
