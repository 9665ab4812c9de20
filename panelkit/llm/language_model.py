"""Score documents with a stupid-backoff n-gram model (Brants et al., 2007) stored as tables.

For each order, explode the n-grams, aggregate them into a hash-partitioned count table, and join
that table back to the exploded n-grams. The scores are then summed per document. No table is
broadcast or collected, so the model may be far larger than a single machine's memory.

Shuffling one row per n-gram would move many times the size of the corpus. Instead, documents are
grouped into blocks, each block pre-aggregates its n-grams, and those in the same hash bucket are
shuffled as one array and exploded afterwards. However frequent an n-gram is, its bucket receives it
at most once per block.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from panelkit.llm.texts import (
    CHUNK_BYTES,
    LARGE_ROW_WRITE_OPTIONS,
    binary_slices,
    lengths_to_offsets,
    combine_hashes,
    hash_strings,
    map_documents,
    run_ids,
    run_positions,
    split_words,
    flatten_text_bytes,
)
from panelkit.models.blocks import count_blocks
from panelkit.operators.reshape import union_by_name
from panelkit.session import materialise_as_parquet

NGRAM_ORDER = 3
BACKOFF_FACTOR = 0.4

# One bucket (and one task) per BUCKET_WORDS corpus words. Beyond MAX_BUCKETS, buckets get larger.
BUCKET_WORDS, MAX_BUCKETS = 2**20, 2**18

# Values at or above this do not fit the single-byte encoding and are stored separately.
_OVERFLOW_MARKER = 255

_NGRAM_ARRAYS_SCHEMA = """
    bucket int, origin struct<block: long, first: long>, ngrams array<long>, counts array<int>
"""

_STEP_SPARK_CONF = {
    # Delete a step's shuffle files once its result is written, so only one shuffle is ever on disk.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A bucket's collected lists fit in memory, so avoid the fallback to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2**16),
}


class NgramModel(NamedTuple):
    """One table of ``bucket``, ``ngram`` and ``count`` per order, starting with unigrams."""

    tables: list[DataFrame]
    n_words: int
    n_buckets: int


def fit_model(
    corpus: DataFrame, order: int = NGRAM_ORDER, bucket_words: int = BUCKET_WORDS
) -> NgramModel:
    """Count all n-grams in the corpus, keyed by their 64-bit hashes.

    Words are runs of letters and digits, with A-Z lower-cased. Null and empty texts have no words,
    long texts are counted in full, and duplicate rows are counted each time. Extra columns are
    ignored, and empty input produces an empty model.
    """
    blocks = _build_word_blocks(corpus, CHUNK_BYTES)
    n_words, n_buckets = _count_words_and_buckets(blocks, bucket_words)
    tables = [
        _aggregate_ngram_counts(_explode_ngrams(blocks, n, n_buckets))
        for n in range(1, order + 1)
    ]
    return NgramModel(
        [_saved(table.drop("n_blocks")) for table in tables], n_words, n_buckets
    )


def score_documents(
    docs: DataFrame, model: NgramModel, backoff: float = BACKOFF_FACTOR
) -> DataFrame:
    """Score each row with a model fitted on another corpus.

    A word's score is the count of the longest known n-gram ending in it, divided by the count of
    that n-gram's context and multiplied by ``backoff`` for each context word dropped. An unknown
    word is given a count of ``backoff``. N-grams do not cross document boundaries.

    Returns ``doc_id``, ``n_words``, ``n_unknown``, ``log_score`` (the sum of natural logarithms),
    ``mean_log_score`` per word and ``perplexity``. A null text or one without words gets nulls for
    the last two and zeros for the other metrics. Duplicate rows and rows with null ids are scored
    normally, and long texts are not truncated. Extra columns are dropped, and empty input produces
    empty output.
    """
    blocks = _build_word_blocks(docs, CHUNK_BYTES)
    counts_by_order = []
    for order, table in enumerate(model.tables, 1):
        partitioned = table.repartitionById(model.n_buckets, "bucket")
        exploded = _explode_ngrams(blocks, order, model.n_buckets)
        counts_by_order.append(_join_counts(exploded, partitioned, "count"))
    return _score(blocks, counts_by_order, model.n_words, backoff, own_counts=False)


def score_corpus(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    backoff: float = BACKOFF_FACTOR,
    bucket_words: int = BUCKET_WORDS,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Score each row like :func:`score_documents`, using leave-one-out counts from ``docs``.

    Without leave-one-out, every n-gram would be known from the document itself. The aggregation and
    the join share one shuffle. N-grams that occur in only one block are counted locally, so the
    count tables omit them.
    """
    blocks = _build_word_blocks(docs, block_bytes)
    counts_by_order = []
    n_words, n_buckets = _count_words_and_buckets(blocks, bucket_words)
    # The highest order has the largest shuffle, so run it first, while disk usage is lowest.
    for n in range(order, 0, -1):
        exploded = _explode_ngrams(blocks, n, n_buckets)
        shared_counts = _aggregate_ngram_counts(exploded).where("n_blocks > 1")
        counts_by_order.insert(0, _join_counts(exploded, shared_counts, "count - n"))
    return _score(blocks, counts_by_order, n_words, backoff, own_counts=True)


def _build_word_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split the documents into words once, and materialise them as one row per block."""

    def encode_block(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        words = split_words(texts)
        word_ids, vocabulary = words.numbered()
        return pa.record_batch(
            {
                "n_words": [len(word_ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(texts)], doc_ids),
                "lengths": [words.per_text],
                # Split into byte planes, which compress far better for small integers.
                "words": [word_ids.view(np.uint8).reshape(-1, 4).T.tobytes()],
                "hashes": [hash_strings(vocabulary).tobytes()],
            }
        )

    schema = "n_words long, doc_ids array<long>, lengths array<long>, words binary, hashes binary"
    blocks = map_documents(docs, encode_block, schema, block_bytes)
    return _saved(blocks.withColumn("block", monotonically_increasing_id()))


class _WordBlock:
    """A decoded block row, with each word's hash, document index and position in that document."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.lengths = row["lengths"][0].values.to_numpy()
        self.document = run_ids(self.lengths)
        self.place = run_positions(np.zeros_like(self.lengths), self.lengths)
        byte_planes = np.frombuffer(row["words"][0].as_py(), np.uint8).reshape(4, -1)
        word_ids = byte_planes.T.flatten().view(np.int32)
        self.words = np.frombuffer(row["hashes"][0].as_py(), np.uint64)[word_ids]


class _NgramCounts:
    """A block's distinct n-grams of one order: their sorted ``hashes`` and their ``counts``."""

    def __init__(self, block: _WordBlock, order: int):
        hashes = block.words
        ends = np.flatnonzero(block.place >= order - 1)
        for offset in range(1, order):
            hashes = combine_hashes(hashes[:-1], block.words[offset:])
        self.block = block
        self.ends = ends[_stable_argsort(hashes[ends - (order - 1)])]
        hashes = hashes[self.ends - (order - 1)]
        self.leads = np.diff(hashes, prepend=~hashes[:1]) != 0
        run_starts = np.flatnonzero(self.leads)
        self.hashes = hashes[run_starts]
        self.counts = np.diff(run_starts, append=len(hashes))

    def elsewhere(self, packed: pa.Table) -> np.ndarray:
        """Return, for each word, the joined count of the n-gram ending at that word."""
        indices, joined_counts = _unpack_counts(packed)
        counts = np.zeros(len(self.hashes))
        counts[indices] = joined_counts
        return self._at_words(counts.repeat(self.counts))

    def in_other_documents(self) -> np.ndarray:
        """Count, for each word, the n-gram ending at that word in the block's other documents."""
        is_run_start = self.leads | (
            np.diff(self.block.document[self.ends], prepend=-1) != 0
        )
        doc_counts = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
        return self._at_words(
            self.counts.repeat(self.counts) - doc_counts.repeat(doc_counts)
        )

    def _at_words(self, counts: np.ndarray) -> np.ndarray:
        counts_per_word = np.zeros(len(self.block.words))
        counts_per_word[self.ends] = counts
        return counts_per_word


def _stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort, presorting with a much faster plain sort (index in the low bits)."""
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    presorted = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return presorted[hashes[presorted].argsort(kind="stable")]


def _count_words_and_buckets(blocks: DataFrame, bucket_words: int) -> tuple[int, int]:
    """Return the total word count and the number of hash buckets to use."""
    n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    return n_words, min(count_blocks(n_words, bucket_words), MAX_BUCKETS)


def _explode_ngrams(blocks: DataFrame, order: int, n_buckets: int) -> DataFrame:
    """Return each block's distinct n-grams with their local count ``n``, partitioned by ``bucket``.

    ``origin.first + at`` is the index of an ``ngram`` in its block's sorted hashes.
    """

    def bucket_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            ngrams = _NgramCounts(_WordBlock(row), order)
            bucket = (
                (ngrams.hashes >> np.uint64(32)) * np.uint64(n_buckets)
            ) >> np.uint64(32)
            buckets, sizes = np.unique(bucket.astype(np.int32), return_counts=True)
            offsets = lengths_to_offsets(sizes)
            block = pa.repeat(row["block"][0], len(buckets))
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "origin": pa.StructArray.from_arrays(
                        [block, offsets[:-1]], ["block", "first"]
                    ),
                    "ngrams": pa.ListArray.from_arrays(
                        offsets, ngrams.hashes.view(np.int64)
                    ),
                    "counts": pa.ListArray.from_arrays(
                        offsets, ngrams.counts.astype(np.int32)
                    ),
                }
            )

    return (
        blocks.drop("doc_ids")
        .mapInArrow(bucket_ngrams, _NGRAM_ARRAYS_SCHEMA)
        .repartitionById(n_buckets, "bucket")
        .selectExpr("bucket", "origin", "counts", "posexplode(ngrams) AS (at, ngram)")
        .selectExpr("bucket", "ngram", "counts[at] AS n", "origin", "at")
    )


def _aggregate_ngram_counts(exploded: DataFrame) -> DataFrame:
    """Build the count table: each n-gram's corpus ``count`` and the ``n_blocks`` containing it."""
    agg_exprs = F.sum("n").alias("count"), count("origin").alias("n_blocks")
    return exploded.groupBy("bucket", "ngram").agg(*agg_exprs)


def _join_counts(exploded: DataFrame, table: DataFrame, count_sql: str) -> DataFrame:
    """Join the exploded n-grams to a count table, and pack the ``count_sql`` values per block.

    A packed row holds delta-encoded indices and counts for a subset of a block's n-grams. Nearly
    all values fit in one byte and are stored in ``small``; the rest overflow into ``large``.
    """

    def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, counts = (
                batch[name].flatten().to_numpy() for name in ("places", "counts")
            )
            offsets = lengths_to_offsets(batch["places"].value_lengths().to_numpy())
            values = np.column_stack([np.diff(indices, prepend=0), counts])
            values[offsets[:-1], 0] = indices[offsets[:-1]]
            small = np.minimum(values.view(np.uint64), _OVERFLOW_MARKER).astype(
                np.uint8
            )
            overflow = np.flatnonzero(small == _OVERFLOW_MARKER)
            yield pa.record_batch(
                {
                    "block": batch["block"],
                    "small": binary_slices(small, offsets),
                    "large": binary_slices(
                        values.take(overflow), np.searchsorted(overflow, 2 * offsets)
                    ),
                }
            )

    joined = exploded.join(table.hint("shuffle_hash"), ["bucket", "ngram"])
    block_counts = joined.groupBy("bucket", col("origin.block").alias("block")).agg(
        expr("collect_list(origin.first + at) AS places"),
        expr(f"collect_list({count_sql}) AS counts"),
    )
    return _saved(
        block_counts.mapInArrow(pack_counts, "block long, small binary, large binary")
    )


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed rows into n-gram indices and counts."""
    (small, offsets), (large, _) = (
        flatten_text_bytes(rows[n].combine_chunks()) for n in ("small", "large")
    )
    values = small.astype(np.int64)
    values[small == _OVERFLOW_MARKER] = large.view(np.int64)
    prefix_sums = lengths_to_offsets(values[0::2])
    offsets = offsets // 2
    return (
        prefix_sums[1:] - prefix_sums[offsets[:-1]].repeat(np.diff(offsets)),
        values[1::2],
    )


def _score(
    blocks: DataFrame,
    counts_by_order: list[DataFrame],
    n_words: int,
    backoff: float,
    own_counts: bool,
) -> DataFrame:
    """Score documents from each order's joined counts.

    With ``own_counts``, also include counts from the other documents in the same block.
    """
    orders = range(1, len(counts_by_order) + 1)

    def score_block(row: pa.Table, joined: pa.Table) -> pa.Table:
        block, counts = _WordBlock(row), []
        for order in orders:
            ngrams = _NgramCounts(block, order)
            external_counts = ngrams.elsewhere(
                joined.filter(pc.equal(joined["order"], order))
            )
            counts.append(
                external_counts + ngrams.in_other_documents()
                if own_counts
                else external_counts
            )
        total_words = np.maximum(n_words - own_counts * block.lengths, 1)[
            block.document
        ]
        scores = np.maximum(counts[0], backoff) / total_words
        for context_length, (lower_order, higher_order) in enumerate(
            zip(counts, counts[1:]), 1
        ):
            scores[block.place >= context_length] *= backoff
            context_counts = np.maximum(np.roll(lower_order, 1), higher_order)
            np.divide(higher_order, context_counts, out=scores, where=higher_order > 0)
        n_docs = len(block.lengths)
        return pa.table(
            {
                "doc_id": row["doc_ids"][0].values,
                "n_words": block.lengths,
                "n_unknown": np.bincount(
                    block.document[counts[0] == 0], minlength=n_docs
                ),
                "log_score": np.bincount(block.document, np.log(scores), n_docs).astype(
                    float
                ),
            }
        )

    joined = union_by_name(
        df.withColumn("order", lit(n)) for n, df in zip(orders, counts_by_order)
    )
    return (
        blocks.groupBy("block")
        .cogroup(joined.groupBy("block"))
        .applyInArrow(
            score_block, "doc_id long, n_words long, n_unknown long, log_score double"
        )
        .withColumn("mean_log_score", try_divide("log_score", "n_words"))
        .withColumn("perplexity", exp(-col("mean_log_score")))
    )


def _saved(table: DataFrame) -> DataFrame:
    """Materialise a step as Parquet with ``_STEP_SPARK_CONF`` temporarily applied."""
    conf = table.sparkSession.conf
    with ExitStack() as stack:
        for name, value in _STEP_SPARK_CONF.items():
            stack.callback(conf.set, name, conf.get(name))
            conf.set(name, value)
        return materialise_as_parquet(table, "ngrams", LARGE_ROW_WRITE_OPTIONS)
