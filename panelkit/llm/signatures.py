"""A text index of bit-sliced Bloom filter signatures, stored in blocks of consecutive documents.

A document's signature is a Bloom filter of its terms. A *slice* is the bitmap of the documents
that have a given bit set, so ANDing a term's few slices yields all candidate documents for it
(Goodwin et al., 2017). A term is inserted once for each of the ``TERM_FREQUENCY_TIERS`` that its
count exceeds, so the slices also give an upper bound on term frequency. Signature sizes scale with
their documents in powers of two, and signatures of the same size are sliced together.

For exact scoring, each block also stores its vocabulary and per-document term frequencies.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from panelkit.llm.texts import (
    CHUNK_BYTES,
    LARGE_ROW_WRITE_OPTIONS,
    combine_hashes,
    hash_strings,
    map_documents,
    run_ids,
    split_words,
)
from panelkit.session import materialise_as_parquet
from panelkit.sources.releases import load_tables, create_release

TERM_FREQUENCY_TIERS = (0, 1, 2, 4, 8, 16, 64)

# These settings give a false positive rate of at most about 1 in 80.
BITS_PER_ENTRY, PROBES = 10, 4

DOCUMENTS_PER_BLOCK = 2_048

_MIN_SIZE_BITS = 8
_INDEX_COLUMN_TYPES = {
    "doc_ids": "long",
    "lengths": "long",
    "size_bits": "tinyint",
    "slices": "binary",
    "terms": "binary",
    "holders": "int",
    "n_distinct": "int",
    "term_numbers": "binary",
    "term_counts": "binary",
}


class SignatureIndex(NamedTuple):
    """Index blocks (one per row), the number of documents with terms, and the total term count."""

    blocks: DataFrame
    n_documents: int
    n_terms: int

    def merged(self, other: "SignatureIndex") -> "SignatureIndex":
        """Return the combined index of both corpora, without rereading any text.

        Term weights are computed at query time, so the result ranks exactly like an index built
        from scratch. A document present in both indexes is counted twice.
        """
        return SignatureIndex(
            self.blocks.unionByName(other.blocks),
            self.n_documents + other.n_documents,
            self.n_terms + other.n_terms,
        )

    def save(self, output: str) -> None:
        """Publish the index as a release of ``output``."""
        totals = {"n_documents": self.n_documents, "n_terms": self.n_terms}
        with create_release(self.blocks.sparkSession, output, **totals) as release:
            release.save("blocks", self.blocks, **LARGE_ROW_WRITE_OPTIONS)

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> "SignatureIndex":
        """Load the index most recently saved to ``output``."""
        release = load_tables(spark, output)
        return cls(**release, **release.notes)


def build_index(
    docs: DataFrame,
    block_bytes: int = CHUNK_BYTES,
    bits_per_entry: float = BITS_PER_ENTRY,
) -> SignatureIndex:
    """Index the full text of every row in a single pass, without a shuffle.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Null and empty
    texts have no terms. Duplicate rows and null ids are indexed like any other document, extra
    columns are ignored, and the input may be empty.
    """

    def build_blocks(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        starts = range(0, len(texts), DOCUMENTS_PER_BLOCK)
        spans = [slice(start, start + DOCUMENTS_PER_BLOCK) for start in starts]
        return pa.concat_batches(
            [_build_index_row(doc_ids[s], texts[s], bits_per_entry) for s in spans]
        )

    schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _INDEX_COLUMN_TYPES.items()
    )
    blocks = materialise_as_parquet(
        map_documents(docs, build_blocks, schema, block_bytes),
        "signatures",
        LARGE_ROW_WRITE_OPTIONS,
    )
    lengths = blocks.select(explode("lengths").alias("n")).where("n > 0")
    n_documents, n_terms = lengths.agg(count("n"), F.sum("n")).first()
    return SignatureIndex(blocks, n_documents, n_terms or 0)


class IndexBlock:
    """One index row, deserialised inside a task. Documents are addressed by position."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        columns = {name: batch[name][row].values for name in batch.schema.names}
        self.doc_ids = columns["doc_ids"]
        self.terms = columns["terms"]
        self.lengths = columns["lengths"].to_numpy()
        size_bits = columns["size_bits"].to_numpy()
        self._groups = [
            (
                np.flatnonzero(size_bits == bits),
                _cell_to_numpy(slices, np.uint8).reshape(1 << bits, -1),
            )
            for bits, slices in zip(
                np.unique(size_bits).tolist(), columns["slices"], strict=True
            )
        ]
        doc_idx = run_ids(columns["n_distinct"].to_numpy())
        self._entries = doc_idx << 32 | _cell_to_numpy(
            columns["term_numbers"][0], np.int32
        )
        self._counts = _cell_to_numpy(columns["term_counts"][0], np.int32)

    def numbers_of(self, terms: pa.Array) -> np.ndarray:
        """Return the block-local id of each of the distinct ``terms``, or -1 if it is absent."""
        positions = pc.index_in(self.terms, terms).fill_null(len(terms)).to_numpy()
        term_ids = np.full(len(terms) + 1, -1)
        term_ids[positions] = np.arange(len(positions))
        return term_ids[:-1]

    def tiers_passed(self, hashes: np.ndarray) -> np.ndarray:
        """Return an upper bound on the number of frequency tiers exceeded, by term and document."""
        n_tiers = np.empty((len(hashes), len(self.lengths)), np.uint8)
        probes = np.stack(
            list(
                _probe_positions(hashes, np.arange(len(TERM_FREQUENCY_TIERS))[:, None])
            )
        )
        for doc_idx, slices in self._groups:
            bitmaps = np.bitwise_and.reduce(
                slices.take(probes & (len(slices) - 1), axis=0)
            )
            cumulative = np.bitwise_and.accumulate(bitmaps)
            n_tiers[:, doc_idx] = np.unpackbits(cumulative, -1, len(doc_idx)).sum(
                0, dtype=np.uint8
            )
        return n_tiers

    def ceilings(self) -> np.ndarray:
        """Return the maximum possible term frequency, by number of tiers exceeded and document."""
        return np.minimum(
            np.array([*TERM_FREQUENCY_TIERS, self.lengths.max()])[:, None], self.lengths
        )

    def counts(self, doc_idx: np.ndarray, term_ids: np.ndarray) -> np.ndarray:
        """Return the exact term frequency for each pair of document position and term id."""
        keys = doc_idx << 32 | term_ids
        idx = np.searchsorted(self._entries, keys).clip(max=len(self._entries) - 1)
        return (self._entries[idx] == keys) * self._counts[idx].astype(np.int64)


def _build_index_row(
    doc_ids: pa.Array, texts: pa.Array, bits_per_entry: float
) -> pa.RecordBatch:
    words = split_words(texts)
    word_ids, terms = words.numbered()
    entries, counts = np.unique(
        run_ids(words.per_text) << 32 | word_ids, return_counts=True
    )
    doc_idx = entries >> 32
    term_ids = entries.astype(np.int32)
    n_entries = np.bincount(
        doc_idx, np.searchsorted(TERM_FREQUENCY_TIERS, counts), len(texts)
    )
    n_bits = np.maximum(n_entries * bits_per_entry, 2**_MIN_SIZE_BITS)
    size_bits = np.ceil(np.log2(n_bits)).astype(np.int8)
    hashes = hash_strings(terms)
    slices = []
    for bits in np.unique(size_bits).tolist():
        in_group = size_bits == bits
        entry_idx = np.flatnonzero(in_group[doc_idx])
        signature_rows = (np.cumsum(in_group) - 1)[doc_idx[entry_idx]]
        signatures = np.zeros((in_group.sum(), 1 << bits), bool)
        _set_term_bits(
            signatures, signature_rows, hashes[term_ids[entry_idx]], counts[entry_idx]
        )
        slices.append(np.packbits(signatures, axis=0).T.tobytes())
    columns = {
        "doc_ids": doc_ids,
        "lengths": pa.array(words.per_text),
        "size_bits": pa.array(size_bits),
        "slices": pa.array(slices),
        "terms": terms,
        "holders": pa.array(np.bincount(term_ids), pa.int32()),
        "n_distinct": pa.array(np.bincount(doc_idx, minlength=len(texts)), pa.int32()),
        "term_numbers": pa.array([term_ids.tobytes()]),
        "term_counts": pa.array([counts.astype(np.int32).tobytes()]),
    }
    arrays = [
        pa.ListArray.from_arrays([0, len(columns[name])], columns[name])
        for name in _INDEX_COLUMN_TYPES
    ]
    return pa.record_batch(arrays, list(_INDEX_COLUMN_TYPES))


def _set_term_bits(
    signatures: np.ndarray, rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray
):
    """Set each term's bits in its document's signature, for every tier that its count exceeds."""
    n_bits = signatures.shape[1]
    for tier, threshold in enumerate(TERM_FREQUENCY_TIERS):
        above_threshold = counts > threshold
        rows = rows[above_threshold]
        hashes = hashes[above_threshold]
        counts = counts[above_threshold]
        for probe in _probe_positions(hashes, np.array([tier])):
            signatures.ravel()[rows * n_bits + (probe & (n_bits - 1))] = True


def _probe_positions(hashes: np.ndarray, tiers: np.ndarray) -> Iterator[np.ndarray]:
    """Generate probe positions by term and tier with double hashing; signatures use the low bits."""
    combined = combine_hashes(
        combine_hashes(hashes, tiers.astype(np.uint64)), hashes
    ).view(np.int64)
    start, step = combined >> 32, combined >> 8 | 1
    return (start + probe * step for probe in range(PROBES))


def _cell_to_numpy(cell: pa.BinaryScalar, dtype: type) -> np.ndarray:
    return np.frombuffer(cell.as_py(), dtype)
