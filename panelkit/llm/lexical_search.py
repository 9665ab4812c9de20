"""Exact BM25 search that uses Bloom signatures to prune most documents before scoring.

Summing a query's signature slices, each weighted by its term's maximum contribution, gives an upper
bound on every document's score. Each task scores the documents with the highest bounds first, then
all those whose bound reaches its current k-th best score. Spark merges the per-task results.

Scores are integers, so they do not depend on summation order. For N documents with L terms in
total, a term with document frequency df has weight ``floor(1000 ln((2N + 2) / (2df + 1)))``. For a
document of n terms with term frequency tf, the weight is multiplied by
``10^9 tf div (1000 tf + 20m)``, where ``m = 50 + 50nN div L``. This is BM25 with k1 = 2 and b = 0.5.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, octet_length, row_number
from pyspark.sql.types import StructType

from panelkit.llm.signatures import IndexBlock, SignatureIndex
from panelkit.llm.texts import (
    VALID_TEXT_SQL,
    hash_strings,
    limit_arrow_batch_size,
    run_ids,
    split_words,
)
from panelkit.models.blocks import assign_block, count_blocks
from panelkit.operators.reshape import union_by_name

K1_TENTHS, B_PERCENT = 20, 50

QUERY_BLOCK_BYTES = 2**20

# Fixed cost added to each query's text size, so blocks of short queries stay bounded too.
_QUERY_OVERHEAD_BYTES = 512

# Number of (query, term) pairs that a task processes at a time.
_TERM_BATCH_SIZE = 256

# Number of tasks whose results are merged together before the global merge.
_FAN_IN = 1_024


class QueryBlock(NamedTuple):
    """A block of queries and their distinct ``terms``; ``query`` and ``term`` are paired indices."""

    ids: pa.Array
    terms: pa.Array
    hashes: np.ndarray
    weights: np.ndarray
    query: np.ndarray
    term: np.ndarray


def search(
    index: SignatureIndex,
    queries: DataFrame,
    k: int = 50,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each query (``item_id``, ``text``).

    The result has ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``; ties go to the smaller
    id. Queries are broadcast in blocks of about ``block_bytes``, and each block scans the index.

    Query terms are deduplicated, and long queries are not truncated. Rows that share an
    ``item_id``, including null, form one query; a query with no terms has no results. A duplicate
    document is returned as many times as it was indexed. Documents with a null id affect the
    weights but are never returned. Extra columns are dropped, and the result is empty if either
    input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    limit_arrow_batch_size(queries.sparkSession)
    query_texts = queries.selectExpr(
        "item_id", f"coalesce({VALID_TEXT_SQL}, '') AS text"
    )
    n_bytes = query_texts.agg(
        F.sum(octet_length("text") + _QUERY_OVERHEAD_BYTES)
    ).first()[0]
    n_blocks = count_blocks(n_bytes or 0, block_bytes)
    block_id = assign_block(["item_id"], n_blocks, 0)
    results = union_by_name(
        _top_k_per_task(index, query_texts.where(block_id == n), k)
        for n in range(n_blocks)
    )
    for partition_cols in (["item_id", "lane"], ["item_id"]):
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), "doc_id"
        )
        results = results.withColumn("rank", row_number().over(rank_window)).where(
            f"rank <= {k}"
        )
    return results.select("item_id", "rank", "doc_id", "score")


def build_weighted_queries(index: SignatureIndex, queries: pa.Table) -> QueryBlock:
    """Build a query block, weighting each term by its IDF over the whole index."""
    ids = queries["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    words = split_words(queries["text"].combine_chunks())
    term_idx, terms = words.numbered()
    query_idx = ids.indices.to_numpy().astype(np.int64)[run_ids(words.per_text)]
    packed_pairs = np.unique(query_idx << 32 | term_idx)
    idf_ratios = (2 * index.n_documents + 2) / (
        2 * _compute_document_frequencies(index, terms) + 1
    )
    weights = np.array(
        [math.floor(1000 * math.log(ratio)) for ratio in idf_ratios], np.int64
    )
    return QueryBlock(
        ids.dictionary,
        terms,
        hash_strings(terms),
        weights,
        *np.divmod(packed_pairs, 2**32),
    )


class TopKRanking:
    """Tracks each query's top ``k`` documents, best first, across the index blocks of one task."""

    def __init__(self, queries: QueryBlock, k: int, n_documents: int, n_terms: int):
        self.queries, self.k = queries, k
        self.n_documents = n_documents
        self.n_terms = max(n_terms, 1)
        self.scores, self.doc_ids = np.zeros((2, len(queries.ids), k), np.int64)

    def consider(self, block: IndexBlock) -> int:
        """Update the top k from a block and return the number of (query, document) pairs scored."""
        block_term_ids = block.numbers_of(self.queries.terms)
        length_norms = self._damping(block)
        bounds = self.upper_bounds(block, block_term_ids, length_norms)
        bounds[:, block.doc_ids.is_null().to_numpy(zero_copy_only=False)] = 0
        n_top = min(self.k, len(length_norms))
        kth_bound = np.partition(bounds, -n_top, axis=1)[:, -n_top, None]
        n_scored = 0
        for min_bound in (np.maximum(kth_bound, 1), 1):
            candidate_mask = bounds >= np.maximum(min_bound, self.scores[:, -1:])
            self._merge(
                block,
                self._exact_scores(block, block_term_ids, length_norms, candidate_mask),
            )
            bounds[candidate_mask] = 0
            n_scored += np.count_nonzero(candidate_mask)
        return n_scored

    def upper_bounds(
        self, block: IndexBlock, block_term_ids: np.ndarray, length_norms: np.ndarray
    ) -> np.ndarray:
        """Return each (query, document) score's upper bound: the weighted sum of the slices."""
        max_tf_scores = _saturate_term_frequency(block.ceilings(), length_norms)
        doc_idx = np.arange(len(length_norms))
        bounds = np.zeros((len(self.scores), len(length_norms)), np.int64)
        for query_idx, term_idx in self._asked(block_term_ids):
            term_bounds = max_tf_scores[
                block.tiers_passed(self.queries.hashes[term_idx]), doc_idx
            ]
            term_bounds *= self.queries.weights[term_idx, None]
            unique_queries, starts = np.unique(query_idx, return_index=True)
            bounds[unique_queries] += [
                group.sum(axis=0) for group in np.split(term_bounds, starts[1:])
            ]
        return bounds

    def rows(self) -> pa.RecordBatch:
        """Return one row per query and ranked document."""
        query_idx, _ = hits = np.nonzero(self.scores)
        columns = [
            self.queries.ids.take(query_idx),
            self.doc_ids[hits],
            self.scores[hits],
        ]
        return pa.record_batch(columns, ["item_id", "doc_id", "score"])

    def _exact_scores(
        self,
        block: IndexBlock,
        block_term_ids: np.ndarray,
        length_norms: np.ndarray,
        candidate_mask: np.ndarray,
    ) -> np.ndarray:
        scores = np.zeros(candidate_mask.shape, np.int64)
        for query_idx, term_idx in self._asked(block_term_ids):
            doc_idx, pair_idx = np.nonzero(candidate_mask[query_idx].T)
            tf_scores = _saturate_term_frequency(
                block.counts(doc_idx, block_term_ids[term_idx[pair_idx]]),
                length_norms[doc_idx],
            )
            flat_idx = query_idx[pair_idx] * len(length_norms) + doc_idx
            np.add.at(
                scores.ravel(),
                flat_idx,
                tf_scores * self.queries.weights[term_idx[pair_idx]],
            )
        return scores

    def _asked(
        self, block_term_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of the (query, term) index pairs whose term occurs in the block."""
        pairs = np.flatnonzero(block_term_ids[self.queries.term] >= 0)
        for start in range(0, len(pairs), _TERM_BATCH_SIZE):
            batch = pairs[start : start + _TERM_BATCH_SIZE]
            yield self.queries.query[batch], self.queries.term[batch]

    def _damping(self, block: IndexBlock) -> np.ndarray:
        # Use Python integers because the product can overflow 64 bits in a large corpus.
        relative_lengths = (
            block.lengths.astype(object)
            * (B_PERCENT * self.n_documents)
            // self.n_terms
        )
        return K1_TENTHS * (100 - B_PERCENT + relative_lengths.astype(np.int64))

    def _merge(self, block: IndexBlock, scores: np.ndarray) -> None:
        query_idx, doc_idx = np.nonzero(scores >= np.maximum(self.scores[:, -1:], 1))
        updated_queries = np.unique(query_idx)
        merged_queries = np.append(query_idx, updated_queries.repeat(self.k))
        merged_doc_ids = np.append(
            block.doc_ids.take(doc_idx).to_numpy(), self.doc_ids[updated_queries]
        )
        merged_scores = np.append(
            scores[query_idx, doc_idx], self.scores[updated_queries]
        )
        order = np.lexsort([merged_doc_ids, -merged_scores, merged_queries])
        top_k = order[
            np.searchsorted(merged_queries[order], updated_queries)[:, None]
            + np.arange(self.k)
        ]
        self.scores[updated_queries], self.doc_ids[updated_queries] = (
            merged_scores[top_k],
            merged_doc_ids[top_k],
        )


def _saturate_term_frequency(
    term_freqs: np.ndarray, length_norms: np.ndarray
) -> np.ndarray:
    return 1_000_000_000 * term_freqs // (1000 * term_freqs + length_norms)


def _compute_document_frequencies(index: SignatureIndex, terms: pa.Array) -> np.ndarray:
    """Return the number of documents that contain each term."""
    broadcast_terms = index.blocks.sparkSession.sparkContext.broadcast(terms)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(broadcast_terms.value), np.int64)
        for batch in batches:
            term_idx = pc.index_in(batch["terms"].flatten(), broadcast_terms.value)
            counts = batch["holders"].flatten().filter(term_idx.is_valid())
            np.add.at(doc_freqs, term_idx.drop_null().to_numpy(), counts.to_numpy())
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "n": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = index.blocks.select("terms", "holders").mapInArrow(
        count_partition, "term long, n long"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    doc_freqs = np.zeros(len(terms), np.int64)
    doc_freqs[totals["term"].to_numpy()] = totals["n"].to_numpy()
    return doc_freqs


def _top_k_per_task(index: SignatureIndex, queries: DataFrame, k: int) -> DataFrame:
    blocks, *corpus_stats = index
    weighted_queries = tuple(build_weighted_queries(index, queries.toArrow()))
    broadcast_queries = blocks.sparkSession.sparkContext.broadcast(weighted_queries)

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranking = TopKRanking(QueryBlock(*broadcast_queries.value), k, *corpus_stats)
        for batch in batches:
            for row in range(len(batch)):
                ranking.consider(IndexBlock(batch, row))
        yield ranking.rows()

    id_schema = StructType().add("item_id", queries.schema["item_id"].dataType)
    schema = id_schema.add("doc_id", "long").add("score", "long")
    top_k = blocks.drop("holders").mapInArrow(rank_partition, schema)
    return top_k.withColumn("lane", expr(f"spark_partition_id() div {_FAN_IN}"))
