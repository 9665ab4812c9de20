"""Detect and remove documents that quote a benchmark, using suffix arrays of the training text.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it
for every suffix of every benchmark item. The corpus is never shuffled. The benchmark is split by
size into bounded blocks that are broadcast, with one pass over the corpus per block.

Words are delimited by ASCII punctuation and whitespace, with A-Z lower-cased. A match must be at
least ``window`` words long; a shorter, non-empty item matches only if it occurs in full.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    flatten,
    inline,
    size,
    sort_array,
)

from panelkit.llm.suffix_array import NO_MATCH, SuffixArray
from panelkit.llm.texts import (
    CHUNK_BYTES,
    VALID_TEXT_SQL,
    lengths_to_offsets,
    run_ids,
    split_words,
    map_text_column,
)
from panelkit.models.blocks import assign_block, count_blocks
from panelkit.operators.reshape import union_by_name
from panelkit.operators.sizes import broadcast_if_small
from panelkit.session import materialise

_SPAN_TYPE = "struct<start: long, length: long>"
_MATCH_TYPE = "struct<start: long, length: long, item_id: string, item_start: long>"
_ROW_KEY_SQL = "sha2(concat_ws(':', coalesce(string(doc_id), ''), text), 256)"

# Size of the union of the spans: scan them by start, counting only words not already covered.
_MATCHED_WORD_COUNT_SQL = """
    reduce(sort_array(spans), struct(0L AS n, 0L AS reach), (so_far, m) -> struct(
        so_far.n + greatest(m.start + m.length - greatest(m.start, so_far.reach), 0) AS n,
        greatest(m.start + m.length, so_far.reach) AS reach
    )).n
"""


class SearchConfig(NamedTuple):
    """Minimum match length in words, and maximum bytes of text per shard and per benchmark block.

    Shards are also limited by the Arrow batch size, which is configured separately in Spark.
    """

    window: int = 10
    shard_bytes: int = CHUNK_BYTES
    block_bytes: int = 2**23


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Report each row's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any match), ``item_ids`` (as sorted
    strings), ``longest_match`` in words, and ``matches``: the ``start``, ``length``, ``item_id``
    and ``item_start`` of the longest verbatim match with each item. Offsets are zero-based word
    positions, and ties go to the earliest match.

    Null and empty texts have no words, in either table. Items sharing an id are listed once, and an
    item with a null id can match but is omitted from ``item_ids``. Duplicate rows and rows with
    null ids each get their own output row. Long texts are searched in full, extra columns are
    dropped, and either table may be empty.
    """
    search_result, extra_matches = _search(docs, benchmark, config)
    report = docs.select(
        "doc_id", expr(_ROW_KEY_SQL).alias("row"), search_result.alias("found")
    )
    report = report.select("doc_id", "row", "found.*")
    if extra_matches is not None:
        array_cols = ("spans", "matches")
        agg_exprs = [
            flatten(collect_list(name)).alias(f"more_{name}") for name in array_cols
        ]
        report = report.join(
            extra_matches.groupBy("row").agg(*agg_exprs), "row", "left"
        ).withColumns(
            {
                name: expr(f"coalesce({name} || more_{name}, {name})")
                for name in array_cols
            }
        )
    return report.withColumn("matches", sort_array("matches")).selectExpr(
        "doc_id",
        "n_words",
        f"{_MATCHED_WORD_COUNT_SQL} AS n_hit",
        "sort_array(array_distinct(array_compact(matches.item_id))) AS item_ids",
        "coalesce(array_max(matches.length), 0) AS longest_match",
        "matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows for which :func:`find_contamination` finds no match, keeping all columns."""
    search_result, extra_matches = _search(docs, benchmark, config)
    clean_docs = docs.where(size(search_result["matches"]) == 0)
    if extra_matches is None:
        return clean_docs
    contaminated_keys = broadcast_if_small(extra_matches.select("row"))
    return clean_docs.join(
        contaminated_keys, expr(_ROW_KEY_SQL) == contaminated_keys["row"], "anti"
    )


def summarise_leaked_items(report: DataFrame) -> DataFrame:
    """Return each item's number of matching rows and the length and location of its longest match.

    Ties go to the lowest ``doc_id``, then the earliest position.
    """
    matches = report.select("doc_id", inline("matches"))
    longest = expr(
        "min_by(struct(length, item_start, doc_id, start), (-length, doc_id, start, item_start))"
    )
    return (
        matches.groupBy("item_id")
        .agg(count("*").alias("n_matches"), longest.alias("longest"))
        .select("item_id", "n_matches", "longest.*")
    )


def _search(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> tuple[Column, DataFrame | None]:
    """Return a column that searches the first benchmark block, and the rows matching other blocks.

    The second value is ``None`` if there is only one block.
    """
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", f"{VALID_TEXT_SQL} AS text"
    )
    n_bytes = items.agg(
        expr("sum(octet_length(concat_ws(' ', item_id, text)))")
    ).first()[0]
    n_blocks = count_blocks(n_bytes or 0, config.block_bytes)

    def broadcast_block(block_id: int) -> Broadcast:
        block = (
            items.where(assign_block(items.columns, n_blocks, 0) == block_id)
            .distinct()
            .toArrow()
        )
        words = split_words(block["text"].combine_chunks())
        payload = (block["item_id"].combine_chunks(), words.per_text, *words.numbered())
        return docs.sparkSession.sparkContext.broadcast(payload)

    def find_matching_rows(block_id: int) -> DataFrame:
        block = broadcast_block(block_id)
        searched = docs.select(
            "doc_id", "text", _match_benchmark_block(block, config).alias("found")
        )
        matched = searched.where("size(found.matches) > 0")
        rows = materialise(
            matched.selectExpr(f"{_ROW_KEY_SQL} AS row", "found.spans", "found.matches")
        )
        block.unpersist()
        return rows.distinct()

    match_dfs = [find_matching_rows(block_id) for block_id in range(1, n_blocks)]
    return _match_benchmark_block(broadcast_block(0), config), (
        union_by_name(match_dfs) if match_dfs else None
    )


def _match_benchmark_block(block: Broadcast, config: SearchConfig) -> Column:
    """Return a struct of each text's ``n_words``, matched ``spans`` and ``matches`` for a block."""

    def search_shard(texts: pa.Array) -> pa.Array:
        item_ids, item_lengths, item_words, item_vocabulary = block.value
        words = split_words(texts)
        word_ids, vocabulary = words.numbered()
        sentinels = len(vocabulary) + np.arange(len(texts))
        suffix_array = SuffixArray(
            np.insert(word_ids, np.cumsum(words.per_text), sentinels)
        )

        shard_word_ids = (
            pc.index_in(item_vocabulary, vocabulary).fill_null(NO_MATCH).to_numpy()
        )
        query = np.insert(shard_word_ids[item_words], np.cumsum(item_lengths), NO_MATCH)
        item_index = run_ids(item_lengths + 1)
        passages = suffix_array.passages(
            query, np.minimum(item_lengths, config.window)[item_index]
        )
        matches, match_ends = _find_longest_matches(
            passages, run_ids(words.per_text + 1), item_index
        )

        (start, length, query_start), text_starts = matches.T, lengths_to_offsets(
            words.per_text + 1
        )
        item = item_index[query_start]
        item_start = query_start - lengths_to_offsets(item_lengths + 1)[item]
        match_fields = {
            "length": length,
            "item_id": item_ids.take(item),
            "item_start": item_start,
        }
        is_matched = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
        span_start, span_end = (
            np.flatnonzero(np.diff(is_matched, prepend=False)).reshape(-1, 2).T
        )
        columns = {
            "n_words": words.per_text,
            "spans": _group_by_text(
                text_starts, span_start, length=span_end - span_start
            ),
            "matches": _group_by_text(text_starts, start, **match_fields),
        }
        return pa.record_batch(columns).to_struct_array()

    schema = f"n_words long, spans array<{_SPAN_TYPE}>, matches array<{_MATCH_TYPE}>"
    return map_text_column(search_shard, schema, config.shard_bytes)


def _find_longest_matches(
    passages: Iterable[tuple[np.ndarray, ...]],
    text_index: np.ndarray,
    item_index: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the longest match for each pair of text and item.

    Returns rows of (start, length, query start), and for each word the furthest end offset of any
    match that starts there.
    """
    candidates = [np.empty((0, 3), np.int64)]
    match_ends = np.zeros(len(text_index), np.int64)
    for starts, query_starts, lengths in passages:
        match_ends[starts] = np.maximum(match_ends[starts], starts + lengths.max())
        starts = starts[_first_index_per_group(text_index[starts], starts)]
        best = np.tile(
            _first_index_per_group(item_index[query_starts], -lengths, query_starts),
            len(starts),
        )
        starts = starts.repeat(len(best) // len(starts))
        candidates.append(np.column_stack([starts, lengths[best], query_starts[best]]))
    start, length, query_start = matches = np.concatenate(candidates).T
    pair_key = text_index[start] << 32 | item_index[query_start]
    return (
        matches.T[_first_index_per_group(pair_key, -length, start, query_start)],
        match_ends,
    )


def _first_index_per_group(groups: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Return the index of each group's first element by ``sort_keys``, in group order."""
    sorted_indices = np.lexsort([*sort_keys[::-1], groups])
    return sorted_indices[np.diff(groups[sorted_indices], prepend=-1) != 0]


def _group_by_text(
    text_starts: np.ndarray, start: np.ndarray, **fields: np.ndarray
) -> pa.Array:
    """Group entries sorted by text into one list per text, with ``start`` relative to that text."""
    text_index = np.searchsorted(text_starts, start, "right") - 1
    entries = pa.record_batch(
        {"start": start - text_starts[text_index], **fields}
    ).to_struct_array()
    return pa.ListArray.from_arrays(
        np.searchsorted(text_index, np.arange(len(text_starts))), entries
    )
