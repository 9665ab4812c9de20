"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If fingerprints are split into k + 1 blocks, any two within Hamming distance k match on at least one
block (Manku et al., 2007). Candidates are therefore joined on blocks, and their distance is then
verified. Exact duplicates share a fingerprint, which is processed once. Oversized buckets are split
recursively by applying the same principle to the remaining bits, so every bucket fits in a task and
no edge is lost, at any scale.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, struct, to_json

from panelkit.llm.components import connected_components, salted_left_join, union_find
from panelkit.llm.texts import (
    WHITE_SPACE,
    lengths_to_offsets,
    run_ids,
    run_positions,
    split_words,
    map_text_column,
)
from panelkit.operators.groups import get_max_group_rows, split_by_size
from panelkit.operators.reshape import union_by_name
from panelkit.operators.sizes import broadcast_if_small
from panelkit.session import materialise

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42

# Buckets up to this size are self-joined. Larger ones emit only a spanning forest.
MAX_JOIN_BUCKET_ROWS = 32

_BUCKET_KEY = ["mask", "block"]
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text``: the bitwise strict majority of its shingles' XXH64.

    Words are split on ASCII whitespace, with A-Z lower-cased, and repeated shingles count each
    time. A text shorter than ``shingle_words`` is a single shingle. Null texts and texts without
    words have fingerprint 0.
    """

    def compute_simhash(texts: pa.Array) -> pa.Array:
        words = split_words(texts, WHITE_SPACE)
        width = np.minimum(words.per_text, shingle_words)
        n_shingles = np.where(width, words.per_text - width + 1, 0)
        text_idx = run_ids(n_shingles)
        first_word = run_positions(lengths_to_offsets(words.per_text)[:-1], n_shingles)
        starts = words.offsets[first_word]
        ends = words.offsets[first_word + width[text_idx]] - 1
        word_bytes = words.spelled.tobytes()
        shingles = (word_bytes[start:end] for start, end in zip(starts.data, ends.data))
        digests = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
        hash_bytes = (
            np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
        )
        histograms = (
            np.bincount(text_idx * 256 + byte, None, len(texts) * 256)
            for byte in hash_bytes.T
        )
        bit_counts = np.hstack(
            [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
        )
        return pa.array(np.packbits(2 * bit_counts > n_shingles[:, None]).view("<i8"))

    return map_text_column(compute_simhash, "long", chunk_bytes=2**19)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Texts without words are grouped like any others, and
    duplicate rows are all returned. Rows with a null id are connected too, but ``component_id`` is
    null only if the component has no other id. Long texts are hashed in full, extra columns are
    dropped, and empty input gives empty output.
    """
    hashed_docs = materialise(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    fingerprints = materialise(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_near_duplicate_edges(fingerprints.select("fingerprint"), max_distance)
    roots = connected_components(edges).toDF("fingerprint", "root")
    connected = materialise(fingerprints.join(roots, "fingerprint"))
    min_ids = connected.groupBy("root").agg(F.min("first_id").alias("linked_id"))
    relabelled = salted_left_join(connected.drop("first_id"), min_ids, "root")
    labels = fingerprints.join(relabelled, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(linked_id, first_id) AS component_id"
    )
    return salted_left_join(hashed_docs, labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, from each of the :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by the smallest JSON representation.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    keep_flags = materialise(
        groups.selectExpr("doc_id AS id", "fingerprint", "doc_id <=> component_id")
    )
    keep_flags = keep_flags.toDF("id", "fingerprint", "stays")
    flags_by_id = keep_flags.groupBy("id").agg(
        expr("count(*) > 1 AS shared"), F.min("stays").alias("stays")
    )
    excluded = materialise(flags_by_id.where("shared OR NOT stays"))
    excluded_ids = broadcast_if_small(excluded.select("id"))
    deduplicated = docs.join(
        excluded_ids, docs["doc_id"].eqNullSafe(excluded_ids["id"]), "anti"
    )
    duplicate_ids = excluded.where("shared").selectExpr("id AS shared_id")
    if duplicate_ids.isEmpty():
        return deduplicated

    # A non-unique id cannot identify the row to keep, so match on the fingerprint as well.
    keys_to_keep = (
        keep_flags.where("stays")
        .join(duplicate_ids, expr("id <=> shared_id"), "semi")
        .distinct()
    )
    candidates = docs.join(
        duplicate_ids, docs["doc_id"].eqNullSafe(duplicate_ids["shared_id"]), "semi"
    ).select(
        "doc_id", fingerprint(shingle_words).alias("own"), struct("*").alias("row")
    )
    selected = candidates.groupBy("doc_id", "own").agg(
        min_by("row", to_json("row")).alias("row")
    )
    selected = selected.join(
        keys_to_keep, expr("doc_id <=> id AND own = fingerprint"), "semi"
    )
    return deduplicated.union(selected.select("row.*"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return edges ``a``, ``b`` between distinct fingerprints.

    They form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 1 <= 2**max_distance <= get_max_group_rows(fingerprints):
        raise ValueError(
            f"Blocks cannot set fingerprints apart at a distance of {max_distance}."
        )
    pending, masks, edges = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while True:
        map_entries = ", ".join(
            f"{mask}L, {_refine_masks_sql(mask, max_distance + 1)}" for mask in masks
        )
        blocks = pending.selectExpr(
            "fingerprint", f"explode(map({map_entries})[mask]) AS mask"
        )
        buckets = split_by_size(
            blocks.withColumn("block", expr("fingerprint & mask")), _BUCKET_KEY
        )
        edges.append(_find_edges_in_buckets(buckets.small, max_distance))
        if buckets.large is None:
            return union_by_name(edges)
        pending = materialise(buckets.large.drop("block"))
        masks = [mask for (mask,) in pending.select("mask").distinct().collect()]


def _refine_masks_sql(mask: int, n_blocks: int) -> str:
    """Build a SQL array of masks, each adding one of ``n_blocks`` blocks of unset bits to ``mask``."""
    unset_bits = np.array([bit for bit in range(64) if not mask >> bit & 1], np.int64)
    refined_masks = {
        mask | int((1 << block).sum()) for block in np.array_split(unset_bits, n_blocks)
    }
    return f"array({', '.join(f'{value}L' for value in sorted(refined_masks))})"


def _find_edges_in_buckets(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Find near-duplicate edges within each bucket. Every bucket must fit in a single task."""

    def build_spanning_forest(bucket: pa.Table) -> pa.Table:
        fingerprints = np.sort(bucket["a"].to_numpy())
        bits = fingerprints.view(np.uint64)
        roots = np.arange(len(fingerprints))
        for start in range(0, len(bits), 64):
            distances = np.bitwise_count(bits[start : start + 64, None] ^ bits[start:])
            a, b = np.nonzero(distances <= max_distance)
            roots = union_find(roots, start + a, start + b)
        return pa.table({"a": fingerprints[roots], "b": fingerprints}).filter(
            fingerprints[roots] != fingerprints
        )

    bucket_size = count("*").over(Window.partitionBy(*_BUCKET_KEY))
    buckets = blocks.select(
        *_BUCKET_KEY, col("fingerprint").alias("a"), bucket_size.alias("size")
    )
    buckets = materialise(buckets.where("size > 1"))
    small = buckets.where(f"size <= {MAX_JOIN_BUCKET_ROWS}")
    large = buckets.where(f"size > {MAX_JOIN_BUCKET_ROWS}")
    pairs = small.join(small.selectExpr(*_BUCKET_KEY, "a AS b"), _BUCKET_KEY)
    edges = pairs.where(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )
    return edges.union(
        large.groupBy(*_BUCKET_KEY).applyInArrow(
            build_spanning_forest, "a long, b long"
        )
    )
