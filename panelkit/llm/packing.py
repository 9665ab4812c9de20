"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

Each piece is placed so as to minimise the sum, over all gap sizes, of the squared number of open
sequences with that gap (Csirik et al., 2006). This keeps many gap sizes available, so later pieces
fit exactly. Pieces are hash-partitioned into shards, and each shard is packed by one task.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from panelkit.llm.byte_pairs import BytePairs
from panelkit.llm.texts import (
    LARGE_ROW_WRITE_OPTIONS,
    binary_slices,
    lengths_to_offsets,
    map_documents,
    run_ids,
    run_positions,
)
from panelkit.models.blocks import count_blocks, distribute_groups
from panelkit.session import materialise_as_parquet

SEQUENCE_CAPACITY = 2048
PIECES_PER_SHARD = 16_384

_PIECES_PER_BATCH = 512


def split_into_pieces(
    docs: DataFrame,
    tokenizer: BytePairs,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's first piece may be shorter than
    ``capacity``. A null or empty text yields just the EOS token. Duplicate rows and null ids are
    processed like any other row.
    """

    def tokenise_and_split(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        token_ids, doc_offsets = tokenizer.encode(texts)
        n_full_pieces, remainder = np.divmod(np.diff(doc_offsets), capacity)
        doc_idx = run_ids(n_full_pieces + 1)
        piece_idx = run_positions(np.zeros_like(n_full_pieces), n_full_pieces + 1)
        end = remainder[doc_idx] + 1 + piece_idx * capacity
        length = np.minimum(end, capacity)
        ids_with_eos = np.insert(token_ids, doc_offsets[1:], eos_id).astype("<u4")
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": binary_slices(ids_with_eos, lengths_to_offsets(length)),
            }
        )

    return map_documents(
        docs,
        tokenise_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Other columns are preserved, so drop ``ids`` first if only the plan is needed. Any existing
    assignment is overwritten. Pieces are packed longest first, with ties broken by ``doc_id`` and
    ``piece``. Output rows are grouped by sequence and ordered by offset.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    # Rows with a null doc_id use a generated id, which materialising keeps stable.
    shard_hash = xxhash64(coalesce("doc_id", monotonically_increasing_id()), "piece")
    pieces = materialise_as_parquet(
        pieces.withColumn("sequence_id", shard_hash), "pieces", LARGE_ROW_WRITE_OPTIONS
    )
    n_shards = count_blocks(pieces.count(), shard_pieces)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches).combine_chunks()
        shard_id = shard["sequence_id"][0].as_py()
        shard = shard.drop_columns("sequence_id")
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        packing_order = pc.sort_indices(shard, sort_keys).to_numpy()
        sequence_ids, offsets = pack_in_rounds(
            shard["length"].to_numpy()[packing_order], capacity
        )
        output_order = np.lexsort([offsets, sequence_ids])
        for row_idx in np.split(
            output_order, range(_PIECES_PER_BATCH, len(shard), _PIECES_PER_BATCH)
        ):
            placement_cols = {
                "sequence_id": sequence_ids[row_idx] * n_shards + shard_id,
                "offset": offsets[row_idx],
            }
            input_cols = dict(
                zip(
                    shard.column_names,
                    shard.take(packing_order[row_idx]).columns,
                    strict=True,
                )
            )
            yield from pa.table(input_cols | placement_cols).to_batches()

    sharded = pieces.withColumn(
        "sequence_id", pmod("sequence_id", lit(n_shards)).cast("int")
    )
    return distribute_groups(sharded, "sequence_id", n_shards).applyInArrow(
        pack_shard, schema
    )


def pack_in_rounds(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack all pieces, then repeatedly close the fuller half of the sequences and repack the rest.

    Sum-of-squares packing leaves gaps for pieces that never arrive. Each round reduces that waste,
    and the result of the round with the fewest sequences is returned.
    """
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    remaining = np.arange(len(lengths))
    n_closed = 0
    rounds = []
    while len(remaining):
        assignments, offsets[remaining] = pack_sum_of_squares(
            lengths[remaining].tolist(), capacity
        )
        rank_by_fill = np.argsort(
            -np.bincount(assignments, lengths[remaining]), kind="stable"
        ).argsort()
        sequence_ids[remaining] = n_closed + rank_by_fill[assignments]
        rounds.append((sequence_ids.copy(), offsets.copy()))
        n_closed += (len(rank_by_fill) + 1) // 2
        remaining = remaining[sequence_ids[remaining] >= n_closed]
    return min(rounds, key=lambda result: result[0].max())


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a sequence id and offset, in input order. Ties go to the tightest fit."""
    n_open = np.zeros(capacity + 1)
    # Change in the sum of squares from removing or adding one open sequence with a given gap.
    remove_delta = np.full(capacity + 1, np.inf)
    add_delta = np.ones(capacity + 1)
    remove_delta[capacity] = add_delta[0] = 0
    sequences_by_gap = defaultdict(list)
    n_sequences = 0
    placements = []
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {capacity}."
            )
        new_gap = int((remove_delta[length:] + add_delta[:-length]).argmin())
        gap = new_gap + length
        sequence_id = sequences_by_gap[gap].pop() if gap < capacity else n_sequences
        n_sequences += gap == capacity
        sequences_by_gap[new_gap].append(sequence_id)
        placements.append((sequence_id, capacity - gap))
        for gap_size, step in ((gap, -1), (new_gap, 1)):
            if 0 < gap_size < capacity:
                n_open[gap_size] += step
                add_delta[gap_size] = 2 * n_open[gap_size] + 1
                remove_delta[gap_size] = (
                    1 - 2 * n_open[gap_size] if n_open[gap_size] else np.inf
                )
    sequence_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
    return sequence_ids, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "reduce(pieces.ids, X'', (so_far, next) -> so_far || next) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: BytePairs,
    capacity: int = SEQUENCE_CAPACITY,
    with_ids: bool = True,
) -> DataFrame:
    """Split and pack documents, returning each piece's placement, ``ids`` and ``ids_crc32``.

    With ``with_ids=False``, only the packing plan is returned and no tokens are shuffled. Extra
    columns of ``docs`` are dropped, and an empty input gives an empty result.
    """
    pieces = split_into_pieces(docs, tokenizer, capacity).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack_pieces(pieces if with_ids else pieces.drop("ids"), capacity)


def packing_plan(
    docs: DataFrame, tokenizer: BytePairs, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Run :func:`pack_documents` without the ``ids`` column."""
    return pack_documents(docs, tokenizer, capacity, with_ids=False)
