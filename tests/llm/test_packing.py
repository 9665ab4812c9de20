"""Test bin packing against brute-force placement and check that packed token IDs round-trip."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm import packing
from tests.llm.prose import EDGE_CASE_ROWS, generate_random_text
from tests.support import sort_nulls_first, rows


def expected_pieces(doc_id, ids, capacity):
    bounds = sorted({0, *range(len(ids), 0, -capacity)})
    for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
        yield doc_id, piece, start, end - start, np.array(
            ids[start:end], "<u4"
        ).tobytes()


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimises_sum_of_squares(lengths):
    gaps = [12] * len(lengths)

    def compute_cost(sequence, length):
        gap_counts = Counter(
            gap - length * (n == sequence) for n, gap in enumerate(gaps)
        )
        return sum(gap_counts[gap] ** 2 for gap in range(1, 12)), gaps[sequence]

    for length, sequence, offset in zip(
        lengths, *packing.pack_sum_of_squares(lengths, 12)
    ):
        min_cost = min(
            compute_cost(n, length) for n, gap in enumerate(gaps) if gap >= length
        )
        assert (
            compute_cost(sequence, length) == min_cost and offset == 12 - gaps[sequence]
        )
        gaps[sequence] -= length


def test_packing_has_high_utilisation_and_rejects_oversized_pieces():
    sampled_lengths = (
        np.random.default_rng(1).lognormal(6.3, 0.9, 2000).astype(int) % 2048 + 1
    )
    lengths = np.sort(sampled_lengths)[::-1]
    sequence_lengths = np.bincount(packing.pack_in_rounds(lengths, 2048)[0], lengths)
    assert sequence_lengths.max() <= 2048 and sequence_lengths.mean() > 0.99 * 2048
    with pytest.raises(ValueError, match="does not fit"):
        packing.pack_sum_of_squares([2049], 2048)


def test_packing_across_shards_preserves_all_pieces(documents, tokenizer, library_ids):
    rng = random.Random(6)
    corpus = [
        *EDGE_CASE_ROWS,
        *((n, generate_random_text(rng, n % 30)) for n in range(100)),
    ]
    corpus += [(100 + n, " a" * n) for n in (63, 64, 127, 20_000)]
    pieces = packing.split_into_pieces(documents(*corpus), tokenizer, 64)
    packed = packing.pack_pieces(
        pieces.selectExpr("*", "'old' AS offset"), 64, shard_pieces=150
    )
    expected = [
        p for n, text in corpus for p in expected_pieces(n, [*library_ids(text), 0], 64)
    ]
    assert [row[:5] for row in rows(packed)] == sort_nulls_first(expected)

    actual = []
    for _, ids, doc_ids, offsets in packing.assemble_sequences(packed).collect():
        bounds = [*(4 * offset for offset in offsets), len(ids)]
        assert bounds[0] == 0 and len(ids) <= 4 * 64
        actual += [
            (doc_id, ids[start:end])
            for doc_id, start, end in zip(doc_ids, bounds, bounds[1:])
        ]
    assert sort_nulls_first(actual) == sort_nulls_first(
        piece[::4] for piece in expected
    )


def test_packing_plan_replaces_token_ids_with_checksums(documents, tokenizer):
    eos_only_row = (7, 0, 0, 1, zlib.crc32(bytes(4)), 0, 0)
    assert rows(packing.packing_plan(documents((7, None)), tokenizer)) == [eos_only_row]
    assert rows(packing.packing_plan(documents(), tokenizer)) == []
