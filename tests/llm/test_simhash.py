"""Test SimHash against a bit-by-bit reference and grouping against all-pairs comparison."""

import random

import xxhash

from panelkit.llm.components import connected_components
from panelkit.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.prose import NOT_BLANK, EDGE_CASE_ROWS, generate_random_text, words
from tests.support import sort_nulls_first, rows


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def simhash(text):
    tokens = words(text, NOT_BLANK)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b) for a in fingerprints for b in fingerprints if (a ^ b).bit_count() <= 3
    ]


def test_groups_near_duplicates_and_keeps_lowest_id(documents):
    rng = random.Random(7)
    corpus = [*EDGE_CASE_ROWS, (900, "one"), (901, "ONE\n"), (902, "one two")]
    corpus.append((903, generate_random_text(rng, 9000)))
    for cluster in range(4):
        tokens = generate_random_text(rng, 300, 5000).split()
        for _ in range(12):
            corpus.append((rng.randrange(200) * 4 + cluster, " ".join(tokens)))
            tokens[rng.randrange(300)] = "changed"
    corpus += [(n, "a text with many copies") for n in range(1000, 1040)]
    fingerprints = [simhash(text) for _, text in corpus]
    groups = find_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints))
    )
    assert max(map(len, groups.values())) > 3

    def get_canonical_id(bits):
        ids = [
            n
            for (n, _), other in zip(corpus, fingerprints)
            if other in groups[bits] and n is not None
        ]
        return min(ids, default=None)

    docs = documents(*corpus)
    expected = [
        (n, to_signed_int64(bits), get_canonical_id(bits))
        for (n, _), bits in zip(corpus, fingerprints)
    ]
    assert rows(near_duplicate_groups(docs)) == sort_nulls_first(expected)
    deduped_df = drop_near_duplicates(docs)
    canonical_rows = {
        row
        for row, bits in zip(corpus, fingerprints)
        if row[0] == get_canonical_id(bits)
    }
    assert deduped_df.columns == docs.columns and [
        row[:2] for row in rows(deduped_df)
    ] == sort_nulls_first(canonical_rows)


def test_splitting_oversized_blocks_preserves_connectivity(table, sliced):
    rng = random.Random(8)
    shared_prefix = 0xF00D << 48
    fingerprints = {shared_prefix | rng.getrandbits(48) for _ in range(60)}
    for centre in list(fingerprints)[:2]:
        fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), 2))
            for _ in range(80)
        }
    edges = rows(
        find_near_duplicate_edges(
            table("fingerprint long", *map(to_signed_int64, fingerprints))
        )
    )
    unsigned_edges = [(a % 2**64, b % 2**64) for a, b in edges]
    assert find_connected_components(
        fingerprints, unsigned_edges
    ) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_contracts_graph_too_large_for_one_task(table):
    edges = [(n, n + 1) for n in range(120) if n != 70] + [
        (-1, n) for n in range(200, 260)
    ]
    roots = rows(
        connected_components(table("a long, b long", *edges, (5, 5)), task_links=60)
    )
    nodes = {node for edge in edges for node in edge}
    assert len(roots) == len(nodes) and len({root for _, root in roots}) == 3
    assert find_connected_components(nodes, roots) == find_connected_components(
        nodes, edges
    )


def test_empty_table(documents):
    assert rows(drop_near_duplicates(documents())) == []
