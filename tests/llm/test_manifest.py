"""Test manifests and multiproofs against in-memory Merkle trees built level by level."""

import hashlib
import random
from itertools import groupby

import pytest

from panelkit.llm.manifest import TOP_TREE_ID, Manifest, build_manifest
from panelkit.llm.multiproofs import (
    audit_dataset,
    find_missing_siblings,
    build_multiproofs,
    build_inclusion_proofs,
)
from panelkit.llm.queries import audit_report
from tests.llm.prose import EDGE_CASE_ROWS
from tests.support import sort_nulls_first, rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
SOURCES = ["hot"] * 5 + [None, "", "Z", "a", "é", "￮", "😀"]
CORPUS = [
    *((n, SOURCES[n % len(SOURCES)], "en", n, f"line\n{n}") for n in range(230)),
    *((1000 + n, f"lone {n}", None, None, "x") for n in range(25)),
    *((doc_id, "odd", "de", 0, text) for doc_id, text in EDGE_CASE_ROWS),
    *[(1500, "hot", "en", 4, "copy")] * 60,
    (2000, "hot", "en", 1, "long " * 200_000),
]


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row):
    return sha256(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes):
    """Return the root hash and the inclusion proof for each leaf."""
    indices, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [nodes[start : start + 3] for start in range(0, len(nodes), 3)]
        for i, proof in zip(indices, proofs):
            proof.append(
                ("".join(groups[i // 3][: i % 3]), "".join(groups[i // 3][i % 3 + 1 :]))
            )
        nodes, indices = [sha256(*group) for group in groups], [i // 3 for i in indices]
    return nodes[0], proofs


def expected_manifest(corpus):
    """Return the expected (doc_id, leaf, subroot, root, proof) for each row."""
    ordered = sorted(
        (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is None,
            row[0],
            hash_leaf(row),
        )
        for row in corpus
    )
    sources = [
        [row[-2:] for row in group]
        for _, group in groupby(ordered, lambda row: row[:2])
    ]
    trees = [build_merkle_tree([leaf for _, leaf in group]) for group in sources]
    root, top_proofs = build_merkle_tree([subroot for subroot, _ in trees])
    return sort_nulls_first(
        (*row, subroot, root, subtree_proof + top_proof)
        for group, (subroot, proofs), top_proof in zip(sources, trees, top_proofs)
        for row, subtree_proof in zip(group, proofs)
    )


@pytest.fixture(scope="module")
def manifest(spark, table, tmp_path_factory):
    docs = table(SCHEMA, *CORPUS).selectExpr("*", "1 AS leaf", "2 AS seq", "3 AS part")
    output_dir = str(tmp_path_factory.mktemp("manifest"))
    build_manifest(docs, part_leaves=20).save(output_dir)
    return Manifest.load(spark, output_dir)


def test_audit_detects_modified_deleted_and_inserted_rows(manifest, table):
    # The corruption is synthetic.
    modified = {3: (3, "hot", "en", 3, "line3"), 5: (5, "", "en", 5, "line\n5")}
    corrupted = [modified.get(row[0], row) for row in CORPUS if row[0] != 9] + [
        (77777, *CORPUS[0][1:])
    ]
    *manifest_rows, inserted = rows(audit_dataset(manifest, table(SCHEMA, *corrupted)))
    assert [row[:5] for row in manifest_rows] == expected_manifest(CORPUS)
    assert inserted == (77777, None, None, manifest.root, None, None, False)
    failed = {
        doc_id: (proof, computed_root)
        for doc_id, *_, proof, computed_root, ok in manifest_rows
        if not ok
    }
    assert set(failed) == {3, 5, 9} and failed[9][1] is None
    node = hash_leaf(modified[3])
    for left_siblings, right_siblings in failed[3][0]:
        node = sha256(left_siblings, node, right_siblings)
    assert failed[3][1] == node


def test_proves_sparse_leaves_and_deduplicates_multiproof_nodes(manifest):
    proofs = build_inclusion_proofs(manifest, manifest.leaves.where("doc_id % 7 = 0"))
    expected = expected_manifest(CORPUS)
    expected_proofs = [
        (row[0], row[4]) for row in expected if row[0] is not None and row[0] % 7 == 0
    ]
    assert rows(proofs.select("doc_id", "proof")) == expected_proofs
    n_siblings = sum(
        len(side) // 64 for row in expected for step in row[4] for side in step
    )
    assert build_multiproofs(manifest, manifest.leaves).count() < n_siblings / 15


def test_finds_exactly_the_siblings_not_on_any_proof_path():
    rng = random.Random(4)
    for n_requested in (1, 5, 60, 100):
        requested = rng.sample(range(100), n_requested)
        path_nodes = {(level, i // 3**level) for i in requested for level in range(5)}
        siblings = {
            (level, i // 3 * 3 + n) for level, i in path_nodes for n in range(3)
        }
        expected = [
            (1, level, i) for level, i in siblings - path_nodes if i * 3**level < 100
        ]
        actual = find_missing_siblings(
            [(1, 100, i) for i in requested], n_sources=2, arity=3
        )
        assert sorted(actual) == sorted([(TOP_TREE_ID, 0, 0), *expected])


def test_root_is_independent_of_partitioning_and_row_order(manifest, table, sliced):
    assert (
        build_manifest(table(SCHEMA, *CORPUS[::-1]).repartition(3)).root
        == manifest.root
    )


@pytest.mark.parametrize("n_rows", [0, 1])
def test_single_leaf_is_root_and_empty_input_returns_no_rows(table, n_rows):
    docs = table(SCHEMA, *CORPUS[:n_rows])
    leaf = hash_leaf(CORPUS[0])
    assert (
        rows(audit_report(docs, docs))
        == [(0, leaf, leaf, leaf, sha256(), leaf, True)] * n_rows
    )
