"""Inclusion proofs for a manifest, using Octopus multiproofs (Aumasson and Endignoux, 2018).

Proofs of adjacent leaves are nearly identical, and most of their nodes can be derived from those
leaves. Each partition of leaves (``part``) therefore lists the few nodes it cannot derive, and a
single join fetches them. The partition then hashes each shared node once and expands the full proof
for every leaf. Proofs are many times larger than the tree and are never shuffled.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, reduce, sha2
from pyspark.sql.types import StructType

from panelkit.llm.manifest import (
    TOP_TREE_ID,
    Manifest,
    hash_rows,
    level_widths,
    compute_parent_digests,
)
from panelkit.llm.texts import iter_arrow_rows, rows_to_arrow
from panelkit.models.blocks import distribute_groups
from panelkit.operators.joins import natural_join
from panelkit.operators.ordered import add_row_number
from panelkit.operators.reshape import union_by_name
from panelkit.operators.sizes import broadcast_if_small
from panelkit.session import materialise_as_parquet

# A node's (tree, level, position).
Coordinate = tuple[int, int, int]

_COORDINATE_COLUMNS = ["tree", "level", "position"]
_LEAF_POSITION_COLUMNS = ["tree", "width", "position"]
_REQUEST_SCHEMA = "part int, tree long, level int, position long"
_PROOF_STEP_SCHEMA = "before string, after string"


def build_multiproofs(manifest: Manifest, leaves: DataFrame) -> DataFrame:
    """Return the minimal set of nodes needed to prove the given leaves in each ``part``."""
    arity = manifest.arity
    n_sources = manifest.n_sources

    def list_required_nodes(part: pa.Table) -> pa.Table:
        part_id = part["part"][0].as_py()
        leaf_positions = iter_arrow_rows(part.select(_LEAF_POSITION_COLUMNS))
        missing_nodes = find_missing_siblings(leaf_positions, n_sources, arity)
        return rows_to_arrow(
            [(part_id, *node) for node in missing_nodes], _REQUEST_SCHEMA
        )

    parts = distribute_groups(
        leaves.select("part", *_LEAF_POSITION_COLUMNS), "part", manifest.n_parts
    )
    requests = broadcast_if_small(
        parts.applyInArrow(list_required_nodes, _REQUEST_SCHEMA)
    )
    return (
        manifest.nodes()
        .join(requests, _COORDINATE_COLUMNS)
        .select("part", *_COORDINATE_COLUMNS, "digest")
    )


def build_inclusion_proofs(
    manifest: Manifest, leaves: DataFrame | None = None
) -> DataFrame:
    """Add ``subroot`` and ``proof`` columns to the given rows of ``manifest.leaves`` (default: all).

    A proof has one step per level, from the leaf through the subroot to the root. Each step holds
    the concatenated sibling digests ``before`` and ``after`` the node on the path. Duplicate leaves
    are allowed, and extra columns are preserved.
    """
    leaves = (manifest.leaves if leaves is None else leaves).drop("subroot", "proof")
    arity = manifest.arity
    n_sources = manifest.n_sources

    def expand_multiproof(part: pa.Table, multiproof: pa.Table) -> pa.Table:
        sibling_digests = dict(
            zip(
                iter_arrow_rows(multiproof.select(_COORDINATE_COLUMNS)),
                multiproof["digest"].to_pylist(),
            )
        )
        builder = _ProofBuilder(sibling_digests, arity)
        digests_by_tree = defaultdict(dict)
        subroots = {}
        paths = {}
        leaf_rows = list(
            iter_arrow_rows(part.select([*_LEAF_POSITION_COLUMNS, "leaf"]))
        )
        for tree, width, position, leaf in leaf_rows:
            digests_by_tree[tree, width][position] = leaf
        for (tree, width), digests in digests_by_tree.items():
            subroots[tree], paths[tree] = builder.climb(tree, digests, width)
        _, top_paths = builder.climb(TOP_TREE_ID, subroots, n_sources)
        proofs = builder.spell(
            [paths[tree][pos] + top_paths[tree] for tree, _, pos, _ in leaf_rows]
        )
        part = part.append_column(
            "subroot", pa.array([subroots[tree] for tree, *_ in leaf_rows])
        )
        return part.append_column("proof", proofs)

    proof_schema = StructType.fromDDL(
        f"subroot string, proof array<struct<{_PROOF_STEP_SCHEMA}>>"
    )
    # Both sides derive from the leaves, so re-alias their columns to avoid ambiguous references.
    parts, multiproofs = (
        distribute_groups(df.toDF(*df.columns), "part", manifest.n_parts)
        for df in (leaves, build_multiproofs(manifest, leaves))
    )
    return parts.cogroup(multiproofs).applyInArrow(
        expand_multiproof, StructType([*leaves.schema, *proof_schema])
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its proof. Returns null if either is null."""

    def hash_with_siblings(node: Column, step: Column) -> Column:
        return sha2(concat(step["before"], node, step["after"]), 256)

    return reduce(proof, leaf, hash_with_siblings)


def audit_dataset(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify a copy of a dataset against its manifest, row by row.

    Returns ``doc_id``; the manifest's ``leaf``, ``subroot``, ``root`` and ``proof``; the
    ``folded_root`` recomputed from the copy's row and that proof; and ``verified``, which is true
    if the two roots match. A row missing from the copy has a null ``folded_root``, and an extra row
    also has a null ``leaf``. Neither is verified.

    Rows are joined on id with null-safe equality, and duplicate ids are paired in digest order.
    Texts and other columns are handled as in :func:`build_manifest`. Either side may be empty.
    """
    actual_digests = hash_rows(docs, manifest.fields).selectExpr(
        "doc_id", "leaf AS presented", "copy"
    )
    joined = natural_join(
        add_row_number(
            manifest.leaves.drop("source"), ["doc_id"], ["leaf", "position"]
        ),
        add_row_number(actual_digests, ["doc_id"], ["presented", "copy"]),
        "full",
    )
    joined = materialise_as_parquet(joined.drop("seq", "copy"), "audit")
    with_proofs = build_inclusion_proofs(manifest, joined.where("leaf IS NOT NULL"))
    root = lit(manifest.root).cast("string").alias("root")
    recomputed_root = compute_root_from_proof(col("presented"), col("proof")).alias(
        "folded_root"
    )
    return (
        union_by_name([with_proofs, joined.where("leaf IS NULL")])
        .select("doc_id", "leaf", "subroot", root, "proof", recomputed_root)
        .withColumn("verified", expr("(folded_root = root) IS TRUE"))
    )


def find_missing_siblings(
    leaf_positions: Iterable[tuple[int, int, int]], n_sources: int, arity: int
) -> Iterator[Coordinate]:
    """Yield the proof nodes that cannot be derived from the given (tree, width, position) leaves."""
    positions_by_tree = defaultdict(set)
    for tree, width, position in leaf_positions:
        positions_by_tree[tree, width].add(position)
        positions_by_tree[TOP_TREE_ID, n_sources].add(tree)
    for (tree, n_leaves), known_positions in positions_by_tree.items():
        for level, width in enumerate(level_widths(n_leaves, arity)):
            yield from (
                (tree, level, position)
                for position in _missing_sibling_positions(
                    known_positions, width, arity
                )
            )
            known_positions = {position // arity for position in known_positions}


def _child_positions(parent: int, width: int, arity: int) -> range:
    return range(parent * arity, min((parent + 1) * arity, width))


def _missing_sibling_positions(
    known_positions: Collection[int], width: int, arity: int
) -> list[int]:
    parents = {position // arity for position in known_positions}
    return [
        pos
        for parent in parents
        for pos in _child_positions(parent, width, arity)
        if pos not in known_positions
    ]


class _ProofBuilder:
    """Computes the ancestors of a partition's leaves and indexes each child-to-parent proof step."""

    def __init__(self, sibling_digests: Mapping[Coordinate, str], arity: int):
        self.fetched, self.arity = sibling_digests, arity
        self.steps: list[tuple[str, str]] = []

    def climb(
        self, tree: int, known_digests: dict[int, str], width: int, level: int = 0
    ) -> tuple[str, dict[int, list[int]]]:
        """Return the tree's root and, for each known node on ``level``, its path as step indices."""
        if width == 1:
            return known_digests[0], {0: []}
        missing_positions = _missing_sibling_positions(known_digests, width, self.arity)
        digests = known_digests | {
            position: self.fetched[tree, level, position]
            for position in missing_positions
        }
        parents = compute_parent_digests(digests, self.arity)
        root, parent_paths = self.climb(
            tree, parents, -(-width // self.arity), level + 1
        )
        paths = {}
        for position in known_digests:
            parent, child_idx = divmod(position, self.arity)
            children = [
                digests[sibling]
                for sibling in _child_positions(parent, width, self.arity)
            ]
            paths[position] = [len(self.steps), *parent_paths[parent]]
            self.steps.append(
                ("".join(children[:child_idx]), "".join(children[child_idx + 1 :]))
            )
        return root, paths

    def spell(self, paths: list[list[int]]) -> pa.Array:
        """Convert paths of step indices to an Arrow array of proofs."""
        step_indices = pa.array(paths, pa.list_(pa.int32()))
        steps = rows_to_arrow(self.steps, _PROOF_STEP_SCHEMA).take(step_indices.values)
        columns = [column.combine_chunks() for column in steps.columns]
        step_structs = pa.StructArray.from_arrays(columns, steps.column_names)
        return pa.ListArray.from_arrays(step_indices.offsets, step_structs)
