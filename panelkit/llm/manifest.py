"""Merkle manifests: a single digest that commits to every row of a dataset.

Each row is a leaf. A source's leaves, sorted by ``doc_id``, form a tree whose root is the source's
*subroot*. The subroots, sorted by source with nulls first, are the leaves of the top tree. A parent
node is the SHA-256 of the concatenated hex digests of ``arity`` consecutive children. The last
group on a level may be smaller, even a single node, and a level with one node is the root.

Spark hashes and numbers the rows. Each subsequent shuffle adds several levels to all trees at once,
working on complete subtrees of bounded size, so the build scales to any size or number of sources.
"""

import hashlib
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    xxhash64,
)

from panelkit.functions.syntax import as_column
from panelkit.llm.texts import iter_arrow_rows, rows_to_arrow
from panelkit.models.blocks import count_blocks, distribute_groups
from panelkit.operators.joins import natural_join
from panelkit.operators.ordered import add_row_number
from panelkit.operators.reshape import union_by_name
from panelkit.operators.sizes import broadcast_if_small
from panelkit.session import materialise_as_parquet
from panelkit.sources.releases import load_tables, create_release

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEAVES_PER_PART = 4_096

# Id of the top tree. Per-source trees are numbered from 0.
TOP_TREE_ID = -1

# ``width`` is the number of nodes on the node's level of its tree.
_NODE_SCHEMA = "tree long, level int, position long, width long, digest string"


class Manifest(NamedTuple):
    """The Merkle trees of a dataset. ``root`` is None if the dataset is empty.

    ``leaves`` holds each row's ``doc_id``, ``source`` and ``leaf`` digest, its ``tree``, its
    ``position`` among that tree's ``width`` leaves, and its ``part``: a bounded partition of
    consecutive leaves. ``upper_nodes`` holds all other nodes.
    """

    leaves: DataFrame
    upper_nodes: DataFrame
    root: str | None
    n_sources: int
    n_parts: int
    fields: Sequence[str]
    arity: int

    def nodes(self) -> DataFrame:
        """Return every node's ``digest``, keyed by ``tree``, ``level`` and ``position``."""
        return _leaves_to_nodes(self.leaves).unionByName(self.upper_nodes)

    def save(self, output: str) -> None:
        """Publish the manifest as a release of ``output``."""
        metadata = self._asdict()
        tables = {name: metadata.pop(name) for name in ("leaves", "upper_nodes")}
        with create_release(self.leaves.sparkSession, output, **metadata) as release:
            release.save_all(tables)

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> "Manifest":
        """Load the latest manifest saved to ``output``."""
        release = load_tables(spark, output)
        return cls(**release, **release.notes)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
    arity: int = 3,
    part_leaves: int = LEAVES_PER_PART,
) -> Manifest:
    """Build a manifest over the ``fields`` of every row. Requires ``doc_id`` and ``source`` columns.

    Nulls and empty strings hash differently, and long texts are hashed in full. A null source is
    treated as a separate source. Every row becomes a leaf, including duplicates; rows with the same
    id are ordered by leaf digest, and null ids sort last. Other columns are ignored, and an empty
    table has no root.
    """
    if arity < 2 or part_leaves < arity:
        raise ValueError("arity must be at least 2, and part_leaves at least as great.")
    hashed = hash_rows(docs, fields).withColumn("has_source", col("source").isNotNull())
    ordered = add_row_number(
        hashed, [], ["has_source", "source", "doc_id", "leaf", "copy"]
    )
    numbered = materialise_as_parquet(
        ordered.selectExpr("*", f"int((seq - 1) div {part_leaves}) AS part"), "rows"
    )

    source_ranges = numbered.groupBy("source").agg(
        expr("min(seq) AS first_seq"),
        expr("count(1) AS width"),
        expr("sequence(min(part), max(part)) AS parts"),
    )
    sources = materialise_as_parquet(
        add_row_number(
            materialise_as_parquet(source_ranges, "sources"), [], ["first_seq"], "nth"
        ),
        "sources",
    )
    totals = sources.agg(count("*"), F.sum("width"), F.max("width")).first()
    n_sources, n_leaves, max_width = (total or 0 for total in totals)
    # Include the part in the join key so that a large source does not skew the join.
    source_parts = sources.selectExpr(
        "source", "explode(parts) AS part", "nth", "first_seq", "width"
    )
    joined = natural_join(
        numbered, broadcast_if_small(source_parts), "inner", ["source", "part"]
    )
    position_exprs = ["nth - 1 AS tree", "seq - first_seq AS position", "width", "part"]
    leaves = materialise_as_parquet(
        joined.selectExpr("doc_id", "source", "leaf", *position_exprs), "leaves"
    )

    source_levels = _build_levels(
        _leaves_to_nodes(leaves), n_leaves, max_width, arity, part_leaves
    )
    source_roots = union_by_name(source_levels).where("width = 1")
    subroots = source_roots.selectExpr(
        f"{TOP_TREE_ID}L", "0", "tree", f"{n_sources}L", "digest"
    )
    top_levels = _build_levels(
        subroots.toDF(*source_roots.columns), n_sources, n_sources, arity, part_leaves
    )
    (root,) = top_levels[-1].where("width = 1").agg(F.max("digest")).first()
    n_parts = count_blocks(n_leaves, part_leaves)
    return Manifest(
        leaves,
        union_by_name(source_levels[1:] + top_levels),
        root,
        n_sources,
        n_parts,
        fields,
        arity,
    )


def hash_rows(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``leaf``, materialised so texts are read once.

    ``copy`` is a unique tiebreaker, so any number of duplicate rows can be sorted across tasks.
    """
    leaf = leaf_digest(fields).alias("leaf")
    tiebreaker = monotonically_increasing_id().alias("copy")
    return materialise_as_parquet(
        docs.select("doc_id", col("source").cast("string"), leaf, tiebreaker), "digests"
    )


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``{bytes}:{value}``, or ``-`` if null."""
    values = [as_column(name).cast("string") for name in fields]
    length_prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*[coalesce(field, lit("-")) for field in length_prefixed]), 256)


def compute_parent_digests(digests: Mapping[int, str], arity: int) -> dict[int, str]:
    """Hash complete sibling groups into their parents. Input and output are keyed by position."""
    return {
        parent: hashlib.sha256(
            "".join(digests[child] for child in children).encode()
        ).hexdigest()
        for parent, children in groupby(
            sorted(digests), lambda position: position // arity
        )
    }


def level_widths(width: int, arity: int) -> list[int]:
    """Return the width of each level, from one of ``width`` nodes up to and including the root."""
    widths = [width]
    while widths[-1] > 1:
        widths.append(-(-widths[-1] // arity))
    return widths


def _leaves_to_nodes(leaves: DataFrame) -> DataFrame:
    return leaves.selectExpr(
        "tree", "0 AS level", "position", "width", "leaf AS digest"
    )


def _build_levels(
    leaf_nodes: DataFrame,
    n_nodes: int,
    max_width: int,
    arity: int,
    max_subtree_leaves: int,
) -> list[DataFrame]:
    """Build trees bottom-up, returning level 0 followed by one DataFrame of new nodes per shuffle."""
    levels_per_shuffle = len(level_widths(max_subtree_leaves + 1, arity)) - 2

    def hash_subtrees(nodes: pa.Table) -> pa.Table:
        digests_by_tree, new_nodes = defaultdict(dict), []
        for tree, level, position, width, digest in iter_arrow_rows(
            nodes.drop_columns("task")
        ):
            digests_by_tree[tree, level, width][position] = digest
        for (tree, base_level, base_width), digests in digests_by_tree.items():
            widths = level_widths(base_width, arity)[1 : levels_per_shuffle + 1]
            for level, width in enumerate(widths, base_level + 1):
                digests = compute_parent_digests(digests, arity)
                new_nodes += [
                    (tree, level, pos, width, digest) for pos, digest in digests.items()
                ]
        return rows_to_arrow(new_nodes, _NODE_SCHEMA)

    node_dfs = [leaf_nodes]
    subtree_hash = xxhash64("tree", expr(f"position div {arity**levels_per_shuffle}"))
    for level in range(0, len(level_widths(max_width, arity)) - 1, levels_per_shuffle):
        n_tasks = count_blocks(n_nodes // arity**level, 4 * max_subtree_leaves)
        non_root_nodes = node_dfs[-1].where(f"level = {level} AND width > 1")
        bucketed = non_root_nodes.withColumn(
            "task", pmod(subtree_hash, lit(n_tasks)).cast("int")
        )
        ancestors = distribute_groups(bucketed, "task", n_tasks).applyInArrow(
            hash_subtrees, _NODE_SCHEMA
        )
        node_dfs.append(materialise_as_parquet(ancestors, "nodes"))
    return node_dfs
