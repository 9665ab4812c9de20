"""Connected components of an edge list, and a salted join for lookups on skewed keys."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from panelkit.models.blocks import assign_block
from panelkit.session import materialise

EDGES_PER_TASK = 2**20


def connected_components(
    links: DataFrame, task_links: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the ``root`` of its component.

    ``links`` is an edge list with integer columns ``a`` and ``b``. Each round contracts every node
    into the node with the lowest random priority among itself and its neighbours, which shrinks the
    graph by a constant factor (Łącki et al., 2018). Once at most ``task_links`` edges remain, a
    single task finishes with union-find.
    """
    canonical_edges = links.where("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    links = materialise(canonical_edges.distinct())
    if links.count() <= task_links:
        return links.groupBy(lit("all")).applyInArrow(
            _compute_local_roots, "node long, root long"
        )

    leader_sql = f"min(least(struct(xxhash64({seed}, a), a), struct(xxhash64({seed}, b), b AS a))).a"
    endpoints = links.selectExpr("explode(array(a, b)) AS node", "a", "b")
    leaders = materialise(
        endpoints.groupBy("node").agg(expr(leader_sql).alias("leader"))
    )
    joined = salted_left_join(links, leaders.toDF("a", "from_leader"), "a")
    joined = salted_left_join(joined, leaders.toDF("b", "to_leader"), "b")
    contracted_edges = joined.selectExpr("from_leader AS a", "to_leader AS b")
    roots = connected_components(contracted_edges, task_links, seed + 1).toDF(
        "leader", "root"
    )
    labelled = salted_left_join(leaders, roots, "leader")
    return materialise(labelled.selectExpr("node", "coalesce(root, leader) AS root"))


def salted_left_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join a lookup table with one row per ``key`` to ``df``, which may be heavily skewed.

    Rows are salted by their hash, and each lookup row is replicated only for the salts that occur
    with its key.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", assign_block(df.columns, n_salts, 0))
    replicated = salted.select(key, "salt").distinct().join(lookup_df, key)
    return salted.join(replicated, [key, "salt"], "left").drop("salt")


def union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's smallest reachable node, given existing ``roots`` and additional edges."""
    roots = roots.copy()
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _compute_local_roots(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([links["a"], links["b"]]), return_inverse=True
    )
    roots = union_find(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    return pa.table({"node": nodes, "root": nodes[roots]})
