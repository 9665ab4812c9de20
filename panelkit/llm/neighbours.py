"""Euclidean nearest-neighbour search using vantage-point trees across and within shards.

A routing tree built on a bounded sample partitions the space into regions, and each vector is
assigned to a shard of its region. A query first searches a shard of its home region, then only the
regions that the triangle inequality cannot rule out given its k-th distance. Each task searches its
shard with a local tree, and Spark merges each query's top results across shards.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    size,
    xxhash64,
)

from panelkit.functions.keys import row_uniform
from panelkit.llm.vantage_trees import (
    NearestNeighbours,
    VantagePointTree,
    build_tree,
    assign_leaves,
    find_leaves_within_radius,
)
from panelkit.models.blocks import count_blocks, max_task_count
from panelkit.operators.sizes import broadcast_if_small
from panelkit.session import materialise

log = logging.getLogger(__name__)

PRUNING_FACTORS = (1.5, 2.0, 3.0, 4.0, 6.0)

_SAMPLES_PER_SHARD, _SEARCHES_PER_TASK = 256, 16
_SINGLE_REGION = np.zeros(1, np.int64)
_REGION_KEY = ["n_dimensions", "region"]
_SHARD_KEY = [*_REGION_KEY, "part"]
_SEARCH_KEY = ["query_id", "factor"]
_RESULT_SCHEMA = "query_id long, factor double, vec_id long, score double"


class VectorIndex:
    """A sharded ``k``-nearest-neighbour index over a table's ``vec_id`` and ``embedding`` columns.

    Each shard holds about ``shard_values`` vector components, as does each block of queries run
    against it. Regions are fitted on a sample of at most about ``sample_values`` components.

    In both the indexed table and the queries, rows are dropped if the id is null or the vector is
    null, all zeros, or has a null or non-finite component. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Among identical vectors, only the ``k + 1`` with the smallest
    ids can ever be returned, so the rest are not indexed. Extra columns are dropped, and either
    table may be empty.
    """

    def __init__(
        self,
        vectors: DataFrame,
        k: int = 10,
        shard_values: int = 2**19,
        sample_values: int = 2**23,
    ):
        self.k, self.shard_values = k, shard_values
        duplicate_rank = row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        candidates = (
            _select_valid_vectors(vectors)
            .withColumn("copy", duplicate_rank)
            .where(f"copy <= {k + 1}")
            .drop("copy")
        )
        candidates = materialise(candidates)
        routers = _fit_routing_trees(candidates, shard_values, sample_values)
        self.routers = vectors.sparkSession.sparkContext.broadcast(routers)

        with_region = materialise(candidates.withColumn("region", self._home_region()))
        n_parts = ceil(F.sum("n_dimensions") / (2 * shard_values)).alias("n_parts")
        self.regions = broadcast_if_small(with_region.groupBy(_REGION_KEY).agg(n_parts))
        self.shards = self._in_home_part(with_region)

    def search(self, queries: DataFrame, factor: float = 1.0) -> DataFrame:
        """Return each query's nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        A region or subtree is pruned if ``factor`` times its triangle-inequality lower bound
        exceeds the current k-th best distance. A factor of 1 gives an exact search; otherwise, no
        missed vector is closer than the k-th result by more than that factor. ``score`` is always
        the exact distance, and ties go to the smaller id. A query never matches its own id or
        vectors of a different dimension. With fewer than ``k`` candidates, all are returned.
        """
        return self._search(_select_valid_vectors(queries), [factor]).drop("factor")

    def choose_factor(
        self, queries: DataFrame, recall: float = 0.95, n_samples: int = 100
    ) -> float:
        """Return the largest of ``PRUNING_FACTORS`` that meets the target recall, falling back to 1.

        The best factor depends on the distribution of the vectors, so each is evaluated against an
        exact search on ``n_samples`` queries and must exceed ``recall`` by at least two standard
        errors.
        """
        sample = (
            _select_valid_vectors(queries).orderBy(xxhash64("vec_id")).limit(n_samples)
        )
        is_true_neighbour = F.max(expr("int(factor = 1)")).over(
            Window.partitionBy("query_id", "vec_id")
        )
        recall_stats = (
            self._search(sample, [1.0, *PRUNING_FACTORS])
            .withColumn("is_true", is_true_neighbour)
            .groupBy(_SEARCH_KEY)
            .agg(avg("is_true").alias("found"))
            .groupBy("factor")
            .agg(expr("avg(found) - 2 * stddev_pop(found) / sqrt(count(1))"))
        )
        recall_lower_bounds = dict(recall_stats.collect())
        log.info("Least recall by factor: %s", sorted(recall_lower_bounds.items()))
        passing_factors = takewhile(
            lambda factor: recall_lower_bounds.get(factor, 0) >= recall, PRUNING_FACTORS
        )
        return max(passing_factors, default=1.0)

    def _search(self, queries: DataFrame, factors: Sequence[float]) -> DataFrame:
        if self.k < 1 or min(factors) < 1:
            raise ValueError("k and the factor must be at least 1.")
        home_probes = materialise(
            self._in_home_part(queries.withColumn("region", self._home_region()))
            .withColumnRenamed("vec_id", "query_id")
            .withColumn("factor", explode(lit([float(factor) for factor in factors])))
        )
        home_results = materialise(
            self._visit(home_probes.withColumn("reach", lit(math.inf)))
        )
        other_results = self._visit(
            materialise(self._further_visits(home_probes, home_results))
        )
        rank_window = Window.partitionBy(_SEARCH_KEY).orderBy("score", "vec_id")
        return (
            home_results.union(other_results)
            .select(
                *_SEARCH_KEY,
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(col("rank") <= self.k)
        )

    def _further_visits(
        self, home_probes: DataFrame, home_results: DataFrame
    ) -> DataFrame:
        """Pair each query with every other shard that may hold a vector within its k-th distance."""
        kth_distances = home_results.groupBy(_SEARCH_KEY).agg(
            expr(f"IF(count(1) = {self.k}, max(score), NULL) kth")
        )
        probe_exprs = [
            "coalesce(kth, double('inf')) AS reach",
            "(region, part) AS home",
        ]
        return (
            self._in_reachable_regions(
                home_probes.join(kth_distances, _SEARCH_KEY, "left").selectExpr(
                    "*", *probe_exprs
                )
            )
            .join(self.regions, _REGION_KEY)
            .withColumn("part", expr("explode(sequence(0, n_parts - 1))"))
            .where("NOT home <=> (region, part)")
            .select(*_SEARCH_KEY, *_SHARD_KEY, "embedding", "reach")
        )

    def _visit(self, probes: DataFrame) -> DataFrame:
        """Return each query's nearest neighbours within each shard that it probes."""
        k = self.k

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            factors = query_block["factor"].to_numpy()
            ids = shard["vec_id"].to_numpy()
            n_dimensions = shard["n_dimensions"][0].as_py()
            points = _to_matrix(shard["embedding"], n_dimensions)
            queries = _to_matrix(query_block["embedding"], n_dimensions)
            top_k = NearestNeighbours(
                query_block["query_id"].to_numpy(),
                queries,
                query_block["reach"].to_numpy(),
                k,
            )
            for point_idx, active_queries in find_leaves_within_radius(
                build_tree(points), queries, top_k.reach, factors
            ):
                top_k.offer(active_queries, ids[point_idx], points[point_idx])
            query_idx, _ = hits = np.nonzero(np.isfinite(top_k.distances))
            columns = [
                top_k.query_ids[query_idx],
                factors[query_idx],
                top_k.ids[hits],
                top_k.distances[hits],
            ]
            return pa.table(columns, [*_SEARCH_KEY, "vec_id", "score"])

        # Replicate heavily queried shards across several tasks to avoid skew.
        n_blocks = ceil(F.sum("n_dimensions") / self.shard_values).alias("n_blocks")
        blocks_per_shard = broadcast_if_small(probes.groupBy(_SHARD_KEY).agg(n_blocks))
        n_searches = blocks_per_shard.agg(F.sum("n_blocks")).first()[0] or 1
        n_tasks = max(
            min(n_searches, max_task_count(probes)), n_searches // _SEARCHES_PER_TASK
        )

        def group_by_block(df: DataFrame, block_expr: str) -> GroupedData:
            with_block = df.join(blocks_per_shard, _SHARD_KEY).withColumn(
                "block", expr(block_expr)
            )
            partition_cols = [*_SHARD_KEY, "block"]
            return (
                with_block.toDF(*with_block.columns)
                .repartition(n_tasks, *partition_cols)
                .groupBy(partition_cols)
            )

        shards = group_by_block(self.shards, "explode(sequence(0, n_blocks - 1))")
        cogrouped = shards.cogroup(
            group_by_block(probes, "pmod(xxhash64(query_id, 1), n_blocks)")
        )
        return cogrouped.applyInArrow(search_shard, _RESULT_SCHEMA)

    def _in_home_part(self, df: DataFrame) -> DataFrame:
        """Add a ``part`` column that hash-partitions, by id, any region too large for one shard."""
        part = expr("pmod(xxhash64(vec_id, 0), n_parts)")
        return (
            df.join(self.regions, _REGION_KEY, "left")
            .withColumn("part", part)
            .drop("n_parts")
        )

    def _home_region(self) -> Column:
        routers = self.routers

        def assign_regions(embeddings: pa.Array) -> pa.Array:
            regions = np.empty(len(embeddings), np.int64)
            for row_idx, points in _group_by_dimension(embeddings):
                regions[row_idx] = assign_leaves(
                    routers.value.get(points.shape[1], _SINGLE_REGION), points
                )
            return pa.array(regions)

        return arrow_udf(assign_regions, "long")("embedding")

    def _in_reachable_regions(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and ``region`` that cannot be pruned."""
        routers = self.routers
        region_col_idx = queries.columns.index("region")

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx, points in _group_by_dimension(batch["embedding"]):
                    router = routers.value.get(points.shape[1], _SINGLE_REGION)
                    pruning_args = (
                        batch["reach"].to_numpy()[row_idx],
                        batch["factor"].to_numpy()[row_idx],
                    )
                    for leaf, active_queries in find_leaves_within_radius(
                        router, points, *pruning_args
                    ):
                        region = pa.repeat(leaf[0], len(active_queries))
                        yield batch.take(row_idx[active_queries]).set_column(
                            region_col_idx, "region", region
                        )

        return queries.mapInArrow(route_queries, queries.schema.toNullable())


def _fit_routing_trees(
    vectors: DataFrame, shard_values: int, sample_values: int
) -> dict[int, VantagePointTree]:
    """Fit one routing tree per vector dimension on a sample, with about one shard per leaf."""
    n_rows, n_values = vectors.agg(count("*"), F.sum("n_dimensions")).first()
    if not n_rows:
        return {}
    target_sample_size = _SAMPLES_PER_SHARD * count_blocks(n_values, shard_values)
    sample_fraction = min(target_sample_size / n_rows, sample_values / n_values, 1)
    routers = {}
    sample = (
        vectors.where(row_uniform(["vec_id"], 0) < sample_fraction)
        .toArrow()
        .sort_by("vec_id")
    )
    for _, points in _group_by_dimension(sample["embedding"]):
        n_dimensions = points.shape[1]
        routers[n_dimensions] = build_tree(
            points, math.ceil(sample_fraction * shard_values / n_dimensions)
        )
    return routers


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    valid = df.select(col("vec_id").cast("long"), "embedding").where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    deduplicated = valid.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduplicated.withColumn("n_dimensions", size("embedding"))


def _group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and matrix of points for each distinct vector dimension."""
    dimensions = pc.list_value_length(embeddings).to_numpy()
    for n_dimensions in np.unique(dimensions):
        row_idx = np.flatnonzero(dimensions == n_dimensions)
        yield row_idx, _to_matrix(embeddings.take(row_idx), n_dimensions)


def _to_matrix(embeddings: pa.Array, n_dimensions: int) -> np.ndarray:
    return (
        pc.list_flatten(embeddings).to_numpy().astype(float).reshape(-1, n_dimensions)
    )
