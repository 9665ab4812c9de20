"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring, and each ``doc_id`` hashes to a ring position.
Rows are assigned in position order, each to the first node clockwise whose shard has spare
capacity. No shard exceeds its capacity, and adding a shard or more rows reassigns only a few rows.

Rows at the same position probe the same nodes, so assignment needs only the row count per position.
Spark computes the counts, the driver allocates them to shards, and the rows are distributed by that
plan in one shuffle. The plan's size is bounded by the ring, regardless of the table size.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from panelkit.operators.groups import get_max_group_rows
from panelkit.operators.ordered import add_row_number
from panelkit.session import materialise_as_parquet
from panelkit.sources.releases import create_release

# Cap the ring at 2^22 positions and 2^22 nodes to bound the data collected and broadcast.
MAX_RING_BITS = 22

ROWS_PER_FILE = 8_192


class SlotRange(NamedTuple):
    """Maps ``n_rows`` rows of a ring position, from offset ``start``, to shard slots from ``slot``."""

    position: int
    start: int
    n_rows: int
    shard: int
    slot: int


@dataclass(frozen=True)
class HashRing:
    """A hash ring of ``n_shards`` shards with a total capacity of ``1 + slack`` times the row count.

    With no slack, shard sizes differ by at most one row; with more slack, fewer rows overflow from
    their preferred shard. The ring has ``2 ** position_bits`` positions. These should far outnumber
    the shards and hold at most a few thousand rows each, or a second shuffle is needed. To keep
    assignments stable across runs, change only ``n_shards``.
    """

    n_shards: int
    virtual_nodes: int = 512
    slack: float = 0.0
    position_bits: int = 16

    def __post_init__(self) -> None:
        n_nodes = self.n_shards * self.virtual_nodes
        if (
            min(self.n_shards, self.virtual_nodes, self.position_bits) < 1
            or self.slack < 0
        ):
            raise ValueError(
                "A ring needs shards, nodes and positions, and no negative slack."
            )
        if max(n_nodes, 2**self.position_bits) > 2**MAX_RING_BITS:
            raise ValueError(
                f"A ring has at most 2^{MAX_RING_BITS} nodes and positions."
            )

    def position(self, key: Column) -> Column:
        """Hash a key to its ring position."""
        return shiftrightunsigned(xxhash64(key.cast("string")), 64 - self.position_bits)

    def nodes(self) -> list[tuple[int, int]]:
        """Return ``(position, shard)`` for every virtual node, in clockwise order."""
        node_ids = product(range(self.n_shards), range(self.virtual_nodes))
        node_hashes = sorted(
            (xxhash.xxh64_intdigest(b"%d:%d" % node_id), node_id[0])
            for node_id in node_ids
        )
        return [
            (node_hash >> (64 - self.position_bits), shard)
            for node_hash, shard in node_hashes
        ]

    def capacities(self, n_rows: int) -> list[int]:
        """Return each shard's row capacity for a table of ``n_rows`` rows."""
        base_capacity, remainder = divmod(
            n_rows + math.ceil(n_rows * self.slack), self.n_shards
        )
        return [base_capacity + (shard < remainder) for shard in range(self.n_shards)]

    def pour(self, position_counts: Mapping[int, int]) -> Iterator[SlotRange]:
        """Allocate rows to shard slots, given the row count at each ring position."""
        nodes = self.nodes()
        capacities = self.capacities(sum(position_counts.values()))
        shard_sizes, node_index = [0] * self.n_shards, 0
        for position, row_count in sorted(position_counts.items()):
            # A full shard stays full, so nodes skipped by earlier rows are never retried.
            node_index = max(node_index, bisect_left(nodes, (position, 0)))
            start = 0
            while start < row_count:
                _, shard = nodes[node_index % len(nodes)]
                if n_rows := min(
                    row_count - start, capacities[shard] - shard_sizes[shard]
                ):
                    yield SlotRange(position, start, n_rows, shard, shard_sizes[shard])
                    start += n_rows
                    shard_sizes[shard] += n_rows
                else:
                    node_index += 1


def assign_shards(
    docs: DataFrame, ring: HashRing, file_rows: int = ROWS_PER_FILE
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Each output partition holds about ``file_rows`` adjacent slots. The ring position ignores the
    text, whether null, empty or long, so duplicate texts are distributed like any other rows. A
    null id is treated like any other id. Rows sharing an id, including exact duplicates, each get
    their own slot in text-hash order and can overflow into subsequent shards. Existing ``shard``
    and ``slot`` columns are replaced, and empty input gives empty output.
    """
    positioned = docs.drop("shard", "slot").select(
        ring.position(col("doc_id")).alias("position"),
        struct("doc_id", xxhash64("text").alias("lot")).alias("arrival"),
        struct("*").alias("row"),
    )
    position_counts = positioned.groupBy("position").count().toArrow().to_pydict()
    slot_ranges = ring.pour(
        dict(zip(position_counts["position"], position_counts["count"], strict=True))
    )
    plan, n_partitions = _partition_slot_ranges(list(slot_ranges), file_rows)
    plan_df = materialise_as_parquet(
        docs.sparkSession.createDataFrame(plan).coalesce(1), "ring"
    )

    def assign_slots(numbered: DataFrame) -> DataFrame:
        joined = numbered.drop("part").join(broadcast(plan_df), "position")
        in_range = joined.where("seq > start AND seq <= start + n_rows")
        return in_range.withColumn("slot", expr("slot + seq - 1 - start"))

    if max(position_counts["count"], default=0) <= get_max_group_rows(docs):
        partition_lookup = broadcast(
            plan_df.where("start = 0").select("position", "part")
        )
        partitioned = positioned.join(partition_lookup, "position").repartitionById(
            n_partitions, "part"
        )
        assigned = assign_slots(
            add_row_number(partitioned, ["part", "position"], ["arrival"])
        )
    else:
        # A skewed position is numbered in slices first, so even duplicate rows need a tiebreaker.
        with_tiebreaker = materialise_as_parquet(
            positioned.withColumn("copy", monotonically_increasing_id()), "arrivals"
        )
        numbered = add_row_number(with_tiebreaker, ["position"], ["arrival", "copy"])
        assigned = assign_slots(numbered).repartition(
            n_partitions, "shard", expr(f"slot div {file_rows}")
        )
    return assigned.selectExpr("row.*", "int(shard) AS shard", "slot")


def write_shards(
    docs: DataFrame, ring: HashRing, output_path: str, file_rows: int = ROWS_PER_FILE
) -> DataFrame:
    """Publish :func:`assign_shards` output as table ``shards`` in ``output_path`` and read it back.

    Each shard is a partition directory of Parquet files, each sorted by slot.
    """
    sorted_docs = assign_shards(docs, ring, file_rows).sortWithinPartitions(
        "shard", "slot"
    )
    with create_release(docs.sparkSession, output_path, **vars(ring)) as release:
        return release.save("shards", sorted_docs, partition_by=["shard"])


def _partition_slot_ranges(
    slot_ranges: list[SlotRange], file_rows: int
) -> tuple[pa.Table, int]:
    """Return the slot ranges with a partition id (``part``), and the number of partitions.

    Each partition covers a contiguous block of one shard's slots.
    """
    columns = dict(
        zip(
            SlotRange._fields,
            np.array(slot_ranges, np.int64).reshape(-1, len(SlotRange._fields)).T,
        )
    )
    partition_keys = columns["slot"] // file_rows << MAX_RING_BITS | columns["shard"]
    unique_keys, partition_ids = np.unique(partition_keys, return_inverse=True)
    return pa.table({**columns, "part": partition_ids.astype(np.int32)}), max(
        len(unique_keys), 1
    )
