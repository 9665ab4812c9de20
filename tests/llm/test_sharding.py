"""Test consistent hashing with bounded loads against sequential row-by-row assignment."""

import zlib
from collections import Counter

import pandas as pd
import pytest
import xxhash

from panelkit.llm.queries import sharded_documents
from panelkit.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.prose import EDGE_CASE_ROWS
from tests.support import sort_nulls_first, rows


def position(doc_id, ring):
    hash_value = (
        42 if doc_id is None else xxhash.xxh64_intdigest(str(doc_id).encode(), 42)
    )
    return hash_value >> (64 - ring.position_bits)


def expected_shard_assignments(doc_ids, ring):
    """Yield the expected (doc_id, shard, slot) for each row."""
    nodes = ring.nodes()
    capacities = ring.capacities(len(doc_ids))
    loads = Counter()
    for ring_pos, doc_id in sort_nulls_first(
        (position(doc_id, ring), doc_id) for doc_id in doc_ids
    ):
        clockwise = [node for node in nodes if node[0] >= ring_pos] + nodes
        shard = next(
            shard for _, shard in clockwise if loads[shard] < capacities[shard]
        )
        yield doc_id, shard, loads[shard]
        loads[shard] += 1


def test_edge_cases_and_hot_key_match_sequential_assignment(documents, both_plans):
    corpus = [(n, "copy") for n in range(400)] + [
        (7, f"hot {n % 2}") for n in range(200)
    ]
    corpus += [*EDGE_CASE_ROWS, (1000, "long " * 200_000)]
    docs = documents(*corpus).selectExpr(
        "*", "'old' AS shard", "1 AS position", "map(1, 2) AS seq"
    )
    ring = HashRing(7, virtual_nodes=5, position_bits=8)
    sharded_df = assign_shards(docs.repartition(3), ring, file_rows=50)
    assert sharded_df.columns == [*docs.drop("shard").columns, "shard", "slot"]
    actual = sharded_df.select("doc_id", "shard", "slot", "text").collect()
    assert sort_nulls_first(row[:3] for row in actual) == sort_nulls_first(
        expected_shard_assignments([n for n, _ in corpus], ring)
    )
    assert sort_nulls_first(
        (row.doc_id, row.text) for row in actual
    ) == sort_nulls_first(corpus)


@pytest.mark.parametrize("slack", [0, 0.05])
def test_loads_are_bounded_and_adding_a_shard_moves_few_rows(slack):
    def get_assignments(ring):
        runs = ring.pour(Counter(position(doc_id, ring) for doc_id in range(50_001)))
        return [run.shard for run in runs for _ in range(run.n_rows)]

    before = get_assignments(HashRing(24, slack=slack))
    after = get_assignments(HashRing(25, slack=slack))
    loads = Counter(before).values()
    assert max(loads) <= 50_001 / 24 * (1 + slack) + 1
    assert slack or max(loads) - min(loads) == 1
    assert (
        sum(old != new for old, new in zip(before, after, strict=True))
        < 50_001 * 2 / 25
    )


def test_shard_files_contain_all_documents(spark, data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    actual = (
        sharded_documents(spark, data_dir).toPandas().sort_values(["shard", "slot"])
    )
    texts = zip(docs.doc_id, docs.text.str.encode("utf-8"))
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts]
    assert sorted(zip(actual.doc_id, actual["size"], actual.text_crc32)) == sorted(
        expected
    )
    counts = actual.shard.value_counts()
    assert set(counts.index) == set(range(24)) and counts.max() - counts.min() <= 1
    assert list(actual.slot) == list(actual.groupby("shard").cumcount())


def test_texts_are_shuffled_once(spark, data_dir, capsys):
    assign_shards(
        spark.read.parquet(f"{data_dir}/documents.parquet"), HashRing(3)
    ).explain()
    assert capsys.readouterr().out.count(" Exchange ") == 1


def test_empty_table_and_invalid_ring_settings(documents, tmp_path):
    assert rows(write_shards(documents(), HashRing(3), str(tmp_path))) == []
    for settings in ({"slack": -1}, {"virtual_nodes": 0}, {"position_bits": 40}):
        with pytest.raises(ValueError, match="A ring"):
            HashRing(3, **settings)
