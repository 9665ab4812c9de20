"""Test signature index search against brute-force scoring of every document."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelkit.expected import expected_sql
from panelkit.llm.lexical_search import TopKRanking, search, build_weighted_queries
from panelkit.llm.queries import lexical_matches
from panelkit.llm.signatures import IndexBlock, SignatureIndex, build_index
from panelkit.llm.texts import hash_strings
from tests.llm.prose import EDGE_CASE_ROWS, generate_random_text, words
from tests.support import assert_same_table, sort_nulls_first, rows, run_sql

QUERY_SCHEMA = "item_id string, text string"


def brute_force_search(corpus, items, k):
    term_counts = [
        (doc_id, Counter(words(text))) for doc_id, text in corpus if words(text)
    ]
    doc_freq = Counter(term for _, counts in term_counts for term in counts)
    n_documents = len(term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(words(text))

    def score(terms, counts):
        length_norm = 50 + 50 * counts.total() * n_documents // n_terms
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + 20 * length_norm))
            for term in terms & counts.keys()
        )

    for item_id, terms in query_terms.items():
        scored = sorted(
            (-score(terms, counts), n) for n, counts in term_counts if n is not None
        )
        yield from (
            (item_id, rank, n, -s) for rank, (s, n) in enumerate(scored[:k], 1) if s
        )


@pytest.mark.parametrize(
    ("block_bytes", "bits_per_entry"), [(30_000, 10), (2**22, 0.5)]
)
def test_search_is_exact_across_index_settings(
    documents, table, block_bytes, bits_per_entry
):
    rng = random.Random(2)
    corpus = [(n, generate_random_text(rng, n % 90, 300)) for n in range(2000)]
    corpus += [(5000 - n, "W1 the same copy") for n in range(1000)]
    corpus += [
        *EDGE_CASE_ROWS,
        (6000, generate_random_text(rng, 60_000, 5000) + "needle"),
    ]
    items = [(f"q{n}", generate_random_text(rng, 1 + n, 300)) for n in range(12)]
    items += [
        ("tie", "COPY copy"),
        ("tie", "same"),
        ("end", "needle"),
        (None, "twice no id here"),
    ]
    items += [
        ("long", generate_random_text(rng, 3000, 5000)),
        ("none", None),
        ("blank", ""),
        ("new", "zzz"),
    ]
    index = build_index(documents(*corpus).coalesce(1), block_bytes, bits_per_entry)
    queries = table(QUERY_SCHEMA, *items).selectExpr("*", "1 AS score", "2 AS lane")
    assert rows(search(index, queries, 7, 16_000)) == sort_nulls_first(
        brute_force_search(corpus, items, 7)
    )


def test_bit_slices_upper_bound_term_counts_and_prune_most_documents(
    spark, larger_data_dir
):
    index = build_index(
        spark.read.parquet(f"{larger_data_dir}/documents.parquet"), 2**19
    )
    queries = build_weighted_queries(
        index, pq.read_table(f"{larger_data_dir}/benchmark.parquet")
    )
    ranking = TopKRanking(queries, 5, *index[1:])
    n_scored = 0
    for batch in index.blocks.toArrow().to_batches(1):
        block = IndexBlock(batch, 0)
        terms = block.terms[:300]
        doc_indices = np.arange(len(block.lengths))
        upper_bounds = block.ceilings()[
            block.tiers_passed(hash_strings(terms)), doc_indices
        ]
        counts = block.counts(doc_indices, block.numbers_of(terms)[:, None])
        assert (upper_bounds >= counts).all() and (
            upper_bounds[counts == 0] > 0
        ).mean() < 0.02
        n_scored += ranking.consider(block)
    assert n_scored < 0.1 * index.n_documents * len(queries.ids)


def test_saved_index_supports_incremental_merges(spark, documents, table, tmp_path):
    rng = random.Random(3)
    corpus = [
        *((n, generate_random_text(rng, n, 80)) for n in range(200)),
        *EDGE_CASE_ROWS,
    ]
    items = [(f"q{n}", generate_random_text(rng, 5, 80)) for n in range(6)]
    build_index(documents(*corpus[:120])).save(str(tmp_path))
    index = SignatureIndex.load(spark, str(tmp_path))
    for batch in (corpus[120:], []):
        index = index.merged(build_index(documents(*batch)))
    assert rows(search(index, table(QUERY_SCHEMA, *items), 9)) == sort_nulls_first(
        brute_force_search(corpus, items, 9)
    )


def test_sample_benchmark_ranking_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, expected_sql("lexical_matches"))
    assert_same_table(lexical_matches(spark, data_dir).toArrow(), expected)


def test_tables_without_rows_or_terms(documents, table):
    assert (
        rows(search(build_index(documents()), table(QUERY_SCHEMA, ("q", "word")))) == []
    )
    assert (
        rows(search(build_index(documents((1, None), (2, "?"))), table(QUERY_SCHEMA)))
        == []
    )
