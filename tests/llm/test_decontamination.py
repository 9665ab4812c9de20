"""Test suffix arrays against a naive sort and contamination against brute-force matching."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_contamination,
    summarise_leaked_items,
)
from panelkit.llm.suffix_array import NO_MATCH, SuffixArray
from tests.llm.prose import EDGE_CASE_ROWS, generate_random_text, words
from tests.support import sort_nulls_first, rows

ITEM_SCHEMA = "item_id long, text string"


def all_maximal_matches(query, symbols, min_length):
    for i in range(len(query)):
        for j in range(len(symbols)):
            length = next(
                n for n in range(len(query)) if query[i + n] != symbols[j + n]
            )
            if length >= min_length and query[i - 1] != symbols[j - 1]:
                yield [i, j, length]


def expected_report(doc_id, text, items):
    tokens = words(text)
    hit_positions = set()
    leaked_ids = set()
    for item_id, item_tokens in (
        (item_id, words(item)) for item_id, item in items if words(item)
    ):
        n = min(len(item_tokens), 10)
        ngrams = {
            tuple(item_tokens[i : i + n]) for i in range(len(item_tokens) - n + 1)
        }
        for start in (
            i for i in range(len(tokens)) if tuple(tokens[i : i + n]) in ngrams
        ):
            hit_positions.update(range(start, start + n))
            leaked_ids.add(item_id)
    return (
        doc_id,
        len(tokens),
        len(hit_positions),
        sorted(str(i) for i in leaked_ids if i is not None),
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=30), min_size=1, max_size=4),
    st.lists(st.sampled_from([0, 0, 0, 1, 1, NO_MATCH]), max_size=30),
    st.integers(1, 4),
)
def test_suffix_array_is_sorted_and_finds_all_maximal_matches(texts, query, min_length):
    symbols = [symbol for n, text in enumerate(texts) for symbol in [*text, 2 + n]]
    query, suffix_array = [*query, NO_MATCH], SuffixArray(np.array(symbols))
    assert suffix_array.order.tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    passages = suffix_array.passages(np.array(query), np.full(len(query), min_length))
    actual = [
        [i, j, n] for starts, *rest in passages for j in starts for i, n in zip(*rest)
    ]
    assert all(
        n >= min_length and query[i : i + n] == symbols[j : j + n] for i, j, n in actual
    )
    assert all(
        match in actual for match in all_maximal_matches(query, symbols, min_length)
    )


@pytest.mark.parametrize(
    "how", [SearchConfig(), SearchConfig(shard_bytes=900, block_bytes=700)]
)
def test_reports_and_drops_contamination_across_shard_and_block_sizes(
    documents, table, how
):
    rng = random.Random(2)
    items = [(n, generate_random_text(rng, 25)) for n in (2, 10, 10, 11, 12, None)]
    items += [(3, "The same"), (3, "The same"), (4, "la " * 12), (5, None), (6, "?")]
    corpus = [
        *EDGE_CASE_ROWS,
        (100, "LA " * 500),
        (101, "la " * 9),
        (102, items[0][1] + items[1][1]),
    ]
    for n in range(60):
        excerpt = words(items[n % 6][1])[n % 7 :][: 7 + n % 9]
        corpus.append(
            (
                n,
                generate_random_text(rng, n % 5)
                + "-".join(excerpt)
                + " "
                + generate_random_text(rng, n % 4),
            )
        )
    docs = documents(*corpus)
    benchmark = table(ITEM_SCHEMA, *items)

    expected = [expected_report(*row, items) for row in corpus]
    assert [
        row[:4] for row in rows(find_contamination(docs, benchmark, how))
    ] == sort_nulls_first(expected)
    clean_df = drop_contaminated(docs, benchmark, how)
    expected_clean = [row for row, report in zip(corpus, expected) if not report[2]]
    assert clean_df.columns == docs.columns and [
        row[:2] for row in rows(clean_df)
    ] == sort_nulls_first(expected_clean)


def test_locates_longest_match_at_end_of_long_text(documents, table):
    item = [f"q{n}" for n in range(3000)]
    docs = documents(
        (1, "filler " * 200_000 + " ".join(item[5:])), (2, " ".join(item[:20]))
    )
    report = find_contamination(docs, table(ITEM_SCHEMA, (7, " ".join(item))))
    assert rows(summarise_leaked_items(report)) == [("7", 2, 2995, 5, 1, 200_000)]


def test_reports_earliest_longest_match_per_item(documents, table):
    rng = random.Random(3)
    texts, items = ([rng.choices("ab", k=25) for _ in range(n)] for n in (8, 6))
    docs = documents(*enumerate(map(" ".join, texts)))
    report = find_contamination(
        docs, table(ITEM_SCHEMA, *enumerate(map(" ".join, items))), SearchConfig(6)
    )
    for text, (*_, actual) in zip(texts, rows(report), strict=True):
        expected = []
        for item_id, item in enumerate(items):
            matches = all_maximal_matches([*item, "end"], [*text, "stop"], 6)
            best = sorted(matches, key=lambda match: (-match[2], match[1]))[:1]
            expected += [
                (start, length, str(item_id), item_start)
                for item_start, start, length in best
            ]
        assert actual == sorted(expected)


def test_shared_preamble_yields_one_match_per_item(documents, table):
    preamble = "choose the one best answer to each of the following questions "
    benchmark = table(ITEM_SCHEMA, *[(n, f"{preamble} q{n}") for n in range(2000)])
    docs = documents((1, "".join(f"{preamble} q{n} or " for n in range(1000))))
    report = find_contamination(docs, benchmark).first()
    assert (report.n_hit, len(report.item_ids), len(report.matches)) == (
        12_000,
        2000,
        2000,
    )
    assert sum(match.length == 12 for match in report.matches) == 1000


def test_empty_tables(documents, table):
    assert rows(find_contamination(documents(), table(ITEM_SCHEMA, (1, "a")))) == []
    assert rows(find_contamination(documents((1, "a")), table(ITEM_SCHEMA))) == [
        (1, 1, 0, [], 0, [])
    ]
