"""Test Stupid Backoff scoring against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest

from panelkit.llm import language_model
from panelkit.llm.language_model import fit_model, score_corpus, score_documents
from tests.llm.prose import EDGE_CASE_ROWS, generate_random_text, words
from tests.support import sort_nulls_first, rows, temporary_conf


def count_ngrams(texts, order):
    counts = Counter()
    for tokens in map(words, texts):
        counts[()] += len(tokens)
        for n in range(1, order + 1):
            counts.update(zip(*(tokens[shift:] for shift in range(n))))
    return counts


def expected_row(doc_id, text, counts, order):
    def score_ngram(ngram):
        if counts[ngram] or len(ngram) == 1:
            return max(counts[ngram], 0.4) / max(counts[ngram[:-1]], 1)
        return 0.4 * score_ngram(ngram[1:])

    tokens = words(text)
    ngrams = [
        tuple(tokens[max(0, end - order) : end]) for end in range(1, len(tokens) + 1)
    ]
    log_score = sum(math.log(score_ngram(ngram)) for ngram in ngrams)
    n_unknown = sum(not counts[word,] for word in tokens)
    per_word = (
        (log_score / len(tokens), math.exp(-log_score / len(tokens)))
        if tokens
        else (None, None)
    )
    return doc_id, len(tokens), n_unknown, log_score, *per_word


def assert_close(actual, expected):
    assert rows(actual) == [pytest.approx(row) for row in sort_nulls_first(expected)]


def test_score_corpus_uses_leave_one_out_counts(documents):
    rng = random.Random(1)
    corpus = [
        (n, generate_random_text(rng, n % 40, 9) + "hot pair " * (n % 3))
        for n in range(90)
    ]
    corpus += [*EDGE_CASE_ROWS, (100, generate_random_text(rng, 30_000, 300))]
    corpus_counts = count_ngrams([text for _, text in corpus], 3)
    expected = [
        expected_row(*row, corpus_counts - count_ngrams(row[1:], 3), 3)
        for row in corpus
    ]
    assert_close(
        score_corpus(documents(*corpus), bucket_words=4000, block_bytes=2000), expected
    )


def test_fitted_model_scores_unseen_documents(documents):
    corpus = ["the cat sat on the mat", "the cat ran"]
    unseen = [(1, "The cat sat"), (2, "sat cat the"), (3, "a dog"), (4, None)]
    scores = score_documents(
        documents(*unseen), fit_model(documents(*enumerate(corpus)), order=2)
    )
    assert_close(
        scores, [expected_row(*row, count_ngrams(corpus, 2), 2) for row in unseen]
    )
    assert rows(scores)[0][3] == pytest.approx(math.log(3 / 9 * 2 / 3 * 1 / 2))


def test_higher_order_model_with_multiple_buckets(documents):
    rng = random.Random(2)
    corpus, unseen = (
        [(n, generate_random_text(rng, 60, 4)) for n in range(size)] for size in (20, 5)
    )
    counts = count_ngrams([text for _, text in corpus], 4)
    scores = score_documents(
        documents(*unseen), fit_model(documents(*corpus), 4, bucket_words=500)
    )
    assert_close(scores, [expected_row(*row, counts, 4) for row in unseen])


def test_aggregation_and_join_reuse_one_shuffle(spark, documents, monkeypatch, capsys):
    original_save = language_model._saved
    monkeypatch.setattr(
        language_model, "_saved", lambda df: df.explain() or original_save(df)
    )
    with temporary_conf(spark, "spark.sql.adaptive.enabled", "false"):
        score_corpus(
            documents((1, "one two"), (2, "two three")), order=1, bucket_words=2
        )
    plan = capsys.readouterr().out
    operators = ["- Exchange", "ReusedExchange", " HashAggregate", "ShuffledHashJoin"]
    assert [plan.count(operator) for operator in operators] == [1, 1, 2, 1], plan


def test_empty_table_and_null_text(documents):
    assert rows(score_corpus(documents(), order=1)) == []
    assert rows(score_corpus(documents((1, None)))) == [(1, 0, 0, 0, None, None)]
