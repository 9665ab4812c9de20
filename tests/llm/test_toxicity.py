"""Test FTRL against its published update rule and check held-out scores. Toxic terms are synthetic."""

import math
import random
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import rpad

from panelkit.llm import toxicity
from panelkit.llm.toxicity import FtrlConfig, drop_toxic, score_toxicity, train_toxicity
from tests.llm.prose import EDGE_CASE_ROWS, generate_random_text, words
from tests.support import rows, temporary_conf

LABEL_SCHEMA = "doc_id long, toxic int"

# One toxic unigram, and a word pair that is toxic only in this order and within a short window.
TOXIC_PHRASES = ["grelk", "zab fomp", "zab very fomp", "zab so very fomp"]
NON_TOXIC_PHRASES = [
    "",
    "fomp zab",
    "zab so very",
    "so very fomp",
    "fomp so very zab",
    "zab so so so fomp",
]


def generate_labelled_docs(rng, n_docs):
    for doc_id in range(n_docs):
        is_toxic = doc_id % 3 == 0
        phrase = rng.choice(TOXIC_PHRASES if is_toxic else NON_TOXIC_PHRASES)
        yield doc_id, f"{generate_random_text(rng, 15, 200)}{phrase} {generate_random_text(rng, 15, 200)}", int(
            is_toxic
        )


def test_ftrl_matches_per_coordinate_update_rule():
    rng = random.Random(3)
    examples = [sorted({*rng.sample(range(8), 3), 100 + n}) for n in range(40)]
    labels = np.array([0 in features for features in examples])
    config = FtrlConfig(
        alpha=0.5, l1=2.0, l2=0.1, toxic_weight=1.0, epochs=2, min_updates=0
    )
    z = defaultdict(float)
    n = defaultdict(float)
    shuffle_rng = np.random.default_rng(0)
    x = [rng.uniform(0.5, 3) for _ in range(141)]
    bias_index = 140

    def compute_weight(i):
        l1 = 0 if i == bias_index else config.l1
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return 0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) / denominator

    for row in [*shuffle_rng.permutation(40), *shuffle_rng.permutation(40)]:
        w = {i: compute_weight(i) for i in [*examples[row], bias_index]}
        p = 1 / (1 + math.exp(-toxicity.PRIOR_LOG_ODDS - sum(w[i] * x[i] for i in w)))
        for i in w:
            g = (p - labels[row]) * x[i]
            z[i] += (
                g - (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / config.alpha * w[i]
            )
            n[i] += g * g
    actual = config.fit(
        [np.array(features) for features in examples], labels, np.array(x)
    )
    assert actual.tolist() == pytest.approx(
        [compute_weight(i) * x[i] for i in range(len(x))]
    )
    assert 1 < np.count_nonzero(actual) < 20


def test_only_features_associated_with_toxic_label_are_nonzero():
    n_toxic = np.array([20, 20, 20, 0, 1])
    n_clean = np.array([80, 0, 10, 80, 0])
    neutral, toxic_only, mostly_toxic, clean_only, rare = (
        toxicity.compute_feature_values(n_toxic, n_clean, 0.2)
    )
    assert 1 > toxic_only > mostly_toxic > 0.5 and neutral == clean_only == rare == 0


def expected_features(text):
    """Return the hashed features of a text using a non-vectorized reference implementation."""

    def combine_hashes(left, right):
        mixed = ((left ^ left >> 29) * 0x9E3779B97F4A7C15 + right) % 2**64
        return (mixed ^ mixed >> 32) * 0xD6E8FEB86659FD93 % 2**64

    encoded_words = [word.encode() for word in words(text)]
    hashes = [xxhash.xxh3_64_intdigest(word + b" ") for word in encoded_words]
    stems = [
        reduce(combine_hashes, word[:n], 0)
        for word in encoded_words
        for n in range(4, min(len(word), 9))
    ]
    pairs = [
        combine_hashes(a + (n > 1), b)
        for n in (1, 2, 3)
        for a, b in zip(hashes, hashes[n:])
    ]
    return {h >> 42 for h in hashes + stems} | {2**22 + (h >> 42) for h in pairs}


def test_features_counts_and_scores_match_reference(documents, table):
    training = [
        *generate_labelled_docs(random.Random(6), 300),
        (300, "interminable " * 50_000 + "grelk", 1),
    ]
    expected_sets = [expected_features(text) for _, text, _ in training]
    actual_sets = toxicity.extract_feature_sets(
        pa.array([text for _, text, _ in training])
    )
    assert [set(features) for features in actual_sets] == expected_sets

    counts = defaultdict(lambda: [0, 0])
    for features, (*_, label) in zip(expected_sets, training, strict=True):
        for feature in features:
            counts[feature][1 - label] += 1
    values = toxicity.compute_feature_values(
        *np.transpose([*counts.values()]), 102 / 303
    )
    expected = {f: v * (0.25 if f >= 2**22 else 1) for f, v in zip(counts, values) if v}

    class PassthroughLearner(FtrlConfig):
        def fit(self, examples, toxic, values):
            return values

    docs = documents(*[row[:2] for row in training])
    labels = table(LABEL_SCHEMA, *[row[::2] for row in training])
    model = train_toxicity(
        docs, labels, shard_bytes=200_000, learner=PassthroughLearner()
    )
    assert dict(zip(*model)) == pytest.approx(expected | {toxicity.BIAS: 3})
    log_odds = [
        -2 + 3 + sum(expected.get(f, 0) for f in features) for features in expected_sets
    ]
    scores = [row[1] for row in rows(score_toxicity(docs, model))]
    assert scores == pytest.approx([1 / (1 + math.exp(-logit)) for logit in log_odds])


def test_sharded_training_learns_rare_terms_regardless_of_padding(
    spark, documents, table
):
    rng = random.Random(7)
    toxic_terms = ["".join(rng.choices("bdfgklprstvz", k=7)) for _ in range(40)]
    texts = [
        generate_random_text(rng, 30, 3000) + rng.choice(toxic_terms) * (n % 10 == 0)
        for n in range(5000)
    ]
    docs = documents(*enumerate(texts))
    labels = table(LABEL_SCHEMA, *[(n, int(n % 10 == 0)) for n in range(4000)])
    padded_docs = docs.withColumn("text", rpad("text", 4000, " "))
    with temporary_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        models = [
            train_toxicity(df, labels, shard_bytes=10**6) for df in (docs, padded_docs)
        ]
    np.testing.assert_array_equal(*models)
    scores = rows(score_toxicity(padded_docs.where("doc_id >= 4000"), models[1]))
    assert (
        np.mean([predicted for doc_id, _, predicted in scores if doc_id % 10 == 0])
        > 0.95
    )
    assert not any(predicted for doc_id, _, predicted in scores if doc_id % 10)


def test_learns_toxic_stem_from_few_labels_without_flagging_standalone_word(
    documents, table
):
    rng = random.Random(5)
    training_words = [f"grelk{n}" if n % 8 == 0 else "grelk" for n in range(160)]
    docs = documents(
        *[
            (n, generate_random_text(rng, 200, 5000) + word)
            for n, word in enumerate(training_words)
        ]
    )
    model = train_toxicity(
        docs, table(LABEL_SCHEMA, *[(n, int(n % 8 == 0)) for n in range(160)])
    )
    held_out = ["grelkish", "grelk"] * 20
    held_out = documents(
        *[
            (n, generate_random_text(rng, 200, 5000) + word)
            for n, word in enumerate(held_out)
        ]
    )
    assert [row[2] for row in rows(score_toxicity(held_out, model))] == [1, 0] * 20


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_fits_only_bias(documents, table, label):
    docs = documents((1, "the same words"), (2, "the same words"), (3, None))
    model = train_toxicity(docs, table(LABEL_SCHEMA, *[(n, label) for n in (1, 2, 3)]))
    assert model.features.tolist() == [toxicity.BIAS]
    assert {row[2] for row in rows(score_toxicity(docs, model))} == {label}


def test_classifies_held_out_texts_by_unigrams_and_word_pairs(documents, table):
    rng = random.Random(4)
    training, held_out = list(generate_labelled_docs(rng, 1200)), list(
        generate_labelled_docs(rng, 200)
    )
    docs = documents(*[row[:2] for row in training], *EDGE_CASE_ROWS)
    labels = table(
        LABEL_SCHEMA,
        *[row[::2] for row in training],
        (-1, 0),
        (-2, None),
        (None, 1),
        (0, 0),
    )
    model = train_toxicity(docs, labels, shard_bytes=120_000)
    assert 0 < len(model.features) < 500
    retrained_model = train_toxicity(docs.repartition(3), labels, shard_bytes=120_000)
    assert retrained_model.effects.tolist() == model.effects.tolist()

    held_out += [(1000, "calm " * 100_000 + "grelk", 1), (1001, "calm " * 100_000, 0)]
    test_docs = documents(*[row[:2] for row in held_out], *EDGE_CASE_ROWS)
    scores = rows(score_toxicity(test_docs, model))
    edge_case_scores = scores[: len(EDGE_CASE_ROWS)]
    held_out_scores = scores[len(EDGE_CASE_ROWS) :]
    assert all(
        0 < score < 0.5 and not predicted for _, score, predicted in edge_case_scores
    )
    is_correct = [
        row[2] == expected[2]
        for row, expected in zip(held_out_scores, held_out, strict=True)
    ]
    assert np.mean(is_correct) > 0.95 and all(is_correct[-2:])
    filtered_docs = drop_toxic(test_docs, model)
    assert filtered_docs.columns == test_docs.columns
    assert [row[0] for row in rows(filtered_docs)] == [
        row[0] for row in scores if not row[2]
    ]


def test_empty_tables(documents, table):
    model = train_toxicity(documents(), table(LABEL_SCHEMA))
    assert rows(score_toxicity(documents(), model)) == []
    assert drop_toxic(documents((1, "grelk"), (2, None)), model).count() == 2
