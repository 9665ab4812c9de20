"""Toxicity scoring by logistic regression, trained with FTRL-proximal (McMahan et al., 2013).

Features are hashed words, stems, word bigrams and skip-grams that skip one or two words. They
record presence rather than frequency, so a long text cannot dilute an insult. Before training, each
feature is scaled by the strength of its association with the toxic label, following Wang and
Manning (2012); otherwise the model overfits to rare words when given a few hundred examples. Each
feature has its own learning rate, and L1 regularisation keeps the weights sparse.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    octet_length,
    xxhash64,
)

from panelkit.llm.texts import (
    VALID_TEXT_SQL,
    binary_slices,
    combine_hashes,
    chunk_slices,
    hash_strings,
    limit_arrow_batch_size,
    run_ids,
    split_words,
    flatten_text_bytes,
    map_text_column,
)
from panelkit.models.blocks import count_blocks, distribute_groups
from panelkit.session import materialise

# Words and stems hash to the lower half of the feature space, and word pairs to the upper half. A
# model thus has at most N_FEATURES weights for any training set. BIAS is the intercept feature.
HASH_BITS = 22
N_FEATURES = BIAS = 2 << HASH_BITS
MAX_SKIP = 2

# A stem is a proper prefix of a word with one of these byte lengths.
STEM_LENGTHS = range(4, 9)

# G-test thresholds: a feature is selected above the first (p < 0.01) and fully scaled at the second.
MIN_EVIDENCE, FULL_EVIDENCE = 6.63, 20.0

# Pairs far outnumber words, so they are scaled down to need more evidence for a non-zero weight.
PAIR_VALUE, BIAS_VALUE = 0.25, 3.0

# Initial log odds, chosen so that a model trained on no examples rejects nothing.
PRIOR_LOG_ODDS = -2.0

_CHUNK_BYTES = 2**20

# Number of consecutive features whose counts are packed into one row for the shuffle.
_FEATURES_PER_RANGE = 2**16


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``l1`` and ``l2`` are the regularisation strengths, and ``toxic_weight`` is the class weight of
    toxic examples. Training runs for ``epochs`` passes, or more if needed to reach ``min_updates``.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01
    toxic_weight: float = 3.0
    epochs: int = 4
    min_updates: int = 5_000

    def fit(
        self, examples: list[np.ndarray], labels: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Train the model and return each feature's contribution to the log odds when present.

        Each example is an array of indices into ``values``. The last value is the bias, which is
        implicit in every example and exempt from L1 regularisation.
        """
        epochs = max(self.epochs, math.ceil(self.min_updates / len(examples)))
        bias_idx = len(values) - 1
        l1 = np.append(np.full(bias_idx, self.l1), 0)
        z, sqrt_n = np.zeros((2, len(values)))

        def compute_weights(idx: np.ndarray | slice) -> np.ndarray:
            soft_thresholded = np.copysign(
                np.maximum(np.abs(z[idx]) - l1[idx], 0), z[idx]
            )
            return -soft_thresholded / (
                (self.beta + sqrt_n[idx]) / self.alpha + self.l2
            )

        rng = np.random.default_rng(0)
        for row in np.concatenate(
            [rng.permutation(len(examples)) for _ in range(epochs)]
        ):
            idx = np.append(examples[row], bias_idx)
            w = compute_weights(idx)
            x = values[idx]
            old_sqrt_n = sqrt_n[idx]
            error = _sigmoid(PRIOR_LOG_ODDS + w @ x) - labels[row]
            gradient = x * (error * self.toxic_weight if labels[row] else error)
            new_sqrt_n = sqrt_n[idx] = np.sqrt(old_sqrt_n**2 + gradient**2)
            z[idx] += gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * w
        return compute_weights(slice(None)) * values


class ToxicityModel(NamedTuple):
    """The features with non-zero weights and their contributions to the log odds."""

    features: np.ndarray
    effects: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    shard_bytes: int = 2**25,
    learner: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` (0 or 1) from document text, joined on ``doc_id``.

    At most ``max_examples`` labelled documents are sampled by hash, and their full text is used.
    Each task counts features in about ``shard_bytes`` of text, and the aggregated counts drive
    feature selection. The examples, restricted to the selected features, then go through a single
    FTRL run, so the model does not depend on the sharding.

    Label rows containing a null are ignored, conflicting labels resolve to toxic, and duplicate
    rows count once. If all labels belong to one class, only the bias is learned.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) > 0 AS toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.selectExpr("doc_id", f"coalesce({VALID_TEXT_SQL}, '') AS text")
    examples = materialise(texts.join(broadcast(sampled_labels), "doc_id").distinct())
    totals = examples.agg(count("*"), count_if("toxic"), F.sum(octet_length("text")))
    n_examples, n_toxic, n_bytes = totals.first()
    limit_arrow_batch_size(docs.sparkSession)
    shards = examples.coalesce(count_blocks(n_bytes or 0, shard_bytes))
    features, values = _select_features(shards, rate=(n_toxic + 1) / (n_examples + 2))
    broadcast_features = docs.sparkSession.sparkContext.broadcast((features, values))

    def encode_features(texts: pa.Array) -> pa.Array:
        text_idx, feature_idx = _find_feature_occurrences(
            texts, broadcast_features.value[0]
        )
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, feature_idx.astype(np.int32))

    def fit(sample: pa.Table) -> pa.Table:
        sample, (features, values) = sample.sort_by("lot"), broadcast_features.value
        effects = learner.fit(
            list(sample["places"].to_numpy()), sample["toxic"].to_numpy(), values
        )
        return pa.table({"feature": features, "effect": effects}).filter(effects != 0)

    sort_key = xxhash64("doc_id", "places").alias("lot")
    weights = (
        examples.withColumn(
            "places", map_text_column(encode_features, "array<int>", _CHUNK_BYTES)
        )
        .select(sort_key, "places", "toxic")
        .groupBy()
        .applyInArrow(fit, "feature long, effect double")
        .toArrow()
    )
    return ToxicityModel(weights["feature"].to_numpy(), weights["effect"].to_numpy())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` for every row.

    The score depends only on the row's full text, and ``predicted`` is 1 if it is at least
    ``threshold``. Null and empty texts get the bias-only score, and duplicate rows and null ids are
    scored like any others. Extra columns are dropped, and empty input gives empty output.
    """
    scored = docs.select("doc_id", _score_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns."""
    return docs.where(_score_column(docs, model) < threshold)


def extract_feature_sets(texts: pa.Array) -> list[np.ndarray]:
    """Return the distinct features of each text."""
    text_idx, feature_ids = _deduplicate_features(_extract_features(texts))
    return np.split(
        feature_ids.astype(np.int32),
        np.searchsorted(text_idx, np.arange(1, len(texts))),
    )


def compute_feature_values(
    n_toxic: np.ndarray, n_clean: np.ndarray, rate: float
) -> np.ndarray:
    """Compute feature values from toxic and clean example counts and the toxic base ``rate``.

    A value is the smoothed fraction of examples with the feature that are toxic, scaled down when
    the G statistic is low. It is 0 unless that fraction is significantly above the base rate.
    """
    n = np.maximum(n_toxic + n_clean, 1)
    g_statistic = 2 * n_toxic * np.log(np.maximum(n_toxic, 1) / (n * rate))
    g_statistic += 2 * n_clean * np.log(np.maximum(n_clean, 1) / (n * (1 - rate)))
    is_significant = (n_toxic > np.maximum(n * rate, 1)) & (g_statistic > MIN_EVIDENCE)
    return (
        is_significant
        * (n_toxic + rate)
        / (n + 1)
        * np.minimum(g_statistic / FULL_EVIDENCE, 1)
    )


def _select_features(examples: DataFrame, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and values of features significant across all examples, with the bias last."""
    range_offsets = np.arange(0, N_FEATURES + 1, _FEATURES_PER_RANGE)
    range_ids = np.arange(len(range_offsets) - 1, dtype=np.int32)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((N_FEATURES, 2), np.int32)
        for texts, labels in (batch.columns for batch in batches):
            for chunk in chunk_slices(texts, _CHUNK_BYTES):
                for feature_ids, is_toxic in zip(
                    extract_feature_sets(texts[chunk]), labels[chunk].to_pylist()
                ):
                    counts[feature_ids, int(is_toxic)] += 1
        counts_by_range = pa.table(
            {"range": range_ids, "counts": binary_slices(counts, range_offsets)}
        )
        yield from counts_by_range.to_batches(max_chunksize=4)

    def select_significant(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((_FEATURES_PER_RANGE, 2), np.int64)
        for batch in batches:
            range_start, (data, _) = range_offsets[
                batch["range"][0].as_py()
            ], flatten_text_bytes(batch["counts"])
            counts += data.view(np.int32).reshape(-1, *counts.shape).sum(axis=0)
        values = compute_feature_values(counts[:, 1], counts[:, 0], rate)
        values *= PAIR_VALUE if range_start >> HASH_BITS else 1
        significant_idx = np.flatnonzero(values)
        yield pa.record_batch(
            {"feature": range_start + significant_idx, "value": values[significant_idx]}
        )

    partial_counts = examples.select("text", "toxic").mapInArrow(
        count_features, "range int, counts binary"
    )
    ranges = distribute_groups(partial_counts, "range", len(range_ids))
    selected = (
        ranges.applyInArrow(select_significant, "feature long, value double")
        .toArrow()
        .sort_by("feature")
    )
    return np.append(selected["feature"], BIAS), np.append(
        selected["value"], BIAS_VALUE
    )


def _find_feature_occurrences(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs for the sorted ``features``."""
    is_selected = np.zeros(N_FEATURES + 1, bool)
    occurrences = []
    is_selected[features] = True
    for text_idx, feature_ids in _extract_features(texts):
        mask = is_selected[feature_ids]
        occurrences.append((text_idx[mask], feature_ids[mask]))
    text_idx, feature_ids = _deduplicate_features(occurrences)
    return text_idx, np.searchsorted(features, feature_ids)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(texts: pa.Array) -> pa.Array:
        features, effects = broadcast_model.value
        text_idx, feature_idx = _find_feature_occurrences(texts, features)
        feature_log_odds = np.bincount(text_idx, effects[feature_idx], len(texts))
        return pa.array(
            _sigmoid(
                PRIOR_LOG_ODDS + effects[features == BIAS].sum() + feature_log_odds
            )
        )

    return map_text_column(score, "double", _CHUNK_BYTES)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text index, feature id) arrays for each feature type. They may contain duplicates."""
    words = split_words(texts)
    (word_ids, vocabulary), text_idx = words.numbered(), run_ids(words.per_text)
    vocab_hashes, (term_text_idx, term_ids) = hash_strings(
        vocabulary
    ), _deduplicate_features([(text_idx, word_ids)])
    yield term_text_idx, _hash_buckets(vocab_hashes)[term_ids]
    vocab_bytes, offsets = flatten_text_bytes(vocabulary)
    word_lengths = np.diff(offsets) - 1
    stem_hashes = np.zeros_like(vocab_hashes)
    for n_bytes in range(1, STEM_LENGTHS.stop):
        stem_hashes = combine_hashes(
            stem_hashes, vocab_bytes.take(offsets[:-1] + n_bytes - 1, mode="clip")
        )
        if n_bytes in STEM_LENGTHS:
            has_suffix = word_lengths[term_ids] > n_bytes
            term_text_idx = term_text_idx[has_suffix]
            term_ids = term_ids[has_suffix]
            yield term_text_idx, _hash_buckets(stem_hashes)[term_ids]
    word_hashes = vocab_hashes[word_ids]
    for step in range(1, MAX_SKIP + 2):
        same_text = text_idx[step:] == text_idx[:-step]
        pair_hashes = combine_hashes(
            word_hashes[:-step] + np.uint64(step > 1), word_hashes[step:]
        )
        yield text_idx[step:][same_text], _hash_buckets(pair_hashes[same_text]) + (
            1 << HASH_BITS
        )


def _deduplicate_features(
    features: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(
        np.concatenate(
            [text_idx << 32 | feature_ids for text_idx, feature_ids in features]
        )
    )
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> 32, keys & 0xFFFFFFFF


def _hash_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - HASH_BITS)).view(np.int64)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.minimum(-log_odds, 700)))
