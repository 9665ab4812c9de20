"""Detect and redact credentials, using a random forest to filter out false positives.

A high-recall regex extracts candidates. The forest scores each by its length, character
transitions, dictionary coverage, document path and neighbouring words. It is trained with MLlib on
labelled findings and then compiled to a column expression, so a scan is a single projection of
built-in functions, with no shuffle and no Python on the executors.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    concat,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    from_json,
    get,
    inline,
    length,
    lit,
    log2,
    reduce,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from panelkit.functions.syntax import as_column
from panelkit.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    features,
    bind_once,
    extract_context_words,
)
from panelkit.session import materialise

FINDING_COLUMNS = ("path", "before", "candidate", "after")

# A word is scored only if at least this many findings contain it in the same context location.
MIN_WORD_FINDINGS = 5

# All trees share these two self-referencing leaf nodes. A leaf's index equals its vote (0 or 1).
_LEAF_NODES = [
    {"feature": 0, "limit": 0.0, "low": vote, "high": vote} for vote in (0, 1)
]


@dataclass(frozen=True)
class SecretModel:
    """A random forest as a flat node list, with the word scores (``leanings``) used to train it."""

    nodes: list[dict]
    roots: list[int]
    depth: int
    leanings: dict[str, dict[str, float]]

    def score(self, finding: Column) -> Column:
        """Return the fraction of trees that classify the finding as a secret."""
        schema = "array<struct<feature: int, limit: double, low: int, high: int>>"
        forest = from_json(lit(json.dumps(self.nodes)), schema)

        def count_votes(nodes: Column, feature_values: Column) -> Column:
            def descend(node_index: Column, _: Column) -> Column:
                node = nodes[node_index]
                goes_left = feature_values[node["feature"]] <= node["limit"]
                return when(goes_left, node["low"]).otherwise(node["high"])

            levels = array_repeat(lit(0), self.depth)
            return reduce(
                lit(self.roots),
                lit(0),
                lambda acc, root: acc + reduce(levels, root, descend),
            )

        feature_array = features(finding, self.leanings)
        return bind_once(
            forest, lambda nodes: bind_once(feature_array, partial(count_votes, nodes))
        ) / len(self.roots)


def train_secret_model(
    findings: DataFrame,
    max_findings: int = 50_000,
    n_trees: int = 31,
    max_depth: int = 12,
    seed: int = 7,
) -> SecretModel:
    """Train a model to predict ``is_secret`` from ``path``, ``before``, ``candidate`` and ``after``.

    Uses at most ``max_findings`` distinct findings, sampled by hash. This also bounds the context
    vocabulary, which includes every word that occurs often enough. Null strings are treated as
    empty, and unlabelled rows are ignored. If there are no false positives to learn from, the model
    classifies every candidate as a secret.
    """
    text_cols = [coalesce(name, lit("")).alias(name) for name in FINDING_COLUMNS]
    label = F.col("is_secret").cast("boolean").cast("int").alias("label")
    labelled = findings.select(struct(*text_cols).alias("finding"), label).where(
        "label IS NOT NULL"
    )
    sample = (
        labelled.distinct().orderBy(xxhash64("finding", "label")).limit(max_findings)
    )
    sample = materialise(sample)
    min_label, max_label = sample.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return SecretModel(_LEAF_NODES, [int(min_label != 0)], 1, {})

    word_scores = _compute_word_scores(sample)
    feature_vector = array_to_vector(features(F.col("finding"), word_scores)).alias(
        "features"
    )
    classifier = RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=seed)
    forest = classifier.fit(materialise(sample.select(feature_vector, "label")))
    return SecretModel(*_parse_forest(forest.toDebugString), max_depth, word_scores)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate found in ``text``. ``path_col`` holds each document's path.

    Output columns are ``doc_id``, ``start`` (zero-based character offset), ``length``, ``sha256``
    of the candidate (the raw value is not included), the model's ``score``, and ``is_secret``
    (``score >= threshold``). Null and empty texts have no candidates, and a null path is treated as
    empty. Duplicate rows and null ids are scanned normally, and long texts are not truncated. Other
    columns are dropped, and empty input gives empty output.
    """

    def add_end_offsets(findings: Column, gaps: Column) -> Column:
        span_lengths = transform(
            findings, lambda f, i: length(gaps[i]) + length(f["candidate"])
        )
        return arrays_zip(
            findings.alias("finding"), _prefix_sums(span_lengths).alias("end")
        )

    candidate = F.col("finding.candidate")
    exploded = docs.select(
        "doc_id", inline(_apply_to_findings(as_column(path_col), add_end_offsets))
    )
    scored = exploded.toDF("doc_id", "finding", "end").select(
        "doc_id",
        (F.col("end") - length(candidate)).alias("start"),
        length(candidate).alias("length"),
        sha2(candidate, 256).alias("sha256"),
        model.score(F.col("finding")).alias("score"),
    )
    return scored.withColumn("is_secret", F.col("score") >= threshold)


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_col: str = "source",
    threshold: float = 0.5,
    mask: str = "<REDACTED>",
) -> DataFrame:
    """Replace each secret that :func:`scan_secrets` would report in ``text`` with ``mask``.

    All rows and columns are otherwise unchanged, including rejected candidates and null texts.
    """

    def redact(findings: Column, gaps: Column) -> Column:
        def mask_if_secret(finding: Column) -> Column:
            return when(model.score(finding) >= threshold, mask).otherwise(
                finding["candidate"]
            )

        parts = transform(
            findings, lambda finding, i: concat(mask_if_secret(finding), gaps[i + 1])
        )
        return concat(gaps[0], array_join(parts, ""))

    return docs.withColumn(
        "text", coalesce(_apply_to_findings(as_column(path_col), redact), "text")
    )


def _apply_to_findings(
    path: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to the findings in ``text`` and the gaps around them; null if there are none."""

    def apply_with_context(candidates: Column, gaps: Column) -> Column:
        def build_finding(candidate: Column, i: Column) -> Column:
            # Include the previous candidate: a long variable name matches as a candidate itself,
            # but is still context for the value that follows it.
            preceding_text = concat_ws("", get(candidates, i - 1), gaps[i])
            before = F.right(preceding_text, lit(CONTEXT_CHARS))
            after = F.left(gaps[i + 1], lit(CONTEXT_CHARS))
            fields = (coalesce(path.cast("string"), lit("")), before, candidate, after)
            return struct(
                *[field.alias(name) for field, name in zip(fields, FINDING_COLUMNS)]
            )

        return bind_once(
            transform(candidates, build_finding), lambda findings: func(findings, gaps)
        )

    def apply_if_nonempty(candidates: Column) -> Column:
        result = bind_once(
            F.split("text", CANDIDATE_PATTERN),
            lambda gaps: apply_with_context(candidates, gaps),
        )
        return when(array_size(candidates) > 0, result)

    return bind_once(
        regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0), apply_if_nonempty
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, since appending one by one is quadratic."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return transform(sums, lambda s, i: s + coalesce(get(sums, i - offset), lit(0)))

    def scan(initial: Column) -> Column:
        return reduce(
            sequence(lit(0), log2(size(initial)).cast("int")), initial, add_shifted
        )

    return bind_once(values, scan)


def _compute_word_scores(sample: DataFrame) -> dict[str, dict[str, float]]:
    """Target-encode frequent words per context location (secret = 1, false positive = -1)."""
    context_words = extract_context_words(F.col("finding"))
    words_by_location = create_map(
        *[col for name in context_words for col in (lit(name), context_words[name])]
    )
    frequent_words = (
        sample.select("label", explode(words_by_location).alias("place", "words"))
        .select("label", "place", explode(array_distinct("words")).alias("word"))
        .groupBy("place", "word")
        .agg(count("*").alias("n"), F.round(2 * avg("label") - 1, 3).alias("leaning"))
        .where(F.col("n") >= MIN_WORD_FINDINGS)
        .orderBy(desc("n"), "place", "word")
    )
    word_scores = {location: {} for location in context_words}
    for location, word, _, score in frequent_words.collect():
        word_scores[location][word] = score
    return word_scores


def _parse_forest(debug_string: str) -> tuple[list[dict], list[int]]:
    """Parse MLlib's pre-order debug string into a flat node list and each tree's root index."""
    nodes = list(_LEAF_NODES)

    def parse_node(token: re.Match, remaining: Iterator[re.Match]) -> int:
        if token["vote"]:
            return int(token["vote"])
        left = parse_node(next(remaining), remaining)
        right = parse_node(next(remaining), remaining)
        split = {"feature": int(token["feature"]), "limit": float(token["limit"])}
        nodes.append({**split, "low": left, "high": right})
        return len(nodes) - 1

    pattern = r"If \(feature (?P<feature>\d+) <= (?P<limit>\S+)\)|Predict: (?P<vote>\d)"
    tokens = re.finditer(pattern, debug_string)
    return nodes, [parse_node(root, tokens) for root in tokens]
