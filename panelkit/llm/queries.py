"""Queries that run each operator with its production parameters on the tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelkit.functions.syntax import sql_literal
from panelkit.llm.byte_pairs import BytePairs
from panelkit.llm.chat_trees import (
    conversation_digests,
    format_conversations,
    decode_conversations,
)
from panelkit.llm.decontamination import find_contamination
from panelkit.llm.language_model import score_corpus
from panelkit.llm.lexical_search import search
from panelkit.llm.manifest import build_manifest
from panelkit.llm.multiproofs import audit_dataset
from panelkit.llm.neighbours import VectorIndex
from panelkit.llm.packing import packing_plan
from panelkit.llm.secret_examples import generate_synthetic_findings
from panelkit.llm.secret_scan import scan_secrets, train_secret_model
from panelkit.llm.sharding import HashRing, write_shards
from panelkit.llm.signatures import build_index
from panelkit.llm.simhash import near_duplicate_groups
from panelkit.llm.token_counts import count_tokens
from panelkit.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from panelkit.llm.url_filter import apply_url_rules
from panelkit.session import make_scratch_path
from panelkit.sources.tables import repartition_for_parallelism, table_path

TOKENIZER_FILE = "byte_bpe_50k.json"

# Selects the 20% of documents whose labels are held out from all model training.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"

# Each rule is (host, path, action).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

N_SHARDS = 24


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def load_tokenizer(tokenizer_dir: str | None = None) -> BytePairs:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return BytePairs.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read(spark, data_dir, "labels").where(f"NOT ({HOLDOUT_PREDICATE})")
    return train_toxicity(read(spark, data_dir, "documents"), labels)


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return score_corpus(_read_documents(spark, data_dir))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping words and matched items."""
    report = find_contamination(
        _read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
        "get(filter(matches, m -> m.length = longest_match), 0).start AS longest_match_start",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all candidate credentials in the documents and classify each as secret or not."""
    model = train_secret_model(generate_synthetic_findings(spark))
    return scan_secrets(read(spark, data_dir, "documents"), model)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    scores = score_toxicity(
        _read_documents(spark, data_dir), fit_toxicity_model(spark, data_dir)
    )
    return scores.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk when packed into 2048-token sequences."""
    return packing_plan(_read_documents(spark, data_dir), load_tokenizer())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over 1024 tokens."""
    return count_tokens(_read_documents(spark, data_dir), load_tokenizer())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching URL rule and verdict for each page. Unmatched pages are allowed."""
    values_sql = ", ".join(
        f"({', '.join(map(sql_literal, rule))})" for rule in URL_RULES
    )
    rules = spark.sql(f"VALUES {values_sql} AS rules(host, path, action)")
    return apply_url_rules(read(spark, data_dir, "pages"), rules)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read(spark, data_dir, "embeddings")
    index = VectorIndex(vectors)
    queries = vectors.where("vec_id % 100 = 0")
    return index.search(queries, index.choose_factor(queries))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Round-trip the conversations through prefix trees and return the digests of each."""
    tokenizer = load_tokenizer()
    trees = format_conversations(conversations, tokenizer)
    return conversation_digests(decode_conversations(trees, tokenizer))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 24 shards balanced by row count and list the rows written.

    ``size`` is the text length in bytes plus 8 bytes for the id. ``law`` names the balancing
    strategy. When balancing by row count, a row's shard in a larger ring also depends on the other
    rows, so ``grown_shard`` is null.
    """
    docs = read(spark, data_dir, "documents")
    output_path = make_scratch_path(spark, "shards")
    return write_shards(docs, HashRing(N_SHARDS), output_path).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "coalesce(crc32(text), 0) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def lexical_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents for each benchmark item."""
    return search(
        build_index(_read_documents(spark, data_dir)),
        read(spark, data_dir, "benchmark"),
    )


def audit_report(docs: DataFrame, replica: DataFrame) -> DataFrame:
    """Verify ``replica`` against the manifest of ``docs`` and report a digest of each proof."""
    siblings_sql = "array_join(transform(proof, step -> step.before || step.after), '')"
    return audit_dataset(build_manifest(docs), replica).selectExpr(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        f"sha2({siblings_sql}, 256) AS proof_sha256",
        "folded_root",
        "verified",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read(spark, data_dir, "documents"), ["doc_id"])
