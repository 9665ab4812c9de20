"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py DATA OUTPUT``.

``DATA`` contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Each stage
consumes the previous stage's output, and its result is materialised as Parquet. Cheap filters run
first, so secrets are only redacted in documents that pass them.

Every stage treats null text as an empty string, processes long texts without truncation, and
returns an empty result for empty input. All stages except the last preserve their input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from panelkit.functions.syntax import quote_identifier
from panelkit.llm.decontamination import drop_contaminated
from panelkit.llm.packing import assemble_sequences, pack_documents
from panelkit.llm.queries import load_tokenizer, read, fit_toxicity_model
from panelkit.llm.secret_examples import generate_synthetic_findings
from panelkit.llm.secret_scan import redact_secrets, train_secret_model
from panelkit.llm.simhash import drop_near_duplicates
from panelkit.llm.toxicity import drop_toxic
from panelkit.session import build_session, materialise_as_parquet
from panelkit.sources.releases import create_release
from panelkit.sources.tables import repartition_for_parallelism


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a model trained on the labels in ``sf_dir``; keep all if unlabelled."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group: the smallest id, once even if the row is repeated."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item or contain a whole shorter item."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any rows.

    The ``source`` column is used as the file path, and ``n_chars`` is recomputed for rows whose
    text changed. Both columns are optional.
    """
    model = train_secret_model(generate_synthetic_findings(spark))
    path = col("source") if "source" in docs.columns else lit("").alias("source")
    redacted_df = redact_secrets(
        docs.select("text", path, struct("*").alias("row")), model
    )
    n_chars = expr("IF(text <> row.text, length(text), row.n_chars)")
    overrides = {"text": col("text"), "n_chars": n_chars}
    return redacted_df.select(
        *[
            overrides.get(name, col(f"row.{quote_identifier(name)}")).alias(name)
            for name in docs.columns
        ]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ``ids`` into segments that concatenate into 2048-token sequences."""
    return pack_documents(docs, load_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result, with all stages kept below ``spark.checkpoint.dir``."""
    return _apply_stages(
        spark, sf_dir, lambda name, df: materialise_as_parquet(df, name)
    )


def save(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Publish each stage's result and the assembled ``sequences`` as one release in ``output``."""
    with create_release(spark, output) as release:
        release.save(
            "sequences", assemble_sequences(_apply_stages(spark, sf_dir, release.save))
        )


def _apply_stages(spark: SparkSession, sf_dir: str, materialise) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(
            name, stage(spark, repartition_for_parallelism(docs, ["doc_id"]), sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument("data", metavar="DATA", help="the folder of the input tables")
    parser.add_argument("output", metavar="OUTPUT", help="the folder to write to")
    arguments = parser.parse_args()
    save(build_session(), arguments.data, arguments.output)
