"""End-to-end pipeline tests on a synthetic corpus seeded with one case for each stage."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from panelkit.llm import queries
from panelkit.sources.releases import load_tables
from tests.llm.prose import generate_random_text

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, row string"
)
SECRET = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"


def test_each_stage_changes_only_its_target_rows(spark, table, library_ids, tmp_path):
    rng = random.Random(13)
    texts = {
        n: generate_random_text(rng, 40, 900) + "grelk" * (n < 30) for n in range(100)
    }
    item_text = generate_random_text(rng, 12, 900)
    texts |= {
        100: texts[50].upper().replace("É", "é"),
        101: texts[60][:99] + " " + item_text,
    }
    texts |= {
        102: f'token = "{SECRET}"',
        103: None,
        104: "",
        105: "long " * 5000,
        None: "no id",
    }
    input_rows = [
        (n, text, None, None, len(text or ""), "other") for n, text in texts.items()
    ]
    tables = {
        "documents": table(DOCUMENT_SCHEMA, *input_rows, input_rows[70]),
        "labels": table(
            "doc_id long, toxic int", *[(n, int(n < 30)) for n in range(5, 100)]
        ),
        "benchmark": table("item_id long, text string", (1, item_text)),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    corpus_pipeline.save(spark, str(tmp_path), f"{tmp_path}/out")
    outputs, remaining = load_tables(spark, f"{tmp_path}/out"), set(input_rows)
    removed = {
        "toxicity": range(30),
        "near_duplicates": (100, 104),
        "decontamination": [101],
    }
    for stage, removed_ids in removed.items():
        remaining = {row for row in remaining if row[0] not in removed_ids}
        assert set(map(tuple, outputs[stage].collect())) == remaining
    cleaned = outputs["secrets"].collect()
    assert len(cleaned) == len(remaining)
    (masked,) = set(map(tuple, cleaned)) - remaining
    assert masked == (102, 'token = "<REDACTED>"', None, None, 20, "other")
    token_counts = dict(outputs["packing"].groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        row.doc_id: len(library_ids(row.text)) + 1 for row in cleaned
    }

    hf_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    sequences = {
        row[0]: np.frombuffer(row.ids, "<u4") for row in outputs["sequences"].collect()
    }
    assert max(map(len, sequences.values())) <= 2048
    assert sum(map(len, sequences.values())) == sum(token_counts.values())
    unpacked_ids = defaultdict(list)
    for piece in outputs["packing"].drop("ids").orderBy("piece").collect():
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        unpacked_ids[piece.doc_id] += ids.tolist()
    decoded = {
        doc_id: hf_tokenizer.decode(ids[:-1]) for doc_id, ids in unpacked_ids.items()
    }
    assert decoded == {row.doc_id: row.text or "" for row in cleaned}


def test_mask_secrets_requires_only_id_and_text_columns(spark, table):
    docs = table("doc_id long, text string", (1, f"token={SECRET}"), (2, None))
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    assert sorted(masked.collect()) == [(1, "token=<REDACTED>"), (2, None)]


def test_empty_tables_pass_through_all_stages(spark, table, tmp_path):
    schemas = {
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in {"documents": DOCUMENT_SCHEMA, **schemas}.items():
        table(schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_holdout_labels_do_not_leak_into_training(spark, table, tmp_path):
    docs = table("doc_id long, text string", *[(n, f"word{n}") for n in range(40)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.selectExpr("doc_id", f"int({queries.HOLDOUT_PREDICATE}) AS toxic")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    scores = queries.toxicity_scores(spark, str(tmp_path)).collect()
    assert any(row.held_out for row in scores) and not any(
        row.predicted for row in scores
    )
