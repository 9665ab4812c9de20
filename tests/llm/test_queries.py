"""Test the columns each query derives from its operator's output, using the sample tables."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash

from panelkit.llm import queries
from tests.llm.prose import NOT_BLANK, words
from tests.llm.test_decontamination import expected_report
from tests.support import rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def load_texts_by_id(data_dir):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet").sort_values("doc_id")
    return dict(zip(docs.doc_id, docs.text, strict=True))


@pytest.fixture(scope="module")
def texts(data_dir):
    return load_texts_by_id(data_dir)


def test_duplicate_documents_score_higher_per_word(spark, data_dir, texts):
    scores = queries.backoff_scores(spark, data_dir).toPandas().sort_values("doc_id")
    assert list(scores.n_words) == [len(words(text)) for text in texts.values()]
    is_duplicate = pd.Series(texts.values()).duplicated(keep=False).to_numpy()
    assert scores.mean_log_score[is_duplicate].median() > scores.mean_log_score[
        ~is_duplicate
    ].quantile(0.75)


def test_benchmark_overlap(spark, data_dir, texts):
    items = list(
        pd.read_parquet(f"{data_dir}/benchmark.parquet").itertuples(index=False)
    )
    reports = [expected_report(doc_id, text, items) for doc_id, text in texts.items()]
    expected = [(*r[:3], len(r[3]), sha256(",".join(r[3])), r[2] > 0) for r in reports]
    assert [
        row[:6] for row in rows(queries.benchmark_overlap(spark, data_dir))
    ] == expected
    assert any(row[-1] for row in expected)


def test_secret_finding_offsets_match_source_text(spark, larger_data_dir):
    texts = load_texts_by_id(larger_data_dir)
    findings = queries.secret_findings(spark, larger_data_dir).collect()
    assert {row.is_secret for row in findings} == {True, False}
    for doc_id, start, length, digest, score, is_secret in findings:
        assert sha256(texts[doc_id][start : start + length]) == digest
        assert (
            is_secret == (score >= 0.5) == texts[doc_id][:start].endswith('token = "')
        )


def test_toxicity_scores_flag_holdout_split(spark, data_dir, texts):
    scores = rows(queries.toxicity_scores(spark, data_dir))
    assert [row[:2] for row in scores] == [
        (n, zlib.crc32(b"%d" % n) % 5 == 0) for n in texts
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scores
    )


def test_packed_pieces_and_token_counts_match_tokenizer(
    spark, data_dir, texts, library_ids
):
    ids = {
        doc_id: np.array([*library_ids(text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    assert all(
        p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start :][: p.length]) for p in pieces
    )
    counts = [
        (n, len(texts[n].encode()), len(tokens) - 1, len(tokens) > 1025)
        for n, tokens in ids.items()
    ]
    assert rows(queries.token_counts(spark, data_dir)) == counts


def test_fingerprints_are_sixteen_hex_digits(spark, data_dir, texts):
    def compute_simhash(text):
        tokens = words(text, NOT_BLANK)
        shingles = [
            " ".join(tokens[i : i + 3])
            for i in range(max(len(tokens) - 2, bool(tokens)))
        ]
        hashes = np.array(
            [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], ">u8"
        )
        bit_counts = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0)
        return np.packbits(2 * bit_counts > len(hashes)).tobytes().hex()

    actual = rows(queries.near_duplicates(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (n, compute_simhash(text)) for n, text in texts.items()
    ]


def test_chat_digests(spark, data_dir):
    conversations = pd.read_parquet(f"{data_dir}/conversations.parquet").sort_values(
        "turn"
    )
    actual = rows(queries.chat_digests(queries.read(spark, data_dir, "conversations")))
    for (conv_id, turns), row in zip(
        conversations.groupby("conv_id"), actual, strict=True
    ):
        transcript = "".join(turns.role + "\n" + turns.text + "\n")
        loss_text = "".join(turns.text[turns.role == "assistant"])
        assert row[:5] == (
            conv_id,
            len(turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
