"""Test tokenization and token counts against the Hugging Face tokenizers library."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from panelkit.llm.byte_pairs import BytePairs
from panelkit.llm.token_counts import count_tokens
from tests.llm.prose import EDGE_CASE_ROWS, generate_random_text
from tests.support import sort_nulls_first, rows

EDGE_CASE_CHARS = [*"'' \n\t\x1c\x85\u00a0\u3000stdmS1²é́!中😀"]
EDGE_CASE_CHARS += ["ll", "re", "ve", "  ", "<|endoftext|>", "<|"]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(EDGE_CASE_CHARS), max_size=14).map("".join)
)


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_token_ids_match_reference_and_round_trip(tokenizer, library_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
    assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == list(
        map(library_ids, texts)
    )
    assert tokenizer.decode(ids) == "".join(filter(None, texts))


def test_vocab_entry_unreachable_by_merges_is_split(tmp_path):
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), "bc", "ab", "abc"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    reference = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    reference.save(str(tmp_path / "tiny.json"))
    counts = BytePairs.load(tmp_path / "tiny.json").count(pa.array(["ab", "bc", "abc"]))
    assert counts.tolist() == [1, 1, 2]


def test_load_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairs.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_count_tokens_handles_edge_cases_and_long_texts(
    documents, tokenizer, library_ids
):
    long_texts = [
        generate_random_text(random.Random(5), 40_000),
        "ab" * 20_000,
        " " * 99 + "é" * 99,
        "=" * 48,
    ]
    corpus = [*EDGE_CASE_ROWS, *enumerate([*long_texts, " a" * 1024, " a" * 1025])]
    expected = [
        (doc_id, len((text or "").encode()), n_tokens, n_tokens > 1024)
        for doc_id, text in corpus
        for n_tokens in [len(library_ids(text))]
    ]
    assert rows(count_tokens(documents(*corpus), tokenizer)) == sort_nulls_first(
        expected
    )
    assert rows(count_tokens(documents(), tokenizer)) == []
