"""Test chunking against list slicing and word splitting against regular expressions."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelkit.llm.texts import NOT_ALPHANUMERIC, WHITE_SPACE, chunk_slices, split_words
from tests.llm.prose import ALPHANUMERIC, NOT_BLANK, words

TEXTS = st.lists(st.none() | st.text() | st.text("aZ É\t.\x00"), max_size=8)


@settings(deadline=None)
@given(
    TEXTS, st.sampled_from([(NOT_ALPHANUMERIC, ALPHANUMERIC), (WHITE_SPACE, NOT_BLANK)])
)
def test_split_words_matches_regex(texts, rule):
    separators, pattern = rule
    actual = split_words(pa.array(["sliced off", *texts], pa.string())[1:], separators)
    word_ids, vocabulary = actual.numbered()
    expected = [words(text, pattern) for text in texts]
    assert actual.per_text.tolist() == [len(tokens) for tokens in expected]
    assert vocabulary.take(word_ids).to_pylist() == [
        f"{w} ".encode() for w in sum(expected, [])
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 400))
def test_each_text_appears_intact_in_exactly_one_chunk(texts, chunk_bytes):
    chunks = [
        texts[span] for span in chunk_slices(pa.array(texts, pa.string()), chunk_bytes)
    ]
    assert sum(chunks, []) == texts and all(chunks)
