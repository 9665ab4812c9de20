"""Vectorised byte-level BPE for batches of text, producing the same ids as ``tokenizers``.

Most pre-tokens in real text are vocabulary entries. That does not guarantee they encode to a single
token, because the merge rules may never produce the entry, so each entry is verified once against
the library. Tasks then look up verified entries directly and apply merges only to the rest, once
per distinct pre-token in a batch.
"""

import json
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from panelkit.llm.texts import (
    SPACE,
    binary_slices,
    lengths_to_offsets,
    run_positions,
    flatten_text_bytes,
)

# Vectorised merging takes one pass per byte, so longer pre-tokens use the library's heap-based BPE.
LONG_PRE_TOKEN_BYTES = 48

# Suffixes that the byte-level pre-tokenizer regex splits off after an apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
LETTER, DIGIT, SIGN, BLANK = range(4)

# Vocabulary files map printable bytes to themselves and all others to code points from U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}


@dataclass
class BytePairs:
    """An array-backed BPE tokenizer that is serialised with tasks (about 2 MB for 50k tokens)."""

    spellings: pa.Array
    whole_ids: np.ndarray
    byte_ids: np.ndarray
    merge_pairs: pd.Index
    merge_results: np.ndarray
    special: tuple[str, ...]
    _library_model: models.BPE | None = None

    @classmethod
    def load(cls, path: str) -> "BytePairs":
        """Load a tokenizer JSON file and find the vocabulary entries that encode to one token."""
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        config = json.loads(tokenizer.to_str())
        _validate_byte_level_config(config, path)
        vocab = config["model"]["vocab"]
        bytes_by_id = {
            i: token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
            for token, i in vocab.items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        # Partial UTF-8 sequences decode to U+FFFD and re-encode differently, so they fail the check.
        token_texts = [
            token_bytes.decode(errors="replace") for token_bytes in bytes_by_id.values()
        ]
        encodings = tokenizer.encode_batch_fast(token_texts, add_special_tokens=False)
        merges = config["model"]["merges"]
        return cls(
            pa.array(
                [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)],
                pa.binary(),
            ),
            np.array(
                [
                    i
                    for i, encoding in zip(bytes_by_id, encodings)
                    if encoding.ids == [i]
                ],
                np.int32,
            ),
            np.array(
                [vocab[chr(byte).translate(_BYTE_TO_CODEPOINT)] for byte in range(256)],
                np.int64,
            ),
            pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges],
                dtype="int64",
            ),
            np.array([vocab[left + right] for left, right in merges], np.int64),
            tuple(token["content"] for token in config["added_tokens"]),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text; 0 for null."""
        distinct, indices, offsets = self._pre_tokens(texts)
        _, _, lengths = self._encode_distinct(distinct)
        return np.diff(lengths_to_offsets(lengths[indices])[offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        distinct, indices, offsets = self._pre_tokens(texts)
        ids, starts, lengths = self._encode_distinct(distinct)
        return (
            ids[run_positions(starts[indices], lengths[indices])],
            lengths_to_offsets(lengths[indices])[offsets],
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids back to text."""
        return flatten_text_bytes(self.spellings.take(ids))[0].tobytes().decode()

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens, their indices in text order, and the per-text offsets."""
        data, text_offsets = flatten_text_bytes(texts)
        pattern = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        find_special = re.compile(pattern.encode()).finditer
        text_spans = (
            zip(text_offsets[:-1].tolist(), text_offsets[1:].tolist())
            if pattern
            else ()
        )
        special_spans = [
            match.span() for span in text_spans for match in find_special(data, *span)
        ]
        special_starts, special_ends = (
            np.array(special_spans, np.int64).reshape(-1, 2).T
        )
        is_start = _find_pre_token_starts(
            data, np.concatenate([text_offsets, special_starts, special_ends])
        )
        is_start[
            run_positions(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        offsets = np.flatnonzero(is_start)
        encoded = binary_slices(data, offsets).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(offsets, text_offsets),
        )

    def _encode_distinct(
        self, pre_tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer and the start and length of each pre-token's ids within it."""
        data, offsets = flatten_text_bytes(pre_tokens)
        starts, sizes = offsets[:-1], np.diff(offsets)
        ids = np.zeros(len(data), np.int32)
        lengths = np.ones(len(pre_tokens), np.int64)
        lookup_idx = (
            pc.index_in(pre_tokens, self.spellings.take(self.whole_ids))
            .fill_null(-1)
            .to_numpy()
        )
        is_single_token = lookup_idx >= 0
        ids[starts[is_single_token]], sizes[is_single_token] = (
            self.whole_ids[lookup_idx[is_single_token]],
            0,
        )

        for i in np.flatnonzero(sizes > LONG_PRE_TOKEN_BYTES):
            merged = self._merge_long(pre_tokens[i].as_py())
            ids[starts[i] : starts[i] + len(merged)], lengths[i] = merged, len(merged)

        # Batch pre-tokens by symbol count, longest first. Each pass applies one merge per pre-token
        # and carries the merged ones into the next batch, which is one symbol shorter.
        active = np.empty(0, np.int64)
        symbols = np.empty(0, np.int64)
        for width in range(
            sizes.max(initial=0, where=sizes <= LONG_PRE_TOKEN_BYTES), 0, -1
        ):
            new_rows = np.flatnonzero(sizes == width)
            positions = np.arange(width)
            new_symbols = self.byte_ids[data[starts[new_rows, None] + positions]]
            active = np.concatenate([active, new_rows])
            symbols = np.concatenate([symbols.reshape(-1, width), new_symbols])
            has_merge, merged_symbols = self._merge_once(symbols)
            done = active[~has_merge]
            ids[starts[done, None] + positions], lengths[done] = (
                symbols[~has_merge],
                width,
            )
            active = active[has_merge]
            symbols = merged_symbols
        return ids, starts, lengths

    def _merge_once(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply the lowest-ranked merge in each row, choosing the leftmost on ties.

        Return a mask of the rows that had a merge, and those rows' flattened symbols after it.
        """
        n_rows, width = symbols.shape
        if width == 1:
            return np.zeros(n_rows, bool), symbols[:0]
        pairs = symbols[:, :-1] << 32 | symbols[:, 1:]
        ranks = self.merge_pairs.get_indexer(pairs.ravel()).reshape(pairs.shape)
        # Pairs with no merge rule have rank -1, which sorts last when viewed as unsigned.
        best_pos = ranks.view(np.uintp).argmin(axis=1)
        best_rank = ranks[np.arange(n_rows), best_pos]
        has_merge = best_rank >= 0
        flat = symbols[has_merge].ravel()
        merge_idx = np.arange(has_merge.sum()) * width + best_pos[has_merge]
        flat[merge_idx] = self.merge_results[best_rank[has_merge]]
        return has_merge, np.delete(flat, merge_idx + 1)

    def _merge_long(self, pre_token: bytes) -> list[int]:
        if self._library_model is None:
            vocab = [
                s.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                for s in self.spellings.to_pylist()
            ]
            merges = [
                (vocab[pair >> 32], vocab[pair & 0xFFFFFFFF])
                for pair in self.merge_pairs
            ]
            self._library_model = models.BPE(
                {token: i for i, token in enumerate(vocab)}, merges
            )
        tokens = self._library_model.tokenize(
            pre_token.decode("latin-1").translate(_BYTE_TO_CODEPOINT)
        )
        return [token.id for token in tokens]


def _find_pre_token_starts(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of byte-level pre-token starts in UTF-8 data; none spans ``boundaries``."""
    char_classes = _classify_bytes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split the last whitespace character before a word from its run. A space prefixes the word.
    is_whitespace = char_classes == BLANK
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_start[last_whitespace + 1] = data[last_whitespace] != SPACE
    while (is_continuation := data[last_whitespace] >> 6 == 2).any():
        last_whitespace -= is_continuation
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    ascii_classes = bytes(_classify_codepoints(range(128))).ljust(256)
    char_classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 128)
    codepoints = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    indices, distinct = pd.factorize(codepoints)
    codepoint_classes = np.array(_classify_codepoints(distinct.tolist()), np.uint8)[
        indices
    ]
    char_classes[non_ascii] = codepoint_classes[np.cumsum(data[non_ascii] >= 192) - 1]
    return char_classes


def _classify_codepoints(codepoints) -> list[int]:
    """Classify code points by probing the library's pre-tokenizer, to match its Unicode version."""
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {LETTER: "a", DIGIT: "1", SIGN: "!"}
    return [
        next(
            (
                char_class
                for char_class, s in probes.items()
                if len(pre_tokenize(s + chr(cp))) == 1
            ),
            BLANK,
        )
        for cp in codepoints
    ]


def _validate_byte_level_config(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(model.get(name) for name in unsupported_options)
        or any(
            token[name]
            for token in config["added_tokens"]
            for name in unsupported_flags
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
