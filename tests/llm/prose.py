"""Synthetic text data and a simple reference word tokenizer."""

import re
from string import ascii_lowercase, ascii_uppercase

ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOT_BLANK = r"[^\x20\x09-\x0D]+"

# Null and empty texts, texts without words, null IDs, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (-4, "?!"),
    (None, "no id here"),
    (None, None),
    (-5, "Twice ÄÖ\u00a0the SAME\x00row 😀"),
    (-5, "Twice ÄÖ\u00a0the SAME\x00row 😀"),
    (-5, "another text under that id"),
]


def words(text, pattern=ALPHANUMERIC):
    """Split text into words, lowercasing only A-Z."""
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(pattern, lowercased)


def generate_random_text(rng, n_words, vocab_size=50):
    """Generate random text with mixed case, accented characters and punctuation."""
    templates = ["w{} ", "W{} ", "é{}, ", "w{}.\n"]
    tokens = [
        rng.choice(templates).format(rng.randrange(vocab_size)) for _ in range(n_words)
    ]
    return "".join(tokens)
