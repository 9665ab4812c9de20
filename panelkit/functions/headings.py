"""Normalise free-form headings to unique snake_case names, in a schema or an array column."""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)

from panelkit.functions.syntax import ColumnOrName, as_column

# Characters that are transliterated or spelled out instead of being dropped.
CHAR_REPLACEMENTS = {
    "ä": "a",
    "ö": "o",
    "ü": "u",
    "Ä": "A",
    "Ö": "O",
    "Ü": "U",
    "ß": "ss",
    "%": " percent ",
    "#": " number ",
}

# (pattern, replacement) pairs, applied in order. The regexes behave the same in Python and Java.
SNAKE_CASE_RULES = (
    (r"(?<=[a-z])(?=[A-Z])", "_"),
    (r"[^A-Za-z0-9]+", "_"),
    (r"^_|_$", ""),
    (r"^(?![A-Za-z])", "x"),
)


def clean_name_list(headings: Sequence[str]) -> list[str]:
    """Return unique snake_case names; the k-th occurrence of a name (k > 1) gets suffix ``_k``."""
    names = [
        heading.translate(str.maketrans(CHAR_REPLACEMENTS)) for heading in headings
    ]
    for pattern, replacement in SNAKE_CASE_RULES:
        names = [re.sub(pattern, replacement, name) for name in names]
    names = [name.lower() for name in names]
    while len(set(names)) < len(names):
        counts = Counter()
        for index, name in enumerate(names):
            counts[name] += 1
            if counts[name] > 1:
                names[index] = f"{name}_{counts[name]}"
    return names


def clean_name_array(headings: ColumnOrName) -> Column:
    """Apply the rules of :func:`clean_name_list` to an array column of headings."""
    headings = as_column(headings)
    # A suffixed name can collide with another name, so deduplication is iterative. Each pass
    # finalises at least one name, so one pass per heading is enough; extra passes are no-ops.
    return aggregate(
        headings,
        struct(
            transform(headings, _to_snake_case).alias("names"), lit(False).alias("done")
        ),
        lambda state, _: when(state["done"], state).otherwise(
            _deduplicate_names_step(state["names"])
        ),
        lambda state: state["names"],
    )


def _to_snake_case(heading: Column) -> Column:
    for char, substitute in CHAR_REPLACEMENTS.items():
        heading = replace(heading, lit(char), lit(substitute))
    for pattern, replacement in SNAKE_CASE_RULES:
        heading = regexp_replace(heading, pattern, replacement)
    return lower(heading)


def _deduplicate_names_step(names: Column) -> Column:
    def add_suffix(name: Column, index: Column) -> Column:
        occurrence = index + 1 - size(array_remove(F.slice(names, 1, index), name))
        return when(occurrence > 1, concat_ws("_", name, occurrence)).otherwise(name)

    all_unique = size(array_distinct(names)) == size(names)
    renamed = when(all_unique, names).otherwise(transform(names, add_suffix))
    return struct(renamed.alias("names"), all_unique.alias("done"))
