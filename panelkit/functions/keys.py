"""Expressions for composite keys, dates, time axes and deterministic hash-based random numbers."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    expr,
    instr,
    length,
    lit,
    make_date,
    overlay,
    shiftrightunsigned,
    substring,
    when,
)

from panelkit.functions.missing import label_missing
from panelkit.functions.syntax import (
    ColumnOrName,
    quote_identifiers,
    array_sql,
    as_column,
    sql_literal,
)


class TimePoint(NamedTuple):
    """A day, a time slot within that day, and their combined index on the time axis."""

    day: Column
    slot: Column
    axis: Column


def composite_key(parts: Sequence[ColumnOrName], separator: str = "::") -> Column:
    """Concatenate ``parts`` into a string key, writing nulls as 'NA' so the key is never null."""
    return concat_ws(separator, *[label_missing(part, "NA") for part in parts])


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month; null for an invalid month or a year outside 1900-9999."""
    year, month = as_column(year), as_column(month)
    is_valid = year.between(1900, 9999) & month.between(1, 12)
    return when(is_valid, make_date(year, month, lit(1)))


def replace_first(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Replace the first occurrence of each key in ``text``, applying the replacements in order."""

    def apply_replacement(acc: Column, pair: Column) -> Column:
        old, new = pair[0], pair[1]
        start = instr(acc, old)
        return when(start > 0, overlay(acc, new, start, length(old))).otherwise(acc)

    pairs_sql = array_sql(
        array_sql(map(sql_literal, pair)) for pair in replacements.items()
    )
    return aggregate(expr(pairs_sql), as_column(text), apply_replacement)


def decode_slot(code: ColumnOrName, slots_per_day: int = 3) -> TimePoint:
    """Parse the first two characters of ``code`` as day and slot; null unless ASCII digits."""
    day, slot = (_digit_at(as_column(code), position) for position in (1, 2))
    return TimePoint(day, slot, day * slots_per_day + slot)


def row_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a pseudorandom 64-bit hash that depends only on ``seed`` and the column values.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the IS NULL flags.
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in quote_identifiers(columns)
    )
    return expr(f"xxhash64({int(seed)}L, {hash_args})")


def row_uniform(columns: Sequence[str], seed: int) -> Column:
    """Map :func:`row_hash` to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(row_hash(columns, seed), 12) + 0.5) / float(2**52)


def _digit_at(text: Column, position: int) -> Column:
    digit = F.ascii(substring(text, position, 1)) - ord("0")
    return when(digit.between(0, 9), digit)
