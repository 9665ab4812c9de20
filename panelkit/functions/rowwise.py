"""Row-wise arithmetic across multiple columns."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, greatest

from panelkit.functions.syntax import (
    ColumnOrName,
    quote_identifiers,
    array_sql,
    as_column,
    sql_literal,
    quote_identifier,
    struct_sql,
)

NullRule = Literal["skip", "zero", "propagate"]


def row_sum(columns: Sequence[str], nulls: NullRule = "skip") -> Column:
    """Sum ``columns`` within each row, widening integers to 64 bits.

    ``nulls="skip"`` returns null only if all inputs are null, ``"zero"`` never returns null, and
    ``"propagate"`` returns null if any input is null.
    """
    return _sum_terms(quote_identifiers(columns), nulls)


def composite_score(weights: Mapping[str, Fraction | int]) -> Column:
    """Return a weighted sum of integer columns, truncating each term; null only if all are null."""
    terms = [
        f"({weight.numerator}L * {quote_identifier(name)} div {weight.denominator})"
        for name, weight in weights.items()
    ]
    return _sum_terms(terms, "skip")


def row_max(*values: ColumnOrName) -> Column:
    """Return the largest non-null value. Useful for merging columns that record the same field."""
    columns = [as_column(value) for value in values]
    return greatest(*columns) if len(columns) > 1 else columns[0]


def row_null_count(columns: Sequence[str]) -> Column:
    """Count the null values in ``columns`` for each row."""
    return expr(
        " + ".join(f"int({name} IS NULL)" for name in quote_identifiers(columns))
    )


def null_column_names(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the columns that are null, in the given order."""
    name_exprs = (
        f"IF({quote_identifier(name)} IS NULL, {sql_literal(name)}, NULL)"
        for name in columns
    )
    return concat_ws(",", expr(array_sql(name_exprs)))


def difference(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return ``second - first``; null if either is null."""
    return as_column(second) - as_column(first)


def reconcile_total(total: ColumnOrName, parts: Sequence[str]) -> Column:
    """Return the larger of ``total`` and the sum of ``parts``; ``total`` if any part is null."""
    return row_max(total, row_sum(parts, nulls="propagate"))


def dominant_measure(columns_by_label: Mapping[str, Sequence[str]]) -> Column:
    """Return the label whose numeric columns have the most distinct values, including null.

    An unused scale contains only nulls or a single placeholder value. Ties go to the later label.
    """
    candidates = []
    for position, (label, columns) in enumerate(columns_by_label.items()):
        # Adding 0 normalises -0.0 to 0.0, which would otherwise count as a distinct value.
        values_sql = array_sql(f"{name} + 0" for name in quote_identifiers(columns))
        fields = [
            f"size(array_distinct({values_sql}))",
            str(position),
            sql_literal(label),
        ]
        candidates.append(struct_sql(["variety", "position", "label"], fields))
    return expr(f"array_max({array_sql(candidates)}).label")


def _sum_terms(terms: Sequence[str], nulls: NullRule) -> Column:
    zero_filled_sum = " + ".join(f"coalesce({term}, 0L)" for term in terms)
    match nulls:
        case "zero":
            return expr(zero_filled_sum)
        case "skip":
            return expr(
                f"IF(coalesce({', '.join(terms)}) IS NULL, NULL, {zero_filled_sum})"
            )
        case "propagate":
            return expr(" + ".join(f"({term} + 0L)" for term in terms))
    raise ValueError(f"Unknown rule for nulls: {nulls!r}")
