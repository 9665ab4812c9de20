"""Unpivot a range of columns with non-descriptive names from wide to long format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelkit.functions.syntax import quote_identifiers, sql_literal
from panelkit.operators.columns import columns_between, nullify_non_finite, rename_at
from panelkit.operators.filters import drop_empty_rows
from panelkit.operators.reshape import pivot_longer, split_column


def unpivot_column_range(
    df: DataFrame,
    ids: Sequence[str],
    first: str,
    last: str,
    names: Sequence[str],
    into: Sequence[str],
    default: str | None = None,
) -> DataFrame:
    """Unpivot the columns from ``first`` to ``last``, dropping rows where all of them are missing.

    The columns are renamed to ``names`` by position. Each new name is split on non-alphanumeric
    characters to fill the key columns ``into``, with ``default`` for missing parts.
    ``source_column`` holds the original name and ``cell_value`` the value. No shuffle is needed.
    """
    value_columns = columns_between(df, first, last)
    ids = quote_identifiers(ids)
    if len(value_columns) != len(names):
        raise ValueError(
            f"{len(names)} names for the {len(value_columns)} columns {first} to {last}."
        )
    non_empty_rows = drop_empty_rows(
        nullify_non_finite(df.select(*ids, *quote_identifiers(value_columns))),
        value_columns,
    )
    renamed = rename_at(non_empty_rows, len(ids), *names)
    name_mapping_sql = ", ".join(
        f"{sql_literal(new)}, {sql_literal(old)}"
        for new, old in zip(names, value_columns)
    )
    unpivoted = pivot_longer(
        renamed, renamed.columns[: len(ids)], names, "_name", "cell_value"
    )
    labelled = unpivoted.selectExpr(
        "*", f"map({name_mapping_sql})[_name] AS source_column"
    )
    return split_column(labelled, "_name", into, default=default).select(
        *ids, "source_column", *quote_identifiers(into), "cell_value"
    )
