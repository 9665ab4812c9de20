"""Table profiles with one row per column, each computed in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    first,
    floor,
    least,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField

from panelkit.functions.aggregates import sum_or_zero
from panelkit.functions.missing import replace_na
from panelkit.functions.numbers import percent, format_percent
from panelkit.functions.syntax import (
    quote_identifiers,
    array_sql,
    sql_literal,
    quote_identifier,
)
from panelkit.operators.columns import columns_except, columns_of_type
from panelkit.operators.quantiles import QUARTILES, describe_counts
from panelkit.operators.reshape import union_by_name, create_label_table
from panelkit.session import materialise

LABEL_COLUMN = "column_label"
MISSING_COUNT_COLUMNS = ("n_rows", "n_null", "n_null_or_zero")

# Each cell is zero, non-zero or null, so a batch of 6 columns has 3**6 = 729 possible states.
_NONZERO, _NULL, _STATES = 1, 2, 3
_COLUMNS_PER_BATCH = 6


def count_missing(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count missing values per group and column.

    Returns a 1-based ``column_no``, ``n_rows``, ``n_null`` and ``n_null_or_zero``. Both the number
    0 and the string '0' count as zero, which often means "no value" in manually entered data.
    """
    columns = columns_except(df, by) if columns is None else columns
    schema, keys = df.schema, quote_identifiers(by)
    state_counts = _count_cell_states(
        df, keys, [_is_nonzero_sql(schema[name]) for name in columns] or ["true"]
    )
    if not by:
        # Add placeholder rows so that every column is reported even if the input is empty.
        placeholders = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
            "int(id) _index"
        )
        state_counts = union_by_name([state_counts, placeholders])
    return (
        state_counts.groupBy(*keys, "_index")
        .agg(
            expr("sum(nvl(_n, 0)) AS n_rows"),
            expr(f"sum(IF(_state = {_NULL}, _n, 0)) AS n_null"),
            expr(f"sum(IF(_state <> {_NONZERO}, _n, 0)) AS n_null_or_zero"),
        )
        .where(col("_index") < len(columns))
        .selectExpr(
            *keys,
            _column_label_sql(columns),
            "_index + 1 AS column_no",
            *MISSING_COUNT_COLUMNS,
        )
    )


def profile_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add percentages to :func:`count_missing`; ``pct_text`` is ``pct_null_or_zero`` as text."""
    return count_missing(df, columns).withColumns(
        {
            "pct_null": percent("n_null", "n_rows"),
            "pct_null_or_zero": percent("n_null_or_zero", "n_rows"),
            "pct_text": format_percent("n_null_or_zero", "n_rows"),
        }
    )


def rank_columns(profile: DataFrame, count_column: str) -> DataFrame:
    """Add ``place``, the descending rank by ``count_column``, to a profile. Ties share a rank.

    A profile has only one row per column, so it is small enough to rank in a single array.
    """
    count_column = quote_identifier(count_column)
    rank_sql = (
        f"1 + size(filter(_all, other -> other.{count_column} > this.{count_column}))"
    )
    ranked_rows_sql = f"sort_array(transform(_all, this -> named_struct('place', {rank_sql}, '_row', this)))"
    collected = profile.agg(collect_list(struct("*")).alias("_all"))
    return collected.selectExpr(f"inline({ranked_rows_sql})").select("_row.*", "place")


def column_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency ``n`` of each ``value``, including null, in each of ``columns``."""
    return (
        df.selectExpr(
            f"posexplode({array_sql(quote_identifiers(columns))}) AS (_index, value)"
        )
        .groupBy("_index", "value")
        .count()
        .selectExpr(_column_label_sql(columns), "value", "count AS n")
    )


def value_domain(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the columns (``n_columns``) and cells (``n_cells``) that contain each ``value``."""
    grouped = column_value_counts(df, columns).groupBy("value")
    return grouped.agg(count("*").alias("n_columns"), F.sum("n").alias("n_cells"))


def profile_numeric(
    df: DataFrame, columns: Sequence[str] | None = None, bins: int = 8
) -> DataFrame:
    """Compute ``missing_rate`` (in percent), ``mean``, ``sd`` and a histogram per numeric column.

    ``bin0``, ``bin1``, ... are counts for equal-width bins from the minimum to the maximum. The
    last bin includes the maximum. All values of a constant column fall in the first bin.
    """
    counts = _value_counts_for_all_columns(df, columns)
    value = col("value").cast("double")
    n = col("n")
    min_value = col("min")
    totals = counts.groupBy(LABEL_COLUMN).agg(
        F.sum(when(value.isNotNull(), n)).alias("n_values"),
        F.sum(value * n).alias("sum"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    bin_index = replace_na(
        floor(try_divide(bins * (value - min_value), col("max") - min_value))
    )
    binned = _join_totals(counts, totals).withColumn(
        "_bin", when(value.isNotNull(), least(bin_index, lit(bins - 1)))
    )
    return binned.groupBy(LABEL_COLUMN).agg(
        percent(sum_or_zero(when(value.isNull(), n)), F.sum(n)).alias("missing_rate"),
        *_mean_and_sd_aggregates(),
        *[
            expr(f"coalesce(sum(n) FILTER (WHERE _bin = {index}), 0) AS bin{index}")
            for index in range(bins)
        ],
    )


def profile_extended(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute min, max, exact quartiles, ``mean``, ``sd`` and missing rates per numeric column.

    ``info_weight`` is the percentage of values that are neither null nor 0, multiplied by ``sd``.
    It is a rough heuristic for identifying informative columns.
    """
    counts = _value_counts_for_all_columns(df, columns)
    value, n = col("value"), col("n")
    grouped = _join_totals(counts, describe_counts(counts, [LABEL_COLUMN])).groupBy(
        LABEL_COLUMN
    )
    return grouped.agg(
        F.min(value).cast("double").alias("min_value"),
        *[first(name).alias(name) for name in QUARTILES],
        F.max(value).cast("double").alias("max_value"),
        *_mean_and_sd_aggregates(),
        percent(sum_or_zero(when(value.isNull(), n)), F.sum(n)).alias("pct_null"),
        percent(sum_or_zero(when(replace_na(value) == 0, n)), F.sum(n)).alias(
            "pct_null_or_zero"
        ),
    ).withColumn("info_weight", (100 - col("pct_null_or_zero")) * col("sd"))


def _count_cell_states(
    df: DataFrame, keys: Sequence[str], nonzero_predicates: Sequence[str]
) -> DataFrame:
    """Return partial cell counts ``_n`` by group, column ``_index`` and ``_state``.

    The states of adjacent columns are encoded as the digits of one base-3 integer and counted
    together, which takes far fewer hash lookups than counting each cell separately.
    """
    place_values = [_STATES**digit for digit in range(_COLUMNS_PER_BATCH)]
    states = [
        f"coalesce(int({predicate}), {_NULL})" for predicate in nonzero_predicates
    ]
    encoded_batches = [
        " + ".join(
            f"{place_value} * {state}"
            for place_value, state in zip(place_values, states[start:])
        )
        for start in range(0, len(states), _COLUMNS_PER_BATCH)
    ]
    digits = array_sql(
        f"_number div {place_value} % {_STATES}" for place_value in place_values
    )
    # Use posexplode_outer: with posexplode, Spark would rebuild each array to check if it is empty.
    return (
        df.selectExpr(*keys, f"{array_sql(encoded_batches)} AS _numbers")
        .selectExpr(*keys, "posexplode_outer(_numbers) AS (_run, _number)")
        .groupBy(*keys, "_run", "_number")
        .agg(count("*").alias("_n"))
        .selectExpr(*keys, "_run", "_n", f"posexplode({digits}) AS (_digit, _state)")
        .selectExpr(
            *keys, f"_run * {_COLUMNS_PER_BATCH} + _digit AS _index", "_state", "_n"
        )
    )


def _is_nonzero_sql(field: StructField) -> str:
    """Build a SQL predicate that is null for null, false for zero and true otherwise."""
    name = quote_identifier(field.name)
    match field.dataType:
        case NumericType():
            return f"{name} <> 0"
        case StringType():
            return f"{name} <> '0'"
    return f"nvl2({name}, true, NULL)"


def _column_label_sql(columns: Sequence[str]) -> str:
    return f"string({array_sql(map(sql_literal, columns))}[_index]) AS {LABEL_COLUMN}"


def _value_counts_for_all_columns(
    df: DataFrame, columns: Sequence[str] | None
) -> DataFrame:
    """Return value counts that include every column, even if the input is empty."""
    columns = columns_of_type(df) if columns is None else columns
    placeholders = create_label_table(
        df.sparkSession, LABEL_COLUMN, columns
    ).withColumn("n", lit(0))
    return materialise(union_by_name([column_value_counts(df, columns), placeholders]))


def _join_totals(counts: DataFrame, totals: DataFrame) -> DataFrame:
    # The totals have only one row per column, so they are safe to broadcast.
    return counts.join(broadcast(totals), LABEL_COLUMN)


def _mean_and_sd_aggregates() -> list[Column]:
    """Build the ``mean`` and ``sd`` aggregates for value counts joined to their column totals.

    Squaring deviations from the precomputed mean avoids the catastrophic cancellation of the
    one-pass variance formula.
    """
    mean = "IF(min = max, double(min), try_divide(double(sum), n_values))"
    sum_of_squares = f"sum(n * pow(value - {mean}, 2))"
    return [
        expr(f"first({mean}) AS mean"),
        expr(f"sqrt(try_divide({sum_of_squares}, first(n_values) - 1)) AS sd"),
    ]
