"""Rule-based column selection, renaming and ordering. None of these operations shuffle data."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from panelkit.functions.headings import clean_name_list
from panelkit.functions.syntax import quote_identifiers, as_column


def columns_matching(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a case-insensitive match for the regex ``pattern``."""
    return [name for name in df.columns if re.search(pattern, name, re.IGNORECASE)]


def columns_between(df: DataFrame, first: str, last: str) -> list[str]:
    """Return column names from ``first`` to ``last`` inclusive, reversed if ``last`` is earlier."""
    names = df.columns
    if missing := [name for name in (first, last) if name not in names]:
        raise ValueError(f"The end of the column range is absent: {', '.join(missing)}")
    start, end = names.index(first), names.index(last)
    return names[start : end + 1] if start <= end else names[end : start + 1][::-1]


def columns_of_type(
    df: DataFrame, data_type: type[DataType] | tuple[type[DataType], ...] = NumericType
) -> list[str]:
    """Return the names of the columns of the given type (numeric by default)."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    """Return the column names not in ``excluded``, in schema order."""
    excluded = set(excluded)
    return [name for name in df.columns if name not in excluded]


def select_any(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the columns in ``names``, ignoring any that do not exist."""
    existing = set(df.columns)
    return df.selectExpr(*quote_identifiers(name for name in names if name in existing))


def select_matching(df: DataFrame, pattern: str, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by those that match ``pattern``."""
    return df.selectExpr(
        *quote_identifiers(dict.fromkeys([*keep, *columns_matching(df, pattern)]))
    )


def drop_matching(df: DataFrame, pattern: str) -> DataFrame:
    """Drop the columns that match ``pattern``."""
    return select_any(df, columns_except(df, columns_matching(df, pattern)))


def order_columns(
    df: DataFrame,
    first: Sequence[str] = (),
    patterns: Sequence[str] = (),
    sort: bool = True,
) -> DataFrame:
    """Reorder columns: ``first``, then the matches for each of ``patterns``, then the rest.

    With ``sort``, each set of matches and the rest are sorted by code point, regardless of locale.
    """
    order_fn = sorted if sort else list
    matched = [
        name for pattern in patterns for name in order_fn(columns_matching(df, pattern))
    ]
    return df.selectExpr(
        *quote_identifiers(dict.fromkeys([*first, *matched, *order_fn(df.columns)]))
    )


def rename(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, ignoring missing ones. Raise if the new names collide."""
    names = [new_names.get(name, name) for name in df.columns]
    # Spark resolves column names case-insensitively.
    name_counts = Counter(name.lower() for name in names)
    collisions = [
        f"{old} -> {new}"
        for old, new in zip(df.columns, names, strict=True)
        if name_counts[new.lower()] > 1
    ]
    if collisions:
        raise ValueError(f"Several columns would share a name: {', '.join(collisions)}")
    return df.toDF(*names)


def rename_with(
    df: DataFrame, func: Callable[[str], str], columns: Iterable[str] | None = None
) -> DataFrame:
    """Rename ``columns`` (all by default) with a function such as ``str.capitalize``."""
    return rename(
        df, {name: func(name) for name in (df.columns if columns is None else columns)}
    )


def apply_regex_rules(
    name: str, rules: Iterable[tuple[str, str]], first_only: bool = False
) -> str:
    """Apply each (pattern, replacement) pair in ``rules`` to ``name``, in order."""
    for pattern, replacement in rules:
        name = re.sub(pattern, replacement, name, count=int(first_only))
    return name


def rename_regex(
    df: DataFrame, rules: Sequence[tuple[str, str]], first_only: bool = False
) -> DataFrame:
    """Rename every column with :func:`apply_regex_rules`."""
    return rename_with(df, lambda name: apply_regex_rules(name, rules, first_only))


def rename_at(df: DataFrame, position: int, *names: str) -> DataFrame:
    """Rename consecutive columns to ``names``, starting at the zero-based ``position``."""
    return rename(
        df, dict(zip(df.columns[position:][: len(names)], names, strict=True))
    )


def add_affix(
    df: DataFrame, columns: Iterable[str], prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Add a prefix and/or suffix to the names of ``columns``."""
    return rename_with(df, lambda name: f"{prefix}{name}{suffix}", columns)


def clean_names(df: DataFrame) -> DataFrame:
    """Give every column a unique snake_case name."""
    return df.toDF(*clean_name_list(df.columns))


def transform_columns(
    df: DataFrame, columns: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    """Replace each of ``columns`` with the result of ``func``, in a single projection."""
    return df.withColumns({name: func(as_column(name)) for name in columns})


def cast_columns(df: DataFrame, columns: Iterable[str], data_type: str) -> DataFrame:
    """Cast ``columns``, returning null where the cast fails. Integer casts truncate toward zero."""
    return _transform_columns_sql(
        df, columns, lambda name: f"try_cast({name} AS {data_type})"
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in all floating-point columns."""
    return _transform_columns_sql(
        df,
        columns_of_type(df, (DoubleType, FloatType)),
        lambda name: f"IF(abs({name}) < double('inf'), {name}, NULL)",
    )


def _transform_columns_sql(
    df: DataFrame, columns: Iterable[str], build_expr: Callable[[str], str]
) -> DataFrame:
    exprs = {
        name: f"{build_expr(name)} AS {name}" for name in quote_identifiers(columns)
    }
    if not exprs:
        return df
    return df.selectExpr(
        *[exprs.get(name, name) for name in quote_identifiers(df.columns)]
    )
