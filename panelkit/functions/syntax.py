"""Helpers for quoting identifiers and escaping literals in Spark SQL.

Operators that span hundreds of columns build their expressions as SQL strings, because every
``Column`` call is a separate round trip to the JVM.
"""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Scalar = str | int | float | bool | date | None


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier; it may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each of ``names`` as a SQL identifier."""
    return [quote_identifier(name) for name in names]


def as_column(value: ColumnOrName) -> Column:
    """Convert an exact column name to a ``Column``; return a ``Column`` argument unchanged."""
    return F.expr(quote_identifier(value)) if isinstance(value, str) else value


def sql_literal(value: Scalar) -> str:
    """Render ``value`` as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value)
        case float():
            return f"double('{value}')"
        case str():
            # Escape dollar signs so that Spark does not apply variable substitution to '${...}'.
            escaped = (
                value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            )
            return f"'{escaped}'"
        case datetime():
            return f"TIMESTAMP '{value.isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
    raise TypeError(f"Cannot write a {type(value).__name__} as a SQL literal.")


def array_sql(exprs: Iterable[str]) -> str:
    """Build the SQL for an array of the given SQL expressions."""
    return f"array({', '.join(exprs)})"


def struct_sql(names: Iterable[str], exprs: Iterable[str]) -> str:
    """Build the SQL for a struct with the given field names and SQL expressions."""
    fields = (
        f"{sql_literal(name)}, {expr}" for name, expr in zip(names, exprs, strict=True)
    )
    return f"named_struct({', '.join(fields)})"


def bind_once_sql(value: str, name: str) -> str:
    """Alias an expression so Spark cannot inline it into a lambda and recompute it per element."""
    return f"explode(array({value})) AS {name}"


def null_safe_match_sql(values: Mapping[str, Scalar], qualifier: str = "") -> str:
    """Build a SQL predicate that matches each column to its value using null-safe equality."""
    predicates = (
        f"{qualifier}{quote_identifier(name)} <=> {sql_literal(value)}"
        for name, value in values.items()
    )
    return " AND ".join(predicates) or "true"
