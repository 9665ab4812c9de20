"""Reference implementations in DuckDB SQL that the tests compare the Spark jobs against.

Each ``sql/NAME.sql`` file next to a job holds one query over the input tables. Its ``-- uses:``
line lists the other queries it depends on and references as tables.
"""

import re
from pathlib import Path


def expected_sql(name: str) -> str:
    """Return the SQL for query ``name``, with its dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        (path,) = Path(__file__).parent.glob(f"**/sql/{query_name}.sql")
        sql = path.read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(query_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
