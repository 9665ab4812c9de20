"""Test each query against the reference SQL statement of the same name, where one exists."""

from pathlib import Path

import pytest

from panelkit.expected import expected_sql
from panelkit.plans.brewing import queries as brewing
from panelkit.plans.cohort import queries as cohort
from panelkit.plans.registry import queries as registry
from panelkit.plans.sheets import queries as sheets
from panelkit.streaming import queries as streams
from tests.support import assert_same_table, run_sql

QUERIES = {
    sql_path.stem: getattr(module, sql_path.stem)
    for module in (registry, sheets, cohort, brewing, streams)
    for sql_path in sorted(Path(module.__file__).parent.glob("sql/*.sql"))
    if hasattr(module, sql_path.stem)
}

# Queries that return a fixed set of rows or have a data-dependent schema.
EMPTY_INPUT_QUERIES = [
    "import_totals",
    "case_attribute_cells",
    "missing_profile",
    "extended_profile",
    "label_counts",
    "missing_share",
    "numeric_profile",
    "once_daily",
    "flat_cells",
    "flat_imputed_gaps",
    "drug_use",
    "trend_line",
    "fit_diagnostics",
    "streamed_daily_intake",
]


def assert_query_matches_sql(spark, name, data_dir):
    assert_same_table(
        QUERIES[name](spark, data_dir).toArrow(), run_sql(data_dir, expected_sql(name))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_sample_tables(spark, data_dir, name):
    assert_query_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_hot_keys_and_edge_case_values(spark, odd_dir, sliced, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)
