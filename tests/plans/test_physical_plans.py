"""Test the physical plan properties that determine how the jobs scale."""

import re

import pytest

from panelkit.plans.brewing import queries as brewing
from panelkit.plans.cohort import daily
from panelkit.plans.cohort import queries as cohort
from panelkit.plans.registry import jobs as registry_jobs
from panelkit.plans.registry import queries as registry
from panelkit.plans.sheets import queries as sheets
from panelkit.session import materialise_as_parquet
from tests.support import temporary_conf

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explained(spark, data_dir, capsys):
    """Return an explain helper that simulates large tables: many splits, no auto-broadcast."""

    def explain(query, mode="simple"):
        with (
            temporary_conf(spark, "spark.sql.adaptive.enabled", "false"),
            temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
            temporary_conf(spark, "spark.sql.files.maxPartitionBytes", "4k"),
            temporary_conf(spark, "spark.sql.maxMetadataStringLength", "2000"),
        ):
            query(spark, data_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (registry.measures_long, 0),
        (registry.fluid_cells, 0),
        (registry.dose_panel, 1),
        (sheets.typed_cells, 0),
        (sheets.delivered_rows, 1),
        (sheets.scores_by_sequence, 1),
        (sheets.scores_by_slot, 2),
        (sheets.one_row_per_child, 3),
        (cohort.scores_and_doses, 1),
        (cohort.scaled_fluids, 2),
        (cohort.flattened_scores, 2),
        (brewing.monthly_wide, 1),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    explained, query, shuffles
):
    plan = explained(query)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_study_avoids_redundant_shuffles(spark, data_dir, explained):
    tables = dict(registry_jobs.long_tables(registry.export(spark, data_dir)))
    flags_plan = explained(lambda *_: tables["flags"])
    assert (
        "Exchange" not in flags_plan
        and "FileScan parquet" in flags_plan
        and "kuss" not in flags_plan
    )
    slots_df = materialise_as_parquet(
        registry_jobs.merge_imported_slots(tables), "slots"
    )
    study_cohort = registry_jobs.build_cohort(
        tables | {"cases": tables["ids_kuss"]}, slots_df
    )
    assert explained(lambda *_: daily.once_daily(study_cohort)).count("Exchange ") == 2


def test_brewery_fits_use_single_scan(explained):
    plan = explained(brewing.brewery_fits)
    assert plan.count("FileScan") == 1 and plan.count("Exchange ") == 2


def test_predicate_pushdown_and_column_pruning(explained):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)", explained(brewing.monthly_wide)
    )
    assert (
        "LessThan(report_year,2016)" in pushed_filters
        and "In(material" in pushed_filters
    )
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>", explained(sheets.child_count_frequencies)
    )
    assert re.findall(r"(\w+):", read_schema) == ["real_id", "pseudo_id", "interv"]


def test_table_with_few_splits_is_repartitioned_to_default_parallelism(spark, data_dir):
    n_partitions = sheets.stored_rows(spark, data_dir).rdd.getNumPartitions()
    assert n_partitions == spark.sparkContext.defaultParallelism


def test_window_group_limit_is_applied_before_shuffle(explained):
    assert re.search(
        "WindowGroupLimit.*Partial", explained(sheets.first_pain_free_rows)
    )


@pytest.mark.parametrize(
    "query",
    [
        sheets.scores_by_slot,
        sheets.scores_by_sequence,
        sheets.delivered_rows,
        registry.dose_panel,
    ],
)
def test_codegen_methods_stay_within_jit_limit(explained, query):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explained(query, "codegen"))
    assert 0 < max(map(int, method_sizes)) <= HUGE_METHOD_LIMIT


def test_summary_levels_child_shuffles_are_not_keyed_by_measure(explained):
    shuffles = re.findall(r"\bExchange .*", explained(sheets.summary_levels))
    child_shuffles = [shuffle for shuffle in shuffles if "pseudo_id" in shuffle]
    assert len(child_shuffles) == 2 and not any(
        "measure" in shuffle for shuffle in child_shuffles
    )
