"""Profile an export's coded values, sparse columns and score columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    element_at,
    explode,
    expr,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import DoubleType

from panelkit.operators import prune
from panelkit.operators.columns import (
    columns_except,
    columns_of_type,
    drop_matching,
    order_columns,
    rename_with,
    apply_regex_rules,
    select_any,
    select_matching,
)
from panelkit.operators.joins import natural_join
from panelkit.operators.profile import LABEL_COLUMN, column_value_counts, count_missing

SCORE_COLUMN_PATTERN = "kuss|faces|ppmd"

# Later days, a parent's score and the third reading are excluded from the analysis.
UNUSED_SCORE_COLUMN_PATTERN = "4_tag|5_tag|elternteil|1515"

# Regex (pattern, replacement) pairs that normalize score column names to day_slot[_second]#scale.
SCORE_NAME_RULES = (
    ("Awr", "0_0"),
    ("4h", "0_1"),
    ("8h", "0_2"),
    ("tag_mo", "0"),
    ("tag_mi", "1"),
    ("tag_a", "2"),
    ("^0_0_(kuss|faces)_15$", r"0_0_15_\1"),
    ("15", "second"),
    (f"_({SCORE_COLUMN_PATTERN})", r"#\1"),
)


def label_counts(export: DataFrame, code_book: DataFrame) -> DataFrame:
    """Count the forms per code in each coded column and join the code book labels.

    Unlabelled codes and unused labels are included, since both indicate a data error.
    """
    labels = code_book.select(LABEL_COLUMN, "code_value", "code_text").where(
        col(LABEL_COLUMN).isin(columns_of_type(export, DoubleType))
    )
    coded_columns = sorted(
        name for (name,) in labels.select(LABEL_COLUMN).distinct().collect()
    )
    counts = column_value_counts(export, coded_columns).selectExpr(
        LABEL_COLUMN, "double(value) code_value", "n"
    )
    return natural_join(
        counts, labels.where("code_value IS NOT NULL"), "full"
    ).selectExpr(
        LABEL_COLUMN,
        "code_value",
        "IF(code_value IS NULL, 'missing', code_text) AS code_text",
        "coalesce(n, 0) AS n_forms",
    )


def prune_rules() -> dict[str, Column]:
    """Return the study's three sparsity rules as conditions for retaining a column."""
    return {
        "percent": prune.empty_percent_at_most(60),
        "count": prune.empty_count_below(125),
        "populated": prune.non_null_count_above(10),
    }


def kept_columns(export: DataFrame) -> DataFrame:
    """List the columns retained by each ``prune_rule``, numbered in schema order."""
    matched_rules = [when(keep_if, name) for name, keep_if in prune_rules().items()]
    window = Window.partitionBy("prune_rule").orderBy("column_no")
    return (
        count_missing(export)
        .withColumn("prune_rule", explode(array_compact(array(*matched_rules))))
        .select(
            "prune_rule", LABEL_COLUMN, row_number().over(window).alias("column_no")
        )
    )


def prune_export_by_rule(
    export: DataFrame, retained_columns: DataFrame
) -> dict[str, DataFrame]:
    """Select each rule's columns, as given by :func:`kept_columns`, keeping all rows."""
    rows = sorted(retained_columns.collect(), key=lambda row: row.column_no)
    return {
        rule: select_any(
            export, [row[LABEL_COLUMN] for row in rows if row.prune_rule == rule]
        )
        for rule in prune_rules()
    }


def normalize_score_column_name(name: str) -> str:
    """Convert a score column name to the ``day_slot[_second]#scale`` format."""
    name = name.replace("x", "", 1)
    return apply_regex_rules(name[:1].upper() + name[1:], SCORE_NAME_RULES)


def rename_score_columns(export: DataFrame) -> DataFrame:
    """Return ``nr`` and the analysed score columns, renamed and ordered by new name."""
    scores = _select_score_columns(export)
    renamed = rename_with(
        scores, normalize_score_column_name, columns_except(scores, ["nr"])
    )
    return order_columns(renamed, first=["nr"])


def build_rename_report(export: DataFrame) -> DataFrame:
    """Report source name, position and non-null count per :func:`rename_score_columns` column."""
    renamed = rename_score_columns(export)
    new_names = columns_except(renamed, ["nr"])
    source_names = {
        normalize_score_column_name(name): name
        for name in _select_score_columns(export).columns
    }
    return count_missing(renamed, new_names).select(
        element_at(
            lit([source_names[name] for name in new_names]), col("column_no")
        ).alias("source_column"),
        col(LABEL_COLUMN).alias("new_name"),
        "column_no",
        expr("n_rows - n_null AS n_filled"),
    )


def _select_score_columns(export: DataFrame) -> DataFrame:
    return drop_matching(
        select_matching(export, SCORE_COLUMN_PATTERN, keep=["nr"]),
        UNUSED_SCORE_COLUMN_PATTERN,
    )
