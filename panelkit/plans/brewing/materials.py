"""Transform monthly report records into one row per brewery and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from panelkit.functions.keys import month_start
from panelkit.operators.columns import clean_names, rename
from panelkit.operators.counts import count_by
from panelkit.operators.ranking import add_rank
from panelkit.operators.reshape import find_duplicate_cells, pivot_wider
from panelkit.sources.tables import read_csv, read_table, build_schema

REPORT_SCHEMA = build_schema(
    {
        "brewery_id": LongType(),
        "report_year": IntegerType(),
        "report_month": IntegerType(),
        "material": StringType(),
        "month_current": DoubleType(),
        "month_prior_year": DoubleType(),
    }
)

# The study's materials as spelled in the reports, and the pivoted column names for malt and sugar.
MATERIALS = ("Malt and malt products", "Sugar and syrups", "Hops (dry)")
MALT = "malt_and_malt_products"
SUGAR = "sugar_and_syrups"

# Reports from 2016 onwards, and for December 2014 and 2015, use a different reporting basis.
NEW_REPORTING_BASIS_YEAR = 2016
ANOMALOUS_DECEMBER_YEARS = (2014, 2015)

MONTH_KEY = ("brewery_id", "month_start")


def read_reports(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    multi_line: bool = True,
) -> DataFrame:
    """Read report records from Parquet, ORC, or CSV files with a header row.

    Disable ``multi_line`` if no CSV field contains a newline, so large files split across tasks.
    """
    if file_format == "csv":
        return read_csv(spark, path, REPORT_SCHEMA, multi_line)
    return read_table(spark, path, REPORT_SCHEMA, file_format)


def totals(reports: DataFrame) -> DataFrame:
    """Return each material's ``total`` amount and rank (``place``), largest total first."""
    amounts = count_by(reports, ["material"], weight="month_current", name="total")
    return add_rank(amounts, "total").orderBy("place")


def monthly_series(reports: DataFrame) -> DataFrame:
    """Filter to the study's materials and comparable reporting periods, and add ``month_start``."""
    year = col("report_year")
    month = col("report_month")
    comparable_reports = reports.where(
        col("material").isin(*MATERIALS)
        & (year < NEW_REPORTING_BASIS_YEAR)
        & ~((month == 12) & year.isin(*ANOMALOUS_DECEMBER_YEARS))
    )
    start_date = month_start(year, month).alias("month_start")
    return comparable_reports.select(
        "brewery_id", start_date, "material", "month_current"
    )


def monthly_wide(reports: DataFrame) -> DataFrame:
    """Pivot materials to columns, one row per brewery and month, summing supplementary records."""
    dated_reports = monthly_series(reports).where("month_start IS NOT NULL")
    pivoted = pivot_wider(
        dated_reports,
        MONTH_KEY,
        ["material"],
        ["month_current"],
        MATERIALS,
        on_duplicate="sum",
    )
    return clean_names(pivoted)


def find_duplicate_report_cells(reports: DataFrame) -> DataFrame:
    """Return duplicate (brewery, month, material) keys with their maximum and total amounts."""
    keys = ["brewery_id", "report_year", "report_month", "material"]
    column_mapping = {"n_values": "n_amounts", "max": "max_amount", "sum": "sum_amount"}
    return rename(find_duplicate_cells(reports, keys, "month_current"), column_mapping)
