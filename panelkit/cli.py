"""Run a job from the command line: ``python -m panelkit JOB INPUT OUTPUT``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelkit.models.importance import RATERS
from panelkit.plans.brewing import jobs as brewing
from panelkit.plans.cohort import jobs as cohort
from panelkit.plans.registry import jobs as registry
from panelkit.plans.sheets import cells, uploads
from panelkit.plans.sheets import jobs as sheets
from panelkit.session import build_session
from panelkit.streaming import jobs as streams

UPLOAD_READERS = {
    "uploads": uploads.read_uploads,
    "folder": uploads.read_upload_folder,
    "workbooks": uploads.read_workbooks,
    "workbook-folder": uploads.read_workbook_folder,
}

# argparse settings for each job option, keyed by parameter name.
OPTIONS = {
    "source": {
        "choices": ["rows", *UPLOAD_READERS],
        "help": "INPUT is a table of sheet rows, or a table or folder of text files or workbooks",
    },
    "file_format": {
        "choices": ["parquet", "orc", "csv"],
        "help": "the format of INPUT",
    },
    "multi_line": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether CSV fields may hold line breaks; if not, many tasks share a large file",
    },
    "stored": {"help": "a table of sheet rows to fill an empty store with first"},
    "compact": {
        "action": "store_true",
        "help": "afterwards, rewrite the table as one release",
    },
    "scale": {"help": "the pain scale whose table is used"},
    "fraction": {"type": float, "help": "the share of the features to keep"},
    "trees": {"type": int, "help": "the number of trees in each forest"},
    "method": {
        "choices": list(RATERS),
        "help": "what rates the predictors in each trial",
    },
    "max_trials": {"type": int, "help": "the most trials for one target"},
    "target": {"help": "the column to explain"},
    "predictors": {"nargs": "+", "help": "the columns to explain it by, in this order"},
    "resamples": {"type": int, "help": "the number of bootstrap resamples"},
    "seed": {"type": int, "help": "the seed of all random choices"},
    "every": {
        "help": "keep running, and look for new files this often, such as '1 minute'"
    },
    "files_per_batch": {"type": int, "help": "the most files that one batch reads"},
    "conf": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "set or override a Spark setting",
    },
}


def _wrap_sheet_job(job: Callable) -> Callable:
    """Adapt a job that takes a DataFrame of sheet rows to take an input path instead."""

    def wrapper(
        spark: SparkSession, path: str, output: str, source: str = "rows", **options
    ) -> None:
        if source == "rows":
            rows_df = cells.read_sheet_rows(spark, path)
        else:
            rows_df = sheets.accept_uploads(_read_uploads(spark, path, source), output)
        job(rows_df, output, **options)

    wrapper.__doc__ = job.__doc__
    return wrapper


def _upsert_sheets(
    spark: SparkSession,
    path: str,
    output: str,
    source: str = "uploads",
    stored: str | None = None,
    compact: bool = False,
) -> None:
    """Upsert uploaded sheet files into the stored sheet rows."""
    initial_df = cells.read_sheet_rows(spark, stored) if stored else None
    store = sheets.upsert_uploads(
        _read_uploads(spark, path, source), output, initial_df
    )
    if compact:
        store.compact()


def _run_bedside_study(
    spark: SparkSession, path: str, output: str, source: str = "workbooks"
) -> None:
    """Analyse uploaded sheet files, report on data quality and record each file's status."""
    sheets.run_bedside_study(_read_uploads(spark, path, source), output)


def _read_uploads(spark: SparkSession, path: str, source: str) -> DataFrame:
    if source not in UPLOAD_READERS:
        raise SystemExit(f"This job takes --source {' or '.join(UPLOAD_READERS)}.")
    return UPLOAD_READERS[source](spark, path)


# Job name -> (function taking the session, input path and output directory, supported options).
JOBS = {
    "prune-export": (registry.prune_export, []),
    "import": (registry.import_export, []),
    "study": (registry.run_study, []),
    "once-daily": (cohort.write_once_daily, []),
    "flat": (cohort.write_flat, []),
    "flat-imputed": (cohort.write_flat_imputed, []),
    "discharge-models": (cohort.write_discharge_models, ["target", "predictors"]),
    "forest-impute": (cohort.write_forest_imputed, ["trees", "seed"]),
    "importance": (
        cohort.write_importance,
        ["scale", "method", "trees", "max_trials", "seed"],
    ),
    "select-features": (
        cohort.write_feature_selection,
        ["fraction", "method", "trees", "max_trials", "seed"],
    ),
    "interventions": (
        _wrap_sheet_job(sheets.analyse_interventions),
        ["source", "seed"],
    ),
    "item-models": (
        _wrap_sheet_job(sheets.model_items),
        ["source", "target", "predictors"],
    ),
    "bootstrap-interventions": (
        _wrap_sheet_job(sheets.bootstrap_interventions),
        ["source", "resamples", "seed"],
    ),
    "quality-report": (_wrap_sheet_job(sheets.report_quality), ["source"]),
    "export-positive": (_wrap_sheet_job(sheets.export_positive), ["source"]),
    "quarantine": (_wrap_sheet_job(sheets.quarantine_bad_cells), ["source"]),
    "bedside-study": (_run_bedside_study, ["source"]),
    "upsert-sheets": (_upsert_sheets, ["source", "stored", "compact"]),
    "brewing-study": (brewing.run_study, ["file_format", "multi_line"]),
    "brewing-resamples": (brewing.write_resamples, ["file_format", "multi_line"]),
    "stream-forms": (streams.stream_forms, ["every", "files_per_batch", "compact"]),
    "stream-scores": (streams.stream_scores, ["every", "files_per_batch", "compact"]),
    "stream-score-counts": (streams.stream_score_counts, ["every", "files_per_batch"]),
    "stream-intake": (streams.stream_daily_intake, ["every", "files_per_batch"]),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Omitted options use the job's own defaults."""
    parser = argparse.ArgumentParser(
        prog="panelkit", description="Panel analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (job, options) in JOBS.items():
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "input", metavar="INPUT", help="the table or folder to read"
        )
        subparser.add_argument(
            "output", metavar="OUTPUT", help="the folder to write to"
        )
        for option in [*options, "conf"]:
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(flag, default=argparse.SUPPRESS, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job, _ = JOBS[options.pop("job")]
    spark_conf = dict(entry.split("=", 1) for entry in options.pop("conf", []))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelkit").setLevel(logging.INFO)
    spark = spark or build_session(settings=spark_conf)
    job(spark, options.pop("input"), options.pop("output"), **options)
