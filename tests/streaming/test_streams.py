"""Tests that streams match batch results regardless of input order, batch size or restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from panelkit.expected import expected_sql
from panelkit.plans.sheets.cells import SHEET_SCHEMA
from panelkit.plans.sheets.uploads import get_quarantine_table
from panelkit.sources.releases import Release, iter_published_releases
from panelkit.sources.tables import SchemaError
from panelkit.streaming import jobs, monitors
from panelkit.streaming.runner import STATE_SETTINGS, read_stream
from tests.support import assert_same_table, run_sql, stop

STREAMS = {
    "streamed_forms": (jobs.stream_forms, "survey_wide"),
    "streamed_scores": (jobs.stream_scores, "sheet_uploads"),
    "streamed_score_counts": (jobs.stream_score_counts, "sheet_rows"),
    "streamed_daily_intake": (jobs.stream_daily_intake, "sheet_rows"),
}


def split_random_halves(path):
    table = pq.read_table(path)
    indices = random.Random(1).sample(range(table.num_rows), table.num_rows)
    return table.take(indices[::2]), table.take(indices[1::2])


@pytest.mark.parametrize("name", STREAMS)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    job, source = STREAMS[name]
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    first, second = split_random_halves(f"{odd_dir}/{source}.parquet")

    pq.write_table(first, input_dir / "1.parquet")
    original_publish = Release.publish
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            Release, "publish", lambda release: stop(original_publish(release))
        )
        job(spark, str(input_dir), output_dir)
    pq.write_table(second, input_dir / "2.parquet")
    result_df = job(spark, str(input_dir), output_dir)

    expected = run_sql(odd_dir, expected_sql(name))
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)
    if source == "sheet_uploads":
        quarantined = get_quarantine_table(spark, output_dir).read().toArrow()
        assert_same_table(
            quarantined, run_sql(odd_dir, expected_sql("invalid_uploads"))
        )
    if source == "survey_wide":
        assert result_df.columns == ["id", *first.column_names]


@pytest.mark.parametrize("name", STREAMS)
def test_processes_empty_input_then_backlog_in_micro_batches(
    spark, data_dir, tmp_path, name
):
    job, source = STREAMS[name]
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    empty_df = job(spark, str(input_dir), str(output_dir))
    assert empty_df.collect() == []

    table = pq.read_table(f"{data_dir}/{source}.parquet")
    for part in range(4):
        pq.write_table(
            table.take(list(range(part, len(table), 4))), input_dir / f"{part}.parquet"
        )
    result_df = job(spark, str(input_dir), str(output_dir), files_per_batch=1)
    assert len(list(output_dir.glob("checkpoint/commits/[0-9]"))) == 4
    assert dict(result_df.dtypes) == dict(empty_df.dtypes)
    expected = run_sql(data_dir, expected_sql(name))
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)


def test_running_stream_ingests_new_files(spark, data_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    stream_df = read_stream(spark, str(input_dir), SHEET_SCHEMA, files_per_batch=1)
    query = monitors.start_counts_stream(
        monitors.aggregate_daily_intake(stream_df), output_dir, every="200 milliseconds"
    )
    try:
        for part, half in enumerate(
            split_random_halves(f"{data_dir}/sheet_rows.parquet")
        ):
            pq.write_table(half, input_dir / "_unfinished")
            (input_dir / "_unfinished").rename(input_dir / f"{part}.parquet")
        while sum(progress.numInputRows > 0 for progress in query.recentProgress) < 2:
            query.processAllAvailable()
    finally:
        query.stop()
    assert len(list(iter_published_releases(spark, f"{output_dir}/current"))) == 2
    expected = run_sql(data_dir, expected_sql("streamed_daily_intake"))
    assert_same_table(
        monitors.read_current_counts(spark, output_dir).toArrow(), expected
    )
    assert list(tmp_path.rglob("*.changelog"))
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_read_stream_rejects_schema_mismatch(spark, data_dir):
    with pytest.raises(SchemaError, match="row_no is absent"):
        read_stream(spark, f"{data_dir}/sheet_uploads.parquet", SHEET_SCHEMA)
