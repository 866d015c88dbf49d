"""Test that restarted streaming jobs produce the same rows as the equivalent batch queries."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, rows, run_sql, spark_settings
from tracegrade.functions.columns import MissingColumnsError
from tracegrade.plans.scoring import saved_linear
from tracegrade.plans.scoring_sql import LINEAR_PREDICTIONS_SQL
from tracegrade.streaming import jobs, jobs_sql
from tracegrade.streaming.tables import write_stream_complete, read_stream

STREAMING_JOBS = {
    jobs.run_score_stream: ("new_exams", jobs.NEW_EXAM_SCHEMA, LINEAR_PREDICTIONS_SQL),
    jobs.run_daily_stream: (
        "new_exams",
        jobs.NEW_EXAM_SCHEMA,
        jobs_sql.DAILY_CLASSES_SQL,
    ),
    jobs.run_clean_stream: ("exams", jobs.EXAM_SCHEMA, jobs_sql.DISTINCT_LABELLED_SQL),
    jobs.run_confusion_stream: (
        "predictions",
        jobs.PREDICTION_SCHEMA,
        jobs_sql.CONFUSION_COUNTS_SQL,
    ),
}


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_writes_exactly_once_across_restarts_and_batch_replay(
    spark, hostile_dir, tmp_path, output, job
):
    table_name, schema, expected_sql = STREAMING_JOBS[job]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    model_args = [saved_linear(spark, hostile_dir)] if table_name == "new_exams" else []

    def run_stream():
        with spark_settings(
            spark,
            {
                "spark.sql.session.timeZone": "Asia/Tokyo",
                "spark.sql.shuffle.partitions": "2",
            },
        ):
            return job(read_stream(spark, str(input_dir), schema), output, *model_args)

    assert run_stream().count() == 0
    for part_file in Path(hostile_dir, f"{table_name}.parquet").iterdir():
        pq.write_table(pq.read_table(part_file), input_dir / part_file.name)
        run_stream()
    # Delete the last batch's commit file to simulate a crash after writing the output but before committing.
    for commit_file in Path(output.path("progress")).glob("*/commits/*2*"):
        commit_file.unlink()
    assert_same_rows(run_stream().toArrow(), run_sql(hostile_dir, expected_sql))


@pytest.mark.parametrize("job", [jobs.run_score_stream, jobs.run_daily_stream])
def test_missing_model_input_column_fails_before_stream_starts(
    spark, data_dir, tmp_path, output, job
):
    input_dir = tmp_path / "in box"
    exams = pq.read_table(f"{data_dir}/new_exams.parquet")
    input_dir.mkdir()
    pq.write_table(exams, input_dir / "a.parquet")
    pq.write_table(exams.drop_columns("astv"), input_dir / "b [2].parquet")
    with pytest.raises(MissingColumnsError, match="astv"):
        job(
            read_stream(spark, str(input_dir), jobs.NEW_EXAM_SCHEMA),
            output,
            saved_linear(spark, data_dir),
        )
    assert not Path(output.location).exists()


@pytest.mark.parametrize(
    ("job", "column"),
    [(jobs.run_score_stream, "astv"), (jobs.run_daily_stream, "recorded_at")],
)
def test_new_file_missing_required_column_fails_stream_until_fixed(
    spark, data_dir, tmp_path, output, job, column
):
    input_dir = tmp_path / "inbox"
    exams = pq.read_table(f"{data_dir}/new_exams.parquet")
    input_dir.mkdir()
    stream_df = read_stream(spark, str(input_dir), jobs.NEW_EXAM_SCHEMA)
    model = saved_linear(spark, data_dir)
    pq.write_table(exams.drop_columns(column), input_dir / "late.parquet")
    with pytest.raises(
        StreamingQueryException, match=f"column {column} is missing from .*late.parquet"
    ):
        job(stream_df, output, model)
    # No job reads this column, so it is optional.
    pq.write_table(exams.drop_columns("nzeros"), input_dir / "late.parquet")
    assert_same_rows(
        job(stream_df, output, model).toArrow(),
        run_sql(data_dir, STREAMING_JOBS[job][2]),
    )


def test_failed_batch_write_preserves_previous_totals(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def add_file_and_run_stream(file_name):
        pq.write_table(pa.table({"ward": [1, 1, 2]}), input_dir / file_name)
        totals_df = (
            read_stream(spark, str(input_dir), "ward long").groupBy("ward").count()
        )
        write_stream_complete(
            totals_df.selectExpr(
                "ward", "IF(count > 4, raise_error('full'), count) AS n"
            ),
            output,
            "totals",
        )

    add_file_and_run_stream("first.parquet")
    add_file_and_run_stream("second.parquet")
    with pytest.raises(StreamingQueryException):
        add_file_and_run_stream("third.parquet")
    assert rows(spark.read.parquet(output.path("totals")), "ward") == [(1, 4), (2, 2)]
