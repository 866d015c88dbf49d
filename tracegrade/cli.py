"""Run a job from the command line: ``python -m tracegrade JOB --input PATH --output FOLDER``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tracegrade.plans import (
    cleaning_jobs,
    comparison,
    deployment,
    evaluation,
    explanation,
    ingest,
    mixed_inputs,
    preprocessing,
    profiling,
    sampling,
    scoring,
    training,
    tuning,
    workbook_jobs,
)
from tracegrade.plans.definitions import CANDIDATE_MODELS
from tracegrade.runtime.session import build_session
from tracegrade.sources.delimited import read_lines
from tracegrade.sources.sinks import OutputDirectory
from tracegrade.sources.workbooks import read_workbooks
from tracegrade.streaming import jobs as streams
from tracegrade.streaming.tables import read_stream


class _ReadRequest(NamedTuple):
    """Reader arguments: the Spark session, input path, output directory for reports and resolved job options."""

    spark: SparkSession
    location: str
    output: OutputDirectory
    options: dict[str, Any]


Reader = Callable[[_ReadRequest], DataFrame]


def _read_parquet(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(location)


def _make_reader(read_fn: Callable[..., DataFrame], *args: Any) -> Reader:
    return lambda request: read_fn(request.spark, request.location, *args)


def _with_parquet_support(raw_reader: Reader) -> Reader:
    """Return a reader that loads ``.parquet`` paths as Parquet and delegates all others to ``raw_reader``."""
    return lambda request: (
        _make_reader(_read_parquet)
        if request.location.rstrip("/").endswith(".parquet")
        else raw_reader
    )(request)


def _read_exam_files(request: _ReadRequest) -> DataFrame:
    required_columns = (
        scoring.get_input_columns(request.options["model"])
        if "model" in request.options
        else []
    )
    return ingest.read_exam_files(request.location, request.output, required_columns)


def _make_stream_reader(schema: Any) -> Reader:
    return _make_reader(read_stream, schema)


class _Option(NamedTuple):
    """A CLI option: its flag, target job parameter, argparse settings and a resolver for the parsed value."""

    flag: str
    parameter: str
    spec: dict[str, Any]
    resolve: Callable[[SparkSession, Any], Any] = lambda _, value: value


class _Job(NamedTuple):
    """A job's entry point, input reader and options, plus an output name if the job does not write its own result."""

    run: Callable[..., DataFrame | str]
    read: Reader
    options: Sequence[_Option] = ()
    stored_as: str | None = None


def _sheet_options(sheet: int, header_row: int) -> list[_Option]:
    sheet_spec = {
        "default": str(sheet),
        "help": "the tab's name, or its position from 1",
    }
    return [
        _Option(
            "--sheet",
            "sheet",
            sheet_spec,
            lambda _, text: int(text) if text.isdecimal() else text,
        ),
        _Option("--header-row", "header_row", {"type": int, "default": header_row}),
        _Option(
            "--fallback-row",
            "fallback_row",
            {"type": int, "help": "used where the header row has no text"},
        ),
    ]


_MODEL_OPTION = _Option(
    "--model",
    "model",
    {"required": True, "help": "a saved model or model table"},
    scoring.load_model,
)
_FITS_OPTION = _Option(
    "--fits",
    "fits",
    {"required": True, "help": "the table of model fits"},
    _read_parquet,
)
_DEFINITIONS_OPTION = _Option(
    "--definitions",
    "definitions_dir",
    {"required": True, "help": "the saved definitions"},
)
_FOLLOW_OPTION = _Option(
    "--follow", "follow", {"action": "store_true", "help": "keep waiting for new files"}
)
_NEW_EXAMS_OPTION = _Option(
    "--new-exams",
    "new_exams",
    {"required": True, "help": "the table of exams to grade"},
    _read_parquet,
)
_CLASSIFIER_OPTION = _Option(
    "--classifier",
    "classifier",
    {"choices": list(CANDIDATE_MODELS), "default": "logreg"},
    lambda _, name: CANDIDATE_MODELS[name](),
)
_SEGMENT_SHEET_OPTIONS = _sheet_options(ingest.SEGMENT_SHEET, ingest.SEGMENT_HEADER_ROW)
_FEATURE_SHEET_OPTIONS = _sheet_options(
    workbook_jobs.FEATURE_SHEET, workbook_jobs.FEATURE_HEADER_ROW
)

_LINES_READER = _with_parquet_support(_make_reader(read_lines))
_WORKBOOKS_READER = _with_parquet_support(_make_reader(read_workbooks))
_EXAMS_READER = _with_parquet_support(_read_exam_files)
_SHEET_TEXT_READER = _with_parquet_support(_make_reader(ingest.read_sheet_file))

JOBS = {
    "csv-scan": _Job(ingest.run_csv_scan, _LINES_READER, stored_as="exams"),
    "workbook-scan": _Job(
        ingest.run_workbook_scan,
        _WORKBOOKS_READER,
        _SEGMENT_SHEET_OPTIONS,
        stored_as="cells",
    ),
    "clean-for-training": _Job(cleaning_jobs.run_clean_for_training, _LINES_READER),
    "clean-complete-cases": _Job(
        cleaning_jobs.run_clean_complete_cases,
        _EXAMS_READER,
        stored_as="complete_cases",
    ),
    "clean-labelled-distinct": _Job(
        cleaning_jobs.run_clean_labelled_distinct, _EXAMS_READER
    ),
    "clean-for-export": _Job(cleaning_jobs.run_clean_for_export, _SHEET_TEXT_READER),
    "clean-leak-free": _Job(workbook_jobs.run_clean_leak_free, _WORKBOOKS_READER),
    "workbook-fill-encode": _Job(
        workbook_jobs.run_workbook_fill_encode, _WORKBOOKS_READER
    ),
    "clean-workbook-folder": _Job(
        workbook_jobs.run_clean_workbook_folder,
        _WORKBOOKS_READER,
        _FEATURE_SHEET_OPTIONS,
    ),
    "exploration-report": _Job(profiling.run_exploration_report, _EXAMS_READER),
    "label-encode": _Job(sampling.run_label_encode, _EXAMS_READER, stored_as="encoded"),
    "preprocess-bundle": _Job(
        preprocessing.run_preprocess_bundle,
        _SHEET_TEXT_READER,
        stored_as="preprocessed",
    ),
    "train": _Job(training.run_train, _EXAMS_READER, [_CLASSIFIER_OPTION]),
    "cross-validate": _Job(
        training.run_cross_validate, _EXAMS_READER, [_CLASSIFIER_OPTION]
    ),
    "logreg-ovr": _Job(training.run_logreg_ovr, _EXAMS_READER, stored_as="predictions"),
    "power-logreg-holdout": _Job(training.run_power_logreg_holdout, _EXAMS_READER),
    "balanced-ovr-confidence": _Job(
        training.run_balanced_ovr_confidence, _EXAMS_READER, stored_as="confidence"
    ),
    "raw-to-best-model": _Job(comparison.run_raw_to_best_model, _LINES_READER),
    "save-model-definitions": _Job(
        comparison.run_save_model_definitions, _EXAMS_READER
    ),
    "evaluate-saved-models": _Job(
        comparison.run_evaluate_saved_models, _EXAMS_READER, [_DEFINITIONS_OPTION]
    ),
    "smote-model-comparison": _Job(
        comparison.run_smote_model_comparison, _WORKBOOKS_READER, stored_as="scores"
    ),
    "grid-search-full": _Job(tuning.run_grid_search_full, _EXAMS_READER),
    "grid-search-grouped": _Job(tuning.run_grid_search_grouped, _EXAMS_READER),
    "mixed-input-classifier": _Job(
        mixed_inputs.run_mixed_input_classifier,
        _SHEET_TEXT_READER,
        [_CLASSIFIER_OPTION],
    ),
    "mixed-input-search": _Job(mixed_inputs.run_mixed_input_search, _SHEET_TEXT_READER),
    "trained-forest-attributions": _Job(
        explanation.run_trained_forest_attributions, _EXAMS_READER
    ),
    "explain-forest": _Job(
        explanation.run_explain_forest, _EXAMS_READER, [_MODEL_OPTION]
    ),
    "cleaned-table-to-grades": _Job(
        deployment.run_cleaned_table_to_grades, _LINES_READER, [_NEW_EXAMS_OPTION]
    ),
    "delivery-check": _Job(
        deployment.run_delivery_check, _LINES_READER, [_MODEL_OPTION]
    ),
    "score": _Job(scoring.run_score_exams, _EXAMS_READER, [_MODEL_OPTION]),
    "prediction-comparison": _Job(
        evaluation.run_prediction_comparison,
        _make_reader(_read_parquet),
        [_FITS_OPTION],
    ),
    "model-leaderboard": _Job(
        evaluation.run_model_leaderboard, _make_reader(_read_parquet), [_FITS_OPTION]
    ),
    "stream-score": _Job(
        streams.run_score_stream,
        _make_stream_reader(streams.NEW_EXAM_SCHEMA),
        [_MODEL_OPTION, _FOLLOW_OPTION],
    ),
    "stream-daily-classes": _Job(
        streams.run_daily_stream,
        _make_stream_reader(streams.NEW_EXAM_SCHEMA),
        [_MODEL_OPTION, _FOLLOW_OPTION],
    ),
    "stream-clean-distinct": _Job(
        streams.run_clean_stream,
        _make_stream_reader(streams.EXAM_SCHEMA),
        [_FOLLOW_OPTION],
    ),
    "stream-confusion-counts": _Job(
        streams.run_confusion_stream,
        _make_stream_reader(streams.PREDICTION_SCHEMA),
        [_FOLLOW_OPTION],
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tracegrade", description="Clean, profile and grade exams on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        summary = job.run.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--input",
            required=True,
            help="a *.parquet table, or raw CSV or .xlsx files",
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for tables, reports and models"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for option in job.options:
            subparser.add_argument(option.flag, dest=option.parameter, **option.spec)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line and print a preview of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tracegrade").setLevel(logging.INFO)
    job = JOBS[args.job]
    spark = SparkSession.getActiveSession() or build_session(args.master)
    output = OutputDirectory(spark, args.output)
    job_options = {
        option.parameter: option.resolve(spark, getattr(args, option.parameter))
        for option in job.options
    }
    result = job.run(
        job.read(_ReadRequest(spark, args.input, output, job_options)),
        output=output,
        **job_options,
    )
    if job.stored_as:
        result = output.write_parquet(f"{job.stored_as}.parquet", result)
    if isinstance(result, DataFrame):
        result.show(truncate=80)
    else:
        print(result)
