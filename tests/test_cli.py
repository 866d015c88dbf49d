"""End-to-end CLI tests, from raw input files to output on disk."""

import os
import subprocess
import sys
from pathlib import Path

import pandas as pd
import pytest

import tracegrade
from tests.support import load, macro_recall, read_csv_output
from tests.test_model_jobs import SMALL_CANDIDATE_MODELS
from tracegrade import cli
from tracegrade.exams import FEATURES, COLUMN_TO_HEADER
from tracegrade.functions.columns import MissingColumnsError
from tracegrade.plans.definitions import CANDIDATE_MODELS


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job, "--help"])
    assert "--output" in capsys.readouterr().out


def test_model_trained_from_csv_scores_in_separate_process(spark, data_dir, tmp_path):
    (tmp_path / "delivery").mkdir()
    for file_id, lines in (
        load(data_dir, "export_lines").sort_values("line_id").groupby("file_id")
    ):
        (tmp_path / "delivery" / f"{file_id}.csv").write_text(
            "\n".join(lines["line_text"].dropna())
        )
    cli.main(
        ["train", "--input", f"{tmp_path}/delivery", "--output", f"{tmp_path}/trained"]
    )

    args = [
        "--input",
        f"{data_dir}/exams.parquet",
        "--model",
        "trained/model",
        "--output",
        "scored",
    ]
    env = os.environ | {"PYTHONPATH": str(Path(tracegrade.__file__).parents[1])}
    command = [
        sys.executable,
        "-m",
        "tracegrade",
        "score",
        "--master",
        "local[2]",
        *args,
    ]
    subprocess.run(command, cwd=tmp_path, env=env, check=True, timeout=300)
    predictions = (
        load(tmp_path / "scored", "grades")
        .merge(load(data_dir, "exams"))
        .dropna(subset="predicted")
    )
    assert (
        macro_recall(*predictions.query("nsp > 0")[["nsp", "predicted"]].values.T)
        > 0.75
    )


def test_clean_for_export_accepts_csv_input(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        'LB,Remark,NSP\n120,"two\nlines",n\n?,fine,P\n140,fine,s\n'
    )
    cli.main(
        [
            "clean-for-export",
            "--input",
            f"{tmp_path}/sheet.csv",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    cleaned = pd.read_parquet(tmp_path / "out" / "clean_sheet.parquet").sort_values(
        "row_id"
    )
    assert cleaned.values.tolist() == [
        [0, 120, "two\nlines", "Normal"],
        [1, 130, "fine", "Pathologic"],
        [2, 140, "fine", "Suspect"],
    ]


def run(job, source, output, *options):
    cli.main([job, "--input", str(source), "--output", str(output), *map(str, options)])


def test_clean_define_evaluate_and_score_jobs_run_end_to_end(
    spark, data_dir, tmp_path, monkeypatch
):
    for name, model_factory in SMALL_CANDIDATE_MODELS.items():
        monkeypatch.setitem(CANDIDATE_MODELS, name, model_factory)
    table_path = tmp_path / "cleaned" / "training_table"
    run("clean-for-training", f"{data_dir}/export_lines.parquet", tmp_path / "cleaned")
    run("save-model-definitions", table_path, tmp_path / "defined")
    run(
        "evaluate-saved-models",
        table_path,
        tmp_path / "evaluated",
        "--definitions",
        tmp_path / "defined",
    )
    run(
        "score",
        f"{data_dir}/exams.parquet",
        tmp_path / "scored",
        "--model",
        tmp_path / "evaluated" / "best_model",
    )
    predictions = (
        load(tmp_path / "scored", "grades")
        .merge(load(data_dir, "exams"))
        .dropna(subset="predicted")
    )
    assert (
        macro_recall(*predictions.query("nsp > 0")[["nsp", "predicted"]].values.T)
        > 0.75
    )


def test_csv_scoring_reports_malformed_lines_and_raises_on_missing_columns(
    spark, data_dir, tmp_path, output
):
    input_dir = tmp_path / "delivery"
    model_args = ["--model", f"{data_dir}/saved_linear.parquet"]
    input_dir.mkdir()
    content = f'{",".join(map(COLUMN_TO_HEADER.get, FEATURES))}\n{",".join("1" * len(FEATURES))}\n"unclosed\n'
    (input_dir / "a.csv").write_text(content)
    run("score", input_dir, output.location, *model_args)
    assert load(output.location, "grades")["predicted"].notna().tolist() == [True]
    assert list(read_csv_output(output, "reports/malformed_lines")["line_text"]) == [
        '"unclosed'
    ]
    (input_dir / "b.csv").write_text(content.replace("ASTV", "other"))
    with pytest.raises(MissingColumnsError, match="astv"):
        run("score", input_dir, output.location, *model_args)
