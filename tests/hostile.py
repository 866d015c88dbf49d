"""Build a deliberately corrupted copy of the sample tables. All injected values are synthetic test data."""

import math
import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "  ",
    "\t",
    "\xa0N ",
    "N/A",
    "na",
    "1\n",
    "1.",
    "-0",
    "1e999",
    "é",
    "é",
    'a,"b"\\',
]

MALFORMED_CSV_FILES = [
    [None, "", "﻿b,e,NSP,B,b", "0,601,2,1,9", "0,600,1", '"0","700","NA",,', " "],
    ["b,e,NSP", "1,2,3,4", 'x"y,1', '"open,1'],
    ['b,"e,NSP', "0,900,1"],
    ['"""Q""", Heart-Rate (bpm),,é,ü,b,B,b_2,b,a/ -b', "1,2,3"],
    ["Label,CLASS,Class,x", "1,2,3,4"],
    ["x,target,NSP,target"],
    ["x,y", *[f"{value},{value}" for value in range(6)]],
    [
        "x,y",
        *[f"0,{value}" for value in ("1", "1.0", " 1", "2", '"3"', "3", "NA", "")],
        "7",
        "0,8,9",
    ],
    ["\ufeff", "1"],
    [None],
]


def _write_shuffled_parts(
    rows: list[dict], schema: pa.Schema, path: Path, rng: random.Random
) -> None:
    rng.shuffle(rows)
    path.mkdir()
    for part in range(3):
        pq.write_table(
            pa.Table.from_pylist(rows[part::3], schema), path / f"part-{part}.parquet"
        )


def _corrupt_measurements(rows: list[dict], rng: random.Random) -> list[dict]:
    double_columns = [
        name
        for name in rows[0]
        if any(isinstance(row[name], float) for row in rows[:50])
    ]
    for row in rng.sample(rows, len(rows) // 3):
        row[rng.choice(double_columns)] = rng.choice(
            [None, math.nan, -0.0, 7.0, -900.25]
        )
    for row in rng.sample(rows, 40):
        row["file_name"] = rng.choice(EDGE_CASE_STRINGS)
    for row in rows:
        row["nzeros"] = None if row["row_id"] % 97 else row["nzeros"]
    return rows


def _corrupt_exams(rows: list[dict], rng: random.Random) -> list[dict]:
    rows = _corrupt_measurements(rows, rng)
    hot_key_row = next(
        row
        for row in rows[200:]
        if row["nsp"] == 2 and row["t_end"] - row["t_begin"] > 600
    )
    for _ in range(len(rows) // 2):
        rows.append(
            hot_key_row
            | {"dr": rng.choice([0.0, -0.0]), "nzeros": rng.choice([None, math.nan])}
        )
    rows += [dict.fromkeys(hot_key_row) for _ in range(5)]
    return [
        row | {"row_id": row_id}
        for row, row_id in zip(rows, rng.sample(range(-(10**15), 10**15), len(rows)))
    ]


def _corrupt_ward_sheet(rows: list[dict], rng: random.Random) -> list[dict]:
    columns = [name for name in rows[0] if name not in ("row_id", "unnamed_1")]
    for row in rows:
        row.update(
            {name: rng.choice(EDGE_CASE_STRINGS) for name in rng.sample(columns, 3)}
        )
    for row, label in zip(rows, EDGE_CASE_STRINGS):
        row["nsp"] = label
    return rows + [row | {"row_id": -row["row_id"]} for row in rows[:30]]


def _corrupt_export_lines(rows: list[dict], _: random.Random) -> list[dict]:
    lines = [
        (-file_no, text)
        for file_no, file_lines in enumerate(MALFORMED_CSV_FILES, 1)
        for text in file_lines
    ]
    return rows + [
        {"line_id": 10**6 + 5000 * index, "file_id": file_id, "line_text": text}
        for index, (file_id, text) in enumerate(lines)
    ]


def _duplicate_predictions(rows: list[dict], rng: random.Random) -> list[dict]:
    invalid_probabilities = [None, [], [0.8], [math.nan] * 3, [None, 0.8, 0.9]]
    for row in rows:
        if row["case_id"] % 4 == 0:
            row["probs"] = invalid_probabilities[row["fit_id"] % 5]
        if (row["case_id"] + row["fit_id"]) % 9 == 0:
            row["y_pred"] = None
    return rows + rng.sample(rows, 200) + [rows[0]] * 600


def write_adversarial_tables(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(7)
    transforms = {
        "exams": _corrupt_exams,
        "new_exams": _corrupt_measurements,
        "ward_sheet": _corrupt_ward_sheet,
        "export_lines": _corrupt_export_lines,
        "predictions": _duplicate_predictions,
    }
    for name, transform in transforms.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        _write_shuffled_parts(
            transform(table.to_pylist(), rng),
            table.schema,
            target_dir / f"{name}.parquet",
            rng,
        )
    for name in ("workbooks", "model_fits", "saved_linear", "saved_forest"):
        shutil.copyfile(source_dir / f"{name}.parquet", target_dir / f"{name}.parquet")
