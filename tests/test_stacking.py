"""Tests for unioning sheets with different layouts into one table."""

import pytest

from tests.support import rows, spark_settings
from tracegrade.operators import stacking
from tracegrade.operators.stacking import ADDRESS_COL, stack_sheets
from tracegrade.runtime.bounds import TooLargeError
from tracegrade.runtime.storage import materialize

SCANNED_SCHEMA = "workbook_id long, sheet_row int, headers map<int, string>, numbers map<int, double>, texts map<int, string>"

# Synthetic edge cases: messy headers, two files sharing an ID, a file with no ID or headers, and a duplicate row.
EDGE_CASE_ROWS = [
    (1, 3, {1: "LB", 2: '"lb"\\\0', 3: "aligned"}, {1: 120.0, 2: 1.0}, {}),
    (1, 4, {1: "LB", 2: '"lb"\\\0', 3: "aligned"}, {1: 0.5, 5: 7.0}, {}),
    (1, 5, {1: "Numbers\n😀", 2: " lb "}, {1: 2.0}, {2: "high"}),
    (None, 6, {}, {2: 9.0}, {}),
    (None, 6, {}, {2: 9.0}, {}),
]


@pytest.mark.parametrize("batch_rows", ["1", "100"])
def test_aligns_columns_by_name_regardless_of_batch_size(spark, batch_rows):
    with spark_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        stacked_df = stack_sheets(
            spark.createDataFrame(EDGE_CASE_ROWS, SCANNED_SCHEMA).coalesce(1)
        )
    columns = zip(*rows(stacked_df, f"`{ADDRESS_COL}`.sheet_row"))
    assert [
        (*field, list(values)) for field, values in zip(stacked_df.dtypes, columns)
    ] == [
        (
            ADDRESS_COL,
            "struct<workbook_id:bigint,sheet_row:int>",
            [row[:2] for row in EDGE_CASE_ROWS],
        ),
        ("lb", "string", ["120", "0.5", "high", None, None]),
        ("numbers_", "double", [None, None, 2, None, None]),
        ("unnamed_0", "string", [None] * 5),
        ("lb_2", "double", [1, None, None, None, None]),
        ("unnamed_1", "double", [None, None, None, 9, 9]),
        ("aligned", "string", [None] * 5),
        ("unnamed_3", "string", [None] * 5),
        ("unnamed_4", "double", [None, 7, None, None, None]),
    ]


def test_preserves_row_alignment_in_wide_table_with_many_layouts(spark):
    input_rows = [
        (
            file_id,
            3,
            {1: f"c{file_id % 600}", 2: "note"},
            {1: float(file_id)},
            {2: f"n{file_id}"},
        )
        for file_id in range(1000)
    ]
    stacked_rows = (
        stack_sheets(spark.createDataFrame(input_rows, SCANNED_SCHEMA).coalesce(1))
        .toArrow()
        .to_pylist()
    )
    assert len(stacked_rows) == len(input_rows)
    for row in stacked_rows:
        file_id = row.pop(ADDRESS_COL)["workbook_id"]
        non_null_cells = {name: cell for name, cell in row.items() if cell is not None}
        assert non_null_cells == {f"c{file_id % 600}": file_id, "note": f"n{file_id}"}


def test_empty_input_returns_only_address_column(spark):
    stacked_df = stack_sheets(spark.createDataFrame([], SCANNED_SCHEMA))
    assert (stacked_df.columns, stacked_df.count()) == ([ADDRESS_COL], 0)


def test_raises_when_column_limit_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(stacking, "MAX_COLUMNS", 7)
    with pytest.raises(TooLargeError, match="column names"):
        stack_sheets(spark.createDataFrame(EDGE_CASE_ROWS, SCANNED_SCHEMA))


def test_materializes_once_without_per_row_name_lookups(spark, monkeypatch, capsys):
    materialized_dfs = []

    def materialize_spy(df, name):
        materialized_dfs.append(df)
        return materialize(df, name)

    monkeypatch.setattr(stacking, "materialize", materialize_spy)
    stack_sheets(spark.createDataFrame(EDGE_CASE_ROWS, SCANNED_SCHEMA))
    materialized_dfs[-1].explain("formatted")
    assert (
        len(materialized_dfs) == 1 and "array_position" not in capsys.readouterr().out
    )
