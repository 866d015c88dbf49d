"""Helpers for building inputs and comparing results."""

import contextlib
import io
import math
import uuid
import zipfile
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa


@contextlib.contextmanager
def spark_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def count_shuffle_records(spark, action: Callable) -> int:
    """Run ``action`` and return the number of shuffle records written by its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def run_queries_concurrently(spark, data_dir, queries) -> dict[Callable, Future]:
    """Return a future with each query's Arrow table or error. Small queries mostly wait, so threads are much faster."""
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in queries
        }


def run_sql(data_dir, statement) -> pa.Table:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(conn.sql(statement))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    column_order = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )

    def sort_key(row):
        values = (row[i] for i in column_order)
        return [
            (value is None, round(value, 7) if isinstance(value, float) else value)
            for value in values
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table, tolerance=1e-9):
    """Assert that column names, types and rows match, ignoring row order. NaN is never treated as null."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for name, a, b in zip(actual.schema.names, actual_row, expected_row):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_equal = (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if both_floats
                else a == b
            )
            assert is_equal, f"{name}: {a!r} != {b!r} in {actual_row[:4]}"


def make_df(spark, data, partitions=3):
    """Create a repartitioned DataFrame from a dict of columns or a pandas DataFrame, preserving NaN values."""
    columns = {name: pa.array(data[name], from_pandas=False) for name in data}
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def to_pandas(df, *sort_cols) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def rows(df, *sort_cols) -> list[tuple]:
    return [
        tuple(row) for row in (df.orderBy(*sort_cols) if sort_cols else df).collect()
    ]


def read_csv_output(output, name, **options) -> pd.DataFrame:
    """Read a job's CSV part files with pandas, as an external consumer would."""
    parts = [
        pd.read_csv(part, **options)
        for part in sorted(Path(output.path(name)).glob("*.csv"))
    ]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def load(data_dir, name) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def macro_recall(y_true, y_pred) -> float:
    return float(
        pd.Series(np.asarray(y_true) == np.asarray(y_pred))
        .groupby(np.asarray(y_true))
        .mean()
        .mean()
    )


def make_blobs(sizes=(300, 90, 50), width=4, seed=0, spread=1.0) -> pd.DataFrame:
    """Generate overlapping Gaussian classes 1, 2, ... with features ``x0``, ``x1``, ... rounded to produce ties."""
    rng = np.random.default_rng(seed)
    labels = np.repeat(np.arange(1, len(sizes) + 1), sizes)
    features = (
        rng.normal(0, spread, (len(labels), width))
        + 2.5 * np.eye(width)[(labels - 1) % width]
    )
    pdf = pd.DataFrame(features.round(1), columns=[f"x{i}" for i in range(width)])
    return pdf.assign(label=labels, row_id=rng.permutation(len(labels)) * 7)


_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def _relationships_xml(*rels) -> str:
    items = "".join(
        f'<Relationship Id="{id_}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
        for id_, kind, target in rels
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{items}</Relationships>'


def _sheet_xml(sheet_rows) -> str:
    def render_cell(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_no}">{"".join(render_cell(f"{chr(65 + i)}{row_no}", value) for i, value in enumerate(row))}</row>'
        for row_no, row in enumerate(sheet_rows, 1)
    )


def build_xlsx(sheets: dict, shared_strings: str = "") -> bytes:
    """Build an ``.xlsx`` file from sheets given as row lists or raw XML. Parts are numbered in reverse tab order."""
    buffer = io.BytesIO()
    parts = {name: len(sheets) - i for i, name in enumerate(sheets)}
    tabs = "".join(
        f'<sheet name="{name}" sheetId="{part}" r:id="s{part}"/>'
        for name, part in parts.items()
    )
    rels = [
        (f"s{part}", "worksheet", f"worksheets/sheet{part}.xml")
        for part in parts.values()
    ]
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels",
            _relationships_xml(("w", "officeDocument", "xl/workbook.xml")),
        )
        workbook = f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{tabs}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            _relationships_xml(*rels, ("t", "sharedStrings", "/xl/strings.xml")),
        )
        archive.writestr(
            "xl/strings.xml", f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>"
        )
        for name, content in sheets.items():
            body = content if isinstance(content, str) else _sheet_xml(content)
            sheet = f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{body}</sheetData></worksheet>"
            archive.writestr(f"xl/worksheets/sheet{parts[name]}.xml", sheet)
    return buffer.getvalue()
