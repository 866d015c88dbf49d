"""Union the rows of spreadsheets with different layouts into one table, matching columns by name."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, map_entries, struct, to_json
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tracegrade.functions.headers import normalize_headers
from tracegrade.runtime.bounds import collect_bounded
from tracegrade.runtime.shipping import ship_package
from tracegrade.runtime.storage import materialize

# Normalized column names never contain spaces, so this cannot collide with a sheet column.
ADDRESS_COL = "sheet address"

MAX_COLUMNS = 2_000

# Batch size is measured in cells, so wider tables pivot fewer rows at a time.
_CELLS_PER_BATCH = 250_000


def _normalize_layout(layout: str, width: int) -> dict[str, int]:
    """Map normalized names to column numbers for the first ``width`` columns of a JSON header layout.

    A column's name never depends on later columns.
    """
    headers = json.loads(layout)
    col_nos = range(1, width + 1)
    return dict(
        zip(
            normalize_headers(headers.get(str(col_no), "") for col_no in col_nos),
            col_nos,
        )
    )


def _scan_column_usage(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each batch, yield the columns of each layout and whether they contain any numeric or text values."""
    for batch in batches:
        usage = []
        for layout, layout_pdf in batch.groupby("layout"):
            numeric_cols, text_cols = (
                set(np.concatenate(layout_pdf[field].to_numpy()).tolist())
                for field in ("numbers", "texts")
            )
            columns = _normalize_layout(layout, layout_pdf["width"].max())
            usage += [
                (name, col_no, col_no in numeric_cols, col_no in text_cols)
                for name, col_no in columns.items()
            ]
        yield pd.DataFrame(usage, columns=["name", "col_no", "has_number", "has_text"])


def _infer_column_types(rows: DataFrame) -> dict[str, bool]:
    """Map each column name across all sheets to whether it holds only numbers, ordered by leftmost position."""
    populated_df = rows.selectExpr(
        "layout",
        "array_max(concat(map_keys(headers), map_keys(numbers), map_keys(texts))) AS width",
        "map_keys(numbers) AS numbers",
        "map_keys(texts) AS texts",
    )
    types_df = (
        populated_df.mapInPandas(
            _scan_column_usage,
            "name string, col_no int, has_number boolean, has_text boolean",
        )
        .groupBy("name")
        .agg(
            F.min("col_no").alias("first"),
            expr("any(has_number) AND NOT any(has_text)"),
        )
    )
    type_rows = collect_bounded(
        types_df.orderBy("first", "name"), MAX_COLUMNS, "column names"
    )
    return {name: is_numeric for name, _, is_numeric in type_rows}


def _format_decimals(numbers: pd.Series) -> pd.Series:
    formatted = {
        number: np.format_float_positional(number + 0.0, trim="-")
        for number in numbers.dropna().unique()
    }
    return numbers.map(formatted).astype("string")


def _pivot_cells(cells: pa.ListArray, col_nos: np.ndarray) -> np.ndarray:
    """Pivot rows of ``(col_no, value)`` entries into columns.

    ``col_nos`` holds the source column number for each row and output column, or 0 if the column is absent.
    """
    col_no, value = map(np.asarray, pc.list_flatten(cells).flatten())
    dense_matrix = np.full((len(cells), col_nos.shape[1] + 1), None, value.dtype)
    dense_matrix[pc.list_parent_indices(cells).to_numpy(), col_no] = value
    return np.take_along_axis(dense_matrix, col_nos, axis=1).T


def _pivot_batch(batch: pa.RecordBatch, kinds: Mapping[str, bool]) -> pa.RecordBatch:
    layouts = batch["layout"].dictionary_encode()
    # The output includes every sheet's columns, so its width is an upper bound on the width of any sheet.
    col_maps = (
        _normalize_layout(layout, len(kinds))
        for layout in layouts.dictionary.to_pylist()
    )
    col_nos = np.array(
        [[col_map.get(name, 0) for name in kinds] for col_map in col_maps]
    )[layouts.indices.to_numpy()]
    numbers = _pivot_cells(batch["numbers"], col_nos)
    texts = _pivot_cells(batch["texts"], col_nos)
    columns = {ADDRESS_COL: batch[ADDRESS_COL]}
    for (name, is_numeric), numeric_values, text_values in zip(
        kinds.items(), numbers, texts
    ):
        if is_numeric:
            columns[name] = pa.array(numeric_values, from_pandas=True)
        else:
            formatted = pa.array(
                _format_decimals(pd.Series(numeric_values)), pa.string()
            )
            columns[name] = pc.coalesce(pa.array(text_values, pa.string()), formatted)
    return pa.record_batch(columns)


def _stack_batches(
    batches: Iterator[pa.RecordBatch], kinds: Mapping[str, bool]
) -> Iterator[pa.RecordBatch]:
    rows_per_batch = _CELLS_PER_BATCH // (len(kinds) + 1)
    for batch in batches:
        for start in range(0, len(batch), rows_per_batch):
            yield _pivot_batch(batch.slice(start, rows_per_batch), kinds)


def stack_sheets(rows: DataFrame) -> DataFrame:
    """Union scanned sheet rows into a table with ``ADDRESS_COL`` and one column per distinct normalized header.

    Numeric-only columns are doubles. All others are strings, with numbers formatted as shortest plain decimals.
    Column names are resolved once per layout in each batch. Doing this in SQL would need a linear search of the
    row for every cell, and codegen would produce a method too large for the JVM to compile.
    """
    ship_package(rows.sparkSession)
    rows = rows.withColumn("layout", to_json("headers"))
    kinds = _infer_column_types(rows)
    cells_df = rows.select(
        struct("workbook_id", "sheet_row").alias(ADDRESS_COL),
        "layout",
        map_entries("numbers").alias("numbers"),
        map_entries("texts").alias("texts"),
    )
    fields = [
        StructField(name, DoubleType() if is_numeric else StringType())
        for name, is_numeric in kinds.items()
    ]
    schema = StructType([cells_df.schema[ADDRESS_COL], *fields])
    return materialize(
        cells_df.mapInArrow(partial(_stack_batches, kinds=kinds), schema), "stacked"
    )
