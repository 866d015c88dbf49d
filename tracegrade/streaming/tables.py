"""Streaming sources and sinks for Parquet tables."""

from __future__ import annotations

import re
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, input_file_name, lit, raise_error, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from tracegrade.functions.columns import column
from tracegrade.runtime.bounds import create_local_df
from tracegrade.runtime.parallel import run_concurrently
from tracegrade.runtime.storage import escape_glob, exists, is_file, replace_file
from tracegrade.sources.sinks import OutputDirectory

# Process a backlog in micro-batches of about this size to limit the work lost on failure.
_MAX_BYTES_PER_BATCH = 256 * 2**30

# Per-type defaults the reader uses when a file lacks a column. Unlike null, these values never occur in real data.
_MISSING_COLUMN_SENTINELS = {
    "double": "-1.234567890123E308D",
    "int": "-2147483641",
    "bigint": "-9223372036854775801L",
    "string": "'<column absent from the file>'",
    "timestamp": "TIMESTAMP '1601-02-03 04:05:06.789012Z'",
}


def read_stream(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream.

    A column missing from any existing file is dropped, so that a job that needs it fails before it starts instead
    of reading nulls. If a later file lacks a numeric, string or timestamp column that the job uses, its micro-batch
    fails with an error naming the column and file. To recover, replace the file with a complete one and restart.
    """
    static_df = spark.read.schema(schema).parquet(location)
    missing_columns = set()
    for file_columns in run_concurrently(
        spark,
        [partial(_read_column_names, spark, file) for file in static_df.inputFiles()],
    ):
        missing_columns |= {
            name for name in static_df.columns if name.lower() not in file_columns
        }
    if is_file(spark, location):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        location = f"{escape_glob(location[:-1])}[{location[-1]}]"
    sentinel_schema = StructType(
        [_with_missing_sentinel(field) for field in static_df.schema]
    )
    stream_df = (
        spark.readStream.schema(sentinel_schema)
        .option("maxBytesPerTrigger", _MAX_BYTES_PER_BATCH)
        .parquet(location)
    )
    return stream_df.select(
        [
            _require_column(field)
            for field in static_df.schema
            if field.name not in missing_columns
        ]
    )


def _with_missing_sentinel(field: StructField) -> StructField:
    sentinel = _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())
    return (
        StructField(field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel})
        if sentinel
        else field
    )


def _require_column(field: StructField) -> Column:
    """Guard the column to fail if a row's source file lacks it. An unused column is pruned along with its check."""
    value = column(field.name)
    if not (sentinel := _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())):
        return value
    # input_file_name() is nondeterministic, which stops Catalyst from inlining the check at every reference.
    error_message = concat(
        lit(f"The column {field.name} is missing from "), input_file_name()
    )
    return (
        when(value == expr(sentinel), raise_error(error_message))
        .otherwise(value)
        .alias(field.name)
    )


def _read_column_names(spark: SparkSession, file: str) -> set[str]:
    """Return the lowercase column names from a file's Parquet footer and partition directories."""
    path = unquote(file)
    return {
        name.lower()
        for name in [
            *spark.read.parquet(escape_glob(path)).columns,
            *re.findall(r"/([^/=]+)=", path),
        ]
    }


def write_stream_append(
    stream_df: DataFrame, output: OutputDirectory, name: str, follow: bool = False
) -> DataFrame:
    """Append each row to the table ``name`` exactly once, across restarts, and return that table.

    Stops after processing all available input unless ``follow`` is set.
    """
    writer = stream_df.writeStream.format("parquet").option("path", output.path(name))
    return _run_streaming_query(writer, stream_df.schema, output, name, follow)


def write_stream_complete(
    aggregated_df: DataFrame, output: OutputDirectory, name: str, follow: bool = False
) -> DataFrame:
    """Write a low-cardinality streaming aggregate to the table ``name`` in complete mode, and return that table.

    Each micro-batch writes the full result to a staging directory, then replaces the table's single file. Readers
    never see a partial write, even after a crash, no stale rows remain, and replaying a batch is idempotent.
    """
    staging_path = output.path(f"staging/{name}")

    def overwrite_table(batch_df: DataFrame, _: int) -> None:
        batch_df.repartition(1).write.mode("overwrite").parquet(staging_path)
        replace_file(
            output.spark,
            f"{escape_glob(staging_path)}/part-*",
            output.path(f"{name}/totals.parquet"),
        )

    return _run_streaming_query(
        aggregated_df.writeStream.outputMode("complete").foreachBatch(overwrite_table),
        aggregated_df.schema,
        output,
        name,
        follow,
    )


def _run_streaming_query(
    writer: DataStreamWriter,
    schema: StructType,
    output: OutputDirectory,
    name: str,
    follow: bool,
) -> DataFrame:
    writer = writer.option("checkpointLocation", output.path(f"progress/{name}"))
    (writer if follow else writer.trigger(availableNow=True)).start().awaitTermination()
    if not exists(output.spark, output.path(name)):
        return create_local_df(output.spark, [], schema)
    return output.spark.read.schema(schema).parquet(output.path(name))
