"""Read WARC (web archive) files into records and parse the records into columns."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    decode,
    get,
    instr,
    length,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

from tracegrade.llm.words import Batches
from tracegrade.runtime.shipping import ship_package

_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_RECORDS_PER_BATCH = 64
_MAX_RECORD_BYTES = 2**31 - 2**10
_RECORD_SCHEMA = "file string, record binary, error string"

FileOpener = Callable[[str], BinaryIO]


def open_with_arrow(location: str) -> BinaryIO:
    """Open a Spark-style file URI with Arrow's local, S3, GCS or HDFS file system."""
    filesystem, path = FileSystem.from_uri(
        quote(re.sub(r"^s3a:", "s3:", location), safe="/:@")
    )
    return filesystem.open_input_stream(path, compression=None)


def read_records(
    spark: SparkSession,
    path: str,
    stream_above: int = 64 * 2**20,
    open_file: FileOpener = open_with_arrow,
) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path``, one row per record: ``file``, ``record`` and ``error``.

    A corrupt file yields the records before the corruption, followed by one row with a null record and the error.

    Spark's ``binaryFile`` source only loads whole files, so files larger than ``stream_above`` bytes are opened with
    ``open_file`` and streamed record by record. Memory usage then depends on record size rather than file size.
    """
    ship_package(spark)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    is_large = col("length") > stream_above
    loaded = (
        files.filter(~is_large)
        .select("path", "content")
        .mapInArrow(_split_loaded_files, _RECORD_SCHEMA)
    )
    streamed = (
        files.filter(is_large)
        .select("path")
        .mapInArrow(partial(_split_streamed_files, open_file=open_file), _RECORD_SCHEMA)
    )
    return loaded.unionByName(streamed)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each binary ``record`` into ``record_id``, ``warc_type``, ``profile``, ``url``, ``captured_at``, the HTTP
    ``status``, the HTTP ``headers`` as ordered ``(name, value)`` pairs with lowercase names, and the ``payload``.

    Fields missing from a null or malformed record are null (an empty array for headers). Other columns are ignored.
    """
    text = col("record").cast("string")
    warc_header, both_headers = (
        substring_index(text, _BLANK_LINE, count) for count in (1, 2)
    )
    block_start = octet_length(warc_header) + len(_BLANK_LINE)
    # Latin-1 decodes each byte to one character, so the string length equals the byte length in the record.
    http_header = decode(
        substr(both_headers.cast("binary"), block_start + 1), "ISO-8859-1"
    )
    parts = records.select(
        "record",
        _unfold_headers(make_valid_utf8(warc_header)).alias("warc_head"),
        block_start.alias("block_start"),
        http_header.alias("http_head"),
    ).withColumn(
        "status",
        regexp_extract("http_head", r"^HTTP/[\d.]++ (\d{3})\b", 1).try_cast("int"),
    )

    def get_warc_field(name: str) -> Column:
        return nullif(
            rtrim(regexp_extract("warc_head", rf"\n(?i){name}:[ \t]*+([^\r]*+)", 1)),
            lit(""),
        )

    http_header = when(col("status").isNotNull(), col("http_head"))
    header_size = coalesce(length(http_header) + len(_BLANK_LINE), lit(0))
    payload_size = (
        get_warc_field("Content-Length").try_cast("int").cast("long") - header_size
    )
    return parts.select(
        get_warc_field("WARC-Record-ID").alias("record_id"),
        lower(get_warc_field("WARC-Type")).alias("warc_type"),
        get_warc_field("WARC-Profile").alias("profile"),
        get_warc_field("WARC-Target-URI").alias("url"),
        get_warc_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        "status",
        coalesce(_parse_header_fields(http_header), array()).alias("headers"),
        substring(
            "record", col("block_start") + header_size + 1, payload_size.try_cast("int")
        ).alias("payload"),
    )


def get_header(headers: Column, name: str) -> Column:
    """Return the first value of the header ``name`` (given in lowercase), or null if it is absent."""
    return get(F.filter(headers, lambda field: field["name"] == name), 0)["value"]


def _unfold_headers(header_text: Column) -> Column:
    return regexp_replace(header_text, r"\r\n[ \t]++", " ")


def _parse_header_fields(header_text: Column) -> Column:
    """Parse the ``name: value`` lines after the status line, unfolding continuation lines."""
    lines = split(_unfold_headers(header_text), "\r\n")

    def parse_field(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(
            lower(trim(substring_index(line, ":", 1))).alias("name"),
            value.alias("value"),
        )

    return transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_field,
    )


def _split_loaded_files(batches: Batches) -> Batches:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            yield from _split_file(path, pa.BufferReader(content.as_buffer()))


def _split_streamed_files(batches: Batches, open_file: FileOpener) -> Batches:
    for batch in batches:
        for path in batch["path"].to_pylist():
            yield from _split_file(path, open_file(path))


def _split_file(path: str, file: BinaryIO) -> Batches:
    schema = pa.schema(
        {"file": pa.string(), "record": pa.binary(), "error": pa.string()}
    )
    with io.BufferedReader(file, 2**20) as buffered:
        for rows in batched(_iter_records(buffered), _RECORDS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(
                [{"file": path} | row for row in rows], schema
            )


def _iter_records(file: io.BufferedReader) -> Iterator[dict]:
    stream = gzip.open(file) if file.peek(2).startswith(b"\x1f\x8b") else file
    try:
        for line in stream:
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError("a record does not begin with a WARC version")
            lines = [line]
            while lines[-1].strip():
                lines.append(stream.readline())
            header = b"".join(lines)
            if not (length_match := _CONTENT_LENGTH.search(header)):
                raise ValueError("a record has no Content-Length")
            if len(header) + int(length_match[1]) > _MAX_RECORD_BYTES:
                raise ValueError("a record is longer than a row can be")
            if len(block := stream.read(int(length_match[1]))) < int(length_match[1]):
                raise ValueError("the last record is cut short")
            yield {"record": header + block}
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"error": str(error)}
