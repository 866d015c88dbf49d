"""Run pipeline stages sequentially, with each stage reading the previous stage's Parquet output."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from tracegrade.runtime.storage import (
    ScratchScope,
    escape_glob,
    get_file_system,
    materialize,
    short_lived_tables,
)

log = logging.getLogger(__name__)

Stages = Sequence[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]]


def run_stages(docs: DataFrame, stages: Stages, data_dir: str) -> DataFrame:
    """Run the stages, materializing each output in shared storage. The final output lasts until the application ends.

    Once a stage's output is written, its intermediate tables and the previous stage's output are released, so at most
    two outputs are stored at a time regardless of the number of stages.
    """
    spark = docs.sparkSession
    previous_scope = ScratchScope(spark)
    for name, stage in stages:
        temp_scope = ScratchScope(spark)
        output_scope = ScratchScope(spark)
        try:
            with temp_scope.collecting():
                result = stage(spark, docs, data_dir)
            with output_scope.collecting():
                docs = materialize(result, name)
        finally:
            temp_scope.release()
            previous_scope.release()
        previous_scope = output_scope
    return docs


def resume_stages(
    docs: DataFrame, stages: Stages, data_dir: str, checkpoint_dir: str, version: str
) -> DataFrame:
    """Run the stages, checkpointing their outputs under ``checkpoint_dir`` and skipping those already completed.

    Each output is stored in ``<stage>/<input>/<attempt>``, where the input is ``version`` for the first stage and the
    previous stage's attempt id otherwise. It is reused only if it has a ``_SUCCESS`` marker. A new ``version`` or a
    rerun stage forces all downstream stages to rerun. Nothing in ``checkpoint_dir`` is overwritten or deleted.
    """
    spark = docs.sparkSession
    for name, stage in stages:
        attempts_dir = f"{checkpoint_dir.rstrip('/')}/{name}/{version}"
        if not (version := _find_completed_attempt(spark, attempts_dir)):
            version = uuid.uuid4().hex[:12]
            with short_lived_tables(spark):
                stage(spark, docs, data_dir).write.parquet(f"{attempts_dir}/{version}")
        log.info("The result of %s is in %s/%s", name, attempts_dir, version)
        docs = spark.read.parquet(escape_glob(f"{attempts_dir}/{version}"))
    return docs


def fingerprint_tables(tables: Sequence[DataFrame]) -> str:
    """Return a hash that changes whenever a non-empty data file of these tables is added, removed or rewritten."""
    metadata_cols = [
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    ]
    file_hashes = reduce(
        DataFrame.union,
        [table.select(xxhash64(*metadata_cols).alias("file")) for table in tables],
    )
    return (
        f"{(file_hashes.distinct().agg(bit_xor('file')).first()[0] or 0) % 2**64:016x}"
    )


def _find_completed_attempt(spark: SparkSession, attempts_dir: str) -> str | None:
    fs, marker_glob = get_file_system(spark, f"{escape_glob(attempts_dir)}/*/_SUCCESS")
    return min(
        (
            marker.getPath().getParent().getName()
            for marker in fs.globStatus(marker_glob) or []
        ),
        default=None,
    )
