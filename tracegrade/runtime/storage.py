"""Persist intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import gc
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

_scratch_dirs: WeakKeyDictionary[SparkContext, dict[str, str]] = WeakKeyDictionary()
_lock = threading.RLock()
_active_scratch_scopes: ContextVar[tuple[ScratchScope, ...]] = ContextVar(
    "collectors", default=()
)


def get_file_system(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = get_file_system(spark, location)
    return fs.isFile(path)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = get_file_system(spark, location)
    return fs.exists(path)


def replace_file(spark: SparkSession, source_glob: str, destination: str) -> None:
    """Move the single file matching ``source_glob`` to ``destination``, overwriting it atomically where supported."""
    fs, target = get_file_system(spark, destination)
    (source,) = [
        status.getPath()
        for status in fs.globStatus(get_file_system(spark, source_glob)[1])
    ]
    fs.mkdirs(target.getParent())
    hadoop = spark._jvm.org.apache.hadoop.fs
    # On the local file system, only the raw rename is atomic. It skips the checksum file, which cannot move in the same step.
    if fs.getUri().getScheme() != "file" or not fs.getRawFileSystem().rename(
        source, target
    ):
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            source, target, options
        )


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tracegrade-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    with _lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        app_dirs = _scratch_dirs.setdefault(spark.sparkContext, {})
        if checkpoint_dir not in app_dirs:
            app_dirs[checkpoint_dir] = f"{checkpoint_dir}/tracegrade-{uuid.uuid4().hex}"
            fs, path = get_file_system(spark, app_dirs[checkpoint_dir])
            fs.mkdirs(path)
            fs.deleteOnExit(path)
    return f"{app_dirs[checkpoint_dir]}/{uuid.uuid4().hex[:12]}-{name}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage and preserving its partitions. Best for narrow aggregates."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` to Parquet and read it back. Best for wide tables that benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, name)
    for scope in _active_scratch_scopes.get():
        scope._paths.append(path)
    # By default the writer buffers 100 rows before checking the page size, and some tables contain very large values.
    df.write.option("parquet.page.size.row.check.min", 1).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_unused_broadcasts(spark: SparkSession) -> None:
    """Trigger driver garbage collection so Spark cleans up the broadcasts and shuffle files of finished queries."""
    gc.collect()
    spark._jvm.System.gc()


def release_native_memory(spark: SparkSession) -> None:
    """Release unused off-heap memory held by the driver's allocators to the operating system.

    This memory accumulates over hundreds of queries and counts against the driver's container memory limit.
    """
    pa.default_memory_pool().release_unused()
    jvm = spark._jvm
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Py4J can only resolve the method through the public interface.
    methods = jvm.java.lang.Class.forName(
        "javax.management.MBeanServerConnection"
    ).getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Not every JVM supports this command.
    with suppress(Py4JJavaError):
        invoke_method.invoke(mbean_server, arguments)


class ScratchScope:
    """Tracks the tables that :func:`materialize` writes for a unit of work so they can be deleted early."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._paths: list[str] = []

    @contextmanager
    def collecting(self) -> Iterator[None]:
        """Track tables materialized in this context, including those written by concurrent actions it starts."""
        token = _active_scratch_scopes.set((*_active_scratch_scopes.get(), self))
        try:
            yield
        finally:
            _active_scratch_scopes.reset(token)

    def release(self) -> None:
        while self._paths:
            fs, path = get_file_system(self._spark, self._paths.pop())
            fs.delete(path, True)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote in this context. They must not be read afterwards."""
    scope = ScratchScope(spark)
    try:
        with scope.collecting():
            yield
    finally:
        scope.release()
