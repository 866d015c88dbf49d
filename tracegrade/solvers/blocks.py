"""Training data cached across the cluster as NumPy blocks for iterative solvers.

This is the only module that uses RDDs, as MLlib's own solvers do. Each pass only sums arrays, and boosting runs
thousands of passes; planning each as a query would more than double its fixed overhead.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import cache, partial
from typing import Any, Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer

from tracegrade.runtime.arrays import (
    serialize_arrays,
    rebatch,
    to_matrix,
    to_vector,
    deserialize_arrays,
)
from tracegrade.runtime.parallel import get_available_cores
from tracegrade.runtime.storage import get_checkpoint_dir
from tracegrade.solvers.training_set import TrainingSet

Block = dict[str, np.ndarray]
Sums = tuple[np.ndarray, ...]
PartialSumsFn = Callable[[Block], Iterable[tuple[Hashable, Sums]]]

# Partial sums keyed by (source partition group, key index) for the shuffle.
KeyedSums = tuple[tuple[int, int], Sums]

# Sparse array encoding: (shape, bitmask of nonzero entries, nonzero values).
_SparseArray = tuple[tuple[int, ...], np.ndarray, np.ndarray]

# With fewer rows, a task's partial sums would be larger than its input.
MIN_TASK_ROWS = 16_000

_BLOCK_ROWS = 30_000
_REBALANCE_MAX_ROWS_PER_CORE = 2_000_000
_FAN_IN = 64
_UPDATES_PER_CHECKPOINT = 12

# Limits for merging sums on the driver: partitions always allowed, then the maximum partitions and total bytes beyond that.
_FEW_PARTITIONS = 8
_COLLECTED_UNMERGED = 64
_COLLECTED_BYTES = 32 * 2**20


def _to_blocks(
    batches: Iterator[pa.RecordBatch], width: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    for table in rebatch(batches, block_rows):
        key = to_vector(table["key"])
        label = to_vector(table["label"])
        inputs = to_matrix(table["vector"], width)
        yield pa.record_batch(
            {"block": [serialize_arrays(key=key, label=label, inputs=inputs)]}
        )


@cache
def _freeze_worker_gc() -> None:
    """Freeze existing objects so reused Python workers skip imported modules in the GC run after each task."""
    gc.freeze()


def _add_sums(first: Sums, second: Sums) -> Sums:
    return tuple(a + b for a, b in zip(first, second))


def _sum_by_key(entries: Iterable[tuple[Hashable, Sums]]) -> dict[Hashable, Sums]:
    totals: dict[Hashable, Sums] = {}
    for key, sums in entries:
        totals[key] = _add_sums(totals[key], sums) if key in totals else sums
    return totals


def _sum_partition(
    summands: PartialSumsFn, keys: list, partition: int, blocks: Iterable[Block]
) -> list[KeyedSums]:
    _freeze_worker_gc()
    totals = _sum_by_key(entry for block in blocks for entry in summands(block))
    return [
        ((partition // _FAN_IN, keys.index(key)), sums) for key, sums in totals.items()
    ]


def _merge_level(
    partial_sums: RDD[KeyedSums], groups: int, n_keys: int
) -> RDD[KeyedSums]:
    merged = partial_sums.reduceByKey(
        _add_sums,
        groups * n_keys,
        lambda shuffle_key: shuffle_key[0] * n_keys + shuffle_key[1],
    )
    return merged.mapPartitions(
        lambda entries: (
            ((group // _FAN_IN, key_index), sums)
            for (group, key_index), sums in entries
        )
    )


def _persist_blocks(blocks: RDD[Block], storage_level: StorageLevel) -> RDD[Block]:
    # RDD.zip needs matching serializer batch sizes; otherwise it would reserialize the blocks on every pass.
    return blocks._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        storage_level
    )


def _to_sparse(_: Hashable, sums: Sums) -> list[_SparseArray]:
    return [
        (
            array.shape,
            np.packbits(nonzero_mask := array != 0),
            array.compress(nonzero_mask.ravel()),
        )
        for array in sums
    ]


def _to_dense(sparse_arrays: list[_SparseArray]) -> Sums:
    sums = tuple(np.zeros(shape, values.dtype) for shape, _, values in sparse_arrays)
    for array, (_, nonzero_mask, values) in zip(sums, sparse_arrays):
        array.reshape(-1)[np.unpackbits(nonzero_mask).view(bool).nonzero()] = values
    return sums


def _finalize_sums(
    conclude: Callable[[Any, Sums], Any], keys: list, entries: Iterable[KeyedSums]
) -> list[tuple]:
    return [
        (key_index, conclude(keys[key_index], sums)) for (_, key_index), sums in entries
    ]


class BlockOperations(Protocol):
    """Block operations available to a solver passed to :meth:`BlockDataset.run`."""

    def total(
        self, keys: Iterable[Hashable], summands: PartialSumsFn, size: int
    ) -> dict[Hashable, Sums]: ...

    def update(self, update_fn: Callable[[Block], Block]) -> None: ...


class _SinglePartitionBlocks:
    def __init__(self, blocks: Iterable[Block]) -> None:
        self._blocks = list(blocks)

    def total(
        self, keys: Iterable[Hashable], summands: PartialSumsFn, size: int
    ) -> dict[Hashable, Sums]:
        return _sum_by_key(entry for block in self._blocks for entry in summands(block))

    def update(self, update_fn: Callable[[Block], Block]) -> None:
        self._blocks = [block | update_fn(block) for block in self._blocks]


class BlockDataset:
    """Cached blocks of ``key``, ``label`` and ``inputs`` arrays. Use as a context manager to unpersist them on exit.

    A ``compressed`` cache is smaller but must be decompressed on every pass.
    """

    def __init__(
        self,
        training: TrainingSet,
        preprocess_fn: Callable[[Block], Block] = dict,
        block_rows: int = _BLOCK_ROWS,
        compressed: bool = True,
    ) -> None:
        df = training.rows
        spark = training.rows.sparkSession
        get_checkpoint_dir(spark)
        n_cores = get_available_cores(spark)
        if training.n_rows < n_cores * _REBALANCE_MAX_ROWS_PER_CORE:
            df = df.repartition(
                min(n_cores, math.ceil(training.n_rows / MIN_TASK_ROWS))
            )
        to_blocks = partial(
            _to_blocks, width=len(training.columns), block_rows=block_rows
        )
        serialized_df = df.mapInArrow(to_blocks, "block binary")
        self._level = (
            StorageLevel.MEMORY_AND_DISK
            if compressed
            else StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._fixed = self._rdd = _persist_blocks(
            serialized_df.rdd.map(
                lambda row: preprocess_fn(deserialize_arrays(row[0]))
            ),
            self._level,
        )
        self._partitions = self._rdd.getNumPartitions()
        self._states: list[RDD] = []
        self._updates = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: Any) -> None:
        for rdd in [self._fixed, *self._states]:
            rdd.unpersist()

    def update(self, update_fn: Callable[[Block], Block]) -> None:
        """Merge the state returned by ``update_fn`` into each block for later passes, replacing the previous state.

        Only the state is re-cached. It is checkpointed periodically to limit recomputation after executor loss.
        """
        state = _persist_blocks(self._rdd.map(update_fn), self._level)
        self._updates += 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            state.checkpoint()
        self._states.append(state)
        self._rdd = self._fixed.zip(state).map(lambda pair: pair[0] | pair[1])

    def reduce(
        self,
        keys: Iterable[Hashable],
        summands: PartialSumsFn,
        conclude: Callable[[Any, Sums], Any],
    ) -> dict:
        """Sum arrays by key over all blocks in one pass, then finalize each key's sums with ``conclude``.

        Tree aggregation runs on the executors, so only the final results are collected to the driver.
        """
        return dict(self._pass(list(keys), summands, conclude, 1))

    def total(
        self, keys: Iterable[Hashable], summands: PartialSumsFn, size: int
    ) -> dict[Hashable, Sums]:
        """Sum arrays by key in one pass and return the totals. ``size`` is their size in bytes.

        The final merge runs on the driver to save a stage. Sums are sent in sparse form since histograms have many zeros.
        """
        max_unmerged_partitions = min(
            _COLLECTED_UNMERGED, max(_FEW_PARTITIONS, _COLLECTED_BYTES // size)
        )
        partial_sums = self._pass(
            list(keys), summands, _to_sparse, max_unmerged_partitions
        )
        return _sum_by_key(
            (key, _to_dense(sparse_arrays)) for key, sparse_arrays in partial_sums
        )

    def run(self, solver: Callable[[BlockOperations], Any]) -> Any:
        """Run an iterative solver that makes thousands of passes over the data.

        A single-partition dataset needs no cross-partition aggregation, so all passes run in one Spark job
        instead of one job per pass. The result is the same.
        """
        if self._partitions > 1:
            # Truncate the lineage so the source query plan is not sent with every task of every pass.
            self._fixed.checkpoint()
            self._fixed.count()
            return solver(self)
        return self._rdd.mapPartitions(
            lambda blocks: [solver(_SinglePartitionBlocks(blocks))]
        ).collect()[0]

    def _pass(
        self,
        keys: list,
        summands: PartialSumsFn,
        conclude: Callable[[Any, Sums], Any],
        max_unmerged_partitions: int,
    ) -> list[tuple]:
        partial_sums = self._rdd.mapPartitionsWithIndex(
            partial(_sum_partition, summands, keys)
        )
        n_unmerged = self._partitions
        while n_unmerged > max_unmerged_partitions:
            n_unmerged = math.ceil(n_unmerged / _FAN_IN)
            partial_sums = _merge_level(partial_sums, n_unmerged, len(keys))
        finalized = partial_sums.mapPartitions(partial(_finalize_sums, conclude, keys))
        results = [
            (keys[key_index], result) for key_index, result in finalized.collect()
        ]
        while len(self._states) > 1:
            self._states.pop(0).unpersist()
        return results
