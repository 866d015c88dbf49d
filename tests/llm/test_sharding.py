import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, octet_length

from tests.llm.corpora import make_documents_df
from tracegrade.llm import queries
from tracegrade.llm.sharding import assign_shards, largest_differencing, write_shards
from tracegrade.sources.tables import read_table


def reference_partition_sums(weights: list[int], num_partitions: int) -> list[int]:
    partial_sums = [[weight] + [0] * (num_partitions - 1) for weight in weights]
    while len(partial_sums) > 1:
        *partial_sums, second, first = sorted(
            partial_sums, key=lambda sums: sums[0] - sums[-1]
        )
        partial_sums.append(
            sorted(map(sum, zip(first, reversed(second), strict=True)), reverse=True)
        )
    return partial_sums[0]


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


@pytest.mark.parametrize("parts", [1, 2, 3, 7])
def test_largest_differencing_matches_reference_implementation(parts):
    weights = random.Random(parts).sample(range(1, 10**9), 60)
    assert np.bincount(
        largest_differencing(weights, parts), weights
    ).tolist() == reference_partition_sums(weights, parts)


def test_largest_differencing_balances_better_than_greedy_assignment():
    weights = random.Random(0).sample(range(1, 10**6), 300)
    greedy_sums = np.zeros(8)
    for weight in sorted(weights, reverse=True):
        greedy_sums[greedy_sums.argmin()] += weight
    assert (
        np.ptp(np.bincount(largest_differencing(weights, 8), weights))
        < np.ptp(greedy_sums) / 5
    )


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, "x" * 2_000_000),
        (5, "same"),
        (5, "same"),
        (None, "same"),
        (6, "other"),
    ]
    docs = make_documents_df(spark, rows)
    columns = (col("text"), octet_length("text"), col("doc_id"))
    write_shards(assign_shards(docs, 24, *columns), str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert sorted(((row.doc_id, row.text) for row in written_rows), key=str) == sorted(
        rows, key=str
    )
    assert (
        len(
            {
                (row.text, shard)
                for shard, shard_rows in group_by_shard(written_rows).items()
                for row in shard_rows
            }
        )
        == 5
    )
    assert assign_shards(docs.limit(0), 24, *columns).collect() == []


def test_query_balances_shard_sizes_and_colocates_duplicates(spark, larger_data_dir):
    texts = {
        doc.doc_id: doc.text.encode()
        for doc in read_table(spark, larger_data_dir, "documents").collect()
    }
    rows = queries.balanced_shards(spark, larger_data_dir).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    shard_sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(rows).values()
    ]
    assert len(shard_sizes) == 24 and max(shard_sizes) < 1.002 * min(shard_sizes)
