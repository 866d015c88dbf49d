"""Exact near-duplicate clustering by Jaccard similarity of word shingles, using a parity-sketch join.

1. Deduplicate identical shingle sets, using the smallest document id as the representative.
2. Count the blocks of all sketches, and prune sets with more unique blocks than a match is allowed to differ in.
3. Bucket the remaining sets by their rarest blocks, using enough blocks that any two similar sets share a bucket.
4. Verify each set against one central set from its buckets. This resolves a large, dense cluster in linear time.
5. Compare buckets that still span several clusters in tiles of bounded size, first by Hamming distance and then
   exactly. A tile emits only the edges that merge two clusters, never all pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tracegrade.llm.components import connected_components
from tracegrade.llm.documents import select_texts_by_id, deduplicate_by_id, exclude_ids
from tracegrade.llm.joins import (
    broadcast_if_small,
    lookup,
    salted_join,
    stored,
    stored_alone,
)
from tracegrade.llm.parity_sketch import ParityBands
from tracegrade.llm.words import (
    Batches,
    TokenizedTexts,
    distinct,
    lengths_to_offsets,
    slice_batches,
)
from tracegrade.runtime.parallel import get_shuffle_partitions
from tracegrade.runtime.shipping import ship_package

# Target number of shingles per tile side. Each set adds a fixed overhead, so that small sets also fill a tile.
TILE_SHINGLES, _SET_OVERHEAD = 250_000, 200

_PROFILE_SCHEMA = "doc_id long, n_shingles long, n_bands long, digest binary"
_SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, shingles binary"
_SKETCH_SCHEMA = "doc_id long, band long, budget long, keys array<long>"
_EDGE_SCHEMA = "doc_id long, other_id long"
_TILE_KEYS = ("group", "low_part", "high_part")


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    Two documents are connected if the Jaccard similarity of their distinct shingles is at least ``threshold``, with no
    false negatives. A text shorter than ``shingle_words`` is a single shingle. Null or blank texts have no shingles and
    never match. Long texts are not truncated. Rows with a null id are dropped, and the rest are deduplicated by id,
    keeping the maximum text. Other columns are ignored, and empty input gives an empty result.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    bands = ParityBands(threshold)
    ship_package(docs.sparkSession)
    texts = select_texts_by_id(docs)
    profiles = texts.mapInArrow(
        partial(_compute_profiles, width=shingle_words, bands=bands), _PROFILE_SCHEMA
    )
    profiles = stored(profiles, "profiles", heavy=True)
    equal_sets = profiles.filter("n_shingles > 0").groupBy("digest", "n_bands")
    originals = stored(
        equal_sets.agg(F.min("doc_id").alias("original"), count("*").alias("copies")),
        "originals",
    )

    compute_components = partial(
        _find_components, texts, originals, shingle_words, bands
    )
    components = stored_alone(docs.sparkSession, compute_components, "components")

    members = lookup(
        profiles,
        originals.filter("copies > 1"),
        "digest",
        spread_by="doc_id",
        how="left",
    )
    members = members.withColumn("original", coalesce("original", "doc_id"))
    clusters = lookup(
        members,
        components.withColumnRenamed("doc_id", "original"),
        "original",
        "doc_id",
        "left",
    )
    return clusters.select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "original").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with the smallest id, per :func:`cluster_near_duplicates` cluster. Rows with a null id are kept."""
    clusters = cluster_near_duplicates(docs, shingle_words, threshold)
    return exclude_ids(
        deduplicate_by_id(docs), clusters.filter("doc_id != component_id")
    )


def _find_components(
    texts: DataFrame, originals: DataFrame, width: int, bands: ParityBands
) -> DataFrame:
    candidates = broadcast_if_small(
        stored(_find_candidates(texts, originals, width, bands), "contenders")
    )
    sets = texts.join(candidates, "doc_id", "left_semi").mapInArrow(
        partial(_compute_shingle_sets, width=width), _SHINGLE_SET_SCHEMA
    )
    return connected_components(
        _find_spanning_edges(stored(sets, "shingle-sets", heavy=True), bands)
    )


def _find_candidates(
    texts: DataFrame, originals: DataFrame, width: int, bands: ParityBands
) -> DataFrame:
    """Return the originals sharing enough blocks with other sets to possibly match. This is the only large shuffle."""
    sketches = texts.mapInArrow(
        lambda batches: _compute_sketches(_compute_shingle_sets(batches, width), bands),
        _SKETCH_SCHEMA,
    )
    block_counts = (
        _blocks(sketches)
        .groupBy("band", "key")
        .agg(
            F.min("doc_id").alias("original"),
            count("*").alias("copies"),
            F.min("budget").alias("budget"),
        )
    )
    # A block is unique to one set if its count equals the copy count of its lowest-id document. The join checks this.
    isolated = (
        block_counts.groupBy("original", "copies", "band", "budget")
        .count()
        .filter("count > budget")
        .groupBy("original", "copies")
        .agg(count("*").alias("n_bands"))
    )
    return originals.join(isolated, isolated.columns, "left_anti").select(
        col("original").alias("doc_id")
    )


def _blocks(sketches: DataFrame) -> DataFrame:
    return sketches.select("doc_id", "band", "budget", explode("keys").alias("key"))


def _find_spanning_edges(sets: DataFrame, bands: ParityBands) -> DataFrame:
    """Return verified edges that give the same connected components as the full similarity graph."""
    buckets = _build_buckets(sets, bands)
    anchors = buckets.groupBy("doc_id").agg(
        F.max(struct("centrality", "leader"))["leader"].alias("other_id")
    )
    anchors = stored(anchors.filter("doc_id != other_id"), "anchors")
    anchor_sets = sets.select(
        col("doc_id").alias("other_id"), col("shingles").alias("other_shingles")
    )
    pairs = salted_join(
        sets.join(broadcast_if_small(anchors), "doc_id"),
        anchor_sets,
        "other_id",
        spread_by="doc_id",
    )
    star_edges = stored(
        pairs.mapInArrow(partial(_verified, bands=bands), _EDGE_SCHEMA), "star-links"
    )

    labelled = buckets.join(broadcast_if_small(star_edges), "doc_id", "left")
    tiles = _assign_tiles(
        labelled.withColumn("label", coalesce("other_id", "doc_id")), sets
    )
    grouped = tiles.repartition(
        get_shuffle_partitions(sets.sparkSession), *_TILE_KEYS
    ).groupBy(*_TILE_KEYS)
    return star_edges.unionByName(
        grouped.applyInArrow(lambda tile: _find_tile_edges(tile, bands), _EDGE_SCHEMA)
    )


def _build_buckets(sets: DataFrame, bands: ParityBands) -> DataFrame:
    """Return ``(key, doc_id)`` for each set's ``budget + 1`` rarest blocks, along with the bucket's ``leader``.

    This is prefix filtering: similar sets differ in at most ``budget`` blocks, so their rarest shared block is in both
    prefixes. The leader is the set with the highest centrality. Centrality is high when even a set's rarest blocks are
    common, as they are for a source document among its variants.
    """
    blocks = stored(
        _blocks(
            sets.mapInArrow(partial(_compute_sketches, bands=bands), _SKETCH_SCHEMA)
        ),
        "blocks",
    )
    shared_blocks = stored(
        blocks.groupBy("key").count().filter("count > 1"), "shared-blocks"
    )
    sketch_window = Window.partitionBy("doc_id", "band")
    rarest = (
        lookup(blocks, shared_blocks, "key", spread_by="doc_id", how="left")
        .fillna({"count": 1})
        .withColumn("rank", row_number().over(sketch_window.orderBy("count", "key")))
        .filter("rank <= budget + 1 AND count > 1")
        .select(
            "key",
            "doc_id",
            (F.sum(log("count")).over(sketch_window) / (col("budget") + 1)).alias(
                "centrality"
            ),
        )
    )
    rarest = stored(rarest, "rarest-blocks")
    leaders = (
        rarest.groupBy("key")
        .agg(
            F.max(struct("centrality", col("doc_id").alias("leader"))).alias("best"),
            count("*").alias("size"),
        )
        .filter("size > 1")
        .select("key", "best.*")
    )
    return stored(
        lookup(
            rarest.drop("centrality"),
            stored(leaders, "leaders"),
            "key",
            spread_by="doc_id",
        ),
        "buckets",
    )


def _assign_tiles(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Split mixed-label buckets into tiles, so that any two differently labelled sets in a bucket share a tile.

    Buckets whose leaders have the same label are grouped, so a set is shuffled once per group instead of once per
    block. Sets with the group's label are already connected, so no tile consists only of them.
    """
    mixed_buckets = (
        buckets.groupBy("key")
        .agg(
            F.max(when(col("doc_id") == col("leader"), col("label"))).alias("group"),
            (F.min("label") < F.max("label")).alias("mixed"),
        )
        .filter("mixed")
        .drop("mixed")
    )
    members = lookup(
        buckets, stored(mixed_buckets, "unsettled-buckets"), "key", spread_by="doc_id"
    )
    members = (
        members.select("group", "doc_id", "label")
        .distinct()
        .join(sets.drop("shingles"), "doc_id")
    )
    members = stored(members, "group-members")

    has_group_label = col("label") == col("group")
    weight = col("n_shingles") + _SET_OVERHEAD
    part_counts = members.groupBy("group").agg(
        ceil(F.sum(when(has_group_label, weight).otherwise(0)) / TILE_SHINGLES).alias(
            "inner_parts"
        ),
        ceil(F.sum(when(has_group_label, 0).otherwise(weight)) / TILE_SHINGLES).alias(
            "outer_parts"
        ),
    )
    member_hash = xxhash64("group", "doc_id")
    n_outer = col("outer_parts")
    n_inner = col("inner_parts")
    other_parts = sequence(
        lit(0), when(has_group_label, n_outer).otherwise(n_outer + n_inner) - 1
    )
    assigned = lookup(
        members, stored(part_counts, "group-parts"), "group", spread_by="doc_id"
    ).withColumn(
        "part",
        when(has_group_label, n_outer + pmod(member_hash, n_inner)).otherwise(
            pmod(member_hash, n_outer)
        ),
    )
    return (
        assigned.join(sets.drop("n_shingles"), "doc_id")
        .withColumn("other_part", explode(other_parts))
        .withColumns(
            {
                "low_part": least("part", "other_part"),
                "high_part": greatest("part", "other_part"),
            }
        )
        .select(*_TILE_KEYS, "part", "doc_id", "label", "shingles")
    )


def _find_tile_edges(tile: pa.Table, bands: ParityBands) -> pa.Table:
    """Find edges between a tile's two parts, nearest sketches first, skipping pairs that are already connected."""
    ids, parts, labels = (
        tile[name].to_numpy().copy() for name in ("doc_id", "part", "label")
    )
    sets = _unpack_shingle_sets(tile["shingles"])
    sizes = np.array([len(shingles) for shingles in sets])
    sketches = bands.folded(sets)
    low_idx, high_idx = (
        np.flatnonzero(parts == tile[name][0].as_py())
        for name in ("low_part", "high_part")
    )
    edges = []
    for i in low_idx:
        candidates = high_idx[
            (labels[high_idx] != labels[i])
            & ((high_idx > i) | (parts[high_idx] != parts[i]))
        ]
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        is_close = distances <= bands.allowed_difference(sizes[i], sizes[candidates])
        for j in candidates[is_close][np.argsort(distances[is_close])]:
            if labels[j] != labels[i] and bands.linked(sets[i], sets[j]):
                labels[labels == labels[j]] = labels[i]
                edges.append((i, j))
    return pa.table(
        list(ids[np.array(edges, np.int64).reshape(-1, 2).T]), ["doc_id", "other_id"]
    )


def _unpack_shingle_sets(sets: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in sets.to_pylist()]


def _compute_shingle_sets(batches: Batches, width: int) -> Batches:
    for batch in slice_batches(batches):
        sets = [
            distinct(shingles)
            for shingles in TokenizedTexts.of(batch["text"]).shingles_by_text(width)
        ]
        sizes = [len(shingles) for shingles in sets]
        packed = [shingles.tobytes() for shingles in sets]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": sizes, "shingles": packed}
        )


def _compute_profiles(batches: Batches, width: int, bands: ParityBands) -> Batches:
    for batch in _compute_shingle_sets(batches, width):
        band_counts = pa.array(
            [len(bands.bands_of(size)) for size in batch["n_shingles"].to_pylist()]
        )
        digests = pa.array(
            [xxhash.xxh3_128_digest(packed) for packed in batch["shingles"].to_pylist()]
        )
        yield batch.drop_columns("shingles").append_column(
            "n_bands", band_counts
        ).append_column("digest", digests)


def _compute_sketches(sets: Batches, bands: ParityBands) -> Batches:
    for batch in slice_batches(sets, "shingles"):
        doc_sets = zip(
            batch["doc_id"].to_pylist(),
            _unpack_shingle_sets(batch["shingles"]),
            strict=True,
        )
        if rows := [
            (doc_id, *sketch)
            for doc_id, shingles in doc_sets
            for sketch in bands.block_keys(shingles)
        ]:
            ids, band, budget, keys = zip(*rows, strict=True)
            key_lists = pa.ListArray.from_arrays(
                lengths_to_offsets([len(block) for block in keys]), np.concatenate(keys)
            )
            yield pa.record_batch(
                {"doc_id": ids, "band": band, "budget": budget, "keys": key_lists}
            )


def _verified(pairs: Batches, bands: ParityBands) -> Batches:
    for batch in slice_batches(pairs, "shingles"):
        is_similar = map(
            bands.linked,
            _unpack_shingle_sets(batch["shingles"]),
            _unpack_shingle_sets(batch["other_shingles"]),
        )
        yield batch.select(["doc_id", "other_id"]).filter(list(is_similar))
