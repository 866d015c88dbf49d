"""Find and remove long passages that are exact or near duplicates of a passage in a document with a smaller id.

1. For each of several hash functions, split every text into compact windows: intervals of start positions whose
   passages share a min-hash.
2. Join every window to the earliest window with the same min-hash. A passage that occurs in a million documents
   produces a million rows rather than one row per document pair.
3. Where windows from enough hash functions overlap and agree on the source, verify the match by comparing the excerpts.
4. The earliest document with a min-hash may not contain the passage. For unmatched start positions whose min-hashes
   are all shared, hash the full passage, along with every other passage (matched or not) that has those min-hashes.
   This guarantees that no exact duplicate is missed.
5. For start positions that are still unmatched but share enough min-hashes with earlier documents, search a growing
   sample of the other candidate sources until one is similar enough or none remain. Comparisons run in tiles of
   bounded size, so the pairs within a large near-duplicate cluster are never joined or materialised.

All positions are offsets into a text's UTF-8 bytes. ``[start, stop)`` is a range of start positions, and ``end`` is the
end of the last passage that starts in that range.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_prepend,
    array_repeat,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tracegrade.llm import joins
from tracegrade.llm.anchors import select_anchors
from tracegrade.llm.compact_windows import build_compact_windows
from tracegrade.llm.documents import select_texts_by_id, deduplicate_by_id
from tracegrade.llm.groups import sort_ascending, map_groups
from tracegrade.llm.intervals import find_overlaps
from tracegrade.llm.joins import (
    broadcast_if_small,
    bulk_lookup_join,
    lookup,
    stored,
    stored_alone,
)
from tracegrade.llm.run_search import (
    RUN_DTYPE,
    RunSearch,
    ShingledTexts,
    drop_nested_runs,
)
from tracegrade.llm.words import (
    Batches,
    TokenizedTexts,
    mix64,
    lengths_to_offsets,
    slice_batches,
)
from tracegrade.runtime.arrays import rebatch
from tracegrade.runtime.parallel import get_shuffle_partitions
from tracegrade.runtime.shipping import ship_package

# Sample one in this many documents to detect hot min-hashes that need salting. Does not affect the results.
_PROBE_EVERY = 64

# Approximate number of windows per min-hash bucket, and number of windows assigned to buckets per batch.
_BUCKET_WINDOWS = 100_000
_WINDOWS_DEALT_AT_ONCE = 150_000
_BUCKETS_PER_PARTITION = 8

# Approximate number of sources sampled per anchor in the first round, and the growth factor for each later round.
_FIRST_HOLDERS, _WIDENING = 8, 16

# Target bytes per tile for query excerpts and for candidate source excerpts.
TILE_ASKING_BYTES = 2**17
TILE_HOLDING_BYTES = 2**19

# Excerpt bytes on each side of a pairwise comparison batch.
_PAIR_BATCH_BYTES = 2**17

# Size of the comparison matrix (candidate sources x query words) that a task processes per batch.
_MAX_CELLS_PER_BATCH = 2**18

_ANCHORS_SCHEMA = (
    "at array<long>, shingle array<long>, holders array<long>, earliest array<long>"
)
_WINDOW_SCHEMA = "signature long, doc_id long, start int, stop int, end int"
_PACKED_WINDOW_DTYPE = np.dtype(
    [
        ("signature", "<i8"),
        ("doc_id", "<i8"),
        ("start", "<i4"),
        ("stop", "<i4"),
        ("end", "<i4"),
    ]
)
_SOURCED_WINDOW_SCHEMA = f"{_WINDOW_SCHEMA}, salted boolean, source_id long, source_start int, source_end int"
_PASSAGE_SCHEMA = "doc_id long, source_id long, start int, stop int, end int, first_end int, similarity double"


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds that define a repeat, and min-hash settings that control near-duplicate recall.

    A passage at the minimum length and similarity becomes a candidate when ``votes`` of ``hashes`` min-hashes agree,
    a 97% chance by default. Recall is higher for longer or more similar passages, and 100% for exact duplicates.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 4
    votes: int = 2

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words and 1 <= self.votes <= self.hashes
        ):
            raise ValueError(
                "Need 1 <= shingle_words <= min_words and 1 <= votes <= hashes."
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("The similarity must be above 0 and at most 1.")

    @property
    def span(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def find_repeats(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return each repeat's ``doc_id``, byte range (``start`` to ``end``), ``source_id`` and ``similarity``.

    Repeats may overlap. Repetition within a single document is not reported, and null, empty or short texts have no
    repeats. Texts are never truncated. Rows with a null id are skipped, rows that share an id count as one document
    with the maximum ``text`` value, and other columns are ignored. Empty input gives an empty result.
    """
    ship_package(docs.sparkSession)
    return stored_alone(
        docs.sparkSession,
        lambda: _compute_repeats(select_texts_by_id(docs), passages),
        "all-repeats",
    )


def remove_repeats(
    docs: DataFrame, repeats: DataFrame, spans_as: str | None = None
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, preserving everything else, including whitespace.

    Rows are deduplicated by id. ``spans_as`` names a column to add or replace with the removed byte spans.
    """
    merged = find_overlaps(
        repeats.select("doc_id", "start", col("end").alias("stop")), ["doc_id"], depth=1
    )
    spans = sort_array(collect_list(struct("start", col("stop").alias("end"))))
    spans_by_doc = broadcast_if_small(
        stored(merged.groupBy("doc_id").agg(spans.alias("spans")), "cuts")
    )
    rows = deduplicate_by_id(docs).select(
        "doc_id", col("text").cast("binary"), struct("*").alias("row")
    )
    retained_segments = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", octet_length("text")),
        lambda start, end: _excerpt(start, end).cast("string"),
    )
    row = col("row").withField(
        "text", coalesce(array_join(retained_segments, ""), "row.text")
    )
    if spans_as:
        row = row.withField(spans_as, coalesce("spans", array()))
    return (
        rows.join(spans_by_doc, "doc_id", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _compute_repeats(texts: DataFrame, passages: PassageConfig) -> DataFrame:
    """Run the detection stages, freeing each stage's intermediate tables before the next to limit disk usage."""
    run_stage = partial(stored_alone, texts.sparkSession)
    windows = run_stage(lambda: _find_shared_windows(texts, passages), "shared-windows")
    near_repeats = run_stage(
        lambda: _verified(
            _select_candidates_by_vote(windows, passages), texts, passages
        ),
        "near-repeats",
    )
    exact_repeats = run_stage(
        lambda: _find_remaining_exact_repeats(windows, near_repeats, texts, passages),
        "verbatim-repeats",
    )
    return _with_other_holders(
        windows, near_repeats.unionByName(exact_repeats), texts, passages
    ).drop("stop", "first_end")


def _find_shared_windows(texts: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return windows whose min-hash occurs in multiple documents, each joined to that min-hash's earliest window."""
    compute_windows = partial(_compute_compact_windows, passages=passages)
    sample = texts.filter(pmod(xxhash64("doc_id"), lit(_PROBE_EVERY)) == 0).mapInArrow(
        compute_windows, _WINDOW_SCHEMA
    )
    estimates = stored(
        sample.groupBy("signature").agg((count("*") * _PROBE_EVERY).alias("windows")),
        "probe",
    )
    hot = (
        estimates.filter(col("windows") > joins.ROWS_PER_SALT)
        .orderBy(desc("windows"))
        .limit(joins.MAX_HOT_KEYS)
    )
    hot, estimated_total = (
        hot.toArrow()["signature"].combine_chunks(),
        estimates.agg(F.sum("windows")).first()[0] or 0,
    )
    num_buckets = max(
        _BUCKETS_PER_PARTITION * get_shuffle_partitions(texts.sparkSession),
        estimated_total // _BUCKET_WINDOWS,
    )
    packed = texts.mapInArrow(
        lambda batches: _pack_windows_by_bucket(
            compute_windows(batches), hot, num_buckets
        ),
        "bucket long, windows binary",
    )
    # A single shuffle drops windows unique to one document (the vast majority) and assigns a source to the rest.
    paired = map_groups(
        packed,
        partial(_pair_with_earliest_window, hot=hot),
        _SOURCED_WINDOW_SCHEMA,
        "bucket",
    )
    paired = stored(paired, "windows", heavy=True)
    # Hot min-hashes are salted across buckets, so only they need a second aggregation to find the earliest source.
    unsalted, salted = (
        paired.filter(condition).drop("salted")
        for condition in ("NOT salted", "salted")
    )
    source_cols = ["source_id", "source_start", "source_end"]
    earliest = salted.groupBy("signature").agg(
        F.min(struct(*source_cols)).alias("source"), F.max("doc_id").alias("last")
    )
    earliest = stored(
        earliest.filter("source.source_id < last").select("signature", "source.*"),
        "earliest-windows",
    )
    return unsalted.unionByName(
        lookup(salted.drop(*source_cols), earliest, "signature", spread_by="doc_id")
    )


def _select_candidates_by_vote(
    windows: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Return candidate and source byte ranges where enough hash functions agree on the earliest source."""
    bounds = {
        "end": (np.maximum, "end"),
        "low": (np.minimum, "source_start"),
        "high": (np.maximum, "source_end"),
    }
    later_windows = windows.filter("doc_id != source_id")
    return find_overlaps(
        later_windows, ["doc_id", "source_id"], passages.votes, **bounds
    ).drop("stop")


def _verified(
    candidates: DataFrame, texts: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Verify each candidate's ``[start, end)`` against its source's ``[low, high)``, extracting each source range once."""
    candidates = stored(candidates, "candidates")
    join_key = struct("source_id", "low", "high").alias("place")
    source_ranges = broadcast_if_small(
        stored(
            candidates.select("source_id", "low", "high").distinct(), "source-places"
        )
    )
    sources = texts.withColumnRenamed("doc_id", "source_id").join(
        source_ranges, "source_id"
    )
    sources = sources.select(
        join_key, _excerpt(col("low"), col("high")).alias("source")
    )
    excerpts = texts.join(broadcast_if_small(candidates), "doc_id")
    excerpts = excerpts.select(
        "doc_id", "start", join_key, _excerpt(col("start"), col("end")).alias("text")
    )
    excerpts = stored(excerpts, "excerpts", heavy=True)
    pairs = (
        joins.salted_join(excerpts, sources, "place", spread_by="doc_id")
        .select("*", "place.source_id")
        .drop("place")
    )
    return pairs.mapInArrow(
        partial(_find_similar_passages, passages=passages), _PASSAGE_SCHEMA
    )


def _find_remaining_exact_repeats(
    windows: DataFrame,
    near_repeats: DataFrame,
    texts: DataFrame,
    passages: PassageConfig,
) -> DataFrame:
    """Find exact repeats among passages whose min-hashes are all shared and that no known repeat covers."""
    uncovered = _find_uncovered_starts(windows, near_repeats, passages.hashes, passages)
    # Includes the uncovered passages as well as text inside near repeats, which a later document may copy exactly.
    excerpts = _with_excerpt_text(
        _find_candidate_sources(windows, uncovered, passages.hashes), texts
    )
    hashed = excerpts.mapInArrow(
        partial(_enumerate_passages, words_each=passages.min_words), _WINDOW_SCHEMA
    )
    hashed = stored(hashed, "suspect-passages", heavy=True)
    aggregations = [
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("last"),
        count("*").alias("copies"),
    ]
    sources = (
        hashed.groupBy("signature")
        .agg(*aggregations)
        .filter("source_id < last")
        .drop("last")
    )
    sources = stored(sources, "passage-sources")
    hot = joins.find_hot_keys(
        sources.filter(col("copies") > joins.ROWS_PER_SALT), "signature", col("copies")
    )
    repeats = bulk_lookup_join(
        hashed, sources.drop("copies"), "signature", spread_by="doc_id", hot=hot
    )
    repeats = _filter_overlapping_intervals(
        repeats.filter("doc_id != source_id").drop("signature"), uncovered
    )
    merged = find_overlaps(
        repeats,
        ["doc_id", "source_id"],
        1,
        end=(np.maximum, "end"),
        first_end=(np.minimum, "end"),
    )
    return merged.withColumn("similarity", lit(1.0))


def _with_other_holders(
    windows: DataFrame, found: DataFrame, texts: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Extend ``found`` with near repeats whose source is not the earliest document with their min-hashes."""
    spark = texts.sparkSession
    uncovered = _find_uncovered_starts(windows, found, passages.votes, passages)
    if uncovered.isEmpty():
        return found
    source_shingles = _extract_source_shingles(
        _find_candidate_sources(windows, uncovered, passages.votes), texts, passages
    )
    shingle_stats = source_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("source_id").alias("earliest")
    )
    shingle_stats = stored(shingle_stats, "shingle-holders")
    sample_size = _FIRST_HOLDERS
    hot = joins.find_hot_keys(
        shingle_stats.filter(col("holders") > joins.ROWS_PER_SALT),
        "shingle",
        col("holders"),
    )
    while True:
        anchored = stored_alone(
            spark,
            partial(_with_anchors, uncovered, shingle_stats, hot, texts, passages),
            "anchors",
        )
        if not (max_sources := anchored.agg(F.max(array_max("holders"))).first()[0]):
            return found
        anchors = anchored.select(
            inline(arrays_zip("shingle", "holders", "earliest"))
        ).distinct()
        sampled_sources = (
            bulk_lookup_join(
                source_shingles,
                stored(anchors, "wanted-shingles"),
                "shingle",
                spread_by="source_id",
                hot=hot,
            )
            .filter(
                (_draw("source_id") * col("holders") < sample_size)
                | expr("source_id = earliest")
            )
            .selectExpr(
                "earliest AS group", "source_id AS doc_id", "low", "high AS end"
            )
        )
        tiles = _assign_tiles(
            anchored, stored(sampled_sources.distinct(), "tried-holders"), texts
        )
        tiles = tiles.repartition(
            get_shuffle_partitions(spark), "group", "tile"
        ).groupBy("group", "tile")
        matches = tiles.applyInArrow(
            _make_tile_search(sample_size, passages), _PASSAGE_SCHEMA
        )
        source = F.min(struct("source_id", "similarity")).alias("source")
        key_cols = ["doc_id", "start", "stop", "end", "first_end"]
        found = found.unionByName(
            stored(
                matches.groupBy(*key_cols).agg(source).select(*key_cols, "source.*"),
                "repeats",
            )
        )
        if sample_size >= max_sources:
            return found
        # Only retry ranges whose anchors still have unchecked sources.
        pending = anchored.filter(array_max("holders") > sample_size).selectExpr(
            "doc_id", "low AS start", "`end` AS stop"
        )
        pending = stored(pending.distinct(), "unsettled")
        uncovered = _find_uncovered_starts(
            _filter_overlapping_intervals(windows, pending),
            found,
            passages.votes,
            passages,
        )
        sample_size *= _WIDENING


def _draw(doc_id: str) -> Column:
    """Hash a document id to a value in [0, 1) that sets its sampling order among a shingle's sources."""
    return pmod(xxhash64(doc_id), lit(2**32)) / 2**32


def _assign_tiles(
    anchored: DataFrame, sources: DataFrame, texts: DataFrame
) -> DataFrame:
    """Assign excerpts to tiles so that each query (``asks``) shares one tile with each sampled source in its ``group``.

    Anchors are grouped by earliest source, so an excerpt is shuffled per group rather than per anchor.
    """
    queries = anchored.drop("shingle").withColumn(
        "group", explode(array_distinct("earliest"))
    )
    queries = queries.withColumn("asks", lit(True))
    sources = sources.select("group", "doc_id", "low", "end")
    is_query = col("asks").isNotNull()
    size = col("end") - col("low")
    grids = (
        queries.unionByName(sources, allowMissingColumns=True)
        .groupBy("group")
        .agg(
            ceil(
                F.sum(when(is_query, least(size, lit(TILE_ASKING_BYTES))))
                / TILE_ASKING_BYTES
            ).alias("down"),
            ceil(
                F.sum(when(~is_query, least(size, lit(TILE_HOLDING_BYTES))))
                / TILE_HOLDING_BYTES
            ).alias("across"),
        )
    )
    grids = stored(grids.filter("down > 1 OR across > 1"), "crowded-groups")
    excerpts = queries.unionByName(
        _with_excerpt_text(sources, texts), allowMissingColumns=True
    ).withColumn("asks", is_query)
    return (
        lookup(excerpts, grids, "group", spread_by="doc_id", how="left")
        .fillna({"down": 1, "across": 1})
        .withColumn("own", expr("pmod(xxhash64(low, doc_id), IF(asks, down, across))"))
        .withColumn("other", expr("explode(sequence(0L, IF(asks, across, down) - 1))"))
        .withColumn(
            "tile", expr("IF(asks, own * across + other, other * across + own)")
        )
        .select(*excerpts.columns, "tile", _draw("doc_id").alias("draw"))
    )


def _find_overlap_ranges(intervals: DataFrame, depth: int) -> DataFrame:
    """Find start ranges covered by at least ``depth`` intervals. ``low`` and ``end`` bound all their passages."""
    bounds = {"low": (np.minimum, "start"), "end": (np.maximum, "end")}
    return find_overlaps(
        intervals.select("doc_id", "start", "stop", "end"), ["doc_id"], depth, **bounds
    )


def _filter_overlapping_intervals(intervals: DataFrame, ranges: DataFrame) -> DataFrame:
    """Keep the intervals that overlap any of ``ranges``, which should already be materialised."""
    filter_ranges = broadcast_if_small(
        ranges.select("doc_id", "start", "stop").toDF("_doc_id", "_start", "_stop")
    )
    return intervals.join(
        filter_ranges,
        expr("doc_id = _doc_id AND start < _stop AND _start < stop"),
        "left_semi",
    )


def _find_uncovered_starts(
    windows: DataFrame, found: DataFrame, depth: int, passages: PassageConfig
) -> DataFrame:
    """Find start positions not covered by ``found`` that share at least ``depth`` min-hashes with earlier documents."""
    # Swapping start and stop makes an interval subtract from the overlap count across its range.
    copies = explode(array_repeat("first_end", passages.hashes - depth + 1))
    covered = found.select("doc_id", "stop", "start", copies)
    later_windows = windows.filter("doc_id != source_id").select(
        "doc_id", "start", "stop", "end"
    )
    return stored(_find_overlap_ranges(later_windows.union(covered), depth), "suspects")


def _find_candidate_sources(
    windows: DataFrame, suspects: DataFrame, depth: int
) -> DataFrame:
    """Find all start positions, covered or not, that share at least ``depth`` min-hashes with ``suspects``."""
    signatures = (
        _filter_overlapping_intervals(windows.filter("doc_id != source_id"), suspects)
        .select("signature")
        .distinct()
    )
    matching_windows = lookup(
        windows,
        stored(signatures, "wanted-signatures"),
        "signature",
        spread_by="doc_id",
    )
    return stored(_find_overlap_ranges(matching_windows, depth), "possible-sources")


def _with_excerpt_text(ranges: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(broadcast_if_small(ranges), "doc_id").withColumn(
        "text", _excerpt(col("low"), col("end"))
    )


def _extract_source_shingles(
    sources: DataFrame, texts: DataFrame, passages: PassageConfig
) -> DataFrame:
    """Return each source ``shingle`` with its excerpt's location, keeping only the earliest of identical excerpts."""
    earliest_location = F.min(
        expr("struct(doc_id AS source_id, low, `end` AS high)")
    ).alias("place")
    excerpts = (
        _with_excerpt_text(sources, texts)
        .groupBy("text")
        .agg(earliest_location)
        .select("text", "place.*")
    )
    compute_shingles = partial(_compute_shingle_lists, width=passages.shingle_words)
    shingles = excerpts.mapInArrow(
        compute_shingles, "source_id long, low int, high int, shingle array<long>"
    )
    return stored(shingles, "held-shingles", heavy=True).withColumn(
        "shingle", explode("shingle")
    )


def _with_anchors(
    suspects: DataFrame,
    tallies: DataFrame,
    hot: DataFrame,
    texts: DataFrame,
    passages: PassageConfig,
) -> DataFrame:
    """Return the ``[low, end)`` excerpts of ``suspects`` with arrays of their anchor shingles and shingle statistics."""
    excerpts = stored(
        _with_excerpt_text(suspects, texts), "suspect-excerpts", heavy=True
    )
    compute_shingles = partial(_compute_shingle_lists, width=passages.shingle_words)
    shingles = excerpts.select("doc_id", "start", "text").mapInArrow(
        compute_shingles, "doc_id long, start int, shingle array<long>"
    )
    shingles = shingles.select(
        "doc_id", "start", posexplode("shingle").alias("at", "shingle")
    )
    seen = (
        bulk_lookup_join(shingles, tallies, "shingle", spread_by="doc_id", hot=hot)
        .filter("earliest < doc_id")
        .drop("shingle")
    )
    combined = excerpts.unionByName(seen, allowMissingColumns=True)
    schema = f"doc_id long, low int, end int, text binary, {_ANCHORS_SCHEMA}"
    return map_groups(
        combined, partial(_compute_anchor_rows, passages=passages), schema, "doc_id"
    )


def _excerpt(start: Column, end: Column) -> Column:
    return substring(col("text").cast("binary"), start + 1, end - start)


def _passage_byte_bounds(
    words: TokenizedTexts, first: np.ndarray, last: np.ndarray, words_each: int
) -> dict[str, np.ndarray]:
    """Return byte bounds of passages starting at words ``first`` to ``last``. Consecutive intervals are contiguous."""
    start, end = words.byte_spans(first, last + words_each - 1)
    next_start = words.byte_spans(last + 1, last + 1)[0] if words_each > 1 else end
    return {"start": start, "stop": next_start, "end": end}


def _shift_to_int32(
    columns: dict[str, np.ndarray], shift: np.ndarray | int = 0
) -> dict[str, np.ndarray]:
    return {name: (values + shift).astype(np.int32) for name, values in columns.items()}


def _compute_compact_windows(batches: Batches, passages: PassageConfig) -> Batches:
    for batch in slice_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        positions = words.whole_shingles(passages.shingle_words)
        hashes = words.shingles(passages.shingle_words)[positions]
        offsets = np.searchsorted(positions, words.offsets)
        for _ in range(passages.hashes):
            hashes = mix64(hashes + 1)
            min_indices, first, last = build_compact_windows(
                hashes, offsets, passages.span
            )
            doc_ids = batch["doc_id"].take(words.rows[positions[min_indices]])
            bounds = _passage_byte_bounds(
                words, positions[first], positions[last], passages.min_words
            )
            yield pa.record_batch(
                {"signature": hashes[min_indices].view(np.int64), "doc_id": doc_ids}
                | _shift_to_int32(bounds)
            )


def _pack_windows_by_bucket(
    batches: Batches, hot: pa.Array, num_buckets: int
) -> Batches:
    """Pack each batch of windows into one record per min-hash bucket, salting ``hot`` min-hashes by document id."""
    for batch in rebatch(batches, _WINDOWS_DEALT_AT_ONCE):
        windows = np.empty(len(batch), _PACKED_WINDOW_DTYPE)
        for name in _PACKED_WINDOW_DTYPE.names:
            windows[name] = batch[name].to_numpy()
        keys = windows["signature"].astype(np.uint64)
        salted = np.asarray(pc.is_in(batch["signature"], hot))
        keys[salted] += mix64(windows["doc_id"][salted].view(np.uint64))
        bucket = (keys % num_buckets).astype(np.min_scalar_type(num_buckets))
        order = bucket.argsort(kind="stable")
        bucket = bucket[order].astype(np.int64)
        bucket_starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        packed = [
            part.tobytes() for part in np.split(windows.take(order), bucket_starts[1:])
        ]
        yield pa.record_batch({"bucket": bucket[bucket_starts], "windows": packed})


def _pair_with_earliest_window(parcels: Batches, hot: pa.Array) -> Batches:
    """Pair each shared or ``hot`` window with the earliest window in its bucket that has the same min-hash."""
    records = (
        record
        for batch in parcels
        for record in zip(batch["bucket"].to_pylist(), batch["windows"])
    )
    for _, bucket_records in groupby(records, lambda record: record[0]):
        windows = np.frombuffer(
            b"".join(packed.as_py() for _, packed in bucket_records),
            _PACKED_WINDOW_DTYPE,
        )
        windows = windows.take(windows["signature"].argsort())
        signatures = windows["signature"]
        ids = windows["doc_id"]
        is_group_start = np.append(True, signatures[1:] != signatures[:-1])
        group_starts = np.flatnonzero(is_group_start)
        group = is_group_start.cumsum() - 1
        source_id = np.minimum.reduceat(ids, group_starts)
        max_id = np.maximum.reduceat(ids, group_starts)
        spans = windows["start"].astype(np.int64) << 32 | windows["end"]
        source_span = np.minimum.reduceat(
            np.where(ids == source_id[group], spans, np.iinfo(np.int64).max),
            group_starts,
        )
        salted = np.asarray(pc.is_in(signatures[group_starts], hot))
        keep_indices = np.flatnonzero(((source_id < max_id) | salted)[group])
        windows, group = windows.take(keep_indices), group[keep_indices]
        source = _shift_to_int32(
            {
                "source_start": source_span[group] >> 32,
                "source_end": source_span[group] & (2**32 - 1),
            }
        )
        columns = {name: windows[name].copy() for name in _PACKED_WINDOW_DTYPE.names}
        yield pa.record_batch(
            columns | {"salted": salted[group], "source_id": source_id[group]} | source
        )


def _find_similar_passages(pairs: Batches, passages: PassageConfig) -> Batches:
    for batch in slice_batches(
        slice_batches(pairs, size=_PAIR_BATCH_BYTES), "source", _PAIR_BATCH_BYTES
    ):
        words = TokenizedTexts.of(batch["text"])
        sides = (
            ShingledTexts.of(side, passages.shingle_words)
            for side in (words, TokenizedTexts.of(batch["source"]))
        )
        runs = RunSearch(*sides, passages.span, passages.similarity).paired_runs()
        first, rows = runs["first"], words.rows[runs["first"]]
        bounds = _passage_byte_bounds(
            words, first, runs["last"] - passages.span + 1, passages.min_words
        )
        bounds["first_end"] = words.byte_spans(first, first + passages.min_words - 1)[1]
        ids = {name: batch[name].take(rows) for name in ("doc_id", "source_id")}
        bounds = _shift_to_int32(bounds, batch["start"].to_numpy()[rows])
        yield pa.record_batch(ids | bounds | {"similarity": runs["similarity"].copy()})


def _enumerate_passages(excerpts: Batches, words_each: int) -> Batches:
    for batch in slice_batches(excerpts):
        words = TokenizedTexts.of(batch["text"])
        first = words.whole_shingles(words_each)
        rows = words.rows[first]
        bounds = _shift_to_int32(
            _passage_byte_bounds(words, first, first, words_each),
            batch["low"].to_numpy()[rows],
        )
        start, stop = (batch[name].to_numpy()[rows] for name in ("start", "stop"))
        keys = {
            "signature": words.shingles(words_each)[first].view(np.int64),
            "doc_id": batch["doc_id"].take(rows),
        }
        yield pa.record_batch(keys | bounds).filter(
            (start <= bounds["start"]) & (bounds["start"] < stop)
        )


def _compute_shingle_lists(excerpts: Batches, width: int) -> Batches:
    for batch in slice_batches(excerpts):
        words = TokenizedTexts.of(batch["text"])
        starts = words.whole_shingles(width)
        shingles = pa.ListArray.from_arrays(
            starts.searchsorted(words.offsets),
            words.shingles(width)[starts].view(np.int64),
        )
        yield batch.drop_columns("text").append_column("shingle", shingles)


def _with_seen_shingles(documents: Batches, span: int) -> Batches:
    """Collect each excerpt's shingle rows (null ``text``) into ``seen``, keeping excerpts where they span a passage."""
    for batch in documents:
        excerpts = sort_ascending(
            batch.filter(batch["text"].is_valid()), "doc_id", "start"
        )
        seen, ids = batch.filter(batch["text"].is_null()), excerpts["doc_id"].to_numpy()
        excerpt_keys, seen_keys = (
            ids.searchsorted(side["doc_id"]) << 32 | side["start"].to_numpy()
            for side in (excerpts, seen)
        )
        excerpt_idx = excerpt_keys.searchsorted(seen_keys)
        positions = seen["at"].to_numpy()
        order = np.argsort(excerpt_idx << 32 | positions)
        offsets = lengths_to_offsets(
            np.bincount(excerpt_idx, minlength=len(excerpt_keys))
        )
        seen = seen.select(["at", "holders", "earliest"]).take(order).to_struct_array()
        nonempty = np.flatnonzero(np.diff(offsets))
        span_lengths = (
            positions[order[offsets[nonempty + 1] - 1]]
            - positions[order[offsets[nonempty]]]
            + 1
        )
        yield excerpts.append_column(
            "seen", pa.ListArray.from_arrays(offsets, seen)
        ).take(nonempty[span_lengths >= span])


def _compute_anchor_rows(documents: Batches, passages: PassageConfig) -> Batches:
    for batch in slice_batches(_with_seen_shingles(documents, passages.span)):
        words, seen = TokenizedTexts.of(batch["text"]), batch["seen"].flatten()
        positions = (
            np.repeat(words.offsets[:-1], batch["seen"].value_lengths())
            + seen.field("at").to_numpy()
        )
        source_counts, earliest = np.zeros((2, len(words.rows)), np.int64)
        source_counts[positions], earliest[positions] = (
            seen.field("holders").to_numpy(),
            seen.field("earliest").to_numpy(),
        )
        shift = words.origins[:-1] - batch["low"].to_numpy()
        starts, stops = (
            np.searchsorted(words.starts, batch[name].to_numpy() + shift)
            for name in ("start", "stop")
        )
        shingles, anchors_by_excerpt = (
            words.shingles(passages.shingle_words).view(np.int64),
            [],
        )
        for low, high, start, stop in zip(
            words.offsets, words.offsets[1:] - passages.shingle_words + 1, starts, stops
        ):
            hashes = shingles[low:high]
            anchors = select_anchors(
                hashes,
                source_counts[low:high],
                start - low,
                stop - low - 1,
                passages.span,
                passages.similarity,
            )
            anchors_by_excerpt.append(
                low + anchors[np.unique(hashes[anchors], return_index=True)[1]]
            )
        anchors = np.concatenate(anchors_by_excerpt)
        offsets = lengths_to_offsets([len(indices) for indices in anchors_by_excerpt])
        relative_positions = anchors - words.offsets[words.rows[anchors]]
        columns = {
            "at": relative_positions,
            "shingle": shingles[anchors],
            "holders": source_counts[anchors],
            "earliest": earliest[anchors],
        }
        anchored = batch.select(["doc_id", "low", "end", "text"])
        for name, values in columns.items():
            anchored = anchored.append_column(
                name, pa.ListArray.from_arrays(offsets, values)
            )
        yield anchored.filter(np.diff(offsets) > 0)


def _make_tile_search(
    sample_size: int, passages: PassageConfig
) -> Callable[[pa.Table], pa.Table]:
    return lambda tile: _find_tile_repeats(tile, sample_size, passages)


def _find_tile_repeats(
    tile: pa.Table, sample_size: int, passages: PassageConfig
) -> pa.Table:
    """Compare each query excerpt with the earlier sources of its anchors, sampling about ``sample_size`` per anchor.

    A pair of excerpts that appears in several groups is compared only in the first.
    """
    queries = tile.filter(tile["asks"])
    candidates = tile.filter(pc.invert(tile["asks"])).sort_by("doc_id")
    words, source_words = (
        TokenizedTexts.of(side["text"]) for side in (queries, candidates)
    )
    sides = (
        ShingledTexts.of(side, passages.shingle_words) for side in (words, source_words)
    )
    search = RunSearch(*sides, passages.span, passages.similarity)
    doc_ids = queries["doc_id"].to_numpy()
    source_ids = candidates["doc_id"].to_numpy()
    sample_keys = candidates["draw"].to_numpy()
    anchors, source_counts, earliest = (
        pc.list_flatten(queries[name]).to_numpy()
        for name in ("at", "holders", "earliest")
    )
    anchor_counts = pc.list_value_length(queries["at"]).to_numpy()
    group = tile["group"][0].as_py()
    anchors = anchors + np.repeat(words.offsets[:-1], anchor_counts)
    any_anchor = partial(
        np.logical_or.reduceat, indices=lengths_to_offsets(anchor_counts)[:-1], axis=1
    )
    runs = np.empty(0, RUN_DTYPE)
    block_size = 1 + _MAX_CELLS_PER_BATCH // (1 + len(words.rows))
    for start in range(0, len(candidates) if len(queries) else 0, block_size):
        block = slice(start, start + block_size)
        matches = search.twins(block)
        ids = source_ids[block, None]
        has_anchor = (matches.take(anchors, axis=1) >= 0) & (
            (sample_keys[block, None] * source_counts < sample_size) | (ids == earliest)
        )
        should_compare = (
            any_anchor(has_anchor & (earliest == group))
            & ~any_anchor(has_anchor & (earliest < group))
            & (ids < doc_ids)
        )
        runs = drop_nested_runs(
            np.concatenate([runs, *search.runs(matches, *np.nonzero(should_compare))])
        )
    first = runs["first"]
    rows = words.rows[runs["first"]]
    bounds = _passage_byte_bounds(
        words, first, runs["last"] - passages.span + 1, passages.min_words
    )
    bounds["first_end"] = words.byte_spans(first, first + passages.min_words - 1)[1]
    ids = {
        "doc_id": doc_ids[rows],
        "source_id": source_ids[source_words.rows[runs["twin"]]],
    }
    return pa.table(
        ids
        | _shift_to_int32(bounds, queries["low"].to_numpy()[rows])
        | {"similarity": runs["similarity"].copy()}
    )
