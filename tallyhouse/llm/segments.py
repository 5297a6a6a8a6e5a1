"""Split texts into overlapping segments so that identical windows land in the same small bucket.

Every byte window has an anchor: its fixed-length substring with the lowest hash, i.e. the
minimizer of Roberts et al. (2004). Identical windows have identical anchors. Adjacent windows
usually share an anchor, and such a run of windows forms a segment. Each window belongs to exactly
one segment, and all of its duplicates belong to segments in the same bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import block_slices, flatten_bytes
from tallyhouse.llm.frames import document_key, let, settle
from tallyhouse.llm.suffix_array import common_prefix_lengths
from tallyhouse.operators.joins import lookup

_WINDOW_BATCH_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A segment spans ``windows`` windows from ``start``, with its anchor at byte offset ``lead``.
# In periodic text, ``times`` consecutive identical segments are run-length encoded as one row.
_LOCATION_COLUMNS = ["bucket", "start", "windows", "lead", "times"]
_PARENT_KEY_TYPE = "struct<bucket: long, content_hash: long>"


def find_shared_segments(
    docs: DataFrame, window_size: int, bucket_segments: int
) -> DataFrame:
    """Return the segments in buckets with multiple members. Only these can contain a repeat.

    The result has ``document``, ``start``, ``bucket`` and ``content``. Each row represents
    ``times`` segments, ``stride`` bytes apart, in each of the ``copies`` of its document. No
    bucket has more than ``bucket_segments`` distinct contents.

    Each content of an oversized bucket moves to its own bucket and is flagged ``is_split``. Its
    sub-segments are emitted once, however often it occurs, as rows at the next ``depth``. Their
    ``start`` is relative to the parent segment ``whole`` (a ``bucket`` and ``content_hash``)
    rather than to a document.
    """
    texts = docs.select(document_key().alias("document"), "text")
    segments = settle(
        _with_content(texts, _find_shared_locations(texts, window_size), window_size)
    )
    segments = segments.withColumns(
        {
            "depth": F.lit(0),
            "is_split": F.lit(False),
            "whole": F.lit(None).cast(_PARENT_KEY_TYPE),
        }
    )
    num_anchor_offsets = window_size - _anchor_bytes(window_size) + 1
    finalized_dfs = []
    for band_width in (math.isqrt(num_anchor_offsets - 1) + 1, 1):
        content_count = F.count_distinct(F.xxhash64("content")).alias("contents")
        bucket_sizes = segments.groupBy("bucket").agg(content_count)
        oversized = settle(
            bucket_sizes.filter(F.col("contents") > bucket_segments).select("bucket")
        )
        if oversized.isEmpty():
            break
        parents = lookup(segments, oversized, "bucket", "left_semi").withColumns(
            {"bucket": F.xxhash64("bucket", "content"), "is_split": F.lit(True)}
        )
        finalized_dfs += [lookup(segments, oversized, "bucket", "left_anti"), parents]
        segments = settle(_split_into_bands(parents, band_width, window_size))
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [*finalized_dfs, segments],
    )


def _find_shared_locations(texts: DataFrame, window_size: int) -> DataFrame:
    """Collect each document's segment locations in shared buckets, without shuffling any text."""

    def locate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch["text"]):
                data, offsets = flatten_bytes(batch["text"][block])
                if len(data) >= window_size:
                    rows, locations = _segment_texts(data, offsets, window_size)
                    documents = batch["document"][block].take(rows)
                    yield pa.record_batch(
                        [documents, *locations], ["document", *_LOCATION_COLUMNS]
                    )

    schema = texts.select(
        "document", *(F.lit(0).cast("long").alias(n) for n in _LOCATION_COLUMNS)
    ).schema
    locations = settle(texts.mapInArrow(locate_segments, schema))
    bucket_sizes = locations.groupBy("bucket").agg(F.sum("times").alias("members"))
    shared_buckets = settle(bucket_sizes.filter(F.col("members") > 1).select("bucket"))
    by_document = lookup(locations, shared_buckets, "bucket", "left_semi").groupBy(
        "document"
    )
    distinct_locations = F.collect_set(F.struct(*_LOCATION_COLUMNS))
    copies = (F.count("*") / F.size(distinct_locations)).cast("long")
    return settle(
        by_document.agg(distinct_locations.alias("places"), copies.alias("copies"))
    )


def _with_content(
    texts: DataFrame, locations: DataFrame, window_size: int
) -> DataFrame:
    def extract_segments(data: Column) -> Column:
        def add_content(location: Column) -> Column:
            content = F.substring(
                data, location["start"] + 1, location["windows"] + window_size - 1
            )
            return location.withField("content", content)

        return F.transform("places", add_content)

    joined = texts.join(locations.filter(F.col("copies") == 1), "document")
    duplicates = locations.filter(F.col("copies") > 1)
    if not duplicates.isEmpty():
        deduplicated = settle(
            texts.join(duplicates, "document", "left_semi")
        ).distinct()
        joined = joined.unionByName(deduplicated.join(duplicates, "document"))
    segment_cols = F.inline(let(F.col("text").cast("binary"), extract_segments))
    return joined.select("document", "copies", segment_cols).withColumn(
        "stride", F.col("windows")
    )


def _split_into_bands(
    segments: DataFrame, band_width: int, window_size: int
) -> DataFrame:
    """Split each distinct content into bands by the distance of each window from its anchor.

    All windows in a band share a core substring only ``band_width - 1`` bytes shorter than a
    window, which determines the new bucket key. At a width of 1, each bucket has a single content.
    """
    lead = F.col("lead")
    band_start = F.col("band") * band_width
    last_lead = lead - F.col("windows") + 1
    bands = F.explode(
        F.sequence(F.floor(last_lead / band_width), F.floor(lead / band_width))
    )
    new_lead = F.least(lead, band_start + band_width - 1)
    num_windows = new_lead - F.greatest(last_lead, band_start) + 1
    core = F.substring("content", lead - band_start + 1, window_size - band_width + 1)
    distinct_segments = segments.groupBy(
        "bucket", "content", "lead", "windows", "depth"
    ).agg(F.sum(F.col("times") * F.col("copies")).alias("copies"))
    return distinct_segments.withColumn("band", bands).select(
        F.struct("bucket", F.xxhash64("content").alias("content_hash")).alias("whole"),
        (F.col("depth") + 1).alias("depth"),
        F.lit(False).alias("is_split"),
        "copies",
        F.lit(1).alias("times"),
        F.xxhash64("depth", "band", core).alias("bucket"),
        (lead - new_lead).alias("start"),
        num_windows.alias("windows"),
        new_lead.alias("lead"),
        F.substring(
            "content", lead - new_lead + 1, num_windows + window_size - 1
        ).alias("content"),
    )


def _segment_texts(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the text index and location of each segment in a buffer of concatenated texts."""
    run_starts, anchors, hashes = _anchor_runs(data, window_size)
    boundaries = np.unique(
        np.concatenate([run_starts, offsets, (offsets - window_size + 1).clip(0)])
    )
    starts = boundaries[:-1]
    window_counts = np.diff(boundaries)
    rows = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window_size <= offsets[rows + 1]
    starts = starts[in_bounds]
    window_counts = window_counts[in_bounds]
    rows = rows[in_bounds]
    run_idx = np.searchsorted(run_starts, starts, "right") - 1
    buckets = hashes[run_idx].view(np.int64)
    leads = anchors[run_idx] - starts

    candidates = np.flatnonzero(~np.diff([rows, buckets, window_counts]).any(axis=0))
    lengths = window_counts[candidates] + window_size - 1
    equals_next = (
        common_prefix_lengths(data, starts[candidates], starts[candidates + 1], lengths)
        == lengths
    )
    first_idx = np.delete(np.arange(len(starts)), candidates[equals_next] + 1)
    repeat_counts = np.diff(first_idx, append=len(starts))
    locations = [buckets, starts - offsets[rows], window_counts, leads]
    return rows[first_idx], [
        *(values[first_idx] for values in locations),
        repeat_counts,
    ]


def _anchor_runs(data: np.ndarray, window_size: int) -> list[np.ndarray]:
    """Return the first window, position and hash of each successive anchor."""
    width = _anchor_bytes(window_size)
    position_mask = np.uint64(
        (1 << (_WINDOW_BATCH_SIZE + window_size).bit_length()) - 1
    )
    runs, prev_anchor = [], -1
    for begin in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
        hashes = _rolling_hashes(
            data[begin : begin + _WINDOW_BATCH_SIZE + window_size - 1], width
        )
        # Pack the position into the low bits so the minimum gives the argmin (leftmost on ties).
        minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        num_candidates = window_size - width + 1
        while step := min(covered, num_candidates - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        anchors = (minima & position_mask).view(np.int64)
        run_starts = np.flatnonzero(np.diff(anchors, prepend=prev_anchor - begin))
        runs.append(
            (
                begin + run_starts,
                begin + anchors[run_starts],
                hashes[anchors[run_starts]],
            )
        )
        prev_anchor = begin + anchors[-1]
    return [np.concatenate(part) for part in zip(*runs)]


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width`` bytes at each position by repeatedly doubling an 8-byte span."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=1) * _HASH_MULTIPLIER
    covered = 8
    while covered < width:
        left = hashes[:-covered]
        hashes = ((left ^ left >> np.uint64(29)) + hashes[covered:]) * _HASH_MULTIPLIER
        covered = 2 * covered
    return hashes


def _anchor_bytes(window_size: int) -> int:
    """Choose the anchor length: longer anchors collide less, shorter ones yield fewer segments."""
    return max(8, 1 << (window_size // 3).bit_length() - 1)
