"""Exact substring deduplication of long byte sequences using enhanced suffix arrays.

No suffix array is built over the whole corpus. Texts are split into segments so that all
duplicates of a window land in the same small bucket (``segments``). Identical segments are
deduplicated, each task builds and scans the suffix arrays for its buckets (``suffix_array``), and
the repeats are joined back to every occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.llm.extension import extend_to_maximal_repeats
from tallyhouse.llm.frames import (
    materialize_and_cleanup,
    document_key,
    let,
    settle,
    unpack_row,
    pack_row,
)
from tallyhouse.llm.segments import find_shared_segments
from tallyhouse.llm.suffix_array import SuffixArray
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.spreading import across_tasks

_SEGMENT_BATCH_SIZE = 512
_CONTENT_KEY_COLUMNS = ["bucket", "content_hash"]

# Maps a suffix array and its strings to arrays of string indices, offsets, lengths and extra fields.
_ReportFn = Callable[
    [SuffixArray, pa.Array], Iterator[dict[str, np.ndarray | pa.Array]]
]


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_segments: int = 512
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Matches are computed on the original input, may overlap and never cross document boundaries.
    All occurrences are removed. Adds ``n_bytes`` (the original size), ``removed`` (the merged
    spans, as ``start`` and ``end`` UTF-8 byte offsets) and ``kept_bytes``. ``text`` retains only
    the characters that had none of their bytes removed.

    All rows are preserved, as are other columns unless they clash with those names. A null text
    has zero bytes and stays null. Ids do not affect matching, so duplicate rows count as repeats.
    ``bucket_segments`` bounds memory per task and never changes the result.
    """
    spans = materialize_and_cleanup(
        docs.sparkSession,
        lambda: _find_repeated_spans(docs, min_bytes, bucket_segments),
    )
    keyed_docs = docs.select(pack_row(), document_key().alias("document"))
    text = F.col("row.text")
    data = F.coalesce(text, F.lit("")).cast("binary")
    has_no_repeats = F.isnull("spans")
    return unpack_row(
        keyed_docs.join(spans, "document", "left"),
        {
            "text": F.when(has_no_repeats, text).otherwise(
                let(data, _remaining_characters)
            ),
            "n_bytes": F.length(data).cast("long"),
            "removed": F.coalesce("spans", F.array()),
            "kept_bytes": F.when(has_no_repeats, data).otherwise(
                let(data, _remaining_bytes)
            ),
        },
    )


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = 200, bucket_segments: int = 512
) -> DataFrame:
    """Find the repeats that ``remove_repeats`` removes.

    Returns ``repeat_id``, ``length``, ``doc_id`` and ``start``, with one row per occurrence. Each
    repeat is maximal over the full texts. For every repeated substring of ``min_bytes`` bytes, the
    maximal repeat with exactly its occurrences is included, so all removed bytes are covered.
    Repeats that arise only where others overlap may be omitted, since near-duplicates produce
    quadratically many of them. Duplicate rows are reported once.
    """

    def build_repeat_groups() -> DataFrame:
        return extend_to_maximal_repeats(
            docs, _find_chained_repeats(docs, min_bytes, bucket_segments)
        )

    return materialize_and_cleanup(docs.sparkSession, build_repeat_groups)


def _find_chained_repeats(
    docs: DataFrame, min_bytes: int, bucket_segments: int
) -> DataFrame:
    """Find segment-level maximal repeats and merge those contiguous in every occurrence."""

    def report_occurrences(
        suffix_array: SuffixArray, strings: pa.Array
    ) -> Iterator[dict]:
        for begin, end, length in suffix_array.maximal_repeats(min_bytes):
            offset = suffix_array.offset[begin]
            content = strings[suffix_array.string[begin]].as_py()[
                offset : offset + length
            ]
            yield {
                "string": suffix_array.string[begin:end],
                "offset": suffix_array.offset[begin:end],
                "length": np.full(end - begin, length),
                "repeat_id": pa.repeat(hashlib.md5(content).hexdigest(), end - begin),
            }

    matches = _scan_segments(
        docs, min_bytes, bucket_segments, report_occurrences, "repeat_id string"
    )
    occurrences = matches.withColumn(
        "time", F.explode(F.sequence(F.lit(0), F.col("times") - 1))
    )
    start = F.col("start") + F.col("offset") + F.col("time") * F.col("stride")
    pieces = settle(
        occurrences.select("repeat_id", "length", "document", start.alias("start"))
    )
    return settle(
        lookup(pieces.drop("length"), _merge_piece_chains(pieces), "repeat_id")
    )


def _merge_piece_chains(pieces: DataFrame) -> DataFrame:
    """Return the first ``repeat_id`` and total ``length`` of each chain of partial repeats.

    Overlapping or adjacent pieces are chained if they have the same occurrence pattern: the same
    documents and the same offsets relative to their first occurrence.
    """
    first_occurrence = F.min(F.struct("document", "start")).alias("first")
    with_first = lookup(
        pieces, pieces.groupBy("repeat_id").agg(first_occurrence), "repeat_id"
    )
    pattern_hash = F.bit_xor(
        F.xxhash64("document", F.col("start") - F.col("first.start"))
    )
    patterns = with_first.groupBy("repeat_id", "first", "length").agg(
        pattern_hash.alias("pattern")
    )
    end = F.col("first.start") + F.col("length")
    span_groups = _group_overlapping_spans(
        patterns.select("repeat_id", "pattern", "first.*", end.alias("end")), "pattern"
    )
    first_repeat_id = F.min(F.struct("start", "repeat_id"))["repeat_id"].alias(
        "repeat_id"
    )
    chains = span_groups.agg(
        first_repeat_id, (F.max("end") - F.min("start")).alias("length")
    )
    return chains.select("repeat_id", "length")


def _group_overlapping_spans(spans: DataFrame, *within: str) -> GroupedData:
    """Group each document's overlapping or adjacent spans transitively (gaps and islands)."""
    window_spec = Window.partitionBy("document", *within).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(window_spec))
        .groupBy("document", *within, "run")
    )


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, bucket_segments: int
) -> DataFrame:
    """Return the merged byte spans covered by repeats, for each document that has any."""

    def report_coverage(suffix_array: SuffixArray, strings: pa.Array) -> Iterator[dict]:
        match_lengths = np.zeros(len(suffix_array.string), np.int64)
        for begin, end, length in reversed(
            list(suffix_array.maximal_repeats(min_bytes))
        ):
            match_lengths[begin:end] = length
        # All repeats in a segment contain its anchor, so their union is one contiguous span.
        string_ids = suffix_array.string[match_lengths > 0]
        offsets = suffix_array.offset[match_lengths > 0]
        starts = np.full(len(strings), min_bytes)
        ends = np.zeros(len(strings), np.int64)
        np.minimum.at(starts, string_ids, offsets)
        np.maximum.at(ends, string_ids, offsets + match_lengths[match_lengths > 0])
        covered = np.flatnonzero(ends)
        yield {
            "string": covered,
            "offset": starts[covered],
            "length": (ends - starts)[covered],
        }

    def merge_spans(matches: DataFrame) -> DataFrame:
        min_start = F.min("offset")
        max_end = F.max(F.col("offset") + F.col("length"))
        return matches.groupBy(_CONTENT_KEY_COLUMNS).agg(
            (max_end - min_start).alias("length"), min_start.alias("offset")
        )

    start = F.col("start") + F.col("offset")
    end = start + F.col("length") + (F.col("times") - 1) * F.col("stride")
    segment_spans = _scan_segments(
        docs, min_bytes, bucket_segments, report_coverage, combine=merge_spans
    )
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "span"
    )
    merged = _group_overlapping_spans(
        segment_spans.select("document", start.alias("start"), end.alias("end"))
    ).agg(span)
    return merged.groupBy("document").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _scan_segments(
    docs: DataFrame,
    min_bytes: int,
    bucket_segments: int,
    report_fn: _ReportFn,
    *extra_fields: str,
    combine: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Join each document segment to the ``report_fn`` results for its content.

    A split segment inherits the results of its sub-segments, which ``combine`` may aggregate.
    """
    if min_bytes < 8:
        raise ValueError("Repeats must be at least 8 bytes long")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            contents = batch["content"]
            _, bucket_idx, bucket_sizes = np.unique(
                batch["bucket"], return_inverse=True, return_counts=True
            )
            window_counts = pc.binary_length(contents).to_numpy() - min_bytes + 1
            # The content of a singleton bucket can only repeat in full.
            suffix_counts = np.where(bucket_sizes[bucket_idx] > 1, window_counts, 1)
            suffix_array = SuffixArray(
                contents, batch["count"].to_numpy(), suffix_counts
            )
            for result in report_fn(suffix_array, contents):
                keys = batch.select([*_CONTENT_KEY_COLUMNS, "depth"]).take(
                    result.pop("string")
                )
                yield pa.record_batch(
                    {name: keys[name] for name in keys.column_names} | result
                )

    fields = [
        "bucket long, content_hash long, depth int, offset long, length long",
        *extra_fields,
    ]
    segments = find_shared_segments(docs, min_bytes, bucket_segments)
    matches = settle(
        segments.filter(~F.col("is_split"))
        .groupBy("bucket", "content", "depth")
        .agg(F.sum(F.col("times") * F.col("copies")).alias("count"))
        .withColumn("content_hash", F.xxhash64("content"))
        .transform(across_tasks, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(scan_partition, ", ".join(fields))
    )
    locations = segments.withColumn("content_hash", F.xxhash64("content"))
    max_depth = segments.agg(F.max("depth")).first()[0] or 0
    results = _filter_by_depth(matches, max_depth)
    for depth in range(max_depth, 0, -1):
        sub_segments = _filter_by_depth(locations, depth).select(
            *_CONTENT_KEY_COLUMNS, "whole", "start"
        )
        parent_cols = {name: F.col("whole")[name] for name in _CONTENT_KEY_COLUMNS}
        parent_cols["offset"] = F.col("start") + F.col("offset")
        parent_results = (
            lookup(sub_segments, results, _CONTENT_KEY_COLUMNS)
            .withColumns(parent_cols)
            .select(results.columns)
        )
        results = _filter_by_depth(matches, depth - 1).unionByName(
            settle(combine(parent_results))
        )
    locations = _filter_by_depth(locations, 0).select(
        *_CONTENT_KEY_COLUMNS, "document", "start", "times", "stride"
    )
    return lookup(locations, results, _CONTENT_KEY_COLUMNS)


def _filter_by_depth(df: DataFrame, depth: int) -> DataFrame:
    """Select the rows at ``depth``. Buckets never span depths, so each can be joined separately."""
    return df.filter(F.col("depth") == depth).drop("depth")


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by bucket into small batches without splitting any bucket."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > _SEGMENT_BATCH_SIZE:
            buckets = buffer["bucket"].to_numpy()
            split_idx = np.searchsorted(buckets, buckets[_SEGMENT_BATCH_SIZE], "right")
            if split_idx == len(buffer):
                break
            yield buffer[:split_idx]
            buffer = buffer[split_idx:]
    if buffer:
        yield buffer


def _remaining_bytes(data: Column) -> Column:
    return _concat_between_spans(data, lambda position, _: position).cast("binary")


def _remaining_characters(data: Column) -> Column:
    def align_to_char_boundary(position: Column, step: int) -> Column:
        def is_boundary(candidate: Column) -> Column:
            return ~F.substring(data, candidate + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        candidates = (position + step * distance for distance in range(4))
        return F.coalesce(
            *(F.when(is_boundary(pos), pos) for pos in candidates), position
        )

    return _concat_between_spans(data, align_to_char_boundary)


def _concat_between_spans(
    data: Column, align_fn: Callable[[Column, int], Column]
) -> Column:
    """Concatenate the gaps around ``spans``, moving each gap's bounds inward with ``align_fn``."""

    def extract_gap(start: Column, end: Column) -> Column:
        start, end = align_fn(start, 1), align_fn(end, -1)
        return F.substring(data, start + 1, end - start).cast("string")

    starts = F.array_prepend(F.col("spans.end"), F.lit(0).cast("long"))
    ends = F.array_append(F.col("spans.start"), F.length(data).cast("long"))
    return F.array_join(F.zip_with(starts, ends, extract_gap), "")
