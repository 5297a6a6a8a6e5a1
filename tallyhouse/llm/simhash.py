"""Near-duplicate detection by SimHash and multi-index hashing (Norouzi et al., 2012)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    apply_in_blocks,
    document_key,
    settle,
    unpack_row,
    pack_row,
)
from tallyhouse.operators.components import with_connected_component
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.spreading import across_tasks

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 50_000


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: a bit is set if over half the shingles' XXH64 hashes have it set.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as one shingle. Null texts and texts without words hash to 0.
    """

    def hash_text(text: bytes) -> int:
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)
        )
        bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
        num_shingles = 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, _FINGERPRINT_BITS)
                .sum(0, np.uint16)
            )
            num_shingles += len(batch)
        return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()

    def hash_texts(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
        return pa.array(map(hash_text, encoded), pa.int64())

    return apply_in_blocks(hash_texts, text, "long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate group ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and each
    connected component is identified by its lowest id. Texts without words are linked like any
    others. Rows with a null id are linked too, and ``component_id`` is null only if every id in
    the group is null. Duplicate rows produce duplicate results, and other columns are ignored.
    """
    groups = _with_group_representative(docs, shingle_words, max_distance)
    return groups.select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one full row per near-duplicate group: the one with the lowest id, nulls last.

    Ties on id are broken by a hash of the text. If both are equal, an arbitrary row is kept.
    """
    groups = _with_group_representative(docs, shingle_words, max_distance)
    representatives = (
        groups.filter(F.col("document") == F.col("leader")).groupBy("document").count()
    )
    representatives = settle(representatives)
    keyed_docs = docs.select(pack_row(), document_key().alias("document"))
    deduplicated = keyed_docs.join(
        representatives.filter(F.col("count") == 1), "document", "left_semi"
    )
    duplicate_keys = representatives.filter(F.col("count") > 1)
    if not duplicate_keys.isEmpty():
        duplicate_rows = keyed_docs.join(
            duplicate_keys, "document", "left_semi"
        ).transform(settle)
        deduplicated = deduplicated.unionByName(
            duplicate_rows.dropDuplicates(["document"])
        )
    return unpack_row(deduplicated, {})


def find_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 4096
) -> DataFrame:
    """Return all pairs of distinct fingerprints within ``max_distance``, as ``one`` and ``other``.

    Each ``fingerprint`` is split into segments, and each segment keys a hash table. Two similar
    fingerprints differ in at most one bit of some segment, so probing each table with that small
    Hamming ball finds them; the full distance is then verified. A pair may be returned twice.

    Buckets with more than ``max_bucket_size`` fingerprints are never compared pairwise. A probe
    that hits one also enumerates the bits outside the segment and joins on the full fingerprint.
    In both cases, the work per fingerprint is bounded and no pair is missed.
    """
    segments = list(_segments(max_distance))
    fingerprint_col = F.col("fingerprint")

    def build_bucket_key(segment: int, flip_mask: int = 0) -> Column:
        bits = fingerprint_col.bitwiseXOR(_signed_long_literal(flip_mask)).bitwiseAND(
            _signed_long_literal(_bit_mask(segments[segment][0]))
        )
        return F.struct(
            F.lit(segment).alias("segment"),
            bits.alias("bits"),
            _signed_long_literal(flip_mask).alias("flipped"),
        )

    join_keys = ["segment", "bits"]
    index_keys = F.inline(
        F.array(*(build_bucket_key(segment) for segment in range(len(segments))))
    )
    index_df = fingerprints.select(fingerprint_col.alias("other"), index_keys).drop(
        "flipped"
    )
    probe_keys = (
        build_bucket_key(segment, flip_mask)
        for segment, (bits, radius) in enumerate(segments)
        for flip_mask in _hamming_ball_masks(bits, radius)
    )
    repartitioned = across_tasks(fingerprints, "fingerprint")
    probes = repartitioned.select(
        fingerprint_col.alias("one"), F.inline(F.array(*probe_keys))
    )
    # When two fingerprints differ in a bit, only the one with that bit set needs to probe.
    probes = probes.filter(
        F.col("one").bitwiseAND(F.col("flipped")) == F.col("flipped")
    )

    oversized = settle(
        index_df.groupBy(join_keys).count().filter(F.col("count") > max_bucket_size)
    )
    candidate_dfs = []
    if not oversized.isEmpty():
        index_df = lookup(index_df, oversized, join_keys, "left_anti")
        skewed_probes = across_tasks(
            settle(lookup(probes, oversized, join_keys, "left_semi")), "one"
        )
        targets = fingerprints.select(fingerprint_col.alias("other"))
        for segment, (bits, _) in enumerate(segments):
            candidates = _expand_candidates(
                skewed_probes.filter(F.col("segment") == segment), bits, max_distance
            )
            candidate_dfs.append(candidates.join(targets, "other", "left_semi"))
    candidate_dfs.append(probes.join(index_df, join_keys))

    is_canonical_pair = (F.col("flipped") != 0) | (F.col("one") > F.col("other"))
    is_similar = F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= max_distance
    verified_dfs = (
        df.filter(is_canonical_pair & is_similar).select("one", "other")
        for df in candidate_dfs
    )
    return reduce(DataFrame.unionByName, verified_dfs)


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Find each document's group representative, deduplicating fingerprints before the search."""
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    documents = settle(docs.select(document_key().alias("document"), fingerprint_col))
    fingerprints = settle(
        documents.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    edges = find_similar_fingerprints(fingerprints.select("fingerprint"), max_distance)
    components = settle(
        with_connected_component(fingerprints, "fingerprint", edges, "root")
    )
    representatives = components.groupBy("root").agg(F.min("first").alias("leader"))
    assignments = lookup(components, representatives, "root").select(
        "fingerprint", "leader"
    )
    return lookup(documents, assignments, "fingerprint")


def _segments(max_distance: int) -> Iterator[tuple[range, int]]:
    """Yield each segment's bit range and search radius.

    A pair that exceeds the radius in every segment must also exceed ``max_distance``.
    """
    num_segments = max_distance // 2 + 1
    for segment in range(num_segments):
        bits = range(
            segment * _FINGERPRINT_BITS // num_segments,
            (segment + 1) * _FINGERPRINT_BITS // num_segments,
        )
        yield bits, min(1, max_distance - 2 * segment)


def _expand_candidates(
    probes: DataFrame, segment_bits: range, max_distance: int
) -> DataFrame:
    """Enumerate each possible ``other`` fingerprint in the probed bucket within the distance."""
    outside_bits = [bit for bit in range(_FINGERPRINT_BITS) if bit not in segment_bits]
    masks = np.array(
        list(_hamming_ball_masks(outside_bits, max_distance)), np.uint64
    ).view(np.int64)
    flip_mask = F.col("flipped").bitwiseOR(F.col("outside"))
    candidates = probes.withColumn("outside", F.explode(F.lit(masks)))
    candidates = candidates.filter(F.bit_count(flip_mask) <= max_distance)
    return candidates.withColumn("other", F.col("one").bitwiseXOR(flip_mask))


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> Iterator[int]:
    return (
        _bit_mask(flipped)
        for size in range(radius + 1)
        for flipped in combinations(bits, size)
    )


def _bit_mask(bits: Sequence[int]) -> int:
    return sum(1 << bit for bit in bits)


def _signed_long_literal(unsigned: int) -> Column:
    return F.lit(np.uint64(unsigned).view(np.int64).item()).cast("long")
