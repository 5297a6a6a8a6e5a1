"""Bin-pack documents into training sequences, splitting only those longer than one sequence."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_binary_array, block_slices, concat_ranges
from tallyhouse.llm.bin_completion import complete_bins
from tallyhouse.llm.bpe import Vocabulary
from tallyhouse.llm.frames import settle, unpack_row, pack_row
from tallyhouse.operators.spreading import across_tasks

_TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the ids every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Null or empty text yields one piece containing
    only ``end_id``. Each row is split independently, even if its id is null or duplicated.
    Other columns are ignored.
    """

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = vocabulary.encode(batch["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
            _TOKEN_ID_DTYPE
        )
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * capacity, capacity
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": to_binary_array(ids, lengths),
            }
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                tokenize_batch(batch[block]) for block in block_slices(batch["text"])
            )

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    *,
    shard_pieces: int = 20_000,
    steps_per_piece: int = 30,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, independent of source or
    content, so each shard reflects the corpus's length distribution. Each shard is packed by best
    fit. Bin completion then searches for a packing with fewer sequences, for ``steps_per_piece``
    steps per piece or until it proves that none exists. The search uses only piece lengths.

    Every row is assigned once, including duplicates; pieces of equal length are assigned in
    input order. Rows whose ``length`` is null or outside 1 to ``capacity`` get nulls. Existing
    ``sequence_id`` and ``offset`` columns are overwritten; all others are preserved.
    """
    numbered = pieces.select(
        pack_row(),
        F.col("length").cast("long"),
        F.monotonically_increasing_id().alias("number"),
    )
    materialized = settle(numbered)
    shard_id = F.pmod(
        F.xxhash64("number"), F.lit(materialized.count() // shard_pieces + 1)
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("number", "descending")])
        lengths = shard["length"].to_pylist()
        row_ids_by_length = defaultdict(list)
        for length, row_id in zip(lengths, shard["number"].to_pylist(), strict=True):
            row_ids_by_length[length].append(row_id)
        rows = []
        for sequence in complete_bins(
            lengths, capacity, steps_per_piece * len(lengths)
        ):
            sequence_id = row_ids_by_length[sequence[0]][-1]
            offset = 0
            for length in sequence:
                rows.append((row_ids_by_length[length].pop(), sequence_id, offset))
                offset += length
        return pa.table(list(np.array(rows).T), ["number", "sequence_id", "offset"])

    assignments = (
        materialized.filter(F.col("length").between(1, capacity))
        .select("number", "length", shard_id.alias("shard"))
        .transform(across_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, "number long, sequence_id long, offset long")
    )
    packed = materialized.join(assignments, "number", "left")
    return unpack_row(packed, {name: F.col(name) for name in ("sequence_id", "offset")})


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, per-piece ``doc_ids`` and ``offsets``."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.filter(F.isnotnull("sequence_id")).groupBy("sequence_id")
    return sequences.agg(
        F.sum("length").alias("length"), pieces.alias("pieces")
    ).select(
        "sequence_id",
        "length",
        F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
            "ids"
        ),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
