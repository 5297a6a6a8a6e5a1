"""Helpers for processing a task's Arrow batches in large chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

ROWS_PER_CHUNK = 1_000_000


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_size: int = ROWS_PER_CHUNK
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``chunk_size`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
