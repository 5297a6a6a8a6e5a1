"""Split documents into slices so Python workers never hold a whole large document in memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 256 << 10


def slice_content(content: Column, passes: int = 1, width: int = SLICE_BYTES) -> Column:
    """Split binary ``content`` into an array of structs of ``slices`` (array size) and ``slice``.

    Content of up to ``SLICE_BYTES`` produces one slice, even if empty. Longer content is split
    into slices of at most ``width`` bytes, and the whole sequence is emitted ``passes`` times.
    """

    def build_slices(data: Column) -> Column:
        step = F.when(F.length(data) > SLICE_BYTES, min(width, SLICE_BYTES)).otherwise(
            SLICE_BYTES
        )
        slices_per_pass = F.greatest(F.ceil(F.length(data) / step), F.lit(1)).cast(
            "int"
        )
        count = F.when(slices_per_pass > 1, slices_per_pass * passes).otherwise(1)

        def get_slice(index: Column) -> Column:
            chunk = F.substring(data, index % slices_per_pass * step + 1, step)
            return F.struct(count.alias("slices"), chunk.alias("slice"))

        return F.transform(F.sequence(F.lit(0), count - 1), get_slice)

    # Bind the content to a lambda variable, or Spark would copy the column value for every slice.
    return F.transform(F.array(content), build_slices)[0]


def group_slices_by_document(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Group ``(slices, slice, *extra)`` rows by document. Rows must be in their original order.

    Yields each document's first row, with ``slice`` replaced by an iterator over all its slices.
    That iterator must be exhausted before advancing to the next document.
    """
    rows = iter(rows)
    for count, first, *extra in rows:
        chunks: Iterator[pa.Scalar] = chain(
            [first], (row[1] for row in islice(rows, count - 1))
        )
        yield count, (chunk.as_buffer() for chunk in chunks), *extra
