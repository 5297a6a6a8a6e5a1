"""Archive of XML documents stored as table rows (``file_path``, ``xml_text``).

Reading a folder requires listing it and opening every file. A table of documents avoids both
costs and is splittable like any other table, so the largest histories are stored this way.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.filesystem import Folder, arrow_location
from tallyhouse.functions.measures import coalesce_zero
from tallyhouse.session import temporary_settings
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.routing import XmlFiles
from tallyhouse.sources.slices import group_slices_by_document, slice_content
from tallyhouse.sources.xml import read_balanced

# Cap the Arrow batch size, or Spark would send a Python worker thousands of documents at a time.
_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": 1 << 20}


@dataclass(frozen=True)
class ArchivedInbox(XmlFiles):
    """An XML source that reads ``archive`` as if it had been unpacked into an inbox."""

    archive: DataFrame

    def _records(
        self, reader: Callable[..., DataFrame], file_filter: Column
    ) -> DataFrame:
        return read_archive(
            reader, self.archive, file_filter & ~F.col("source_file").contains("/")
        )


def read_archive(
    reader: Callable[..., DataFrame],
    archive_df: DataFrame,
    file_filter: Column | None = None,
) -> DataFrame:
    """Apply an XML reader to the ``.xml`` entries, optionally filtered by ``file_filter``."""
    documents_df = archive_df.filter(F.col("file_path").endswith(".xml")).select(
        F.col("file_path").alias("source_file"),
        F.octet_length("xml_text").alias("size_bytes"),
        F.col("xml_text").cast("binary").alias("content"),
    )
    if file_filter is not None:
        documents_df = documents_df.filter(file_filter)
    sizes_df = documents_df.select("size_bytes", F.spark_partition_id().alias("task"))
    total_bytes, largest_bytes, num_partitions = sizes_df.agg(
        coalesce_zero(F.sum("size_bytes")),
        coalesce_zero(F.max("size_bytes")),
        F.count_distinct("task"),
    ).first()

    # XML compresses so well that a mid-sized archive has too few input splits to use all cores.
    num_cores = archive_df.sparkSession.sparkContext.defaultParallelism
    if num_partitions < num_cores:
        documents_df = documents_df.repartition(num_cores, "source_file")
    return read_balanced(reader, documents_df, total_bytes, largest_bytes)


def pack(inbox: Inbox) -> DataFrame:
    """Convert inbox files to archive rows, byte for byte, with the current time as ``arrived_at``."""
    return inbox.documents().select(
        F.col("source_file").alias("file_path"),
        F.current_timestamp().alias("arrived_at"),
        F.col("content").cast("string").alias("xml_text"),
    )


def unpack(archive_df: DataFrame, folder: str | os.PathLike) -> int:
    """Write the archived documents as files under ``folder``, and return the file count.

    Each file is written atomically, so tasks can be retried and a stream can watch the folder.
    """
    target_folder = Folder(archive_df.sparkSession, folder)
    target_folder.create()
    location = target_folder.location

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_location(location)
        temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
        rows = (
            row
            for counts, parts, paths in (batch.columns for batch in batches)
            for row in zip(counts.to_pylist(), parts, paths.to_pylist(), strict=True)
        )
        file_count = 0
        for _, parts, path in group_slices_by_document(rows):
            if path.startswith("/") or ".." in path.split("/"):
                raise ValueError(f"{path!r} points outside the folder")
            if "/" in path:
                filesystem.create_dir(posixpath.dirname(f"{root}/{path}"))
            with filesystem.open_output_stream(temp_path) as file:
                for part in parts:
                    file.write(part)
            filesystem.move(temp_path, f"{root}/{path}")
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    slices_df = archive_df.select(
        F.inline(slice_content(F.col("xml_text").cast("binary"))), "file_path"
    )
    file_counts_df = slices_df.mapInArrow(write_files, "files bigint")
    with temporary_settings(archive_df.sparkSession, _SMALL_BATCH_SETTINGS):
        return file_counts_df.agg(F.sum("files")).first()[0] or 0
