"""Reader for the landing folder of incoming XML files.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, cannot open names
containing a colon, and hold the entire listing on the driver. A load must account for every
file, so Spark tasks list the folder into a table, and other tasks then read the files by name.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filesystem import Folder, arrow_location, escape_glob_path
from tallyhouse.scratch import materialize
from tallyhouse.sources.routing import XmlFiles
from tallyhouse.sources.xml import read_balanced

_FETCHED_BYTES_PER_TASK = 32 << 20
_FETCHED_BYTES_PER_BATCH = 1 << 20
_FILES_PER_BATCH = 10_000

# Files above this size are never fully loaded into a Python worker. Spark's binaryFile source
# reads them unless the name matches the hidden file pattern.
_LONG_FILE_BYTES = 8 << 20
_HIDDEN_FILE_PATTERN = r"^[_.]|:"

# Each listing task scans every name in a mounted folder, but only stats the files in its shard.
_MAX_LISTING_TASKS = 16


class FileListing(NamedTuple):
    """A materialized table of ``source_file`` and ``size_bytes``, with summary statistics."""

    files: DataFrame
    count: int
    total_bytes: int
    largest_bytes: int


@dataclass(frozen=True)
class Inbox(XmlFiles):
    """The ``.xml`` files directly inside ``folder``. Move files in only once fully written.

    Each read lists the folder again, unless ``listed`` pins the inbox to an earlier listing.
    """

    spark: SparkSession
    folder: str | os.PathLike
    listed: FileListing | None = None

    def listing(self) -> DataFrame:
        """Return ``source_file`` and ``size_bytes`` for every file, without opening any."""
        if self.listed:
            return self.listed.files
        num_shards = self._listing_tasks()
        return self._list_shares(self.spark.range(num_shards, numPartitions=num_shards))

    def listings(self) -> DataFrame:
        """Return a stream in which each micro-batch is a full, current listing of the folder."""
        rate_reader = self.spark.readStream.format("rate-micro-batch")
        num_shards = self._listing_tasks()
        shards_df = rate_reader.options(
            rowsPerBatch=num_shards, numPartitions=num_shards
        ).load()
        return self._list_shares(shards_df.select(F.col("value") % num_shards))

    def pinned(self) -> Inbox:
        return self if self.listed else self.limited_to(materialize(self.listing()))

    def limited_to(self, listing_df: DataFrame) -> Inbox:
        """Return an inbox pinned to a subset of a materialized listing. No other file is opened."""
        stats = (
            listing_df.agg(F.count("*"), F.sum("size_bytes"), F.max("size_bytes"))
            .fillna(0)
            .first()
        )
        return replace(self, listed=FileListing(listing_df, *stats))

    def documents(self) -> DataFrame:
        """Return the listing with each file's binary ``content``."""
        return self._fetched(self.pinned().listed, F.lit(True))

    def _records(
        self, reader: Callable[..., DataFrame], file_filter: Column
    ) -> DataFrame:
        listing = self.pinned().listed
        documents_df = self._fetched(listing, file_filter)
        return read_balanced(
            reader, documents_df, listing.total_bytes, listing.largest_bytes
        )

    def _list_shares(self, shards_df: DataFrame) -> DataFrame:
        location = self._location()
        num_shards = self._listing_tasks()

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_id in (
                shard_id for batch in batches for shard_id in batch[0].to_pylist()
            ):
                entries = _list_xml_files(location, shard_id, num_shards)
                while batch_entries := list(islice(entries, _FILES_PER_BATCH)):
                    yield pa.record_batch(
                        list(zip(*batch_entries)), ["source_file", "size_bytes"]
                    )

        return shards_df.mapInArrow(list_files, "source_file string, size_bytes bigint")

    def _fetched(self, listing: FileListing, file_filter: Column) -> DataFrame:
        location = self._location()

        @F.arrow_udf("binary")
        def read_file_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            filesystem, path = arrow_location(location)
            for names in batches:
                yield from _read_files(
                    filesystem, (f"{path}/{name}" for name in names.to_pylist())
                )

        num_partitions = max(
            self._cores(), listing.total_bytes // _FETCHED_BYTES_PER_TASK
        )

        def with_content(listing_df: DataFrame) -> DataFrame:
            repartitioned_df = listing_df.repartition(num_partitions, "source_file")
            return repartitioned_df.withColumn(
                "content", read_file_contents("source_file")
            )

        filtered_df = listing.files.filter(file_filter)
        if listing.largest_bytes <= _LONG_FILE_BYTES:
            return with_content(filtered_df)
        is_large = F.col("size_bytes") > _LONG_FILE_BYTES
        return self._with_long_files(
            with_content(filtered_df.filter(~is_large)), filtered_df.filter(is_large)
        )

    def _with_long_files(
        self, documents_df: DataFrame, listing_df: DataFrame
    ) -> DataFrame:
        """Read and append the listed large files. Given their size, there are at most four per read task."""
        is_hidden = F.col("source_file").rlike(_HIDDEN_FILE_PATTERN)
        rows = listing_df.select("source_file", is_hidden).collect()
        location = self._location()
        visible_paths = [
            escape_glob_path(f"{location}/{file_name}")
            for file_name, hidden in rows
            if not hidden
        ]
        if hidden_count := len(rows) - len(visible_paths):
            hidden_files_df = listing_df.filter(is_hidden).repartition(
                hidden_count, "source_file"
            )
            documents_df = self._fetched_in_parts(hidden_files_df).unionByName(
                documents_df
            )
        if not visible_paths:
            return documents_df
        file_name = F.substring_index("path", "/", -1).alias("source_file")
        contents_df = (
            self.spark.read.format("binaryFile")
            .load(visible_paths)
            .select(file_name, "content")
        )
        return (
            F.broadcast(listing_df)
            .join(contents_df, "source_file")
            .unionByName(documents_df)
        )

    def _fetched_in_parts(self, listing_df: DataFrame) -> DataFrame:
        """Read the listed files in chunks in Python, and reassemble them in Spark."""
        location = self._location()
        chunk_size = _FETCHED_BYTES_PER_BATCH

        @F.arrow_udf("binary")
        def read_file_chunks(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            filesystem, path = arrow_location(location)
            for names, offsets in batches:
                for name, offset in zip(
                    names.to_pylist(), offsets.to_pylist(), strict=True
                ):
                    with filesystem.open_input_file(f"{path}/{name}") as file:
                        chunk = file.read_at(chunk_size, offset)
                    yield pa.array([chunk], pa.binary())

        offset = F.explode(
            F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(chunk_size))
        )
        # concat_ws needs an array of strings. Casting to string and back preserves every byte.
        chunk = read_file_chunks("source_file", "start").cast("string")
        chunks_df = listing_df.withColumn("start", offset).withColumn("part", chunk)
        sorted_chunks = F.sort_array(F.collect_list(F.struct("start", "part")))["part"]
        content = F.concat_ws("", sorted_chunks).cast("binary")
        return chunks_df.groupBy(*listing_df.columns).agg(content.alias("content"))

    def _listing_tasks(self) -> int:
        """Return the number of listing tasks.

        A remote store returns names and sizes in a single response, which cannot be sharded.
        """
        is_mounted = self._location().startswith("file:")
        return min(self._cores(), _MAX_LISTING_TASKS) if is_mounted else 1

    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    def _location(self) -> str:
        return Folder(self.spark, self.folder).location


def _read_files(
    filesystem: arrow_fs.FileSystem, paths: Iterable[str]
) -> Iterator[pa.Array]:
    """Yield file contents in order, in small batches. An oversized file gets its own zero-copy batch."""
    batch, batch_bytes = [], 0
    for path in paths:
        with filesystem.open_input_file(path) as file:
            content = file.read()
        if batch and batch_bytes + len(content) > _FETCHED_BYTES_PER_BATCH:
            yield pa.array(batch, pa.binary())
            batch, batch_bytes = [], 0
        if len(content) > _FETCHED_BYTES_PER_BATCH:
            offsets = pa.array([0, len(content)], pa.int32()).buffers()[1]
            yield pa.Array.from_buffers(
                pa.binary(), 1, [None, offsets, pa.py_buffer(content)]
            )
        else:
            batch.append(content)
            batch_bytes += len(content)
    if batch:
        yield pa.array(batch, pa.binary())


def _list_xml_files(
    location: str, shard_id: int, num_shards: int
) -> Iterator[tuple[str, int]]:
    """Yield the name and size of each XML file in one hash shard of a folder, non-recursively."""

    def is_xml_in_shard(name: str) -> bool:
        return (
            name.endswith(".xml")
            and zlib.crc32(os.fsencode(name)) % num_shards == shard_id
        )

    filesystem, path = arrow_location(location)
    if isinstance(filesystem, arrow_fs.LocalFileSystem):
        with os.scandir(path) as entries:
            shard_files = (
                entry
                for entry in entries
                if is_xml_in_shard(entry.name) and entry.is_file()
            )
            yield from ((entry.name, entry.stat().st_size) for entry in shard_files)
    else:
        entries = filesystem.get_file_info(arrow_fs.FileSelector(path))
        shard_files = (
            entry
            for entry in entries
            if is_xml_in_shard(entry.base_name) and entry.is_file
        )
        yield from ((entry.base_name, entry.size) for entry in shard_files)
