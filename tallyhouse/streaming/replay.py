"""Read feeds as streams and replay historical data through a streaming job.

A replay backfills a job's tables under the worst-case conditions it must handle: rows arrive
out of order, across multiple micro-batches, and the job restarts partway through.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.filesystem import Folder, escape_glob_path
from tallyhouse.scratch import create_scratch_folder
from tallyhouse.sources.archive import unpack
from tallyhouse.sources.inbox import Inbox
from tallyhouse.streaming.job import StreamJob
from tallyhouse.tables import Table

# Partitions of the historical data to deliver before each run of the job.
_PARTS_BY_RUN = ((0,), (1, 2))
_NUM_PARTS = sum(map(len, _PARTS_BY_RUN))


def read_feed(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` recursively, using the table's schema."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        escape_glob_path(folder)
    )


def replay_feeds(
    feeds: Mapping[Table, DataFrame], job_factory: Callable[..., StreamJob]
) -> None:
    """Replay all rows of ``feeds`` through a job. ``job_factory`` receives one stream per feed.

    The data is copied, so omit columns the job does not use; omitted columns are read as null.
    """
    spark = next(iter(feeds.values())).sparkSession
    root = Folder(spark, create_scratch_folder(spark, "replay"))
    for table, df in feeds.items():
        partitioned_df = df.withColumn("part", F.floor(F.rand(seed=0) * _NUM_PARTS))
        partitioned_df.write.parquet(
            root / f"recorded/{table.name}", partitionBy="part"
        )
        Folder(spark, root / f"arrived/{table.name}").create()

    def deliver_partitions(table: Table, parts: tuple[int, ...]) -> DataFrame:
        staging_dir = f"recorded/{table.name}"
        landing_dir = f"arrived/{table.name}"
        files_per_part = 1
        for part_dir in {f"part={part_id}" for part_id in parts}.intersection(
            root.names(staging_dir)
        ):
            files_per_part = max(
                files_per_part, len(root.names(f"{staging_dir}/{part_dir}"))
            )
            root.move(f"{staging_dir}/{part_dir}", f"{landing_dir}/{part_dir}")
        return read_feed(spark, table, root / landing_dir, files_per_part)

    for parts in _PARTS_BY_RUN:
        job_factory(*(deliver_partitions(table, parts) for table in feeds)).catch_up()


def replay_files(
    archive_df: DataFrame, job_factory: Callable[[Inbox], StreamJob]
) -> None:
    """Unpack all archived documents into an inbox in batches, restarting the job after each."""
    spark = archive_df.sparkSession
    inbox = Inbox(spark, create_scratch_folder(spark, "inbox"))
    for part_id in range(_NUM_PARTS):
        unpack(
            archive_df.filter(
                F.pmod(F.xxhash64("file_path"), F.lit(_NUM_PARTS)) == part_id
            ),
            inbox.folder,
        )
        job_factory(inbox).catch_up()
