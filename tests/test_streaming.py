"""Test streaming jobs one micro-batch at a time: late data, restarts and failures around commits."""

import time
from contextlib import ExitStack
from dataclasses import replace
from datetime import date, timedelta
from itertools import count
from pathlib import Path
from shutil import copyfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tallyhouse.plans.ingest import INGESTED_SALES, LEDGER
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.store import Update
from tallyhouse.streaming import aggregates, intake
from tallyhouse.streaming.replay import read_feed, replay_feeds
from tallyhouse.tables import REP_RECORDS, REPS, TXN_RECORDS
from tests.helpers import build
from tests.helpers.build import NOON, rep_record, txn_record
from tests.helpers.compare import assert_same_rows
from tests.helpers.plans import count_shuffled_rows


class FileStreamFeed:
    def __init__(self, spark, table, folder: Path):
        self.table = table
        self.folder = folder
        self.numbers = count()
        (folder / "arrived").mkdir(parents=True)
        self.stream = read_feed(spark, table, str(folder / "arrived"))

    def deliver(self, *rows):
        staging_dir = build.write_tables(
            self.folder / "written", **{self.table.name: rows}
        )
        target_path = self.folder / f"arrived/{next(self.numbers)}.parquet"
        copyfile(f"{staging_dir}/{self.table.name}.parquet", target_path)
        return self.stream


@pytest.fixture
def txns(spark, tmp_path):
    return FileStreamFeed(spark, TXN_RECORDS, tmp_path / "txns")


@pytest.fixture
def hires(spark, tmp_path):
    return FileStreamFeed(spark, REP_RECORDS, tmp_path / "hires")


@pytest.fixture
def reps(spark):
    rows = [(n, f"Rep{n}", None, "North", 0.1) for n in range(1, 7)]
    return spark.createDataFrame(rows, REPS.schema)


@pytest.mark.parametrize("published", [False, True])
@pytest.mark.parametrize("stateful", [False, True])
def test_interrupted_batch_is_applied_exactly_once(
    txns, reps, store, monkeypatch, stateful, published
):
    def build_job(stream):
        if stateful:
            return aggregates.keep_daily_sales(stream, store)
        return aggregates.keep_product_facts(stream, reps, store)

    original_publish = Update._publish

    def publish_and_fail(update, delivery):
        if published:
            original_publish(update, delivery)
        raise OSError("made to fail")

    expected_failure = pytest.raises(StreamingQueryException, match="made to fail")
    with monkeypatch.context() as patch, expected_failure:
        patch.setattr(Update, "_publish", publish_and_fail)
        build_job(txns.deliver(txn_record(position=1))).catch_up()
    build_job(txns.deliver(txn_record(position=2))).catch_up()
    table = aggregates.DAILY_SALES if stateful else aggregates.LIVE_PRODUCT_FACTS
    assert_same_rows(store.read(table).select("sale_count"), [(2,)])


def test_refund_removes_rep_from_leaderboard(txns, reps, store):
    def update_leaderboard(*rows):
        aggregates.keep_leaderboard(txns.deliver(*rows), reps, store).catch_up()
        leaderboard_df = store.read(aggregates.LEADERBOARD).orderBy("sales_rank")
        return [row.rep_name for row in leaderboard_df.collect()]

    sales = [txn_record(rep_id=str(n), total=str(n)) for n in range(1, 7)]
    assert update_leaderboard(*sales) == ["Rep6", "Rep5", "Rep4", "Rep3", "Rep2"]
    assert update_leaderboard(txn_record(rep_id="6", total="-5")) == [
        "Rep5",
        "Rep4",
        "Rep3",
        "Rep2",
        "Rep1",
    ]


def test_late_sale_merges_two_sessions(txns, store):
    def update_sessions(*dates):
        stream = txns.deliver(
            *(txn_record(date=date_str, country=None) for date_str in dates)
        )
        aggregates.keep_buying_spells(stream, store).catch_up()
        sessions_df = aggregates.build_session_change_log().read(store.snapshot())
        return sessions_df.select("first_date", "last_date", "sale_count")

    first, last = date(2025, 1, 1), date(2025, 3, 2)
    assert_same_rows(
        update_sessions("1/1/2025", "3/2/2025"), [(first, first, 1), (last, last, 1)]
    )
    assert_same_rows(update_sessions("1/31/2025", "1/1/2025"), [(first, last, 4)])


def test_redelivered_record_is_deduplicated_after_restart(txns, store):
    old_record = txn_record(position=1, arrived=NOON - timedelta(days=400))
    intake.store_records_once(txns.deliver(old_record, old_record), store).catch_up()
    intake.store_records_once(
        txns.deliver(txn_record(position=4), old_record), store
    ).catch_up()
    gaps_df = intake.count_delivery_gaps(store.read(intake.UNIQUE_RECORDS))
    assert_same_rows(gaps_df.drop("last_arrived_at"), [("a.xml", 2, 1, 4, 2)])


def test_batch_is_shuffled_once_after_deduplicating_hot_key(txns, store, monkeypatch):
    shuffled_row_counts = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, path, **options):
        if intake.UNIQUE_RECORDS.name in path:
            shuffled_row_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    records = [txn_record(position=n) for n in range(30_000)]
    for batch in (records[:20_000], records[10_000:] + [records[-1]] * 10_000):
        intake.store_records_once(txns.deliver(*batch), store).catch_up()
    # The second batch shuffles its 20,000 distinct records plus the keys stored by the first.
    assert shuffled_row_counts == [20_000, pytest.approx(40_000, rel=0.01)]
    gaps_df = intake.count_delivery_gaps(store.read(intake.UNIQUE_RECORDS))
    assert_same_rows(gaps_df.drop("last_arrived_at"), [("a.xml", 30_000, 0, 29_999, 0)])


def test_multi_month_batch_has_bounded_output_file_count(txns, store, as_if_large):
    num_months, num_tasks = 12, 4
    arrival_times = [NOON + timedelta(days=31 * (n % num_months)) for n in range(2400)]
    stream = txns.deliver(
        *(txn_record(f"{n}.xml", 1, ts) for n, ts in enumerate(arrival_times))
    )
    intake.store_records_once(stream, store).catch_up()
    assert (
        num_months
        <= len(store.read(intake.UNIQUE_RECORDS).inputFiles())
        < num_months + num_tasks
    )


def test_deduplication_with_null_or_reused_keys(txns, store, as_if_large):
    null_keys = [
        txn_record(None, 1),
        txn_record("a.xml", None),
        txn_record("a.xml", None, qty="2"),
    ]
    null_payload = ("a.xml", 1, NOON, *[None] * 5)
    key_conflicts = [
        txn_record("a.xml", 2, customer=names) for names in (None, [], [None])
    ]
    null_timestamp = txn_record("b.xml", 1, None)
    reused_keys = [
        txn_record("a.xml", 1, None),
        txn_record("a.xml", 2, NOON + timedelta(days=60)),
    ]
    first_batch = [*null_keys, null_payload, *key_conflicts, null_timestamp]
    for batch in (
        first_batch * 2,
        [],
        [*null_keys, null_payload, *reused_keys, null_timestamp],
    ):
        intake.store_records_once(txns.deliver(*batch), store).catch_up()
    # Within a batch, only identical rows are deduplicated. Across batches, a stored record
    # matches only if all of its key columns and its arrival time are non-null.
    assert_same_rows(
        store.read(intake.UNIQUE_RECORDS).groupBy("source_file", "record_no").count(),
        [
            (None, 1, 2),
            ("a.xml", None, 4),
            ("a.xml", 1, 1),
            ("a.xml", 2, 3),
            ("b.xml", 1, 2),
        ],
    )


def test_older_rep_record_does_not_overwrite_newer_record(hires, store):
    for arrived_at, territory in (
        (NOON, "newer"),
        (NOON - timedelta(hours=1), "older"),
    ):
        stream = hires.deliver(
            rep_record(territory, arrived=arrived_at, territory=territory)
        )
        intake.keep_current_reps(stream, store).catch_up()
    assert_same_rows(
        intake.CURRENT_REPS.read(store.snapshot()).select("territory"), [("newer",)]
    )


def test_pending_transaction_is_released_after_restart(txns, hires, reps, store):
    def run_and_get_statuses():
        intake.hold_for_unknown_reps(txns.stream, hires.stream, reps, store).catch_up()
        return intake.get_pending_txn_status(store.snapshot()).select(
            "rep_id", "status"
        )

    txns.deliver(*(txn_record(position=n, rep_id=str(n)) for n in (1, 7, 8)))
    assert_same_rows(run_and_get_statuses(), [(7, "unmatched"), (8, "unmatched")])
    deadline = NOON + timedelta(hours=720)
    hires.deliver(
        rep_record(position=1, arrived=deadline, rid="r7"),
        rep_record(position=2, arrived=deadline + timedelta(microseconds=1), rid="r8"),
    )
    assert_same_rows(run_and_get_statuses(), [(7, "released"), (8, "unmatched")])


def test_malformed_files_are_recorded_without_stopping_stream(spark, tmp_path, store):
    # The first two files are intentionally malformed.
    for index, text in enumerate(["", "<txns>", build.txn_file(build.txn_xml())]):
        folder = build.write_files(
            tmp_path / "inbox", {f"pharmaSalesTxn-{index}.xml": text}
        )
        intake.ingest_xml(Inbox(spark, folder), store).catch_up()
    assert_same_rows(
        store.read(LEDGER).select("verdict"), zip(["ill_formed", "ill_formed", "ok"])
    )
    assert store.read(INGESTED_SALES).count() == 1


SPECIAL_FILE_NAMES = [
    "_pharmaSalesTxn.xml",
    ".pharmaSalesTxn.xml",
    "pharmaSalesTxn-10:30.xml",
]


@pytest.mark.parametrize("running", [False, True])
def test_empty_and_specially_named_files_each_trigger_a_commit(
    spark, tmp_path, store, running
):
    valid_xml = build.txn_file(build.txn_xml())
    files = dict.fromkeys(["pharmaSalesTxn.xml", *SPECIAL_FILE_NAMES], valid_xml) | {
        "pharmaSalesTxn-0.xml": ""
    }
    build.write_files(tmp_path / "outside", files)
    (tmp_path / "inbox").mkdir()
    job = intake.ingest_xml(Inbox(spark, tmp_path / "inbox"), store)
    with ExitStack() as cleanup:
        if running:
            cleanup.callback(job.start(every="200 milliseconds").stop)
        for expected_version, name in enumerate(files, 1):
            (tmp_path / "inbox" / name).hardlink_to(tmp_path / "outside" / name)
            if not running:
                job.catch_up()
            deadline = time.monotonic() + 90
            while (
                store.snapshot().version < expected_version
                and running
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
            assert store.snapshot().version == expected_version
    expected = [(name, "ok" if text else "ill_formed") for name, text in files.items()]
    assert_same_rows(store.read(LEDGER).select("source_file", "verdict"), expected)
    assert store.read(INGESTED_SALES).count() == 4


@pytest.mark.parametrize("kind", ["spells", "reps", "held"])
def test_batch_does_not_read_or_rewrite_history(
    txns, hires, reps, store, executed_plans, kind
):
    change_log, job = {
        "spells": (
            aggregates.build_session_change_log(),
            aggregates.keep_buying_spells(txns.stream, store),
        ),
        "reps": (intake.CURRENT_REPS, intake.keep_current_reps(hires.stream, store)),
        "held": (
            intake.PENDING_TXNS,
            intake.hold_for_unknown_reps(txns.stream, hires.stream, reps, store),
        ),
    }[kind]
    for ids in (range(100, 2100), [99]):
        txns.deliver(
            *(txn_record(position=n, rep_id=str(n), customer=str(n)) for n in ids)
        )
        hires.deliver(*(rep_record(position=n, rid=str(n)) for n in ids))
        job.catch_up()
    history_folder, new_folder = store.snapshot().folders(change_log.table)
    assert [history_folder] == store.snapshot(1).folders(change_log.table)
    assert store.spark.read.parquet(new_folder).count() == 1
    assert not executed_plans.having("write#")
    assert change_log.read(store.snapshot()).count() == 2001
    assert executed_plans.having("write#", change_log.read(store.snapshot()))


def test_change_log_is_compacted_at_max_parts(spark, store):
    change_log = replace(intake.ANNOUNCED_REPS, max_parts=3)
    for hours in (2, 1, 3, 4):
        with store.update() as update:
            change_log.add(
                update,
                spark.createDataFrame(
                    [(1, NOON + timedelta(hours=hours))], change_log.table.schema
                ),
            )
    assert (
        store.read(change_log.table).count()
        == len(store.snapshot().folders(change_log.table))
        == 2
    )
    assert_same_rows(
        change_log.read(store.snapshot()).selectExpr("hour(announced_at)"), [(13,)]
    )


def test_replay_runs_multiple_batches_with_restart(spark, odd_dir, store):
    versions_at_start = []

    def build_job(stream):
        versions_at_start.append(store.snapshot().version)
        return aggregates.keep_daily_sales(stream, store)

    replay_feeds({TXN_RECORDS: Dataset(spark, odd_dir).txn_records}, build_job)
    assert [*versions_at_start, store.snapshot().version] == [0, 1, 3]
