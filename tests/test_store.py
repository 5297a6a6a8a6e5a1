from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.session import run_concurrently
from tallyhouse.sources.store import Delivery, Store
from tallyhouse.tables import Table
from tests.helpers.compare import assert_same_rows

NOTES_TABLE = Table("notes", {"year": "int", "text": "string"}, key=("year",))
YEARLY_TABLE = Table("yearly", NOTES_TABLE.columns, key=("year",), partition="year")


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NOTES_TABLE.schema).coalesce(
        1
    )


@pytest.mark.parametrize(
    "table", [NOTES_TABLE, YEARLY_TABLE], ids=lambda table: table.name
)
def test_replace_append_and_reset(spark, tmp_path, notes, table):
    store = Store(spark, tmp_path / "odd [name] 5%")
    assert store.read(table).dtypes == [("year", "int"), ("text", "string")]
    store.publish({table: notes((1, "old"))})
    store.publish({table: notes((2, "new"))})
    with store.update() as update:
        assert_same_rows(update.append(table, notes((2, None))), [(2, None)])
    assert_same_rows(store.read(table), [(2, "new"), (2, None)])
    store.reset(table)
    assert store.read(table).isEmpty()
    assert_same_rows(store.snapshot(1).read(table), [(1, "old")])


def test_uncommitted_writes_are_not_visible_to_readers(store, notes):
    with store.update() as update:
        update.replace(NOTES_TABLE, notes((1, "a")))
        assert update.read(NOTES_TABLE).count() == 1
        assert store.read(NOTES_TABLE).isEmpty()


def test_failed_publish_leaves_all_tables_unchanged(store, notes):
    store.publish({NOTES_TABLE: notes((1, "old")), YEARLY_TABLE: notes((1, "old"))})
    failing_df = notes((2, "new")).selectExpr(
        "year", "raise_error('made to fail') AS text"
    )
    with pytest.raises(PySparkException, match="made to fail"):
        store.publish({NOTES_TABLE: notes((2, "new")), YEARLY_TABLE: failing_df})
    assert_same_rows(
        store.read(NOTES_TABLE).union(store.read(YEARLY_TABLE)), [(1, "old")] * 2
    )


def test_write_conflict_rejects_later_commit(store, notes):
    with pytest.raises(FileExistsError), store.update() as stale_update:
        stale_update.replace(NOTES_TABLE, notes((1, "slower")))
        store.publish({NOTES_TABLE: notes((1, "faster"))})
    assert_same_rows(store.read(NOTES_TABLE), [(1, "faster")])


def test_upsert_rewrites_only_affected_partitions(store, notes):
    store.publish({YEARLY_TABLE: notes((1, "kept"), (11, "old"))})
    unchanged_partition, _ = store.snapshot().folders(YEARLY_TABLE)
    with store.update() as update:
        update.upsert(YEARLY_TABLE, notes((11, "new"), (3, "added")))
    assert_same_rows(store.read(YEARLY_TABLE), [(1, "kept"), (11, "new"), (3, "added")])
    assert unchanged_partition in store.snapshot().folders(YEARLY_TABLE)
    assert store.obsolete_folders(YEARLY_TABLE) == []


def test_deliveries_are_recorded_only_on_commit(store):
    with pytest.raises(KeyError), store.update(Delivery("feed", 5)):
        raise KeyError
    with store.update(Delivery("feed", 3)):
        pass
    assert [store.has_applied(Delivery("feed", n)) for n in (2, 3, 5)] == [
        False,
        True,
        False,
    ]
    assert not store.has_applied(Delivery("other"))


def test_out_of_order_deliveries_are_applied_exactly_once(store):
    applied = []
    for batch_id in (5, 4, 5, 1, 9, 0, 4, 2, 7, 3, 1, 9):
        store.apply(
            Delivery("feed", batch_id),
            lambda _, batch_id: applied.append(batch_id),
            batch_id,
        )
    assert applied == [5, 4, 1, 9, 0, 2, 7, 3]


def test_open_store_discovers_new_versions_without_relisting(spark, store, monkeypatch):
    store.reset(NOTES_TABLE)
    assert store.snapshot().version == 1
    monkeypatch.setattr(store.root, "last_name", lambda _: pytest.fail("listed again"))
    other_store = Store(spark, store.root.location)
    for writer in (other_store, other_store, store, other_store):
        writer.reset(NOTES_TABLE)
    assert (
        store.snapshot().version
        == Store(spark, store.root.location).snapshot().version
        == 5
    )


def test_compaction_makes_original_folders_obsolete(store, notes):
    for year in (1, 2):
        with store.update() as update:
            update.append(NOTES_TABLE, notes((year, "a")))
    original_folders = store.snapshot().folders(NOTES_TABLE)
    store.compact(NOTES_TABLE)
    assert_same_rows(store.read(NOTES_TABLE), [(1, "a"), (2, "a")])
    assert sorted(store.obsolete_folders(NOTES_TABLE)) == sorted(original_folders)
    assert store.obsolete_folders(NOTES_TABLE, versions_kept=2) == []


def test_scratch_scope_deletes_only_its_own_files(spark):
    def create_scratch_file():
        return Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))

    outer_file = create_scratch_file()
    with scratch_scope(spark):
        scoped_files = run_concurrently(spark, create_scratch_file, create_scratch_file)
        assert all(file.exists() for file in scoped_files)
    assert outer_file.exists()
    assert not any(file.exists() for file in scoped_files)
