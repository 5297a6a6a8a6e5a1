"""Tests that each task reads its inbox files in small batches."""

import io
import os
from hashlib import sha256
from random import Random
from types import SimpleNamespace

from pyarrow.fs import LocalFileSystem

from tallyhouse.sources.inbox import Inbox, _read_files
from tests.helpers import build
from tests.helpers.compare import assert_same_rows


def test_files_are_read_in_order_in_small_batches(tmp_path):
    sizes = [0, *[300_000] * 7, 3_000_000, 5, 0]
    files = {f"{n}.xml": bytes([65 + n]) * size for n, size in enumerate(sizes)}
    folder = build.write_files(tmp_path, files)
    batches = list(
        _read_files(LocalFileSystem(), (f"{folder}/{name}" for name in files))
    )
    assert [content for batch in batches for content in batch.to_pylist()] == list(
        files.values()
    )
    assert [len(batch) for batch in batches] == [4, 3, 1, 1, 2]


def test_large_files_bypass_python_workers(spark, tmp_path, monkeypatch):
    def read_small_files_only(filesystem, paths):
        from tallyhouse.sources.inbox import _read_files as read_files

        paths = list(paths)
        if any(os.path.getsize(path) > 8 << 20 for path in paths):
            raise MemoryError("A long file was read whole")
        return read_files(filesystem, paths)

    monkeypatch.setattr("tallyhouse.sources.inbox._read_files", read_small_files_only)
    folder = build.write_files(
        tmp_path, {"long.xml": b"x" * 9_000_000, "short.xml": b"<a/>"}
    )
    sizes_df = (
        Inbox(spark, folder).documents().selectExpr("source_file", "length(content)")
    )
    assert_same_rows(sizes_df, [("long.xml", 9_000_000), ("short.xml", 4)])


def test_large_file_paths_support_special_characters(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.inbox._LONG_FILE_BYTES", 4)
    names = ["a", "_b", ".c", "10:30", "ü 5%20+", "[d]", "{e,f}", "g*?", "h\\i", "j=1#"]
    files = {f"{name}.xml": b"\xff\0 - " + name.encode() for name in names} | {
        "empty.xml": b""
    }
    inbox = Inbox(spark, build.write_files(tmp_path / "year=[2024] 5%", files))
    assert_same_rows(
        inbox.documents(), [(name, len(data), data) for name, data in files.items()]
    )


def test_large_files_that_spark_cannot_open_are_read_in_chunks(
    spark, tmp_path, monkeypatch
):
    class ReadLimitedFile(io.FileIO):
        def read(self):
            return self.read_at(os.path.getsize(self.name), 0)

        def read_at(self, size, offset):
            if size > 2 << 20:
                raise MemoryError(f"A read of {size} bytes")
            return os.pread(self.fileno(), size, offset)

    # Synthetic data: chunk boundaries split multibyte characters, and some bytes are invalid UTF-8.
    files = {
        "_long.xml": "€".encode() * 3_000_000,
        "1:2.xml": Random(1).randbytes(9 << 20),
    }
    files |= {"long.xml": b"x" * 9_000_000, "_short.xml": b"<a/>"}
    folder = build.write_files(tmp_path, files)
    inbox = Inbox(spark, folder).pinned()
    stub_fs = SimpleNamespace(open_input_file=ReadLimitedFile)
    monkeypatch.setattr(
        "tallyhouse.sources.inbox.arrow_location", lambda _: (stub_fs, folder)
    )
    hashes_df = inbox.documents().selectExpr("source_file", "sha2(content, 256)")
    assert_same_rows(
        hashes_df, [(name, sha256(data).hexdigest()) for name, data in files.items()]
    )
