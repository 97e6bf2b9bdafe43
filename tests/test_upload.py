"""Uploading files to a landing store. The damage to stored files is made up for the tests."""

from hashlib import sha256

import pytest

from advertmart.cli import main
from advertmart.filesystem import write_bytes
from advertmart.jobs import upload
from advertmart.jobs.upload import upload_files
from advertmart.sources import files
from advertmart.sources.landing import LandingStore
from tests.support.tables import assert_rows, write_files

TEXTS = {
    "a/2024/1/2/jobs.csv": '\N{BYTE ORDER MARK}job_url\r\nu1\r\n"u\n2"\r\n',
    "a/2024/1/2/again.csv": '\N{BYTE ORDER MARK}job_url\r\nu1\r\n"u\n2"\r\n',
    "a/2024/1/3/_retry [1] 100%+.csv": "job_url\ncafé",
    "a/2024/1/3/empty.csv": "",
    "_b/.notes.txt.gz": "not compressed\0",
    "loose.CSV": "\n",
}
RECORD_COUNTS = [2, 2, 1, 0, None, None]


def upload_and_list_paths(source, target):
    return {
        row.file_path
        for row in upload_files(source, source.all_files(), target).collect()
    }


def test_uploads_only_missing_and_corrupted_files(spark, tmp_path, mount):
    source = LandingStore(spark, write_files(tmp_path / "source", TEXTS))
    target = LandingStore(spark, f"{mount}/store")
    assert upload_and_list_paths(source, target) == set(TEXTS)

    truncated_path, modified_path, _, extended_path, *_ = TEXTS
    corrupted_files = {
        truncated_path: "",
        modified_path: TEXTS[modified_path].replace("1", "7"),
        extended_path: "x",
    }
    write_files(tmp_path / "store", corrupted_files)
    assert upload_and_list_paths(source, target) == set(corrupted_files)
    assert upload_and_list_paths(source, target) == set()

    contents = [text.encode() for text in TEXTS.values()]
    assert [(tmp_path / "store" / name).read_bytes() for name in TEXTS] == contents
    digests = (sha256(content).hexdigest() for content in contents)
    assert_rows(
        target.inventory(), zip(TEXTS, map(len, contents), digests, RECORD_COUNTS)
    )
    assert {path.name for path in (tmp_path / "store").iterdir() if path.is_dir()} == {
        "a",
        "_b",
    }


def test_overwrites_changed_files_of_same_size_and_preserves_other_files(
    spark, tmp_path, capsys
):
    texts = {"a/x.csv": "new", "a/same.csv": "same", "a/at 10:30.csv": "timed"}
    source_dir = write_files(tmp_path / "source", texts)
    store_dir = write_files(
        tmp_path / "store", {"a/x.csv": "old", "a/same.csv": "same", "b/y": "y"}
    )
    assert main(["upload", "--source", source_dir, "--landing", store_dir]) == 0
    assert capsys.readouterr().out == "2 files sent\n"
    for name, text in (texts | {"b/y": "y"}).items():
        assert (tmp_path / "store" / name).read_text() == text


def test_failed_upload_raises_and_leaves_no_partial_files(spark, tmp_path):
    source = LandingStore(spark, write_files(tmp_path / "source", {"a/x.csv": "text"}))
    target = LandingStore(
        spark, write_files(tmp_path / "store", {"a": "a file in the way"})
    )
    with pytest.raises(Exception, match="(?i)director"):
        upload_and_list_paths(source, target)
    assert [path.name for path in (tmp_path / "store").iterdir()] == ["a"]


def test_rejects_path_traversal_outside_store(spark, tmp_path):
    contents_df = spark.sql("SELECT 'a/../../x' AS file_path, X'FF' AS content")
    with pytest.raises(ValueError, match="outside"):
        files.write_files(contents_df, str(tmp_path / "store"))


def test_executors_write_directly_to_mounted_store(spark, tmp_path, mount, monkeypatch):
    for func_name in ("move_files", "write_bytes"):
        monkeypatch.setattr(
            files, func_name, lambda *_, **__: pytest.fail("done by the session")
        )
    source = LandingStore(spark, write_files(tmp_path / "source", TEXTS))
    target = LandingStore(spark, f"{mount}/store")
    # Leave a stale checksum file that does not match the content about to be uploaded.
    write_bytes(spark, f"{target.root}/a/2024/1/2/jobs.csv", b"stale")
    assert upload_and_list_paths(source, target) == set(TEXTS)
    stored_df = target.contents(target.all_files()).selectExpr(
        "file_path", "string(content)"
    )
    assert_rows(stored_df, TEXTS.items())


def test_mounted_file_checksums_match_hadoop(spark, tmp_path):
    content = bytes(range(256)) * 5
    write_bytes(spark, str(tmp_path / "theirs"), content)
    contents_df = spark.sql(
        "SELECT 'ours' AS file_path, :content AS content", {"content": content}
    )
    files.write_files(contents_df, str(tmp_path))
    assert (tmp_path / ".ours.crc").read_bytes() == (
        tmp_path / ".theirs.crc"
    ).read_bytes()


def test_upload_to_remote_store_preserves_bytes(spark, tmp_path, mount, monkeypatch):
    for module in (files, upload):
        monkeypatch.setattr(module, "mounted_path", lambda *_: None)
    source = LandingStore(spark, write_files(tmp_path / "source", TEXTS))
    assert upload_and_list_paths(source, LandingStore(spark, f"{mount}/store")) == set(
        TEXTS
    )
    for name, text in TEXTS.items():
        assert (tmp_path / "store" / name).read_bytes() == text.encode()
