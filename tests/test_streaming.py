"""Tests that streams restarted between out-of-order batches neither lose nor duplicate records."""

from pathlib import Path

import pyarrow.parquet as pq
from advertmart.plans.inputs import boards
from advertmart.sources.tables import INPUT_SCHEMAS, stream_table
from advertmart.streaming.pages import AdvertRecords, LinkFetches
from advertmart.streaming.postings import CurrentAdverts, DailyBoardCounts, RoleViewRows
from tests.support.load_model import ModelWarehouse, cleaned
from tests.support.page_model import Site
from tests.support.tables import arrow_table, assert_rows, frame, read_rows, write_files


def delete_last_commit(checkpoint_dir):
    """Delete the latest commit file to simulate a crash just before the last micro-batch commits."""
    last_commit = max(
        Path(checkpoint_dir, "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink()


def wait_until(query, condition):
    """Wait up to two minutes for ``condition`` to hold, then stop the streaming query."""
    try:
        assert any(query.awaitTermination(0.1) or condition() for _ in range(1200))
    finally:
        query.stop()


def run_with_replay(spark, job, data_dir, source_dir, *table_names):
    """Stream the tables in two batches, replay the second batch and return the job's output."""
    for batch_index in range(2):
        for name in table_names:
            (source_dir / name).mkdir(exist_ok=True)
            batch = arrow_table(
                INPUT_SCHEMAS[name], read_rows(data_dir, name)[batch_index::2]
            )
            pq.write_table(batch, source_dir / name / f"{batch_index}.parquet")
        streams = [
            stream_table(spark, str(source_dir / name), name) for name in table_names
        ]
        job.start(*streams).awaitTermination()
    delete_last_commit(job.checkpoint)
    job.start(*streams).awaitTermination()
    return job.read()


def test_current_adverts(spark, awkward_dir, tmp_path):
    rows = [
        row
        for row in map(cleaned, read_rows(awkward_dir, "job_postings"))
        if row["job_url"]
    ]
    expected = []
    for url in {row["job_url"] for row in rows}:
        url_rows = [row for row in rows if row["job_url"] == url]
        timestamps = sorted(
            filter(None, (row["date_extracted"] for row in url_rows))
        ) or [None]
        latest = max(
            (r for r in url_rows if r["date_extracted"] == timestamps[-1]),
            key=lambda r: r["ingest_seq"],
        )
        expected.append(
            latest
            | {
                "first_seen": timestamps[0],
                "last_seen": timestamps[-1],
                "sightings": len(url_rows),
            }
        )
    job = CurrentAdverts(spark, str(tmp_path / "job"))
    assert_rows(
        run_with_replay(spark, job, awkward_dir, tmp_path, "job_postings"), expected
    )


def test_daily_board_counts(spark, awkward_dir, tmp_path):
    rows_by_board_day = {}
    for row in map(cleaned, read_rows(awkward_dir, "job_postings")):
        if row["date_extracted"]:
            rows_by_board_day.setdefault(
                (row["website_name"], row["date_extracted"].date()), []
            ).append(row)
    expected = [
        (
            *key,
            len(rows),
            *(
                sum(row[name] is None for row in rows)
                for name in ("job_title", "salary_range")
            ),
            max(row["date_extracted"] for row in rows),
        )
        for key, rows in rows_by_board_day.items()
    ]
    job = DailyBoardCounts(spark, str(tmp_path / "job"))
    assert_rows(
        run_with_replay(spark, job, awkward_dir, tmp_path, "job_postings"), expected
    )
    assert "RocksDB" in Path(job.checkpoint, "offsets", "0").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_role_view_rows(spark, awkward_dir, tmp_path):
    expected = ModelWarehouse(read_rows(awkward_dir, "job_postings")).view_rows()
    job = RoleViewRows(spark, str(tmp_path / "job"))
    assert_rows(
        run_with_replay(spark, job, awkward_dir, tmp_path, "job_postings"), expected
    )


def test_advert_records(spark, awkward_dir, tmp_path):
    site = Site(awkward_dir)
    job = AdvertRecords(spark, str(tmp_path / "job"), boards(spark, awkward_dir))
    records_df = run_with_replay(spark, job, awkward_dir, tmp_path, "advert_pages")
    assert_rows(records_df, map(site.record, site.current_adverts.values()))


def test_link_fetches(spark, awkward_dir, tmp_path):
    job = LinkFetches(spark, str(tmp_path / "job"), boards(spark, awkward_dir))
    matches_df = run_with_replay(
        spark, job, awkward_dir, tmp_path, "listing_pages", "advert_pages"
    )
    assert_rows(matches_df, Site(awkward_dir).link_fetches())
