"""Tests for rewrites, withdrawals and quarantine releases. All failures are simulated."""

from datetime import datetime
from itertools import count

import pytest
from advertmart.jobs.release import release_quarantine
from advertmart.operators.star import denormalize, count_facts_per_member
from advertmart.schema import DATE, LANDING, TITLE, URL, get_declared_width
from advertmart.sources.rewrites import Replacement, RewriteJournal, UnfinishedRewrite
from advertmart.sources.warehouse import QUARANTINE, Warehouse
from tests.support.tables import assert_rows, postings, write_files
from tests.support.warehouses import make_loader, inject_move_failure


def url_usage(warehouse):
    return count_facts_per_member(warehouse.tables(), [URL]).drop("dim_name")


@pytest.mark.parametrize("moves", range(5))
def test_rewrite_recovers_from_failure_at_any_move(spark, tmp_path, monkeypatch, moves):
    def make_replacement(old_files, text):
        return Replacement(
            old_files, lambda path: write_files(tmp_path / path, {"new": text})
        )

    write_files(tmp_path, {"a/1": "old", "a/x=1/2": "old", "a/3": "kept", "b/1": "old"})
    journal = RewriteJournal(spark, str(tmp_path))
    move_counter = count()
    inject_move_failure(monkeypatch, lambda path: next(move_counter) == moves)
    with pytest.raises(OSError):
        journal.apply(
            {
                "a": make_replacement(["1", "x=1/2"], "A"),
                "b": make_replacement(["1"], "B"),
            }
        )
    with pytest.raises(UnfinishedRewrite):
        journal.require_finished()
    journal.finish()
    journal.require_finished()
    files = (file for file in tmp_path.glob("[ab]/**/*") if file.is_file())
    contents = {str(file.relative_to(tmp_path)): file.read_text() for file in files}
    assert contents == {"a/3": "kept", "a/new": "A", "b/new": "B"}
    assert [f.read_text() for f in tmp_path.glob("_superseded/**/[12]")] == ["old"] * 3


def test_quarantine_release_is_idempotent_and_persists_widths(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    extracted_at = datetime(2024, 1, 2)
    loader = make_loader(warehouse)
    long_emoji = "🚀" * 300
    long_ascii = "w" * 299
    rows = [
        {"job_title": title, "date_extracted": extracted_at}
        for title in (long_emoji, "fits", long_ascii, long_emoji)
    ]
    loader.load(
        postings(spark, *rows, {"job_title": long_emoji, "location": long_emoji})
    )

    inject_move_failure(monkeypatch, lambda path: f"{tmp_path}/{QUARANTINE}" in path)
    with pytest.raises(OSError):
        release_quarantine(loader, {"job_title": 300})
    assert release_quarantine(loader, {"job_title": 300}) == 0

    facts_df = denormalize(warehouse.tables()).select(
        TITLE.id_column, TITLE.field, DATE.id_column
    )
    assert_rows(
        facts_df,
        [(1, "fits", 1), (2, long_emoji, 1), (2, long_emoji, 1), (3, long_ascii, 1)],
    )
    violations_df = warehouse.scan(QUARANTINE).selectExpr(
        "ingest_seq", "inline(misfits)"
    )
    assert_rows(violations_df, [(4, "location", "too_long", 300, 255)])
    assert_rows(warehouse.scan(LANDING).select("job_title"), [("fits",)])
    assert (
        get_declared_width(
            Warehouse(spark, str(tmp_path)).posting_schema()["job_title"]
        )
        == 300
    )
    assert (
        get_declared_width(warehouse.tables()[TITLE.table].schema["job_title"]) == 300
    )
    for widths in ({"job_title": 299}, {"date_extracted": 30}):
        with pytest.raises(ValueError, match="cannot be raised"):
            release_quarantine(loader, widths)
