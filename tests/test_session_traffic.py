"""Tests for the data sent to the driver when loading landing files."""

import uuid

from advertmart.operators.members import with_description_key, with_descriptions
from advertmart.schema import DESCRIPTION_KEY
from advertmart.sources.files import scan_files
from advertmart.sources.landing import LandingStore
from tests.support.plans import exchanged_columns
from tests.support.tables import postings, write_files


def test_scanning_mounted_files_skips_distributed_file_listing(spark, tmp_path):
    def count_scan_setup_jobs(file_count):
        file_contents = {f"{n}.csv": "line" for n in range(file_count)}
        files = LandingStore(
            spark, write_files(tmp_path / str(file_count), file_contents)
        ).files()
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            lines_df = scan_files(files, "text")
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert lines_df.count() == file_count
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_scan_setup_jobs(40) == count_scan_setup_jobs(2)


def test_new_description_hashes_are_not_broadcast(spark):
    batch_df = postings(spark, {"job_description": "a" * 100})
    new_members_df = with_description_key(batch_df).selectExpr(
        "ingest_seq AS first_seq", DESCRIPTION_KEY
    )
    assert exchanged_columns(with_descriptions(new_members_df, batch_df)) == {
        "first_seq"
    }
