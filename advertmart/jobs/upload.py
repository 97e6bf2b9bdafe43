"""Incrementally upload job board files to a landing store."""

import logging
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmart.filesystem import make_directory
from advertmart.scratch import materialize, scratch_scope
from advertmart.session import collect_at_most, pack_small_files, run_concurrently
from advertmart.sources.files import MAX_FILES_PER_SCAN, last_byte, write_files
from advertmart.sources.landing import LandingStore, extract_parent_folder
from advertmart.sources.mounted import mounted_path

log = logging.getLogger(__name__)


def upload_files(
    source: LandingStore, files: DataFrame, target: LandingStore
) -> DataFrame:
    """Upload the ``files`` from ``source`` that are missing or different in ``target``.

    Returns the ``file_path`` of each uploaded file. The upload is idempotent: it relies only on the
    contents of ``target``, so a rerun resumes a failed upload and is otherwise a no-op. Only the
    target folders of these files are listed, and only copies with a matching length are read.
    """
    spark = target.spark
    make_directory(spark, target.root)
    source_files = files.withColumn("file_path", source.file_path())
    with pack_small_files(spark):
        source_digests, target_digests = run_concurrently(
            spark,
            lambda: materialize(_compute_fingerprints(source.contents(files))),
            lambda: materialize(
                _compute_fingerprints(_read_candidate_duplicates(source_files, target))
            ),
        )
        pending = source_digests.join(
            target_digests, ["file_path", "digest"], "left_anti"
        )
        pending = materialize(pending.join(source_files, "file_path"))
        counts = dict(pending.groupBy("ending").count().collect())

        def upload_group(group: DataFrame) -> None:
            write_files(source.contents(group), target.root)

        # Writing to a remote store takes one pass per distinct last byte, so group files by it.
        groups = [pending.filter(F.col("ending") == ending) for ending in counts]
        if groups and mounted_path(spark, target.root):
            groups = [pending]
        with scratch_scope(spark):
            run_concurrently(spark, *(partial(upload_group, group) for group in groups))
    log.info("Sent %d files to %s", sum(counts.values()), target.root)
    return pending.select("file_path")


def _read_candidate_duplicates(
    source_files: DataFrame, target: LandingStore
) -> DataFrame:
    """Read target files that match a source file's path and length, skipping corrupt files."""
    folders = source_files.select(extract_parent_folder(F.col("file_path"))).distinct()
    leaves = [
        PurePosixPath(f)
        for (f,) in collect_at_most(folders, MAX_FILES_PER_SCAN, "folders")
    ]
    scan_dirs = {str(folder) for leaf in leaves for folder in (leaf, *leaf.parents)}
    existing = target.all_files(scan_dirs.__contains__).withColumn(
        "file_path", target.file_path()
    )
    candidates = existing.join(source_files, ["file_path", "length"], "left_semi")
    return target.contents(candidates, ignoreCorruptFiles=True)


def _compute_fingerprints(contents: DataFrame) -> DataFrame:
    ending = last_byte(F.col("content")).alias("ending")
    return contents.select("file_path", F.sha2("content", 256).alias("digest"), ending)
