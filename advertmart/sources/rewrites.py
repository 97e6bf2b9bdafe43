"""Crash-recoverable file replacement for Parquet tables.

New files are written to a staging folder, then every pending move is recorded in a journal. A
failure before the journal is written leaves the tables unchanged; after that, ``finish`` replays
the remaining moves. Replaced files are kept in the ``_superseded`` folder.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from advertmart.filesystem import (
    exists,
    hadoop_path,
    map_in_parallel,
    move_files,
    read_json,
    write_json_atomic,
)
from advertmart.session import run_concurrently
from advertmart.sources.listing import walk


class UnfinishedRewrite(RuntimeError):
    """A job was interrupted while replacing files, so some rows may be duplicated."""


class Replacement(NamedTuple):
    """Files to replace, relative to their table, and a ``write`` callback that stages new ones.

    ``notes`` lists any staged metadata files. They describe the new files, so they are moved last.
    """

    old_files: Sequence[str]
    write: Callable[[str], None]
    notes: Sequence[str] = ()


def is_data(file_path: str) -> bool:
    """Return whether Spark reads a file or folder with this name as part of a table."""
    return not file_path.rpartition("/")[2].startswith(("_", "."))


def list_data_files(spark: SparkSession, table: str) -> dict[str, int]:
    """Return the size of each data file in a table, keyed by relative path."""
    return {
        file.path: file.length
        for file in walk(spark, table, is_data)
        if is_data(file.path)
    }


class RewriteJournal:
    """Write-ahead journal for the tables under ``root``. Only one job may use it at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._journal = f"{root}/_rewrite.json"

    def apply(self, replacements: Mapping[str, Replacement]) -> None:
        """Rewrite the tables in order, adding each one's new files before removing its old ones."""
        self.require_finished()
        rewrite_id, steps = uuid.uuid4().hex, []
        staging = f"{self.root}/_staging/{rewrite_id}"
        writes = (
            partial(r.write, f"{staging}/{table}") for table, r in replacements.items()
        )
        run_concurrently(self.spark, *writes)
        for table, replacement in replacements.items():
            staged = f"_staging/{rewrite_id}/{table}"
            archive = f"_superseded/{rewrite_id}/{table}"
            steps += [
                (
                    staged,
                    table,
                    list(list_data_files(self.spark, f"{staging}/{table}")),
                ),
                (table, archive, list(replacement.old_files)),
                (staged, table, list(replacement.notes)),
            ]
        write_json_atomic(self.spark, self._journal, steps)
        self.finish()
        file_system, staging_path = hadoop_path(self.spark, staging)
        file_system.delete(staging_path, True)

    def finish(self) -> None:
        """Complete the pending rewrite, if there is one."""
        steps = read_json(self.spark, self._journal)
        for source, target, names in steps or ():
            moves = {
                f"{self.root}/{source}/{n}": f"{self.root}/{target}/{n}" for n in names
            }
            source_exists = map_in_parallel(partial(exists, self.spark), moves)
            move_files(
                self.spark,
                dict(
                    move
                    for move, pending in zip(moves.items(), source_exists)
                    if pending
                ),
            )
        if steps:
            write_json_atomic(self.spark, self._journal, [])

    def require_finished(self) -> None:
        if read_json(self.spark, self._journal):
            raise UnfinishedRewrite(
                f"a job stopped while changing {self.root}; run it again"
            )
