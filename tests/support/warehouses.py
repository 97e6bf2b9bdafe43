"""Helpers for building loaders and input batches for small test warehouses."""

from advertmart.jobs.load import Loader
from advertmart.sources import rewrites
from advertmart.sources.buckets import BucketedFolder
from tests.support.awkward import BOARDS, GAZETTEER
from tests.support.plans import columns_per_exchange
from tests.support.tables import frame, postings


def make_loader(warehouse, **options):
    spark = warehouse.spark
    boards_df = frame(spark, "job_boards", BOARDS)
    gazetteer_df = frame(spark, "gazetteer", GAZETTEER)
    return Loader(warehouse, boards_df, gazetteer_df, **options)


def postings_with_urls(spark, *urls):
    return postings(spark, *({"job_url": url} for url in urls))


def capture_dimension_exchanges(monkeypatch):
    """Return a live dict of ``columns_per_exchange`` for each dimension table's latest append."""
    exchanges_by_table = {}
    original_append = BucketedFolder.append

    def spy_append(folder, df, bucket_expr):
        bucketed_df = df.repartition(folder.buckets, bucket_expr).withColumn(
            folder.column, bucket_expr
        )
        # Spark only removes a redundant shuffle under another operator; sample() mimics the write.
        exchanges_by_table[folder.path.rpartition("/")[2]] = columns_per_exchange(
            bucketed_df.to(folder.schema).sample(0.5)
        )
        original_append(folder, df, bucket_expr)

    monkeypatch.setattr(BucketedFolder, "append", spy_append)
    return exchanges_by_table


def inject_move_failure(monkeypatch, should_fail):
    """Patch moves to run serially and fail once, on the first source matching ``should_fail``."""
    original_move_files = rewrites.move_files

    def failing_move_files(spark, targets):
        for source, target in targets.items():
            if should_fail(source):
                monkeypatch.setattr(rewrites, "move_files", original_move_files)
                raise OSError("stopped")
            original_move_files(spark, {source: target})

    monkeypatch.setattr(rewrites, "move_files", failing_move_files)
