"""Tables updated incrementally from streams of stored pages. See ``postings`` for job usage."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from advertmart.filesystem import read_or_empty
from advertmart.operators.crawl import match_fetches
from advertmart.operators.joins import build_time_range_filter, union_by_name
from advertmart.operators.pages import (
    parse_advert_pages,
    filter_advert_links,
    filter_known_boards,
    extract_page_links,
)
from advertmart.sources.boards import Board
from advertmart.streaming.runner import start_stream
from advertmart.streaming.upsert import UpsertTable


class AdvertRecords:
    """The posting parsed from the latest page for each board and URL.

    The stream is stateless, since its state would be as large as the job descriptions. Instead,
    the upsert keeps the latest page, so a late-arriving older page never overwrites it.
    """

    SCHEMA = """
        website_name string, job_url string, page_id bigint, job_title string, company_name string,
        location string, salary_range string, job_description string,
        date_extracted timestamp_ntz"""

    def __init__(self, spark: SparkSession, path: str, boards: Sequence[Board]):
        self.spark = spark
        self.checkpoint = f"{path}/checkpoint"
        self.boards = boards
        key_cols = ["website_name", "job_url"]
        order_cols = ["date_extracted", "page_id"]
        self.table = UpsertTable(
            spark, f"{path}/table", self.SCHEMA, key_cols, order_cols
        )

    def start(
        self, advert_pages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        records = parse_advert_pages(advert_pages, self.boards)
        writer = records.writeStream.foreachBatch(self.table.upsert)
        return start_stream(self.spark, writer, self.checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        return self.table.read()


class LinkFetches:
    """Listing page links joined to the advert pages fetched for them ``within`` a given interval.

    Either side may arrive first, with unbounded lateness, so a stream-stream join could never evict
    state. Links and fetches are stored as Parquet instead, and each micro-batch is joined against
    only the relevant time range. All output is partitioned by batch id, so replaying a micro-batch
    is idempotent.
    """

    SCHEMA = """
        listing_page_id bigint, position int, advert_page_id bigint, job_url string,
        delay_micros bigint"""
    _SEEN = """
        page_id bigint, website_name string, job_url string, fetched_at timestamp_ntz,
        position int, batch bigint"""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        boards: Sequence[Board],
        within: timedelta = timedelta(hours=1),
    ):
        self.spark = spark
        self.path = path
        self.checkpoint = f"{path}/checkpoint"
        self.boards, self.within = boards, within

    def start(
        self,
        listing_pages: DataFrame,
        advert_pages: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        links = filter_advert_links(
            extract_page_links(listing_pages, self.boards)
        ).drop("url")
        fetches = filter_known_boards(advert_pages, self.boards).withColumnRenamed(
            "url", "job_url"
        )
        writer = union_by_name([links, fetches.drop("html")]).writeStream.foreachBatch(
            self.add
        )
        return start_stream(self.spark, writer, self.checkpoint, trigger_interval)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Match links to fetches (null ``position``) within this batch and against earlier ones."""
        batch_df.write.parquet(f"{self.path}/seen/batch={batch_id}", mode="overwrite")
        events = read_or_empty(self.spark, f"{self.path}/seen", self._SEEN)
        is_new = F.col("batch") == batch_id
        is_link = F.isnotnull("position")
        in_range = events.filter(
            build_time_range_filter(events.filter(is_new), "fetched_at", self.within)
        )
        links = in_range.filter(is_link)
        fetches = in_range.filter(~is_link)
        matches = match_fetches(links.filter(is_new), fetches, self.within).union(
            match_fetches(links.filter(~is_new), fetches.filter(is_new), self.within)
        )
        matches.write.parquet(f"{self.path}/table/batch={batch_id}", mode="overwrite")

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/table", self.SCHEMA).drop(
            "batch"
        )
