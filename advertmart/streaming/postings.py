"""Tables updated incrementally from a stream of postings.

Each job stores its table and checkpoint under one ``path``. ``start`` resumes from the checkpoint,
and ``read`` returns the current table contents. Late-arriving rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from advertmart.filesystem import append_parquet, read_or_empty
from advertmart.functions.dates import day_of, period_start
from advertmart.operators.adverts import VERSIONED_FIELDS, get_latest_adverts
from advertmart.operators.joins import join_null_safe
from advertmart.operators.validation import get_valid_postings, nullify_missing_markers
from advertmart.operators.views import VIEW_COLUMNS, explode_view_names
from advertmart.scratch import materialize, scratch_scope
from advertmart.streaming.runner import start_stream
from advertmart.streaming.upsert import UpsertTable


class CurrentAdverts:
    """One row per advert with its latest values, first and last seen times, and sighting count."""

    SCHEMA = """
        job_url string, job_title string, company_name string, location string, salary_range string,
        website_name string, first_seen timestamp_ntz, last_seen timestamp_ntz, sightings bigint"""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.checkpoint = f"{path}/checkpoint"
        self.table = UpsertTable(spark, f"{path}/table", self.SCHEMA, key=["job_url"])

    def start(
        self, postings: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        adverts = get_latest_adverts(
            nullify_missing_markers(postings),
            [*VERSIONED_FIELDS, "website_name"],
            F.min("date_extracted").alias("first_seen"),
            F.max("date_extracted").alias("last_seen"),
            F.count("*").alias("sightings"),
        )
        writer = adverts.writeStream.outputMode("update").foreachBatch(
            self.table.upsert
        )
        return start_stream(self.spark, writer, self.checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        return self.table.read()


class DailyBoardCounts:
    """Daily sighting and missing-field counts per board. Late rows update their extraction date."""

    SCHEMA = """
        website_name string, date date, sightings bigint, untitled bigint, competitive bigint,
        last_seen timestamp_ntz"""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.checkpoint = f"{path}/checkpoint"
        self.table = UpsertTable(
            spark, f"{path}/table", self.SCHEMA, key=["website_name", "date"]
        )

    def start(
        self, postings: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        counts = (
            nullify_missing_markers(postings)
            .filter("date_extracted IS NOT NULL")
            .groupBy("website_name", day_of(F.col("date_extracted")).alias("date"))
            .agg(
                F.count("*").alias("sightings"),
                F.expr("count_if(job_title IS NULL) AS untitled"),
                F.expr("count_if(salary_range IS NULL) AS competitive"),
                F.max("date_extracted").alias("last_seen"),
            )
        )
        writer = counts.writeStream.outputMode("update").foreachBatch(self.table.upsert)
        return start_stream(self.spark, writer, self.checkpoint, trigger_interval)

    def read(self) -> DataFrame:
        return self.table.read()


class RoleViewRows:
    """The rows of the three role views, deduplicated regardless of how late a duplicate arrives.

    The table itself serves as deduplication state: each micro-batch is anti-joined against only
    the stored rows for its dates. This also makes replaying a micro-batch idempotent.
    """

    SCHEMA = """
        view_name string, job_title string, company_name string, location string,
        salary_range string, date date, website_name string, job_url string, month date"""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.checkpoint = f"{path}/checkpoint"
        self.table = f"{path}/table"

    def start(
        self, postings: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        valid_df = get_valid_postings(postings).withColumn(
            "date", day_of(F.col("date_extracted"))
        )
        view_df = valid_df.select(explode_view_names(F.col("job_title")), *VIEW_COLUMNS)
        view_df = view_df.withColumn("month", period_start("month", F.col("date")))
        writer = view_df.writeStream.foreachBatch(
            lambda batch_df, _: self.add(batch_df)
        )
        return start_stream(self.spark, writer, self.checkpoint, trigger_interval)

    def add(self, batch_df: DataFrame) -> None:
        """Append the distinct rows of ``batch_df`` that are not already stored."""
        with scratch_scope(self.spark):
            distinct_df = materialize(batch_df.distinct())
            stored_df = self._stored()
            months, days = distinct_df.agg(
                F.collect_set("month"), F.collect_set("date")
            ).first()
            for column, batch_values in (("month", months), ("date", days)):
                stored_df = stored_df.filter(
                    F.col(column).isin(batch_values) | F.isnull(column)
                )
            new_df = join_null_safe(
                distinct_df, stored_df, distinct_df.columns, "left_anti"
            )
            append_parquet(
                new_df.sortWithinPartitions("month", "date"), self.table, "month"
            )

    def read(self) -> DataFrame:
        return self._stored().drop("month")

    def _stored(self) -> DataFrame:
        return read_or_empty(self.spark, self.table, self.SCHEMA)
