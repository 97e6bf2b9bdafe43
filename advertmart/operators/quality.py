"""Data quality reports for extraction and deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertmart.functions.dates import period_start
from advertmart.functions.identity import compact_key, row_digest
from advertmart.functions.text import NOT_FOUND, is_missing_marker
from advertmart.operators.joins import stack, union_by_name
from advertmart.operators.validation import is_invalid_row
from advertmart.schema import POSTING_FIELDS, TEXT_FIELDS
from advertmart.sources.boards import FIELD_SELECTORS


def compute_miss_rates(records: DataFrame) -> DataFrame:
    """Compute extraction miss rates per board, month and field. A spike signals a site redesign."""
    month = period_start("month", F.col("date_extracted")).alias("month")
    fields = stack("field_name", "value", {name: name for name in FIELD_SELECTORS})
    return (
        records.select("website_name", month, fields)
        .groupBy("website_name", "month", "field_name")
        .agg(
            F.count("*").alias("page_count"),
            F.count_if(F.col("value") == NOT_FOUND).alias("no_match"),
            F.count_if(F.col("value") == "").alias("empty_count"),
        )
        .withColumn("miss_rate", F.expr("(no_match + empty_count) / page_count"))
    )


def profile_fields(raw_postings: DataFrame) -> DataFrame:
    """Profile each text field per board.

    Counts nulls and missing markers, and reports the cardinality and length of the other values.
    """
    board = F.col("website_name")
    value = F.col("value")
    fields = stack(
        "field_name", "value", {n: n for n in TEXT_FIELDS if n != "website_name"}
    )
    value_counts = (
        raw_postings.withColumn(
            "website_name", F.when(~is_missing_marker(board), board)
        )
        .select(board, fields)
        .withColumns({"key": compact_key(value), "length": F.length(value)})
        .groupBy(board, "field_name", "key", "length")
        .count()
        .withColumn("is_marker", is_missing_marker(F.col("key")))
    )
    exclude_markers = "FILTER (WHERE NOT is_marker)"
    return value_counts.groupBy(board, "field_name").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(IF(key IS NULL, count, 0)) AS null_rows"),
        F.expr("sum(IF(is_marker, count, 0)) AS marker_rows"),
        F.expr(f"count(*) {exclude_markers} AS distinct_values"),
        F.expr(f"max(length) {exclude_markers} AS max_length"),
        F.expr(
            f"sum(length * count) {exclude_markers} / sum(count) {exclude_markers} AS mean_length"
        ),
    )


def audit_deliveries(postings: DataFrame) -> DataFrame:
    """Compute delivery metrics per ``load_date`` and board.

    Counts total, late, undated, invalid and duplicate rows, as well as new adverts. Duplicates of a
    sighting are pre-aggregated to one row per delivery day, so the size of each window partition is
    bounded by the number of days.
    """
    delivery_keys = ["load_date", "website_name"]
    sightings = (
        postings.groupBy(
            F.unhex(row_digest(*map(F.col, POSTING_FIELDS))).alias("sighting"),
            *delivery_keys,
            F.expr("datediff(load_date, date(date_extracted)) AS delay"),
            is_invalid_row(postings).alias("is_misfit"),
        )
        .agg(F.count("*").alias("rows"), F.min("ingest_seq").alias("first_seq"))
        .withColumn(
            "very_first_seq", F.min("first_seq").over(Window.partitionBy("sighting"))
        )
    )
    first_deliveries = (
        postings.filter("job_url IS NOT NULL")
        .groupBy("job_url")
        .agg(F.min_by(F.struct(*delivery_keys), "ingest_seq").alias("debut"))
        .selectExpr("debut.*", "TRUE AS is_debut", "0L AS rows")
    )
    return (
        union_by_name([sightings, first_deliveries])
        .groupBy(*delivery_keys)
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(IF(delay > 0, rows, 0)) AS late_rows"),
            F.expr("greatest(max(delay), 0) AS max_delay_days"),
            F.expr("sum(IF(delay IS NULL, rows, 0)) AS undated_rows"),
            F.expr("sum(IF(is_misfit, rows, 0)) AS misfit_rows"),
            F.expr("sum(rows) - count_if(first_seq = very_first_seq) AS repeated_rows"),
            F.count("is_debut").alias("new_adverts"),
        )
    )
