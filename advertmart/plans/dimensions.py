"""Queries that build dimensions from a batch, and merge a batch into stored dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertmart.jobs.maintenance import upsert_dates, upsert_members
from advertmart.operators.members import (
    first_seen,
    with_member_key,
    with_description_key,
    assign_member_ids,
    offset_and_union,
    count_member_overlap,
    with_member_values,
)
from advertmart.operators.star import as_dimension, with_date_columns, with_website_url
from advertmart.plans.inputs import (
    UUID_OF_HEX_SQL,
    WITH_INPUTS,
    read_clean_postings,
    read_raw_postings,
)
from advertmart.schema import DATE, TABLES, TEXT_DIMENSIONS, WEBSITE
from advertmart.scratch import new_temp_folder
from advertmart.sources.key_export import KeyExport, date_table, member_table
from advertmart.sources.tables import read_table


def build_text_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six text dimensions, assigning dense ids to distinct values in first-seen order."""
    postings = read_clean_postings(spark, data_dir)
    members = assign_member_ids(
        first_seen(with_description_key(postings), TEXT_DIMENSIONS)
    )
    return with_member_values(members, postings).select(
        "dim_name", "member_id", "member_value", "first_seq"
    )


BUILD_TEXT_DIMENSIONS_SQL = f"""{WITH_INPUTS}
SELECT dim_name, member_id, member_value, first_seq FROM batch_members"""


def build_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with calendar columns and a stable UUID per extraction time."""
    members = assign_member_ids(first_seen(read_raw_postings(spark, data_dir), [DATE]))
    return with_date_columns(as_dimension(members, DATE)).select(
        *TABLES[DATE.table].names
    )


BUILD_DATE_DIMENSION_SQL = f"""
WITH times AS (
    SELECT date_extracted, CAST(date_extracted AS DATE) AS date, min(ingest_seq) AS first_seq,
        date_extracted::VARCHAR AS text,
        sha256('4:time:' || coalesce(length(text) || ':' || text, '-1')) AS hex
    FROM job_postings GROUP BY date_extracted)
SELECT row_number() OVER (ORDER BY first_seq) AS date_extracted_id,
    {UUID_OF_HEX_SQL} AS date_uuid,
    year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day, date,
    strftime(date_extracted, '%H:%M:%S') AS timestamp, date_extracted,
    quarter(date)::INT AS quarter, dayname(date) AS day_of_week, monthname(date) AS month_name,
    (day(date) = 1) IS TRUE AS is_month_start,
    (day(date + 1) = 1) IS TRUE AS is_month_end,
    (dayofyear(make_date(year(date), 12, 31)) = 366) IS TRUE AS is_leap_year,
    (day(date) = 1 AND month(date) % 3 = 1) IS TRUE AS is_quarter_start,
    (day(date + 1) = 1 AND month(date) % 3 = 0) IS TRUE AS is_quarter_end
FROM times"""


def build_website_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the website dimension, looking up each board's base URL by name."""
    members = assign_member_ids(
        first_seen(read_clean_postings(spark, data_dir), [WEBSITE])
    )
    boards = with_website_url(
        as_dimension(members, WEBSITE), read_table(spark, data_dir, "job_boards")
    )
    return boards.select(*TABLES[WEBSITE.table].names)


BUILD_WEBSITE_DIMENSION_SQL = f"""{WITH_INPUTS}
SELECT member_id AS website_name_id, member_value AS website_name, website_url
FROM batch_members LEFT JOIN job_boards ON member_value = job_boards.website_name
WHERE dim_name = 'dim_website'"""


_WITH_STORED = f"""{WITH_INPUTS},
stored AS (SELECT * FROM stored_members SEMI JOIN text_dimensions USING (dim_name)),
highest AS (SELECT dim_name, max(member_id) AS id FROM stored GROUP BY ALL),
unknown AS (
    SELECT b.*, coalesce(highest.id, 0) AS highest_id
    FROM batch_members b LEFT JOIN highest USING (dim_name)
    ANTI JOIN (FROM stored WHERE member_id IS NOT NULL) s
        ON s.dim_name = b.dim_name AND s.member_value IS NOT DISTINCT FROM b.member_value)
"""


def upsert_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch into a copy of the stored text dimensions. New values get the next ids."""
    temp_dir = new_temp_folder(spark, "export")
    member_table(spark, temp_dir).create(KeyExport.read(spark, data_dir).text_members())
    existing = read_table(spark, temp_dir, "stored_members")
    inserted = upsert_members(read_clean_postings(spark, data_dir), temp_dir)
    return existing.withColumn("is_new", F.lit(False)).union(
        inserted.withColumn("is_new", F.lit(True))
    )


UPSERT_DIMENSIONS_SQL = f"""{_WITH_STORED}
SELECT dim_name, member_id, member_value, FALSE AS is_new FROM stored
UNION ALL
SELECT dim_name, highest_id + row_number() OVER (PARTITION BY dim_name ORDER BY first_seq),
    member_value, TRUE
FROM unknown"""


def upsert_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch's timestamps into a copy of the stored dates and return their ids."""
    temp_dir = new_temp_folder(spark, "export")
    date_table(spark, temp_dir).create(read_table(spark, data_dir, "stored_dates"))
    return upsert_dates(read_raw_postings(spark, data_dir), temp_dir)


UPSERT_DATE_DIMENSION_SQL = """
WITH times AS (
    SELECT p.date_extracted, min(ingest_seq) AS first_seq, min(date_extracted_id) AS stored_id
    FROM job_postings p
    LEFT JOIN stored_dates s ON s.date_extracted IS NOT DISTINCT FROM p.date_extracted
    GROUP BY ALL)
SELECT date_extracted,
    coalesce(stored_id, (SELECT coalesce(max(date_extracted_id), 0) FROM stored_dates)
        + row_number() OVER (PARTITION BY stored_id IS NULL ORDER BY first_seq))
        AS date_extracted_id,
    stored_id IS NULL AS is_new
FROM times"""


def offset_and_union_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union and deduplicate stored and batch members, offsetting batch ids by the max stored id."""
    stored = KeyExport.read(spark, data_dir).text_members()
    return offset_and_union(read_clean_postings(spark, data_dir), stored)


OFFSET_AND_UNION_MEMBERS_SQL = f"""{_WITH_STORED}
SELECT dim_name, member_value, min(member_id) AS member_id, 'stored' AS origin
FROM stored WHERE member_id IS NOT NULL GROUP BY dim_name, member_value
UNION ALL
SELECT dim_name, member_value, highest_id + member_id, 'batch' FROM unknown"""


def batch_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the batch's values already exist in each stored text dimension."""
    batch = first_seen(
        with_description_key(read_clean_postings(spark, data_dir)), TEXT_DIMENSIONS
    )
    stored = with_member_key(KeyExport.read(spark, data_dir).text_members())
    return count_member_overlap(batch, stored, TEXT_DIMENSIONS)


BATCH_OVERLAP_COUNTS_SQL = f"""{WITH_INPUTS},
in_store AS (SELECT DISTINCT dim_name, member_value FROM stored_members),
in_batch AS (SELECT dim_name, member_value FROM batch_members),
counts AS (
    SELECT dim_name,
        (SELECT count(*) FROM stored_members WHERE dim_name = d.dim_name) AS stored_rows,
        (SELECT count(*) FROM in_store WHERE dim_name = d.dim_name) AS stored_values,
        (SELECT count(*) FROM in_batch WHERE dim_name = d.dim_name) AS batch_values,
        (SELECT count(*) FROM (FROM in_store INTERSECT FROM in_batch) WHERE dim_name = d.dim_name)
            AS shared_values,
        (SELECT count(*) FROM (FROM in_store UNION FROM in_batch) WHERE dim_name = d.dim_name)
            AS union_values
    FROM text_dimensions d)
SELECT *, union_values = stored_rows + batch_values AS all_distinct FROM counts"""
