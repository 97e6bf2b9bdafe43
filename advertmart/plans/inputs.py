"""Shared query inputs, for Spark and as DuckDB SQL."""

from pyspark.sql import DataFrame, SparkSession

from advertmart.functions.text import MISSING_MARKERS
from advertmart.jobs.load import Loader
from advertmart.operators.validation import nullify_missing_markers
from advertmart.schema import POSTING, TEXT_DIMENSIONS, TEXT_FIELDS, get_declared_width
from advertmart.scratch import new_temp_folder
from advertmart.sources.boards import Board, read_boards
from advertmart.sources.tables import read_table
from advertmart.sources.warehouse import Warehouse


def read_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extracted postings without any cleaning."""
    return read_table(spark, data_dir, "job_postings")


def read_clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the postings and replace missing-value markers with null."""
    return nullify_missing_markers(read_raw_postings(spark, data_dir))


def boards(spark: SparkSession, data_dir: str) -> list[Board]:
    return read_boards(read_table(spark, data_dir, "job_boards"))


def create_loader(
    spark: SparkSession, data_dir: str, unrepaired: bool = False
) -> Loader:
    """Create a loader for a new, empty warehouse in the shared temp folder."""
    warehouse = Warehouse(spark, new_temp_folder(spark, "warehouse"))
    return Loader.from_folder(warehouse, data_dir, unrepaired)


MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
UUID_OF_HEX_SQL = "concat(hex[1:8], '-', hex[9:12], '-8', hex[14:16], '-8', hex[18:20], '-', hex[21:32])"
WHITE_SPACE_SQL = r"[\t-\r\x{85}\p{Z}]"


def _parse_amount_sql(amount_expr: str) -> str:
    digits = f"CASE WHEN regexp_matches({amount_expr}, '[0-9]') THEN replace({amount_expr}, ',', '') END"
    return f"TRY_CAST({digits} AS DECIMAL(8, 2))"


_FIRST_AMOUNT = _parse_amount_sql("regexp_extract(salary_range, '£([0-9,.]+)', 1)")
_LAST_AMOUNT = _parse_amount_sql("regexp_extract(salary_range, '£([0-9,.]+)[^£]*$', 1)")
_MARKERS_TO_NULL_SQL = ", ".join(
    f"CASE WHEN {n} NOT IN ({MARKERS_SQL}) THEN {n} END AS {n}" for n in TEXT_FIELDS
)
_EXCEEDS_WIDTH_SQL = " OR ".join(
    f"length({n}) > {get_declared_width(POSTING[n])}" for n in TEXT_FIELDS
)
_MEMBERS_SQL = " UNION ALL ".join(
    f"SELECT '{d.table}' AS dim_name, {d.field} AS member_value, ingest_seq FROM postings"
    for d in TEXT_DIMENSIONS
)

# CTEs shared by the SQL equivalents of the Spark queries.
WITH_INPUTS = f"""
WITH RECURSIVE
cleaned AS (SELECT * REPLACE ({_MARKERS_TO_NULL_SQL}) FROM job_postings),
shaped AS (
    SELECT *,
        regexp_replace(regexp_replace(salary_range, '£[0-9,.]+', '£0', 'g'), '\\n$', '') AS form
    FROM cleaned),
postings AS (
    SELECT * EXCLUDE (form),
        CAST(date_extracted AS DATE) AS date,
        CAST(date_trunc('month', date_extracted) AS DATE) AS month,
        coalesce({_EXCEEDS_WIDTH_SQL}, FALSE) AS is_misfit,
        CASE WHEN form IN ('£0 - £0 a year', '£0 - £0 an hour', 'From £0 a year', '£0 a year')
               OR (form = '£0 - £0 a day' AND NOT contains(salary_range, '.'))
             THEN {_FIRST_AMOUNT} END AS min_salary,
        CASE WHEN form IN ('£0 - £0 a year', '£0 - £0 an hour', '£0 - £0 a day')
               OR form IN ('£0 an hour', '£0 a day')
               OR (form = 'Up to £0 a year' AND NOT contains(salary_range, '.'))
             THEN {_LAST_AMOUNT} END AS max_salary,
        coalesce((min_salary + max_salary) / 2, min_salary, max_salary)::DOUBLE AS amount,
        coalesce(regexp_matches(salary_range, '£|[Pp]ermanent|[Ff]ull-time'), FALSE)
            AS full_time_flag,
        coalesce(regexp_matches(salary_range, 'contract|hour|day|Temporary'), FALSE)
            AS contract_flag,
        salary_range IS NULL AS competitive_flag
    FROM shaped),
accepted AS (SELECT * FROM postings WHERE NOT is_misfit),
sightings AS (SELECT * FROM postings WHERE job_url IS NOT NULL AND date_extracted IS NOT NULL),
latest AS (
    SELECT * FROM postings WHERE job_url IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY job_url ORDER BY date_extracted DESC NULLS LAST, ingest_seq DESC) = 1),
batch_members AS (
    SELECT dim_name, member_value, min(ingest_seq) AS first_seq,
        row_number() OVER (PARTITION BY dim_name ORDER BY min(ingest_seq)) AS member_id
    FROM ({_MEMBERS_SQL}) GROUP BY dim_name, member_value),
text_dimensions AS (SELECT unnest({[d.table for d in TEXT_DIMENSIONS]}) AS dim_name),
roles (view_name, title_part) AS (
    VALUES ('cloud_engineering_jobs', 'Cloud'), ('data_analyst_jobs', 'Analyst'),
        ('data_engineering_jobs', 'Data Engineer')),
places AS (
    SELECT * FROM gazetteer
    WHERE place_name IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180),
coordinates AS (
    SELECT location,
        latitude::VARCHAR::DECIMAL(10, 7) AS latitude,
        longitude::VARCHAR::DECIMAL(10, 7) AS longitude
    FROM (SELECT DISTINCT location FROM postings)
    LEFT JOIN places ON lower(trim(place_name, ' ')) = lower(trim(location, ' '))
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY priority NULLS LAST, place_id) = 1)
"""
