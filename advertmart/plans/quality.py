"""Data quality queries on the ingested postings."""

from pyspark.sql import DataFrame, SparkSession

from advertmart.operators.pay import compute_parse_coverage
from advertmart.operators.quality import audit_deliveries, profile_fields
from advertmart.plans.inputs import WITH_INPUTS, read_clean_postings, read_raw_postings
from advertmart.schema import POSTING_FIELDS, TEXT_FIELDS


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, late, duplicate and invalid rows and new adverts per load date and board."""
    return audit_deliveries(read_clean_postings(spark, data_dir))


LOAD_AUDIT_SQL = f"""{WITH_INPUTS},
marked AS (
    SELECT *,
        ingest_seq > min(ingest_seq) OVER (PARTITION BY {", ".join(POSTING_FIELDS)}) AS is_repeat,
        ingest_seq = min(ingest_seq) OVER (PARTITION BY job_url) AS is_debut
    FROM postings)
SELECT load_date, website_name, count(*) AS row_count,
    count(*) FILTER (date < load_date) AS late_rows,
    greatest(max(load_date - date), 0)::INT AS max_delay_days,
    count(*) - count(date) AS undated_rows, count(*) FILTER (is_misfit) AS misfit_rows,
    count(*) FILTER (is_repeat) AS repeated_rows, count(job_url) FILTER (is_debut) AS new_adverts
FROM marked GROUP BY ALL"""


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and length for each posting field, per board."""
    return profile_fields(read_raw_postings(spark, data_dir))


FIELD_COMPLETENESS_SQL = WITH_INPUTS + " UNION ALL ".join(
    f"""SELECT c.website_name, '{name}' AS field_name, count(*) AS row_count,
            count(*) - count(raw.{name}) AS null_rows,
            count(raw.{name}) - count(c.{name}) AS marker_rows,
            count(DISTINCT c.{name}) AS distinct_values,
            max(length(c.{name}))::INT AS max_length, avg(length(c.{name})) AS mean_length
        FROM cleaned c JOIN job_postings raw USING (ingest_seq) GROUP BY c.website_name"""
    for name in TEXT_FIELDS
    if name != "website_name"
)


def salary_parse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each salary text pattern and how often it parses to an amount."""
    return compute_parse_coverage(read_clean_postings(spark, data_dir))


SALARY_PARSE_COVERAGE_SQL = f"""{WITH_INPUTS}
SELECT regexp_replace(salary_range, '[0-9][0-9,.]*', 'N', 'g') AS shape, count(*) AS row_count,
    count(min_salary) AS with_min, count(max_salary) AS with_max,
    count(*) FILTER (min_salary > max_salary) AS reversed_count,
    arg_min(salary_range, ingest_seq) AS example
FROM postings WHERE salary_range IS NOT NULL GROUP BY ALL"""
