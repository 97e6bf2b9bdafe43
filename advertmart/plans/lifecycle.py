"""Queries on the advert lifecycle: active periods, change history, turnover and related adverts."""

from pyspark.sql import DataFrame, SparkSession

from advertmart.operators import adverts
from advertmart.plans.inputs import WITH_INPUTS, read_clean_postings


def advert_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each advert's sightings into active periods, splitting on gaps over seven days."""
    return adverts.build_active_periods(read_clean_postings(spark, data_dir))


ADVERT_LIFETIMES_SQL = f"""{WITH_INPUTS},
gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY job_url ORDER BY date_extracted) AS gap
    FROM sightings),
spells AS (
    SELECT *, 1 + count(*) FILTER (gap > 7) OVER (PARTITION BY job_url ORDER BY date) AS spell
    FROM gaps)
SELECT job_url, spell::INT AS spell_number,
    min(date_extracted) AS first_seen, max(date_extracted) AS last_seen,
    (max(date) - min(date) + 1)::INT AS days_live, count(DISTINCT date) AS days_seen,
    count(*) AS sightings
FROM spells GROUP BY job_url, spell"""


def build_advert_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each advert's title, company, location and salary."""
    return adverts.build_version_history(read_clean_postings(spark, data_dir))


ADVERT_CHANGE_HISTORY_SQL = f"""{WITH_INPUTS},
readings AS (
    SELECT *, [job_title, company_name, location, salary_range] AS state
    FROM sightings WHERE coalesce(job_title, company_name, location, salary_range) IS NOT NULL),
changes AS (
    SELECT *, state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY job_url ORDER BY date_extracted, ingest_seq) AS changed
    FROM readings),
numbered AS (
    SELECT *, count(*) FILTER (changed)
        OVER (PARTITION BY job_url ORDER BY date_extracted, ingest_seq) AS version
    FROM changes)
SELECT job_url, version::INT AS version, job_title, company_name, location, salary_range,
    min(date_extracted) AS valid_from,
    lead(min(date_extracted)) OVER (PARTITION BY job_url ORDER BY version) AS valid_to,
    count(*) AS sightings
FROM numbered GROUP BY job_url, version, job_title, company_name, location, salary_range"""


def weekly_advert_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and churned adverts per board and week."""
    return adverts.compute_weekly_turnover(read_clean_postings(spark, data_dir))


WEEKLY_ADVERT_TURNOVER_SQL = f"""{WITH_INPUTS},
weeks AS (
    SELECT DISTINCT website_name, job_url, CAST(date_trunc('week', date) AS DATE) AS week_start
    FROM sightings),
gaps AS (
    SELECT *, week_start
        - lag(week_start) OVER (PARTITION BY website_name, job_url ORDER BY week_start) AS gap
    FROM weeks)
SELECT website_name, week_start, count(*) AS seen_adverts,
    count(*) FILTER (gap IS NULL) AS new_adverts,
    count(*) FILTER (gap = 7) AS continuing_adverts,
    count(*) FILTER (gap > 7) AS returning_adverts,
    (SELECT count(*) FROM weeks
     WHERE website_name IS NOT DISTINCT FROM g.website_name AND week_start = g.week_start - 7)
        - continuing_adverts AS gone_adverts
FROM gaps g GROUP BY website_name, week_start"""


def assign_vacancy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each advert with its reposts, edits and cross-board duplicates."""
    return adverts.group_vacancies(read_clean_postings(spark, data_dir))


VACANCY_GROUPS_SQL = f"""{WITH_INPUTS},
traits AS (
    SELECT job_url, [company_name, job_description] AS trait FROM postings
    UNION SELECT job_url, [company_name, job_title, location] FROM postings),
ties AS (
    SELECT job_url AS a, min(job_url) OVER (PARTITION BY trait) AS b
    FROM traits WHERE job_url IS NOT NULL AND list_count(trait) = len(trait)),
reached (job_url, origin) AS (
    SELECT job_url, job_url FROM latest
    UNION
    SELECT b, origin FROM reached JOIN (FROM ties UNION SELECT b, a FROM ties) ON a = job_url
    WHERE b > origin)
SELECT *, count(*) OVER (PARTITION BY group_url) AS group_size
FROM (SELECT job_url, min(origin) AS group_url FROM reached GROUP BY job_url)"""
