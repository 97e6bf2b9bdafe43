"""Queries that clean, filter, parse and geocode individual postings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertmart.functions import salary, urls
from advertmart.functions.text import is_missing_marker
from advertmart.operators.geocoding import geocode, geocode_by_words
from advertmart.operators.similar_places import find_similar_places
from advertmart.operators.terms import find_terms, recent_postings
from advertmart.plans.inputs import (
    MARKERS_SQL,
    WITH_INPUTS,
    read_clean_postings,
    read_raw_postings,
)
from advertmart.schema import POSTING, POSTING_FIELDS, TEXT_FIELDS, get_declared_width
from advertmart.scratch import new_temp_folder
from advertmart.sources.catalog import write_validated
from advertmart.sources.landing import with_folder_columns
from advertmart.sources.tables import read_table


def normalize_missing_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace 'N/A', empty strings and other missing-value markers with null in all postings."""
    return read_clean_postings(spark, data_dir).select("ingest_seq", *POSTING_FIELDS)


NORMALIZE_MISSING_MARKERS_SQL = (
    f"{WITH_INPUTS} SELECT * EXCLUDE (load_date) FROM cleaned"
)


def validate_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write postings that match the landing schema, quarantine the rest and return violations."""
    postings = read_raw_postings(spark, data_dir)
    _, quarantined = write_validated(
        postings, POSTING, new_temp_folder(spark, "validated")
    )
    return quarantined.select("ingest_seq", F.inline("misfits")).drop("reason")


VALIDATE_LANDING_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT ingest_seq, '{name}' AS column_name, length({name})::INT AS actual_length,
            {get_declared_width(POSTING[name])} AS declared_width
        FROM job_postings WHERE actual_length > declared_width"""
    for name in TEXT_FIELDS
)


def salary_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the minimum and maximum salary from each posting's salary text."""
    bounds = salary.salary_bounds(F.col("salary_range"))
    return (
        read_raw_postings(spark, data_dir)
        .withColumns(bounds)
        .select("ingest_seq", *bounds)
    )


SALARY_BOUNDS_SQL = (
    f"{WITH_INPUTS} SELECT ingest_seq, min_salary, max_salary FROM postings"
)


def derive_employment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the full-time, contract and competitive flags from each posting's salary text."""
    flags = salary.employment_flags(F.col("salary_range"))
    return (
        read_clean_postings(spark, data_dir)
        .withColumns(flags)
        .select("ingest_seq", *flags)
    )


EMPLOYMENT_FLAGS_SQL = f"""{WITH_INPUTS}
SELECT ingest_seq, full_time_flag, contract_flag, competitive_flag FROM postings"""


def extract_site_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the site name from each advert URL using the landing folder naming rule."""
    url_counts = (
        read_clean_postings(spark, data_dir).groupBy("job_url").count().dropna()
    )
    site = urls.site_from_url(F.col("job_url")).alias("site")
    return url_counts.select("job_url", site, F.col("count").alias("sightings"))


SITE_FROM_URL_SQL = f"""{WITH_INPUTS}
SELECT job_url,
    list_filter(string_split(job_url, '.')[2:-2], lambda part: part != '')[1] AS site,
    count(*) AS sightings
FROM postings WHERE job_url IS NOT NULL GROUP BY job_url"""


def landing_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record count and landing store paths for each site's daily run.

    ``file_path`` is for single-file uploads; ``LandingStore.write`` writes to ``folder``.
    """
    postings = with_folder_columns(
        read_raw_postings(spark, data_dir), read_table(spark, data_dir, "job_boards")
    )
    runs = postings.groupBy("site", "load_date").agg(F.count("*").alias("records"))
    file_name = F.concat("site", F.lit("_jobs.csv"))
    date_partition = F.date_format("load_date", "'/year='y'/month='M'/day='d")
    return runs.withColumns(
        {
            "file_path": urls.landing_path(runs.site, runs.load_date, file_name),
            "folder": F.concat(F.lit("site="), "site", date_partition),
        }
    )


LANDING_PATHS_SQL = r"""
WITH filed AS (
    SELECT coalesce(nullif(regexp_extract(website_url, '\.([^.]+)\.', 1), ''), 'unknown') AS site,
        load_date
    FROM job_postings LEFT JOIN job_boards USING (website_name))
SELECT site, load_date, count(*) AS records,
    site || strftime(load_date, '/%Y/%-m/%-d/') || site || '_jobs.csv' AS file_path,
    'site=' || site || strftime(load_date, '/year=%Y/month=%-m/day=%-d') AS folder
FROM filed GROUP BY site, load_date"""


def filter_recent_postings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 4, 30),
    period: timedelta = timedelta(days=7),
) -> DataFrame:
    """Keep postings seen in the ``period`` up to ``as_of``, like a board's 'date posted' filter."""
    return recent_postings(read_raw_postings(spark, data_dir), as_of, period).select(
        "ingest_seq",
        "job_title",
        "company_name",
        "job_url",
        "date_extracted",
        "website_name",
    )


FILTER_RECENT_POSTINGS_SQL = """
SELECT ingest_seq, job_title, company_name, job_url, date_extracted, website_name
FROM job_postings WHERE date_extracted BETWEEN TIMESTAMP '2024-04-23' AND TIMESTAMP '2024-04-30'"""


def match_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per posting and search term found in its title, ignoring case."""
    postings = read_raw_postings(spark, data_dir).filter(
        ~is_missing_marker(F.col("job_title"))
    )
    terms = read_table(spark, data_dir, "search_terms")
    return find_terms(
        postings, "job_title", terms, keep=["ingest_seq", "job_title", "job_url"]
    )


MATCH_SEARCH_TERMS_SQL = f"""
SELECT term, ingest_seq, job_title, job_url
FROM job_postings JOIN (SELECT DISTINCT term FROM search_terms WHERE term != '')
    ON contains(lower(job_title), lower(term))
WHERE job_title NOT IN ({MARKERS_SQL})"""


def geocode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each distinct location by looking up its name in the gazetteer."""
    locations = read_clean_postings(spark, data_dir).select("location").distinct()
    return geocode(locations, read_table(spark, data_dir, "gazetteer"))


GEOCODE_LOCATIONS_SQL = f"{WITH_INPUTS} SELECT * FROM coordinates"


def geocode_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each distinct location by a whole-word match of a gazetteer name in its text."""
    locations = (
        read_clean_postings(spark, data_dir).select("location").dropna().distinct()
    )
    return geocode_by_words(locations, read_table(spark, data_dir, "gazetteer"))


def _padded_words_sql(column: str) -> str:
    return rf"' ' || lower(trim(regexp_replace({column}, '[^\pL\p{{Nd}}]+', ' ', 'g'))) || ' '"


GEOCODE_FREE_TEXT_SQL = f"""{WITH_INPUTS},
texts AS (SELECT DISTINCT location, {_padded_words_sql("location")} AS text FROM postings),
names AS (SELECT *, {_padded_words_sql("place_name")} AS name FROM places)
SELECT location, place_id,
    latitude::VARCHAR::DECIMAL(10, 7) AS latitude, longitude::VARCHAR::DECIMAL(10, 7) AS longitude
FROM texts LEFT JOIN names ON name != '  ' AND contains(text, name)
WHERE location IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location
    ORDER BY strpos(text, name), length(name) DESC, priority NULLS LAST, place_id) = 1"""


def match_similar_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match each distinct location to gazetteer places, ranking all matches best first."""
    locations = (
        read_clean_postings(spark, data_dir).select("location").dropna().distinct()
    )
    return find_similar_places(locations, read_table(spark, data_dir, "gazetteer"))
