"""Queries on demand, employers, boards and pay."""

from pyspark.sql import DataFrame, SparkSession

from advertmart.operators import market, pay
from advertmart.operators.adverts import get_latest_adverts
from advertmart.operators.companies import match_directory, resolve_companies
from advertmart.operators.geocoding import count_near_places
from advertmart.operators.terms import compute_monthly_term_demand
from advertmart.operators.validation import nullify_missing_markers
from advertmart.plans.inputs import WHITE_SPACE_SQL, WITH_INPUTS, read_clean_postings
from advertmart.session import collect_at_most
from advertmart.sources.tables import read_table

MAX_ABBREVIATIONS = 10_000


def role_demand_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and rolling seven-day advert counts for each role view."""
    return market.compute_daily_role_demand(read_clean_postings(spark, data_dir))


ROLE_DEMAND_BY_DAY_SQL = f"""{WITH_INPUTS},
seen AS (
    SELECT view_name, job_url, date, min(date) OVER (PARTITION BY view_name, job_url) AS debut
    FROM sightings JOIN roles ON contains(job_title, title_part))
SELECT view_name, date, count(*) AS sightings, count(DISTINCT job_url) AS adverts,
    (SELECT count(DISTINCT job_url) FROM seen
     WHERE view_name = s.view_name AND date BETWEEN s.date - 6 AND s.date) AS adverts_7d,
    count(DISTINCT job_url) FILTER (date = debut) AS new_adverts
FROM seen s GROUP BY view_name, date"""


def term_demand_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the adverts per month whose description mentions each search term or skill."""
    terms = read_table(spark, data_dir, "search_terms")
    return compute_monthly_term_demand(read_clean_postings(spark, data_dir), terms)


TERM_DEMAND_BY_MONTH_SQL = f"""{WITH_INPUTS},
described AS (SELECT DISTINCT month, job_url, lower(job_description) AS text FROM sightings),
tried AS (
    SELECT *, unnest((SELECT list(DISTINCT term) FROM search_terms WHERE term != '')) AS term
    FROM described WHERE text IS NOT NULL)
SELECT term, month,
    count(DISTINCT job_url) FILTER (CASE WHEN contains(text, lower(term)) THEN regexp_matches(
        text, '(^|[^a-z0-9])' || regexp_escape(lower(term)) || '($|[^a-z0-9])') END) AS adverts,
    adverts / count(DISTINCT job_url) AS share
FROM tried GROUP BY term, month"""


def top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by advert count per board and month, with their share."""
    return market.rank_top_companies(read_clean_postings(spark, data_dir))


TOP_HIRING_COMPANIES_SQL = f"""{WITH_INPUTS},
counts AS (
    SELECT website_name, month, company_name, count(DISTINCT job_url) AS adverts
    FROM sightings WHERE company_name IS NOT NULL GROUP BY ALL)
SELECT website_name, month,
    (row_number() OVER (board_month ORDER BY adverts DESC, company_name))::INT AS position,
    company_name, adverts, adverts / sum(adverts) OVER board_month AS share
FROM counts WINDOW board_month AS (PARTITION BY website_name, month) QUALIFY position <= 10"""


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each company's advert volume, locations, boards, date range and top job title."""
    return market.profile_companies(read_clean_postings(spark, data_dir))


COMPANY_PROFILES_SQL = f"""{WITH_INPUTS}
SELECT company_name, count(*) AS sightings, count(DISTINCT job_url) AS adverts,
    count(DISTINCT job_title) AS titles, count(DISTINCT location) AS locations,
    count(DISTINCT website_name) AS boards,
    min(date_extracted) AS first_seen, max(date_extracted) AS last_seen,
    (SELECT job_title FROM postings
     WHERE company_name = p.company_name AND job_title IS NOT NULL AND job_url IS NOT NULL
     GROUP BY job_title ORDER BY count(DISTINCT job_url) DESC, job_title LIMIT 1) AS top_title,
    avg(competitive_flag::INT) AS competitive_share
FROM postings p WHERE company_name IS NOT NULL GROUP BY company_name"""


def resolve_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each company name variant to its canonical company."""
    return resolve_companies(read_clean_postings(spark, data_dir))


def match_employer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each entry in the boards' employer directories to a company, with its advert volume."""
    entries = nullify_missing_markers(
        read_table(spark, data_dir, "board_employers"), ["company_name"]
    )
    abbreviations_df = read_table(spark, data_dir, "name_abbreviations")
    abbreviations = dict(
        collect_at_most(abbreviations_df, MAX_ABBREVIATIONS, "abbreviations")
    )
    return match_directory(entries, read_clean_postings(spark, data_dir), abbreviations)


def employment_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up full-time, contract and competitive sighting counts by board, quarter and month."""
    return market.compute_employment_mix(read_clean_postings(spark, data_dir))


EMPLOYMENT_MIX_ROLLUP_SQL = f"""{WITH_INPUTS}
SELECT (3 - bit_count(grouping(website_name, quarter_start, month)))::INT AS depth,
    website_name, quarter_start, month, count(*) AS sightings,
    count(*) FILTER (full_time_flag) AS full_time, count(*) FILTER (contract_flag) AS contract,
    count(*) FILTER (competitive_flag) AS competitive
FROM (SELECT *, CAST(date_trunc('quarter', date) AS DATE) AS quarter_start FROM postings)
GROUP BY ROLLUP (website_name, quarter_start, month) HAVING count(*) > 0"""


def _normalize_text_sql(column: str) -> str:
    return f"trim(regexp_replace(lower({column}), '{WHITE_SPACE_SQL}+', ' ', 'g'), ' ')"


_WITH_VACANCIES = f"""{WITH_INPUTS},
vacancies AS (
    SELECT *, {_normalize_text_sql("job_title")} AS title_key,
        {_normalize_text_sql("company_name")} AS company_key,
        {_normalize_text_sql("location")} AS location_key
    FROM postings
    WHERE title_key != '' AND company_key != '' AND location_key != ''
        AND website_name IS NOT NULL)
"""


def cross_board_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vacancies advertised on multiple boards, with the board where each was first seen."""
    return market.find_shared_vacancies(read_clean_postings(spark, data_dir))


CROSS_BOARD_VACANCIES_SQL = f"""{_WITH_VACANCIES}
SELECT title_key, company_key, location_key,
    count(DISTINCT website_name) AS boards, count(DISTINCT job_url) AS adverts,
    first(website_name ORDER BY date_extracted NULLS LAST, ingest_seq) AS first_board,
    min(date_extracted) AS first_seen
FROM vacancies WHERE job_url IS NOT NULL GROUP BY ALL HAVING boards > 1"""


def board_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vacancy overlap (Jaccard similarity) for each pair of boards."""
    return market.compute_board_overlap(read_clean_postings(spark, data_dir))


BOARD_OVERLAP_SQL = f"""{_WITH_VACANCIES},
carried AS (
    SELECT website_name AS board, list(DISTINCT (title_key, company_key, location_key)) AS keys
    FROM vacancies GROUP BY ALL)
SELECT a.board AS board_a, b.board AS board_b, len(a.keys) AS vacancies_a,
    len(b.keys) AS vacancies_b, len(list_intersect(a.keys, b.keys)) AS shared,
    shared / (vacancies_a + vacancies_b - shared) AS overlap
FROM carried a JOIN carried b ON a.board < b.board"""


def adverts_near_places(
    spark: SparkSession, data_dir: str, radius_km: float = 25.0
) -> DataFrame:
    """Count the adverts and companies within a commuting radius of each gazetteer place."""
    adverts = get_latest_adverts(
        read_clean_postings(spark, data_dir), ["location", "company_name"]
    )
    return count_near_places(
        adverts, read_table(spark, data_dir, "gazetteer"), radius_km
    )


ADVERTS_NEAR_PLACES_SQL = f"""{WITH_INPUTS},
located AS (
    SELECT job_url, company_name, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon
    FROM latest JOIN coordinates USING (location) WHERE latitude IS NOT NULL)
SELECT place_id, count(job_url) AS adverts, count(DISTINCT company_name) AS companies
FROM places LEFT JOIN located
    ON sin(radians(lat - latitude) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ^ 2
        <= sin(25 / 6371 / 2) ^ 2
GROUP BY place_id"""


def aggregate_salary_by_role_and_location(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Aggregate annual salary by role view and location, counting each advert once."""
    return pay.summarise_pay_by_role_and_location(read_clean_postings(spark, data_dir))


SALARY_BY_ROLE_AND_LOCATION_SQL = f"""{WITH_INPUTS}
SELECT view_name, location, count(*) AS adverts, count(pay) AS paid_adverts, min(pay) AS min_pay,
    median(pay) AS median_pay, avg(pay) AS mean_pay, max(pay) AS max_pay
FROM (SELECT *, CASE WHEN contains(salary_range, ' a year') THEN amount END AS pay FROM latest)
JOIN roles ON contains(job_title, title_part) GROUP BY ALL"""
