"""Parquet readers and writers for the input tables, with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_STORED_PAGES_SCHEMA = """
    page_id bigint, website_name string, url string, fetched_at timestamp_ntz, html string"""

INPUT_SCHEMAS = {
    "job_postings": """
        ingest_seq bigint, load_date date, job_title string, company_name string, location string,
        salary_range string, job_url string, job_description string, date_extracted timestamp_ntz,
        website_name string""",
    "landing_files": "file_path string, landed_at timestamp_ntz, file_text string",
    "job_boards": """
        website_name string, website_url string, source_rank int, number_of_pages int,
        distinct_links boolean, visible_text boolean, card_xpath string, link_xpath string,
        next_xpath string, title_xpath string, company_xpath string, location_xpath string,
        salary_xpath string, description_xpath string, extra_xpaths map<string,string>""",
    "search_terms": "term string",
    "board_searches": """
        search_id bigint, website_name string, term string, start_url string,
        started_at timestamp_ntz""",
    "listing_pages": _STORED_PAGES_SCHEMA,
    "advert_pages": _STORED_PAGES_SCHEMA,
    "pages": "page_id bigint, url string, html string",
    "gazetteer": """
        place_id bigint, place_name string, latitude double, longitude double, priority int""",
    "board_employers": "entry_id bigint, website_name string, company_name string",
    "name_abbreviations": "short_form string, full_form string",
    "stored_members": "dim_name string, member_id bigint, member_value string",
    "stored_dates": "date_extracted_id bigint, date_uuid string, date_extracted timestamp_ntz",
    "stored_facts": """
        unique_id string, date_uuid string, job_title_id bigint, company_name_id bigint,
        location_id bigint, job_url_id bigint, job_description_id bigint, date_extracted_id bigint,
        website_name_id bigint, salary_range string""",
}

# By default, a file stream skips files more than a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the file or folder ``<name>.parquet`` in ``data_dir``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``source_dir`` using the schema of table ``name``."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.schema(INPUT_SCHEMAS[name]).parquet(source_dir)


def write_input_table(rows: DataFrame, data_dir: str, name: str) -> None:
    """Write ``rows`` as a new input table at the path used by ``read_table``."""
    rows.to(StructType.fromDDL(INPUT_SCHEMAS[name])).write.parquet(
        table_path(data_dir, name)
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
