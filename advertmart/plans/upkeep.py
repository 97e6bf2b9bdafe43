"""Maintenance queries that validate, inspect and repair a previously loaded warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertmart.jobs.archive import archive_export
from advertmart.jobs.maintenance import repair_export
from advertmart.operators.joins import union_by_name
from advertmart.operators.keys import (
    build_foreign_key_report,
    find_primary_key_violations,
    extract_primary_keys,
)
from advertmart.operators.repair import mark_duplicates, renumber_ids
from advertmart.operators.star import count_facts_per_member
from advertmart.operators.views import build_star_listing, with_date_position
from advertmart.schema import FACT, FOREIGN_KEYS, ID_COLUMNS, TEXT_DIMENSIONS
from advertmart.scratch import new_temp_folder
from advertmart.sources.key_export import KeyExport

_KEYS_SQL = """
    SELECT dim_name AS table_name, member_id::VARCHAR AS key_value FROM stored_members
    UNION ALL SELECT 'dim_date', date_uuid FROM stored_dates"""


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate primary keys in the stored tables."""
    export = KeyExport.read(spark, data_dir)
    return find_primary_key_violations(
        export.dimension_keys().union(extract_primary_keys({FACT: export.facts}))
    )


CHECK_PRIMARY_KEYS_SQL = f"""
SELECT table_name, key_value, count(*) AS row_count
FROM ({_KEYS_SQL} UNION ALL SELECT 'fact_job_data', unique_id FROM stored_facts)
GROUP BY ALL HAVING row_count > 1 OR key_value IS NULL"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows for each of the fact table's seven foreign keys."""
    export = KeyExport.read(spark, data_dir)
    return build_foreign_key_report(export.facts, export.dimension_keys())


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{column}' AS fact_column, '{table}' AS dim_name,
            count({column}) AS checked_rows, count(*) - count({column}) AS null_rows,
            count({column}) FILTER (key_value IS NULL) AS orphan_rows,
            count(DISTINCT {column}) FILTER (key_value IS NULL) AS orphan_keys,
            orphan_rows = 0 AS holds
        FROM stored_facts
        LEFT JOIN (SELECT DISTINCT key_value FROM ({_KEYS_SQL}) WHERE table_name = '{table}')
            ON key_value = {column}::VARCHAR"""
    for table, column in FOREIGN_KEYS.items()
)


def denormalize_stored_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored facts to their dimensions and rank the rows by date."""
    tables = KeyExport.read(spark, data_dir).tables()
    tables = {
        name: df if name == FACT else df.distinct() for name, df in tables.items()
    }
    return with_date_position(build_star_listing(tables))


STORED_STAR_LISTING_SQL = """
SELECT *, rank() OVER (ORDER BY date NULLS LAST) AS date_position
FROM (
    SELECT DISTINCT t.member_value AS job_title, c.member_value AS company_name,
        l.member_value AS location, salary_range, CAST(date_extracted AS DATE) AS date,
        w.member_value AS website_name, u.member_value AS job_url
    FROM stored_facts
    JOIN stored_dates USING (date_extracted_id)
    JOIN stored_members t ON t.dim_name = 'dim_job_title' AND t.member_id = job_title_id
    JOIN stored_members c ON c.dim_name = 'dim_company' AND c.member_id = company_name_id
    JOIN stored_members l ON l.dim_name = 'dim_location' AND l.member_id = location_id
    JOIN stored_members w ON w.dim_name = 'dim_website' AND w.member_id = website_name_id
    JOIN stored_members u ON u.dim_name = 'dim_job_url' AND u.member_id = job_url_id)"""


def count_dimension_member_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows referencing each stored dimension member, to find unused members."""
    return count_facts_per_member(KeyExport.read(spark, data_dir).tables())


DIMENSION_MEMBER_USAGE_SQL = " UNION ALL ".join(
    f"""SELECT *, (SELECT count(*) FROM stored_facts WHERE {d.id_column} = member_id) AS fact_count
        FROM stored_members WHERE dim_name = '{d.table}'"""
    for d in TEXT_DIMENSIONS
)


def dedup_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored dimension member to its surviving id, the lowest id with the same value."""
    return mark_duplicates(KeyExport.read(spark, data_dir).members)


DEDUP_DIMENSION_MEMBERS_SQL = """
SELECT *, min(member_id) OVER (PARTITION BY dim_name, member_value) AS kept_id,
    member_id = kept_id AS is_kept
FROM (SELECT DISTINCT * FROM stored_members WHERE member_id IS NOT NULL)"""


def renumber_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored dimension's ids to consecutive ids from 1 to n, preserving order."""
    return renumber_ids(KeyExport.read(spark, data_dir).members)


RENUMBER_DIMENSION_KEYS_SQL = """
SELECT dim_name, member_id AS old_id,
    row_number() OVER (PARTITION BY dim_name ORDER BY member_id) AS new_id, count(*) AS row_count
FROM stored_members WHERE member_id IS NOT NULL GROUP BY dim_name, member_id"""


def repair_stored_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the warehouse with deduplicated dimensions and consecutive ids, and return its facts."""
    repaired = repair_export(
        KeyExport.read(spark, data_dir), new_temp_folder(spark, "repaired")
    )
    return repaired.facts.select("unique_id", *ID_COLUMNS)


_NEW_IDS_SQL = ", ".join(
    f"""(SELECT min(new_id) FROM id_changes
         WHERE dim_name = '{d.table}' AND old_id = {d.id_column}) AS {d.id_column}"""
    for d in TEXT_DIMENSIONS
)
REPAIR_STORED_WAREHOUSE_SQL = f"""
WITH id_changes AS (
    SELECT dim_name, member_id AS old_id,
        dense_rank() OVER (PARTITION BY dim_name ORDER BY kept_id, member_value NULLS FIRST)
            AS new_id
    FROM ({DEDUP_DIMENSION_MEMBERS_SQL}))
SELECT * EXCLUDE (date_uuid, salary_range) REPLACE ({_NEW_IDS_SQL}) FROM stored_facts"""


def archive_old_sightings(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2023, 10, 1)
) -> DataFrame:
    """Split the stored tables into archive and live stores, and list the primary keys in each."""
    stores = archive_export(
        KeyExport.read(spark, data_dir), cutoff, new_temp_folder(spark, "stores")
    )
    keys = union_by_name(
        export.dimension_keys()
        .union(extract_primary_keys({FACT: export.facts}))
        .withColumn("store", F.lit(store))
        for store, export in stores.items()
    )
    return keys.groupBy("store", "table_name", "key_value").agg(
        F.count("*").alias("row_count")
    )


_USES_SQL = " UNION ALL ".join(
    f"SELECT '{d.table}' AS dim_name, {d.id_column} AS member_id, store FROM facts"
    for d in TEXT_DIMENSIONS
)
ARCHIVE_OLD_SIGHTINGS_SQL = f"""
WITH facts AS (
    SELECT *, if((
        SELECT max(date_extracted) FROM stored_dates d
        WHERE d.date_uuid = f.date_uuid OR d.date_extracted_id = f.date_extracted_id
    ) < TIMESTAMP '2023-10-01', 'archive', 'live') AS store
    FROM stored_facts f),
held AS (
    SELECT store, '{FACT}' AS table_name, unique_id AS key_value FROM facts
    UNION ALL
    SELECT coalesce(store, 'live'), dim_name, member_id::VARCHAR
    FROM stored_members LEFT JOIN (SELECT DISTINCT * FROM ({_USES_SQL})) USING (dim_name, member_id)
    UNION ALL
    SELECT unnest(coalesce((
        SELECT list(DISTINCT store) FROM facts f
        WHERE d.date_uuid = f.date_uuid OR d.date_extracted_id = f.date_extracted_id
    ), ['live'])), 'dim_date', date_uuid
    FROM stored_dates d)
SELECT *, count(*) AS row_count FROM held GROUP BY ALL"""
