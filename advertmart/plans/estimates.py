"""Queries that return approximate results from sketches and ML models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from advertmart.operators import models, sketches
from advertmart.operators.pay import compute_pay_quantiles
from advertmart.plans.inputs import read_clean_postings
from advertmart.scratch import new_temp_folder
from advertmart.sources.tables import read_table

# Adverts loaded on or after this date form the holdout set, to evaluate models on unseen data.
TEST_FROM = date(2024, 4, 1)


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct advert, company and description counts from persisted sketches.

    Counts are reported per month and overall.
    """
    monthly_sketches = sketches.build_monthly_sketches(
        read_clean_postings(spark, data_dir)
    )
    path = new_temp_folder(spark, "sketches")
    monthly_sketches.write.parquet(path)
    return sketches.estimate_distinct_counts(
        spark.read.schema(monthly_sketches.schema).parquet(path)
    )


def approx_frequent_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies, titles and locations that each appear in at least 1% of postings."""
    fields = ["company_name", "job_title", "location"]
    return sketches.find_frequent_values(read_clean_postings(spark, data_dir), fields)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary quantiles per board and pay period over all sightings."""
    return compute_pay_quantiles(read_clean_postings(spark, data_dir))


def estimate_missing_salaries(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict each advert's annual salary with a model trained on adverts that state one."""
    return models.estimate_pay(read_clean_postings(spark, data_dir), test_from)


def classify_role_from_description(
    spark: SparkSession, data_dir: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Predict each advert's role from its description, to cover missing or unusual titles."""
    return models.classify_roles(read_clean_postings(spark, data_dir), test_from)


def cluster_hiring_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster geocoded locations into twelve hiring areas, weighted by advert count."""
    gazetteer = read_table(spark, data_dir, "gazetteer")
    return models.cluster_locations(read_clean_postings(spark, data_dir), gazetteer)
