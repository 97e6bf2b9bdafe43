"""Reports on advertised pay. Expects postings with missing-value markers set to null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from advertmart.functions.salary import (
    salary_midpoint,
    pay_period,
    salary_bounds,
    annual_salary,
)
from advertmart.operators.adverts import get_latest_adverts
from advertmart.operators.joins import join_null_safe
from advertmart.operators.ordering import with_running_total
from advertmart.operators.views import explode_view_names
from advertmart.scratch import materialize

PERCENTILES = (10, 25, 50, 75, 90)


def summarise_pay_by_role_and_location(postings: DataFrame) -> DataFrame:
    """Compute exact annual pay statistics per role view and location, counting each advert once.

    The median is derived from cumulative counts of the distinct amounts, partitioned into bands of
    GBP 1,000, so no single task has to hold all amounts for a location.
    """
    group_cols = ["view_name", "location"]
    adverts = get_latest_adverts(postings, ["job_title", "location", "salary_range"])
    pay = annual_salary(F.col("salary_range")).alias("pay")
    pay_by_view = adverts.select(
        explode_view_names(F.col("job_title")), "location", pay
    )
    pay_counts = materialize(pay_by_view.groupBy(*group_cols, "pay").count())
    totals = pay_counts.groupBy(*group_cols).agg(
        F.expr("sum(count) AS adverts"),
        F.expr("sum(IF(pay IS NULL, 0, count)) AS paid_adverts"),
        F.expr("double(min(pay)) AS min_pay"),
        F.expr("double(sum(pay * count)) AS total_pay"),
        F.expr("double(max(pay)) AS max_pay"),
    )
    banded = pay_counts.filter("pay IS NOT NULL").withColumn(
        "band", F.expr("floor(pay / 1000)")
    )
    ranked = with_running_total(
        banded, "rank", F.col("count"), group_cols, block="band", order_by="pay"
    )
    medians = (
        join_null_safe(ranked, totals.select(*group_cols, "paid_adverts"), group_cols)
        .filter("paid_adverts BETWEEN 2 * (rank - count) AND 2 * rank")
        .groupBy(*group_cols)
        .agg(F.expr("double(avg(pay)) AS median_pay"))
    )
    return join_null_safe(totals, medians, group_cols, "left").selectExpr(
        *group_cols,
        "adverts",
        "paid_adverts",
        "min_pay",
        "median_pay",
        "try_divide(total_pay, paid_adverts) AS mean_pay",
        "max_pay",
    )


def compute_pay_quantiles(
    postings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of stated pay per board and pay period (0.01% rank error)."""
    salary = F.col("salary_range")
    probabilities = [percentile / 100 for percentile in percentiles]
    amounts = postings.select(
        "website_name",
        pay_period(salary).alias("pay_period"),
        salary_midpoint(salary).cast("double").alias("amount"),
    )
    return (
        amounts.groupBy("website_name", "pay_period")
        .agg(
            F.count("amount").alias("amount_count"),
            F.percentile_approx("amount", probabilities, accuracy=10_000).alias(
                "amounts"
            ),
        )
        .select("*", F.posexplode("amounts").alias("index", "amount"))
        .withColumn("percentile", F.lit(list(percentiles))[F.col("index")])
        .select("website_name", "pay_period", "percentile", "amount_count", "amount")
    )


def compute_parse_coverage(postings: DataFrame) -> DataFrame:
    """Count how often each salary text pattern (numbers masked as 'N') parses to an amount."""
    salary = F.col("salary_range")
    salary_counts = (
        postings.filter(salary.isNotNull())
        .groupBy(salary)
        .agg(F.count("*").alias("rows"), F.min("ingest_seq").alias("first_seq"))
    )
    return (
        salary_counts.withColumns(salary_bounds(salary))
        .groupBy(F.regexp_replace(salary, "[0-9][0-9,.]*", "N").alias("shape"))
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(IF(min_salary IS NULL, 0, rows)) AS with_min"),
            F.expr("sum(IF(max_salary IS NULL, 0, rows)) AS with_max"),
            F.expr("sum(IF(min_salary > max_salary, rows, 0)) AS reversed_count"),
            F.min_by(salary, "first_seq").alias("example"),
        )
    )
