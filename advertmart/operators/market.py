"""Demand by role, company and board. Expects postings with missing-value markers set to null."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from advertmart.functions.dates import day_of, period_start
from advertmart.functions.salary import employment_flags
from advertmart.functions.text import normalize_text
from advertmart.operators.adverts import filter_dated_sightings
from advertmart.operators.joins import join_null_safe
from advertmart.operators.ordering import with_row_number, repeat_rows
from advertmart.operators.views import explode_view_names

_VACANCY_KEY_FIELDS = {
    "title_key": "job_title",
    "company_key": "company_name",
    "location_key": "location",
}


def compute_daily_role_demand(postings: DataFrame) -> DataFrame:
    """Count sightings, adverts, rolling seven-day adverts and new adverts per role view and day.

    Each day an advert was seen is forward-filled until its next sighting, for at most a week. This
    leaves one row per advert and date, so plain counts can replace distinct counts.
    """
    day = day_of(F.col("date_extracted")).alias("day")
    sightings = filter_dated_sightings(postings).select(
        explode_view_names(F.col("job_title")), "job_url", day
    )
    window = Window.partitionBy("view_name", "job_url").orderBy("day")
    adjacent_days = {
        "before": F.lag("day").over(window),
        "after": F.lead("day").over(window),
    }
    return (
        sightings.groupBy("view_name", "job_url", "day")
        .count()
        .withColumns(adjacent_days)
        .withColumn(
            "age", F.expr("explode(sequence(0, least(7, datediff(after, day)) - 1))")
        )
        .groupBy("view_name", F.expr("day + age AS date"))
        .agg(
            F.expr("sum(count) FILTER (WHERE age = 0) AS sightings"),
            F.expr("count_if(age = 0) AS adverts"),
            F.expr("count(*) AS adverts_7d"),
            F.expr("count_if(age = 0 AND before IS NULL) AS new_adverts"),
        )
        .filter("adverts > 0")
    )


def rank_top_companies(postings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top companies by advert count per board and month, with their share of the total.

    Spark applies the rank limit within each task before shuffling for the window.
    """
    group_cols = ["website_name", "month"]
    counts = (
        filter_dated_sightings(postings)
        .filter("company_name IS NOT NULL")
        .withColumn("month", period_start("month", F.col("date_extracted")))
        .groupBy(*group_cols, "company_name")
        .agg(F.count_distinct("job_url").alias("adverts"))
    )
    window = Window.partitionBy(*group_cols).orderBy(F.desc("adverts"), "company_name")
    ranked = counts.withColumn("position", F.row_number().over(window))
    top_companies = ranked.filter(F.col("position") <= top_n)
    totals = counts.groupBy(*group_cols).agg(F.sum("adverts").alias("total"))
    return join_null_safe(top_companies, totals, group_cols).selectExpr(
        *group_cols, "position", "company_name", "adverts", "adverts / total AS share"
    )


def profile_companies(postings: DataFrame) -> DataFrame:
    """Summarise each company's advert volume, reach, date range and most advertised title."""
    with_company = postings.filter("company_name IS NOT NULL")
    distinct_count_cols = {
        "adverts": "job_url",
        "titles": "job_title",
        "locations": "location",
        "boards": "website_name",
    }
    pre_aggregated = with_company.groupBy(
        "company_name", *distinct_count_cols.values()
    ).agg(
        F.count("*").alias("sightings"),
        F.expr("count_if(salary_range IS NULL) AS unpriced"),
        F.min("date_extracted").alias("first_seen"),
        F.max("date_extracted").alias("last_seen"),
    )
    profiles = pre_aggregated.groupBy("company_name").agg(
        F.sum("sightings").alias("sightings"),
        *(
            F.count_distinct(column).alias(name)
            for name, column in distinct_count_cols.items()
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.expr("sum(unpriced) / sum(sightings) AS competitive_share"),
    )
    top_titles = (
        with_company.filter("job_title IS NOT NULL AND job_url IS NOT NULL")
        .groupBy("company_name", "job_title")
        .agg(F.count_distinct("job_url").alias("adverts"))
        .groupBy("company_name")
        .agg(F.expr("min_by(job_title, struct(-adverts, job_title)) AS top_title"))
    )
    return profiles.join(top_titles, "company_name", "left").select(
        *profiles.columns[:-1], "top_title", "competitive_share"
    )


def compute_employment_mix(postings: DataFrame) -> DataFrame:
    """Count sightings by employment type per board, quarter and month, with rollup subtotals.

    ``depth`` counts the grouping columns not rolled up, distinguishing subtotals from real nulls.
    """
    timestamp = F.col("date_extracted")
    periods = {
        "quarter_start": period_start("quarter", timestamp),
        "month": period_start("month", timestamp),
    }
    rollup_cols = ["website_name", *periods]
    flags = employment_flags(F.col("salary_range"))
    counts = {"sightings": F.count("*")} | {
        name.removesuffix("_flag"): F.count_if(flag) for name, flag in flags.items()
    }
    by_month = postings.withColumns(periods).groupBy(*rollup_cols)
    return (
        by_month.agg(*(count.alias(name) for name, count in counts.items()))
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            *(F.sum(name).alias(name) for name in counts),
        )
        .select("depth", *rollup_cols, *counts)
    )


def find_shared_vacancies(postings: DataFrame) -> DataFrame:
    """Find vacancies on multiple boards, matched by normalised title, company and location."""
    earliest = (
        "min(struct(date_extracted IS NULL, date_extracted, ingest_seq, website_name))"
    )
    return (
        _with_vacancy_keys(postings.filter("job_url IS NOT NULL"))
        .groupBy(*_VACANCY_KEY_FIELDS, "website_name", "job_url")
        .agg(F.expr(f"{earliest} AS first"))
        .groupBy(*_VACANCY_KEY_FIELDS)
        .agg(
            F.count_distinct("website_name").alias("boards"),
            F.count_distinct("job_url").alias("adverts"),
            F.min("first")["website_name"].alias("first_board"),
            F.min("first")["date_extracted"].alias("first_seen"),
        )
        .filter("boards > 1")
    )


def compute_board_overlap(postings: DataFrame) -> DataFrame:
    """Compute vacancy counts, shared vacancies and Jaccard similarity for each pair of boards.

    Vacancies are pre-aggregated by the set of boards that list them, so pairs are generated from a
    few distinct sets instead of from individual vacancies.
    """
    distinct_listings = postings.select(
        *_VACANCY_KEY_FIELDS.values(), "website_name"
    ).distinct()
    board_sets = (
        _with_vacancy_keys(distinct_listings)
        .groupBy(*_VACANCY_KEY_FIELDS)
        .agg(F.sort_array(F.collect_set("website_name")).alias("boards"))
        .groupBy("boards")
        .count()
    )
    exploded = board_sets.select("*", F.explode("boards").alias("board_a"))
    shared_counts = (
        exploded.select("board_a", F.explode("boards").alias("board_b"), "count")
        .groupBy("board_a", "board_b")
        .agg(F.sum("count").alias("shared"))
    )
    vacancy_counts = exploded.groupBy("board_a").agg(F.sum("count").alias("vacancies"))
    ranked = with_row_number(vacancy_counts, "rank", ["board_a"])
    right_boards = ranked.select("board_a", "vacancies", F.col("rank") - 1)
    right_boards = right_boards.toDF("board_b", "vacancies_b", "earlier")
    return (
        repeat_rows(
            right_boards.filter("earlier > 0"), "earlier", "rank", key="board_b"
        )
        .join(ranked.toDF("board_a", "vacancies_a", "rank"), "rank")
        .join(shared_counts, ["board_a", "board_b"], "left")
        .fillna({"shared": 0})
        .select("board_a", "board_b", "vacancies_a", "vacancies_b", "shared")
        .withColumn("overlap", F.expr("shared / (vacancies_a + vacancies_b - shared)"))
    )


def _with_vacancy_keys(postings: DataFrame) -> DataFrame:
    has_text = (
        rf"{field} RLIKE r'\P{{IsWhite_Space}}'"
        for field in _VACANCY_KEY_FIELDS.values()
    )
    complete = postings.filter(" AND ".join(["website_name IS NOT NULL", *has_text]))
    return complete.withColumns(
        {
            key: normalize_text(F.col(field))
            for key, field in _VACANCY_KEY_FIELDS.items()
        }
    )
