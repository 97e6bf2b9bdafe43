"""Derive each advert's latest state, active periods and versions from sightings, keyed by URL.

All functions expect postings whose missing-value placeholders have been replaced with null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertmart.functions.dates import day_of, period_start
from advertmart.functions.identity import row_digest
from advertmart.operators.graphs import connected_components
from advertmart.operators.joins import join_null_safe
from advertmart.operators.ordering import (
    BLOCK,
    POSITION,
    get_last_per_key,
    split_into_sorted_blocks,
)
from advertmart.scratch import materialize

VERSIONED_FIELDS = ("job_title", "company_name", "location", "salary_range")


def filter_dated_sightings(postings: DataFrame) -> DataFrame:
    """Keep the postings that have both a ``job_url`` and a ``date_extracted``."""
    return postings.filter("job_url IS NOT NULL AND date_extracted IS NOT NULL")


def get_latest_adverts(
    postings: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return ``columns`` of the latest sighting per ``job_url``, breaking ties by ingest order."""
    order_cols = ["date_extracted", "ingest_seq"]
    sightings = postings.filter("job_url IS NOT NULL").select(
        "job_url", *order_cols, *columns
    )
    return get_last_per_key(sightings, ["job_url"], order_cols, *aggregates).drop(
        *order_cols
    )


def build_active_periods(postings: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Sessionise each advert's sightings into active periods, split at gaps over ``max_gap_days``.

    Sightings are pre-aggregated by day, so a window partition has at most one row per calendar day.
    """
    daily_sightings = (
        filter_dated_sightings(postings)
        .groupBy("job_url", day_of(F.col("date_extracted")).alias("day"))
        .agg(
            F.min("date_extracted").alias("first_seen"),
            F.max("date_extracted").alias("last_seen"),
            F.count("*").alias("sightings"),
        )
    )
    window = Window.partitionBy("job_url").orderBy("day")
    after_gap = F.datediff("day", F.lag("day").over(window)) > max_gap_days
    return (
        daily_sightings.withColumn("after_gap", after_gap)
        .withColumn(
            "spell_number", (F.count_if("after_gap").over(window) + 1).cast("int")
        )
        .groupBy("job_url", "spell_number")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.expr("datediff(max(day), min(day)) + 1 AS days_live"),
            F.count("*").alias("days_seen"),
            F.sum("sightings").alias("sightings"),
        )
    )


def build_version_history(postings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each advert's title, company, location and salary.

    To avoid skew from frequently seen adverts, runs of unchanged values are found within evenly
    sized blocks of the sorted sightings. The few that cross a block boundary are merged afterwards.
    """
    sightings = filter_dated_sightings(postings).dropna(
        how="all", subset=VERSIONED_FIELDS
    )
    order_cols = ["job_url", "date_extracted", "ingest_seq"]
    state = F.struct(*VERSIONED_FIELDS).alias("state")
    blocks = split_into_sorted_blocks(sightings.select(*order_cols, state), order_cols)
    runs = _find_runs_in_blocks(blocks)
    return (
        runs.join(
            F.broadcast(_compute_boundary_corrections(blocks)),
            [BLOCK, "job_url"],
            "left",
        )
        .groupBy(
            "job_url",
            F.expr("int(run + coalesce(earlier_versions, 0)) AS version"),
            "state",
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "next_block_from"), BLOCK).alias(
                "valid_to"
            ),
            F.sum("sightings").alias("sightings"),
        )
        .select("job_url", "version", "state.*", "valid_from", "valid_to", "sightings")
    )


def _find_runs_in_blocks(blocks: DataFrame) -> DataFrame:
    segment_window = Window.partitionBy(BLOCK, "job_url")
    ordered_window = segment_window.orderBy(POSITION)
    boundary_cols = {
        "starts_run": ~F.col("state").eqNullSafe(F.lag("state").over(ordered_window)),
        "piece_end": F.max(POSITION).over(segment_window) + 1,
    }
    run_end = F.coalesce(F.lead(POSITION).over(ordered_window), "piece_end")
    return (
        blocks.withColumns(boundary_cols)
        .filter("starts_run")
        .select(
            BLOCK,
            "job_url",
            "state",
            F.row_number().over(ordered_window).alias("run"),
            F.col("date_extracted").alias("valid_from"),
            F.lead("date_extracted").over(ordered_window).alias("valid_to"),
            (run_end - F.col(POSITION)).alias("sightings"),
        )
    )


def _compute_boundary_corrections(blocks: DataFrame) -> DataFrame:
    """Compute the version offset and next block's start time for adverts that may span blocks.

    Only a block's last advert can continue into the next, so there are at most two rows per block.
    """
    last_adverts = blocks.groupBy(BLOCK).agg(F.max("job_url").alias("job_url"))
    segments = (
        _find_runs_in_blocks(
            blocks.join(F.broadcast(last_adverts), "job_url", "left_semi")
        )
        .groupBy(BLOCK, "job_url")
        .agg(
            F.count("*").alias("runs"),
            F.min("valid_from").alias("valid_from"),
            F.min_by("state", "run").alias("first_state"),
            F.max_by("state", "run").alias("last_state"),
        )
    )
    window = Window.partitionBy("job_url").orderBy(BLOCK)
    continues_run = F.col("first_state").eqNullSafe(F.lag("last_state").over(window))
    return segments.withColumn(
        "new_versions", F.col("runs") - continues_run.cast("int")
    ).select(
        BLOCK,
        "job_url",
        (F.sum("new_versions").over(window) - F.col("runs")).alias("earlier_versions"),
        F.lead("valid_from").over(window).alias("next_block_from"),
    )


def compute_weekly_turnover(postings: DataFrame) -> DataFrame:
    """Count adverts per board and week that are new, continuing, returning or newly gone."""
    week = period_start("week", F.col("date_extracted")).alias("week")
    advert_weeks = (
        filter_dated_sightings(postings)
        .select("website_name", "job_url", week)
        .distinct()
    )
    window = Window.partitionBy("website_name", "job_url").orderBy("week")
    lag_lead_cols = {
        "before": F.lag("week").over(window),
        "after": F.lead("week").over(window),
    }
    events_sql = """
        stack(2,
            week, CASE WHEN before IS NULL THEN 'new'
                       WHEN before = week - 7 THEN 'continuing' ELSE 'returning' END,
            week + 7, IF(after <=> week + 7, NULL, 'gone')) AS (week_start, event)"""
    event_types = ("new", "continuing", "returning", "gone")
    return (
        advert_weeks.withColumns(lag_lead_cols)
        .selectExpr("website_name", events_sql)
        .groupBy("website_name", "week_start")
        .agg(
            F.expr("count_if(event != 'gone') AS seen_adverts"),
            *(
                F.expr(f"count_if(event = '{event}') AS {event}_adverts")
                for event in event_types
            ),
        )
        .filter("seen_adverts > 0")
    )


def group_vacancies(postings: DataFrame) -> DataFrame:
    """Group a company's adverts that share a description, or a title and location, directly or
    transitively. Each group is identified by its minimum URL.

    Edges link adverts to their match keys rather than to each other, so a key shared by millions
    of adverts adds only one edge per advert.
    """

    def build_node_id(*fields: str) -> Column:
        is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in fields))
        return F.when(is_complete, F.unhex(row_digest(*map(F.col, fields))))

    adverts = postings.filter("job_url IS NOT NULL")
    match_keys = F.array(
        build_node_id("company_name", "job_description"),
        build_node_id("company_name", "job_title", "location"),
    )
    company_hash = F.xxhash64("company_name").alias("company")
    edges = adverts.select(
        company_hash,
        build_node_id("job_url").alias("a"),
        F.explode(match_keys).alias("b"),
    )
    labels = connected_components(edges.filter("b IS NOT NULL").distinct())
    advert_components = materialize(
        adverts.select("job_url")
        .distinct()
        .withColumn("node", build_node_id("job_url"))
        .join(labels, "node", "left")
        .selectExpr("job_url", "coalesce(component, node) AS component")
    )
    groups = advert_components.groupBy("component").agg(
        F.min("job_url").alias("group_url"), F.count("*").alias("group_size")
    )
    return join_null_safe(advert_components, groups, ["component"]).drop("component")
