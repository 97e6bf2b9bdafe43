"""The advert listing built from the star schema, and the three role views that filter it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from advertmart.functions.dates import day_of
from advertmart.functions.identity import row_digest
from advertmart.operators.joins import join_null_safe, union_by_name
from advertmart.operators.validation import get_valid_postings
from advertmart.schema import COMPANY, DATE, FACT, LOCATION, TITLE, URL, WEBSITE

# Maps each view name to the case-sensitive substring that its job titles must contain.
ROLE_VIEWS = {
    "cloud_engineering_jobs": "Cloud",
    "data_analyst_jobs": "Analyst",
    "data_engineering_jobs": "Data Engineer",
}
VIEW_COLUMNS = (
    "job_title",
    "company_name",
    "location",
    "salary_range",
    "date",
    "website_name",
    "job_url",
)

# In join order: the title filters the facts, and the widest column is added last.
LISTED_DIMENSIONS = (TITLE, DATE, WEBSITE, LOCATION, COMPANY, URL)
LISTED_TABLES = (FACT, *(dimension.table for dimension in LISTED_DIMENSIONS))

_LISTING_SQL = f"SELECT DISTINCT {', '.join(VIEW_COLUMNS)} FROM {{{FACT}}} " + " ".join(
    f"JOIN {{{dimension.table}}} USING ({dimension.id_column})"
    for dimension in LISTED_DIMENSIONS
)


def build_view_query(view: str) -> str:
    """Build a role view's SQL, with a ``{table}`` placeholder for each warehouse table."""
    return f"{_LISTING_SQL} WHERE contains(job_title, '{ROLE_VIEWS[view]}') ORDER BY date NULLS LAST"


def create_view(tables: Mapping[str, DataFrame], view: str) -> DataFrame:
    """Register a role view as a temp view over ``tables`` and return its rows, ordered by date."""
    _query_star_schema(build_view_query(view), tables).createOrReplaceTempView(view)
    return tables[FACT].sparkSession.table(view)


def union_role_views(spark: SparkSession) -> DataFrame:
    """Union the session's three role views, tagging each row with its ``view_name``."""
    return union_by_name(
        spark.sql(f"SELECT '{v}' AS view_name, * FROM {v}") for v in ROLE_VIEWS
    )


def build_star_listing(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the view columns for all titles, excluding facts with a null or unmatched id."""
    return _query_star_schema(_LISTING_SQL, tables)


def build_star_for_view(postings: DataFrame, view: str) -> dict[str, DataFrame]:
    """Build the subset of the star schema that one view needs, directly from postings.

    The title filter is pushed down to the scan. Views do not expose ids, so a hash of each member's
    value serves as its id. Nothing is materialized: all tables reuse the shuffle that deduplicates
    the sightings.
    """
    title_matches = F.col(TITLE.field).contains(ROLE_VIEWS[view])
    valid_postings = get_valid_postings(postings.filter(title_matches)).filter(
        title_matches
    )
    fields = [dimension.field for dimension in LISTED_DIMENSIONS]
    # The count filter and non-nullable ids stop Spark from optimizing the scan per table, which
    # would prevent shuffle reuse.
    sightings = (
        valid_postings.groupBy("salary_range", *fields).count().filter("count > 0")
    )
    ids = {
        d: F.coalesce(F.unhex(row_digest(F.col(d.field))), F.lit(b"")).alias(
            d.id_column
        )
        for d in LISTED_DIMENSIONS
    }
    tables = {
        d.table: sightings.select(d.field).distinct().select("*", ids[d]) for d in ids
    }
    tables[DATE.table] = tables[DATE.table].withColumn(
        "date", day_of(F.col(DATE.field))
    )
    return {**tables, FACT: sightings.select("salary_range", *ids.values())}


def with_date_position(listing: DataFrame) -> DataFrame:
    """Add ``date_position``, the rank of each row's ``date`` with nulls last.

    Ranks are computed from daily counts, so the window and the broadcast hold one row per day.
    """
    date_window = Window.orderBy(F.col("date").asc_nulls_last())
    rank = F.sum("count").over(date_window) - F.col("count") + 1
    date_ranks = (
        listing.groupBy("date").count().select("date", rank.alias("date_position"))
    )
    return join_null_safe(listing, F.broadcast(date_ranks), ["date"])


def explode_view_names(title: Column) -> Column:
    """Explode a title into one ``view_name`` row per matching role view. For use in ``select``."""
    views = [
        F.when(title.contains(keyword), view) for view, keyword in ROLE_VIEWS.items()
    ]
    return F.explode(F.array_compact(F.array(*views))).alias("view_name")


def _query_star_schema(query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    return tables[FACT].sparkSession.sql(
        query, **{name: tables[name] for name in LISTED_TABLES}
    )
