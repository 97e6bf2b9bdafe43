"""Geocode locations against a gazetteer table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertmart.functions.geo import neighbouring_cells, distance_km, grid_cell
from advertmart.functions.text import words
from advertmart.operators.joins import join_null_safe
from advertmart.schema import COORDINATE
from advertmart.scratch import materialize

_PLACE_COLUMNS = ("place_id", "latitude", "longitude")
_PRIORITY_ORDER = "priority IS NULL, priority, place_id"
_PLACES_PER_MASK = 64


def filter_valid_places(gazetteer: DataFrame) -> DataFrame:
    """Keep the gazetteer entries that have a name and in-range coordinates."""
    return gazetteer.filter(
        "place_name IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )


def geocode(df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude`` by matching the whole ``location`` to a place name.

    Matching ignores case and leading or trailing spaces. Unmatched rows get null coordinates.
    """
    places = _get_preferred_places(gazetteer, F.lower(F.trim("place_name")))
    keyed_df = df.withColumn("name", F.lower(F.trim("location")))
    coordinates = places.select("name", "latitude", "longitude")
    return join_null_safe(keyed_df, coordinates, ["name"], "left").drop("name")


def geocode_by_words(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Geocode each distinct ``location`` by a place name it contains, as in 'Hybrid, near York'.

    Prefers the earliest match, then the longest. Word n-grams are looked up with an equi-join, so
    the cost scales with text length rather than gazetteer size.
    """
    name_words = words(F.col("place_name"))
    places = _get_preferred_places(gazetteer, F.array_join(name_words, " ")).filter(
        "name != ''"
    )
    max_words = (
        filter_valid_places(gazetteer).agg(F.max(F.size(name_words))).first()[0] or 1
    )
    ngrams_sql = f"""
        inline_outer(flatten(transform(words, (word, start) ->
            transform(sequence(1, least({max_words}, size(words) - start)), length -> named_struct(
                'start', start,
                'length', length,
                'name', array_join(slice(words, start + 1, length), ' '))))))"""
    tokenized = locations.withColumn("words", words(F.col("location")))
    best_match_sql = f"min_by(struct({', '.join(_PLACE_COLUMNS)}), struct(place_id IS NULL, start, -length)) AS place"
    return (
        join_null_safe(
            tokenized.selectExpr("location", ngrams_sql), places, ["name"], "left"
        )
        .groupBy("location")
        .agg(F.expr(best_match_sql))
        .select("location", "place.*")
    )


def count_near_places(
    adverts: DataFrame, gazetteer: DataFrame, radius_km: float
) -> DataFrame:
    """Count the adverts and distinct companies within ``radius_km`` of each valid place.

    Adverts are geocoded to gazetteer points, so distances are only computed between points in
    neighbouring grid cells. Adverts are pre-aggregated by point before fanning out to nearby
    places. The places near each company are stored as one bitmask per ``patch`` of neighbouring
    places, so no task holds a row for every (company, place) pair.
    """
    point_cols = ["latitude", "longitude"]
    latitude, longitude = (F.col(name).cast("double") for name in point_cols)
    points = (
        _get_preferred_places(gazetteer, F.lower(F.trim("place_name")))
        .select(*point_cols)
        .distinct()
        .withColumn("cell", grid_cell(latitude, longitude, radius_km))
    )
    places = (
        filter_valid_places(gazetteer)
        .select(*_PLACE_COLUMNS)
        .toDF("place_id", "place_lat", "place_lon")
    )
    place_coords = F.col("place_lat"), F.col("place_lon")
    nearby_points = (
        places.withColumn(
            "cell", F.explode(neighbouring_cells(*place_coords, radius_km))
        )
        .join(points, "cell")
        .filter(distance_km(*place_coords, latitude, longitude) <= radius_km)
        .select("place_id", *point_cols)
    )
    company_points = (
        geocode(adverts, gazetteer)
        .dropna(subset=point_cols)
        .groupBy("company_name", *point_cols)
    )
    company_points = materialize(company_points.count())
    advert_counts = (
        company_points.groupBy(*point_cols)
        .agg(F.sum("count").alias("count"))
        .join(nearby_points, point_cols)
        .groupBy("place_id")
        .agg(F.sum("count").alias("adverts"))
    )
    place_bits = _assign_place_bits(
        places.withColumn("cell", grid_cell(*place_coords, 2 * radius_km))
    )
    masks = nearby_points.join(place_bits, "place_id").groupBy(*point_cols, "patch")
    company_counts = (
        join_null_safe(
            company_points,
            masks.agg(F.expr("bit_or(shiftleft(1L, bit)) AS mask")),
            point_cols,
        )
        .filter("company_name IS NOT NULL")
        .groupBy("company_name", "patch")
        .agg(F.bit_or("mask").alias("mask"))
        .select(
            "patch",
            "mask",
            F.explode(F.lit(list(range(_PLACES_PER_MASK)))).alias("bit"),
        )
        .filter("bit_get(mask, bit) = 1")
        .groupBy("patch", "bit")
        .agg(F.count("*").alias("companies"))
        .join(place_bits, ["patch", "bit"])
    )
    counts = places.join(advert_counts, "place_id", "left").join(
        company_counts, "place_id", "left"
    )
    return counts.select("place_id", "adverts", "companies").fillna(0)


def _assign_place_bits(places: DataFrame) -> DataFrame:
    """Assign each place a ``bit`` in a ``patch``: a bucket of one ``cell``, keyed by its min id."""
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("place_id")) - 1
    ranked = (
        places.groupBy("place_id")
        .agg(F.min("cell").alias("cell"))
        .withColumn("rank", rank)
    )
    patch_window = Window.partitionBy("cell", F.expr(f"rank div {_PLACES_PER_MASK}"))
    bit = F.col("rank") % _PLACES_PER_MASK
    return ranked.select(
        "place_id",
        F.min("place_id").over(patch_window).alias("patch"),
        bit.alias("bit"),
    )


def _get_preferred_places(gazetteer: DataFrame, name: Column) -> DataFrame:
    """Return the top-priority place per ``name``, with coordinates cast to the warehouse type."""
    best_place = F.expr(
        f"min_by(struct({', '.join(_PLACE_COLUMNS)}), struct({_PRIORITY_ORDER})) AS place"
    )
    return (
        filter_valid_places(gazetteer)
        .groupBy(name.alias("name"))
        .agg(best_place)
        .select("name", "place.*")
        .withColumns(
            {axis: F.col(axis).cast(COORDINATE) for axis in ("latitude", "longitude")}
        )
    )
