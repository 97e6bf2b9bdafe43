"""Tests for radius counts over densely clustered places."""

import math
import random
import re

from advertmart.operators.geocoding import count_near_places
from tests.support.plans import get_executed_plan
from tests.support.tables import assert_rows, frame


def test_dense_places_are_counted_without_grouping_by_company_and_place(spark):
    rng = random.Random(1)
    latitudes = {n: 50 + n / 500 for n in range(300)}
    gazetteer_df = frame(
        spark, "gazetteer", [(n, f"p{n}", lat, 0.0, 1) for n, lat in latitudes.items()]
    )
    companies = [None, *(f"c{n}" for n in range(80))]
    adverts = [(rng.randrange(300), rng.choice(companies)) for _ in range(200)]
    adverts_df = frame(
        spark,
        "location string, company_name string",
        [(f"p{n}", c) for n, c in adverts],
    )

    def expected_counts(place_id):
        distances = {
            n: 6371 * math.radians(lat - latitudes[place_id])
            for n, lat in latitudes.items()
        }
        nearby_companies = [
            company for n, company in adverts if abs(distances[n]) <= 25
        ]
        return place_id, len(nearby_companies), len(set(nearby_companies) - {None})

    counts_df = count_near_places(adverts_df, gazetteer_df, 25.0)
    assert_rows(counts_df, map(expected_counts, latitudes))
    assert not re.search(
        r"keys=\[company_name#\d+, place_id", get_executed_plan(counts_df)
    )
