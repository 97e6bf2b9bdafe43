"""Tests for the segment-based fuzzy join against a brute-force comparison of phrases and names."""

import random
import unicodedata
from decimal import Decimal
from itertools import combinations, groupby

from advertmart.functions.text import MISSING_MARKERS
from advertmart.operators.similar_places import find_similar_places
from advertmart.plans.postings import match_similar_places
from tests.support.tables import assert_rows, frame, read_rows


def split_words(text):
    decomposed = unicodedata.normalize("NFKD", text)
    normalized = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    ).lower()
    runs = groupby(normalized, lambda c: c.isalpha() or c.isdecimal())
    return ["".join(run) for is_word, run in runs if is_word]


def edit_distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def expected_matches(locations, places, max_distance=2, letters_per_edit=5):
    normalized_places = [
        (" ".join(split_words(place["place_name"])), place) for place in places
    ]
    for location in locations:
        words, matches = split_words(location), []
        phrases = [
            (" ".join(words[a:b]), a) for a, b in combinations(range(len(words) + 1), 2)
        ]
        for name, place in normalized_places:
            max_edits, name_chars = min(
                max_distance, len(name) // letters_per_edit
            ), set(name)
            candidates = [
                (edit_distance(phrase, name), start)
                for phrase, start in phrases
                if abs(len(phrase) - len(name))
                <= max_edits
                >= len(name_chars.difference(phrase))
            ]
            if candidates and min(candidates)[0] <= max_edits:
                priority = place["priority"] is None, place["priority"]
                matches.append(
                    (*min(candidates), -len(name), priority, place["place_id"])
                )
        yield from (
            (location, m[-1], m[0], rank) for rank, m in enumerate(sorted(matches), 1)
        )


def test_dataset_locations_match_brute_force_search(spark, data_dir):
    locations = {row["location"] for row in read_rows(data_dir, "job_postings")}
    places = [
        place
        for place in read_rows(data_dir, "gazetteer")
        if None not in (place["place_name"], place["latitude"], place["longitude"])
        if abs(place["latitude"]) <= 90 and abs(place["longitude"]) <= 180
    ]
    matches_df = match_similar_places(spark, data_dir).drop("latitude", "longitude")
    assert_rows(
        matches_df, expected_matches(locations - {None, *MISSING_MARKERS}, places)
    )


def test_finds_all_matches_with_small_alphabet(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aaabb𐐨 ", k=rng.randint(1, 14))) for _ in range(500)]
    gazetteer_df = frame(
        spark, "gazetteer", [(n, t, 0, 0, n % 3) for n, t in enumerate(texts[:150])]
    )
    locations_df = frame(spark, "location string", zip(set(texts[150:])))
    for thresholds in ((2, 5), (3, 2)):
        matches_df = find_similar_places(locations_df, gazetteer_df, *thresholds).drop(
            "latitude", "longitude"
        )
        assert_rows(
            matches_df,
            expected_matches(set(texts[150:]), gazetteer_df.collect(), *thresholds),
        )


def test_accents_misspellings_and_match_ranking(spark):
    names = ["Saint-Étienne", "Leeds", "York", "New York", "Yorke", "--"]
    gazetteer_df = frame(
        spark, "gazetteer", [(n, name, n, 0, None) for n, name in enumerate(names)]
    )
    texts = ["Hybrid: SAINTETIENE", "Ｌeads or New York", "Yerk", "--"]
    matches_df = find_similar_places(
        frame(spark, "location string", zip(texts)), gazetteer_df
    ).drop("longitude")
    ranked = enumerate([(3, 0), (2, 0), (1, 1), (4, 1)], 1)
    second_text_matches = [
        (texts[1], place_id, edits, rank, Decimal(place_id))
        for rank, (place_id, edits) in ranked
    ]
    assert_rows(matches_df, [(texts[0], 0, 2, 1, Decimal(0)), *second_text_matches])
