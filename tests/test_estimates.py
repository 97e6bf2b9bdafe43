"""Tests that sketches meet their error bounds and models beat a constant baseline on test data."""

import math
from collections import Counter
from datetime import datetime
from statistics import median

import numpy as np
import pytest

from advertmart.operators.models import TITLE_ROLES
from advertmart.operators.sketches import SKETCHED_FIELDS
from advertmart.plans import estimates
from advertmart.plans.postings import GEOCODE_LOCATIONS_SQL
from tests.support.load_model import cleaned, parse_salary_measures
from tests.support.tables import posting_rows, read_rows, run_sql, write_tables


@pytest.fixture
def rows(data_dir):
    return [cleaned(row) for row in read_rows(data_dir, "job_postings")]


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, rows):
    rows_by_period = {"all": rows}
    for row in rows:
        rows_by_period.setdefault(f"{row['load_date']:%Y-%m}", []).append(row)
    result = estimates.approx_distinct_members(spark, data_dir).collect()
    assert {row.period: row.sightings for row in result} == {
        k: len(v) for k, v in rows_by_period.items()
    }
    for row in result:
        for name, field in SKETCHED_FIELDS.items():
            exact_count = len(
                {posting[field] for posting in rows_by_period[row.period]} - {None}
            )
            assert abs(row[name] - exact_count) <= max(2, 0.05 * exact_count)


def test_frequent_members_match_exact_counts(spark, data_dir, rows):
    expected = set()
    for field in ("company_name", "job_title", "location"):
        counts = Counter(row[field] for row in rows if row[field] is not None)
        total = counts.total()
        expected |= {
            (field, value, n, total) for value, n in counts.items() if 100 * n >= total
        }
    assert sorted(
        estimates.approx_frequent_members(spark, data_dir).collect()
    ) == sorted(expected)


def test_salary_quantiles_are_within_rank_error(spark, data_dir, rows):
    groups = {}
    for row in rows:
        measures = parse_salary_measures(row["salary_range"])
        if bounds := [
            measures[n] for n in ("min_salary", "max_salary") if measures[n] is not None
        ]:
            key = row["website_name"], row["salary_range"].split()[-1]
            groups.setdefault(key, []).append(float(sum(bounds) / len(bounds)))
    result = estimates.approx_salary_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in result) == dict.fromkeys(groups, 5)
    for board, period, percentile, count, amount in result:
        amounts = sorted(groups[board, period])
        ranks = [rank for rank, value in enumerate(amounts, 1) if value == amount]
        assert count == len(amounts)
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.01 * count + 1
        )


def latest_rows(rows):
    """Return the latest row for each advert, with the ``split`` it belongs to if labelled."""
    sorted_rows = sorted(
        rows, key=lambda r: (r["date_extracted"] or datetime.min, r["ingest_seq"])
    )
    latest_by_url = {
        row["job_url"]: row for row in map(cleaned, sorted_rows) if row["job_url"]
    }
    return {
        url: row
        | {"split": "train" if row["load_date"] < estimates.TEST_FROM else "test"}
        for url, row in latest_by_url.items()
    }


def write_with_replaced_test_labels(rows, output_dir, **labels):
    relabelled_rows = [
        row | labels if row["load_date"] >= estimates.TEST_FROM else row for row in rows
    ]
    return write_tables(output_dir, job_postings=relabelled_rows)


def test_salary_model_beats_baseline_without_label_leakage(spark, sample_dir, tmp_path):
    rows = read_rows(sample_dir, "job_postings")
    expected = []
    for url, row in latest_rows(rows).items():
        measures = parse_salary_measures(row["salary_range"])
        bounds = [
            measures[n] for n in ("min_salary", "max_salary") if measures[n] is not None
        ]
        if bounds and " a year" in row["salary_range"]:
            expected.append((url, row["split"], float(sum(bounds) / len(bounds))))
        else:
            expected.append((url, "unpriced", None))
    predictions = sorted(
        estimates.estimate_missing_salaries(spark, sample_dir).collect()
    )
    assert [row[:3] for row in predictions] == sorted(expected)

    baseline = median(row.stated_pay for row in predictions if row.split == "train")
    test_rows = [row for row in predictions if row.split == "test"]
    median_abs_error = median(
        abs(row.estimated_pay - row.stated_pay) for row in test_rows
    )
    assert median_abs_error <= 0.7 * median(
        abs(baseline - row.stated_pay) for row in test_rows
    )
    assert all(0 < row.estimated_pay < math.inf for row in predictions)

    relabelled_dir = write_with_replaced_test_labels(
        rows, tmp_path, salary_range="£900,000 a year"
    )
    rerun_predictions = sorted(
        estimates.estimate_missing_salaries(spark, relabelled_dir).collect()
    )
    assert [row[3] for row in rerun_predictions] == pytest.approx(
        [row[3] for row in predictions], rel=1e-3
    )


def test_role_classifier_beats_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = read_rows(sample_dir, "job_postings")
    expected = []
    roles = {
        "Data Engineer": "data_engineering",
        "Cloud": "cloud",
        "Analyst": "analyst",
    }
    roles[""] = "other"
    for url, row in latest_rows(rows).items():
        role = row["job_title"] and next(
            roles[keyword] for keyword in roles if keyword in row["job_title"]
        )
        if row["job_description"]:
            expected.append((url, row["split"] if role else "unlabelled", role))
    predictions = sorted(
        estimates.classify_role_from_description(spark, sample_dir).collect()
    )
    assert [row[:3] for row in predictions] == sorted(expected)

    [(majority_class, _)] = Counter(
        row.title_role for row in predictions if row.split == "train"
    ).most_common(1)
    test_rows = [row for row in predictions if row.split == "test"]
    gain = sum(
        (row.predicted_role == row.title_role) - (majority_class == row.title_role)
        for row in test_rows
    )
    assert gain / len(test_rows) >= 0.2

    relabelled_dir = write_with_replaced_test_labels(rows, tmp_path, job_title="Cloud")
    rerun_predictions = sorted(
        estimates.classify_role_from_description(spark, relabelled_dir).collect()
    )
    assert [row.predicted_role for row in rerun_predictions] == [
        row.predicted_role for row in predictions
    ]


def test_hiring_area_clustering(spark, sample_dir):
    assignments = estimates.cluster_hiring_areas(spark, sample_dir).collect()
    coordinates = {
        row[0]: row[1:] for row in run_sql(sample_dir, GEOCODE_LOCATIONS_SQL)[1]
    }
    postings = map(cleaned, read_rows(sample_dir, "job_postings"))
    adverts = {(row["location"], row["job_url"]) for row in postings if row["job_url"]}
    counts = Counter(
        location for location, _ in adverts if None not in coordinates[location]
    )
    assert sorted(row[:2] for row in assignments) == sorted(counts.items())

    points = np.array([coordinates[row.location] for row in assignments], dtype=float)
    centroids = np.array(
        [(row.centre_latitude, row.centre_longitude) for row in assignments]
    )
    weights = np.array([row.adverts for row in assignments])
    distances = np.linalg.norm(points - centroids, axis=1)
    min_distances = np.linalg.norm(
        points[:, None] - np.unique(centroids, axis=0), axis=2
    ).min(axis=1)
    total_sum_of_squares = weights @ (
        (points - np.average(points, axis=0, weights=weights)) ** 2
    ).sum(axis=1)

    area_ids = {row.area_id for row in assignments}
    assert area_ids <= set(range(1, 13)) and len(
        {row[2:] for row in assignments}
    ) == len(area_ids)
    assert (distances <= min_distances + 1e-6).all()
    assert weights @ distances**2 <= 0.1 * total_sum_of_squares


@pytest.mark.parametrize(
    "title, salary", [(None, None), ("Cloud Lead", "£50,000 a year")]
)
def test_models_handle_minimal_training_data(spark, tmp_path, title, salary):
    advert = {
        "job_url": "u",
        "job_title": title,
        "salary_range": salary,
        "job_description": "...",
    }
    input_dir = write_tables(tmp_path, job_postings=posting_rows(advert))
    assert (
        0
        < estimates.estimate_missing_salaries(spark, input_dir).first().estimated_pay
        < math.inf
    )
    assert (
        estimates.classify_role_from_description(spark, input_dir)
        .first()
        .predicted_role
        in TITLE_ROLES
    )
    assert estimates.cluster_hiring_areas(spark, input_dir).isEmpty()
