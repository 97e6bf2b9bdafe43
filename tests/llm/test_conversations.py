"""Conversation repair against trying all edits. All turns here are made up for the tests."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from advertmart.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from advertmart.llm.edit_lattice import TurnFeatures, cheapest_route
from tests.llm.corpora import max_rows_per_task
from tests.llm.dialogue_model import find_min_cost_repair, build_report
from tests.support.tables import assert_rows, frame

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CLASHING_NAMES = (
    "segment turns fault origin place repeats entry exit audit cost".split()
)


def make_conversations(spark, rows, schema=SCHEMA):
    extra_columns = {name: F.lit("extra") for name in CLASHING_NAMES}
    return frame(spark, schema, rows).withColumns(extra_columns).repartition(3)


def test_lattice_search_matches_exhaustive_search():
    rng = random.Random(1)
    turn_types = [
        *(TurnFeatures(i, f) for i in "suat" for f in (None, "truncated")),
        TurnFeatures("u", "blank"),
    ]
    short_cases = (
        features
        for length in range(4)
        for features in product(turn_types, repeat=length)
    )
    long_cases = (
        tuple(rng.choices(turn_types, k=rng.randint(4, 14))) for _ in range(400)
    )
    for features in (*short_cases, *long_cases):
        turns = [(turn.initial, "") for turn in features]
        faults = [turn.fault for turn in features]
        assert (
            cheapest_route(features) == find_min_cost_repair(turns, faults)[:2]
        ), features


@pytest.mark.parametrize("segment_turns", [1, 3, 2048])
def test_reports_are_independent_of_segment_size(spark, many_tasks, segment_turns):
    rng = random.Random(2)
    roles = [
        *["user", "assistant"] * 4,
        "system",
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
    ]
    texts = [
        *(f"Line {n}." for n in range(9)),
        "Why? \n",
        "cut",
        "é!\xa0",
        " \t\v",
        "",
        None,
    ]

    def make_turn():
        return rng.choice([None, *range(-2, 30)]), rng.choice(roles), rng.choice(texts)

    conversations = {
        conv_id: [make_turn() for _ in range(rng.randint(1, 16))]
        for conv_id in range(-3, 150)
    }
    conversations[None] = [
        (0, "user", "long " * 400_000),
        (1, "user", "Yes."),
        (1, "user", "Yes."),
    ]
    turns_df = make_conversations(
        spark,
        [(conv_id, *row) for conv_id, turns in conversations.items() for row in turns],
    )
    report_df = build_repair_report(repair_conversations(turns_df, segment_turns))
    assert_rows(
        report_df,
        [(conv_id, *build_report(turns)) for conv_id, turns in conversations.items()],
    )


def test_repaired_turns_alternate(spark):
    turns = [
        ("system", "Be brief."),
        ("assistant", "Hi."),
        ("user", " "),
        *[("user", "Why?")] * 2,
    ]
    string_id_schema = SCHEMA.replace("bigint", "string", 1)
    turns_df = make_conversations(
        spark, [("a", i, *turn) for i, turn in enumerate(turns)], string_id_schema
    )
    repaired_df = explode_repaired_turns(repair_conversations(turns_df, 2)).orderBy(
        "segment", "position"
    )
    expected = [turns[0], ("user", ""), turns[1], turns[3], ("assistant", "")]
    assert repaired_df.select("role", "text").collect() == expected


@pytest.mark.parametrize("turn", ["id", "NULL"])
def test_large_conversation_is_distributed_across_tasks(spark, many_tasks, turn):
    turns_df = spark.range(0, 6_000, numPartitions=8).selectExpr(
        "1 AS conv_id",
        f"bigint({turn}) AS turn",
        f"IF({turn} % 2 = 1, 'assistant', 'user') AS role",
        f"concat_ws('', {turn}, '.') AS text",
    )
    repairs_df = repair_conversations(turns_df, 100).select(
        "*", F.length("audit").alias("edits")
    )
    segments = repairs_df.collect()
    assert max(row.edits for row in segments) <= 101
    assert sum(row.cost for row in segments) == (0 if turn == "id" else 3 * 5_999 + 2)
    materialized_df = spark.read.parquet(*repairs_df.inputFiles()).select(
        F.explode("turns")
    )
    assert max_rows_per_task(materialized_df) <= 2_000


def test_empty_table_reports_only_requested_ids(spark):
    repairs_df = repair_conversations(make_conversations(spark, []))
    assert_rows(build_repair_report(repairs_df), [])
    assert_rows(
        build_repair_report(repairs_df, make_conversations(spark, [(7,), (7,)])),
        [(7, *build_report([]))],
    )
