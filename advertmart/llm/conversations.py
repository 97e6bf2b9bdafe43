"""Repair conversations so that user and assistant turns alternate after an optional system turn.

Turns are range-partitioned, sorted and split into bounded segments, so no task has to hold a long
conversation in memory. When a conversation may span segments, the minimum cost between every entry
and exit state is computed per segment, and only those costs are combined to pick boundary states.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from advertmart.llm import arrays
from advertmart.llm import edit_lattice as lattice
from advertmart.llm.corpus import settle, text_or_empty
from advertmart.llm.edit_lattice import (
    BLANK,
    DUPLICATE,
    STATES,
    TRUNCATED,
    TurnFeatures,
    cheapest_route,
)
from advertmart.llm.hot_keys import partition_salt
from advertmart.operators.joins import union_by_name

SEGMENT_TURNS = 2048
COUNT_COLUMNS = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")

_ROLES = {lattice.USER: "user", lattice.ASSISTANT: "assistant"}
_VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
_WHITE_SPACE = " \t\n\v\f\r"
_SORT_PREFIX_LENGTH = 64
_ROWS_PER_BATCH = 128

_TURN_FIELDS = ["turn", "role", "text", "fault"]
_SEGMENT_SCHEMA = """conv_id {}, segment bigint, is_whole boolean,
    turns array<struct<turn: bigint, role: string, text: string, fault: string>>"""
_TRANSITION_SCHEMA = """conv_id {}, segment bigint, repeats array<int>,
    last struct<turn: bigint, role: string>, routes array<array<struct<exit: int, cost: bigint>>>"""
_BOUNDARY_SCHEMA = """conv_id {}, segment bigint, repeats array<int>,
    previous struct<turn: bigint, role: string>, entry int, exit int"""
_AUDIT_SCHEMA = f"conv_id {{}}, {', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}, audit string"
_REPORT_SCHEMA = f"{_AUDIT_SCHEMA}, repaired_sha256 string"
_REPAIR_SCHEMA = f"""{_REPORT_SCHEMA}, segment bigint,
    turns array<struct<role: string, text: string>>"""

Rows = Iterator[dict]


def repair_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text`` using minimum-cost edits.

    Returns one row per conversation ``segment``, an id that increases in turn order. Each row has
    the repaired ``turns``, the edit codes in ``audit``, and the segment's ``COUNT_COLUMNS``. A
    segment known to cover its entire conversation also has the report's ``repaired_sha256``.

    Blank turns and later duplicates by role and text are deleted. Other turns are kept, relabelled
    with the expected role, or deleted, and empty turns may be inserted; see ``edit_lattice`` for
    the costs. Roles are matched by first letter. Ties go to the lexicographically smallest audit.

    A null role or text is treated as empty, null ids form one conversation, and null turn numbers
    sort first. Turns with the same number are ordered by role, text prefix and then text hash.
    Text length is unlimited, extra columns are ignored, and empty input returns no rows.
    """
    text = F.col("text")
    df = turns.select(
        "conv_id",
        F.col("turn").cast("bigint"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
        partition_salt().alias("origin"),
    )
    sort_keys = (
        "conv_id",
        "turn",
        "role",
        text.substr(1, _SORT_PREFIX_LENGTH),
        F.xxhash64(text),
    )
    sorted_df = (
        df.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "fault": _detect_text_fault(text),
                "place": F.monotonically_increasing_id(),
            }
        )
    )
    split_fn = partial(_split_into_segments, segment_turns)
    segments = settle(
        sorted_df.mapInArrow(split_fn, _resolve_schema(df, _SEGMENT_SCHEMA))
    )
    partial_df = segments.where("NOT is_whole")
    with_context = partial_df.join(
        _compute_boundary_context(partial_df).drop("conv_id"), "segment", "left"
    )
    all_segments = union_by_name([segments.where("is_whole"), with_context])
    return _map_partitions(all_segments, partial(map, _repair_segment), _REPAIR_SCHEMA)


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return one row per turn. ``segment`` and ``position`` give its order in the conversation."""
    turns = repairs.select(
        "conv_id", "segment", F.posexplode("turns").alias("position", "turn")
    )
    return turns.select("conv_id", "segment", "position", "turn.*")


def build_repair_report(
    repairs: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Report each conversation's ``COUNT_COLUMNS``, full ``audit`` and repaired text digest.

    The text has one 'role:text' line per turn and is hashed incrementally, segment by segment.
    Text is shuffled only for segments that have no digest yet. Any additional ``conv_ids`` are
    reported as empty conversations.
    """
    repairs = repairs.withColumn(
        "turns", F.expr("IF(repaired_sha256 IS NULL, turns, NULL)")
    )
    if conv_ids is not None:
        repairs = union_by_name([repairs, conv_ids.select("conv_id").distinct()])

    def aggregate_segments(segments: Rows) -> Rows:
        for conv_id, conv_segments in groupby(segments, itemgetter("conv_id")):
            counts, audits, precomputed = Counter(), [], None
            hasher, separator = hashlib.sha256(), b""
            for segment in filter(itemgetter("audit"), conv_segments):
                counts.update({name: segment[name] for name in COUNT_COLUMNS})
                audits.append(segment["audit"])
                precomputed = segment["repaired_sha256"]
                if segment["turns"]:
                    hasher.update(separator + _serialize_turns(segment["turns"]))
                    separator = b"\n"
            fields = {
                "audit": "".join(audits),
                "repaired_sha256": precomputed or hasher.hexdigest(),
            }
            yield {
                "conv_id": conv_id,
                **{name: counts[name] for name in COUNT_COLUMNS},
                **fields,
            }

    sorted_df = repairs.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return _map_partitions(sorted_df, aggregate_segments, _REPORT_SCHEMA)


def _serialize_turns(turns: list[dict]) -> bytes:
    return "\n".join(f"{turn['role']}:{turn['text']}" for turn in turns).encode()


def _detect_text_fault(text: Column) -> Column:
    last_char = F.right(F.rtrim(text, F.lit(_WHITE_SPACE)), F.lit(1))
    return F.when(last_char == "", BLANK).when(~last_char.isin(*".!?"), TRUNCATED)


def _split_into_segments(
    segment_turns: int, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    """Emit a segment per conversation per slice. All but the first and last get ``is_whole``."""
    for batch in arrays.slices(arrays.iter_chunks(batches, "text"), segment_turns):
        codes = (
            batch["conv_id"]
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        starts = np.flatnonzero(arrays.run_start_mask(codes))
        turns = batch.select(_TURN_FIELDS).to_struct_array()
        yield pa.record_batch(
            {
                "conv_id": batch["conv_id"].take(starts),
                "segment": batch["place"].take(starts),
                "is_whole": (starts > 0) & (starts < starts[-1]),
                "turns": arrays.list_array(turns, np.append(starts, len(batch))),
            }
        )


def _compute_boundary_context(partial_df: DataFrame) -> DataFrame:
    """Compute the conversation context each segment needs to be repaired independently."""
    turns = partial_df.select(
        "conv_id", "segment", F.posexplode("turns").alias("position", "turn")
    )
    dedup_keys = ["conv_id", "turn.role", F.unhex(F.sha2("turn.text", 256))]
    first_occurrences = (
        turns.groupBy(*dedup_keys)
        .agg(
            F.expr("min(segment + position) AS place"),
            F.min("segment").alias("segment"),
        )
        .groupBy("segment")
        .agg(F.collect_list(F.expr("int(place - segment)")).alias("firsts"))
    )
    duplicates = F.expr(
        "array_except(sequence(0, size(turns) - 1), coalesce(firsts, array()))"
    )
    flagged = partial_df.join(first_occurrences, "segment", "left").withColumn(
        "repeats", duplicates
    )
    transitions = _map_partitions(
        flagged, partial(map, _compute_transitions), _TRANSITION_SCHEMA
    )
    reversed_df = transitions.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.desc("segment")
    )
    best_routes = _map_partitions(reversed_df, _keep_best_routes, _TRANSITION_SCHEMA)
    sorted_df = best_routes.sortWithinPartitions("conv_id", "segment")
    return _map_partitions(sorted_df, _trace_routes, _BOUNDARY_SCHEMA)


def _extract_turn_features(segment: dict) -> tuple[TurnFeatures, ...]:
    duplicates = set(segment["repeats"] or ())
    seen = {}
    features = []
    for position, turn in enumerate(segment["turns"]):
        first_seen = seen.setdefault((turn["role"], turn["text"]), position)
        is_duplicate = turn["fault"] != BLANK and (
            first_seen < position or position in duplicates
        )
        features.append(
            TurnFeatures(turn["role"][:1], DUPLICATE if is_duplicate else turn["fault"])
        )
    return tuple(features)


def _compute_transitions(segment: dict) -> dict:
    """Compute the minimum cost from each entry state to each reachable exit, sorted by audit."""
    features = _extract_turn_features(segment)
    routes = []
    for entry in STATES:
        by_exit = {state: cheapest_route(features, entry, state) for state in STATES}
        exit_states = sorted(
            filter(by_exit.get, by_exit), key=lambda state: by_exit[state].audit
        )
        routes.append(
            [{"exit": state, "cost": by_exit[state].cost} for state in exit_states]
        )
    return {**segment, "last": segment["turns"][-1], "routes": routes}


def _keep_best_routes(segments: Rows) -> Rows:
    """Select the route with the lowest total cost for each entry state in a backward pass.

    The last segment gets no routes, since it may end in any way that completes the conversation.
    """
    for _, conv_segments in groupby(segments, itemgetter("conv_id")):
        remaining_costs = [cheapest_route((), state).cost for state in STATES]
        for index, segment in enumerate(conv_segments):

            def total_cost(route: dict) -> int:
                return route["cost"] + remaining_costs[route["exit"]]

            best_routes = [min(routes, key=total_cost) for routes in segment["routes"]]
            remaining_costs = list(map(total_cost, best_routes))
            yield {
                **segment,
                "routes": [[route] for route in best_routes] if index else None,
            }


def _trace_routes(segments: Rows) -> Rows:
    for _, conv_segments in groupby(segments, itemgetter("conv_id")):
        entry_state, previous_turn = lattice.NOBODY, None
        for segment in conv_segments:
            exit_state = segment["routes"] and segment["routes"][entry_state][0]["exit"]
            yield {
                **segment,
                "previous": previous_turn,
                "entry": entry_state,
                "exit": exit_state,
            }
            entry_state = exit_state
            previous_turn = segment["last"]


def _repair_segment(segment: dict) -> dict:
    features = _extract_turn_features(segment)
    state = segment["entry"] or lattice.NOBODY
    repaired = []
    cost, audit = cheapest_route(features, state, segment["exit"])
    input_turns = iter(segment["turns"])
    for edit in audit:
        turn = {"text": ""} if edit == lattice.INSERT else next(input_turns)
        if edit == lattice.KEEP:
            state = lattice.state_after(state, turn["role"][:1])
            repaired.append(turn)
        elif edit != lattice.DELETE:
            state = lattice.expected_next_state(state)
            repaired.append({**turn, "role": _ROLES[state]})

    counts = Counter(turn_features.fault for turn_features in features) + Counter(
        cost=cost
    )
    for prev, curr in pairwise(filter(None, [segment["previous"], *segment["turns"]])):
        counts["illegal"] += (
            prev["role"][:1],
            curr["role"][:1],
        ) not in _VALID_ROLE_TRANSITIONS
        counts["gaps"] += prev["turn"] is not None and max(
            curr["turn"] - prev["turn"] - 1, 0
        )
    digest = (
        hashlib.sha256(_serialize_turns(repaired)).hexdigest()
        if segment["is_whole"]
        else None
    )
    result = {"audit": audit, "turns": repaired, "repaired_sha256": digest}
    return {**segment, **{name: counts[name] for name in COUNT_COLUMNS}, **result}


def _resolve_schema(df: DataFrame, ddl_template: str) -> StructType:
    """Build a schema from ``ddl_template``, using the type of ``conv_id`` in ``df``."""
    return StructType.fromDDL(
        ddl_template.format(df.schema["conv_id"].dataType.simpleString())
    )


def _map_partitions(
    df: DataFrame, func: Callable[[Rows], Rows], ddl_template: str
) -> DataFrame:
    """Stream each partition through ``func`` and project the results onto the output schema."""
    schema = _resolve_schema(df, ddl_template)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
        slices = arrays.slices(batches, _ROWS_PER_BATCH)
        results = func(row for batch in slices for row in batch.to_pylist())
        for output_rows in batched(results, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(process_partition, schema)
