"""Exact top-k search by inner product, as a Voronoi kNN join.

After Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce",
VLDB 2012. A task solves one tile: a bounded group of queries against a bounded slice of one cell.
Bounds from the cells' summaries decide which queries and rows each tile needs at all.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertmart.llm import arrays, voronoi
from advertmart.llm.corpus import hash_sample, settle
from advertmart.llm.hot_keys import partition_salt
from advertmart.llm.voronoi import DataCells, QueryGroups, to_padded_matrix
from advertmart.session import run_concurrently

PIVOTS = 32
PIVOT_SAMPLE_SIZE = 5_000
QUERIES_PER_GROUP = 32_768
ROWS_PER_SLICE = 65_536

_POINT_SCHEMA = "id bigint, vector array<bigint>, salt bigint"
_CELL_ASSIGNMENT_SCHEMA = f"{_POINT_SCHEMA}, cell bigint, angle double, norm double"
_TILE_KEY = ["group", "cell", "slice"]
_TILE_SCHEMA = f"{_POINT_SCHEMA}, group bigint, cell bigint, slice bigint"
_RESULT_SCHEMA = "query_id bigint, salt bigint, vec_id bigint, score bigint"
_ROWS_PER_STEP = 1024
_SCORES_PER_STEP = 1 << 21
_STRIPS_PER_HIT = 8


def quantise(vector: Column, scale: int) -> Column:
    """Each component x as floor(scale * x). Null if any component is null or not finite."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(scale * x)))


def top_k_by_inner_product(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int = PIVOTS,
    group_queries: int = QUERIES_PER_GROUP,
    slice_rows: int = ROWS_PER_SLICE,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best rows of ``data``.

    Both tables have a ``vec_id`` and an integer ``vector``. Rows with the query's own id are left
    out, ties go to the smaller id, and scores are exact; one beyond 64 bits is an error. The
    ``pivots`` come from ``PIVOT_SAMPLE`` rows, and affect only how much work the bounds save.

    Rows with a null id, vector or component take no part. Shorter vectors count as filled up with
    zeros. Repeated queries count once, repeated rows of ``data`` each time, and different queries
    with one id each have their own ranks. Other columns are ignored. No rows give no result.
    """
    points = _to_salted_points(data, partition_salt())
    sample = _drop_null_rows(
        hash_sample(points.drop("salt"), PIVOT_SAMPLE_SIZE, "id").toArrow()
    )["vector"]
    centres = voronoi.choose_pivots(to_padded_matrix(sample), pivots)
    points = settle(
        points.mapInArrow(partial(_assign_cells, centres), _CELL_ASSIGNMENT_SCHEMA)
    )
    counts, cells = _summarise_data(points, len(centres), k)
    shared = data.sparkSession.sparkContext.broadcast(cells)

    asked = _to_salted_points(queries, F.col("vector")).distinct()
    with_floors = partial(_add_score_lower_bounds, centres, shared, k)
    asked = settle(
        asked.mapInArrow(with_floors, f"{_CELL_ASSIGNMENT_SCHEMA}, floor double")
    )
    groups = _summarise_queries(asked, centres, group_queries)
    # A cell is also sliced for holding far more than its share, as that of a frequent vector does.
    slices = np.ceil(counts / np.clip(1.5 * counts.mean(), 1, slice_rows)).astype(
        np.int64
    )

    rows = points.mapInArrow(
        partial(_route_data, centres, groups, slices), _TILE_SCHEMA
    )
    route = partial(_route_queries, centres, shared, groups, slices)
    tiles = (
        asked.mapInArrow(route, _TILE_SCHEMA)
        .groupBy(*_TILE_KEY)
        .cogroup(rows.groupBy(*_TILE_KEY))
    )
    found = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k), _RESULT_SCHEMA
    )
    best_first = Window.partitionBy("query_id", "salt").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(
        F.col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _to_salted_points(rows: DataFrame, variant: Column) -> DataFrame:
    """``salt`` tells rows with one id apart by their ``variant``."""
    return rows.select(
        F.col("vec_id").cast("bigint").alias("id"),
        F.col("vector").cast("array<bigint>"),
        F.xxhash64("vec_id", variant).alias("salt"),
    )


def _drop_null_rows(rows: pa.RecordBatch | pa.Table) -> pa.RecordBatch | pa.Table:
    """Those without a null. As a filter in the plan this would compute each vector again."""
    rows = rows.drop_null()
    lengths = np.asarray(pc.list_value_length(rows["vector"]))
    is_null = np.asarray(pc.list_flatten(rows["vector"]).is_null())
    return rows.filter(
        arrays.row_counts(is_null, arrays.lengths_to_offsets(lengths)) == 0
    )


def _build_point_batch(rows: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: rows[name] for name in ("id", "vector", "salt")} | columns
    )


def _assign_cells(
    centres: np.ndarray, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    """Add each row's ``cell``, its ``angle`` to that cell's pivot, and its ``norm``."""
    for rows in arrays.slices(map(_drop_null_rows, batches), _ROWS_PER_STEP):
        vectors = to_padded_matrix(rows["vector"])
        angles = voronoi.angles(vectors, centres)
        norms = voronoi.norms(vectors)
        yield _build_point_batch(
            rows, cell=angles.argmin(axis=1), angle=angles.min(axis=1), norm=norms
        )


def _summarise_data(
    points: DataFrame, cells: int, k: int
) -> tuple[np.ndarray, DataCells]:
    """Each cell's size and summary. Its witnesses reach farthest in the direction of its pivot."""
    measures = (F.count("*"), F.max("angle"), F.min("norm"), F.max("norm"))
    farthest = Window.partitionBy("cell").orderBy(F.expr("-norm * cos(angle)"), "id")
    chosen = points.withColumn("place", F.row_number().over(farthest)).where(
        f"place <= {k + 1}"
    )
    (counts, *extents), witnesses = run_concurrently(
        points.sparkSession,
        partial(_aggregate_per_cell, points, cells, *measures),
        chosen.toArrow,
    )
    return counts, DataCells(
        *extents, witnesses["id"].to_numpy(), to_padded_matrix(witnesses["vector"])
    )


def _add_score_lower_bounds(
    centres: np.ndarray, cells: Broadcast, k: int, batches: arrays.Batches
) -> Iterator[pa.RecordBatch]:
    for rows in _assign_cells(centres, batches):
        floors = cells.value.floors(
            rows["id"].to_numpy(), to_padded_matrix(rows["vector"]), k
        )
        yield rows.append_column("floor", pa.array(floors))


def _summarise_queries(asked: DataFrame, centres: np.ndarray, size: int) -> QueryGroups:
    measures = (F.count("*"), F.max("angle"), F.min("floor"))
    counts, radii, floors = _aggregate_per_cell(asked, len(centres), *measures)
    counts = counts.astype(np.int64)
    return QueryGroups(
        counts, voronoi.compute_cell_offsets(centres, counts), radii, floors, size
    )


def _aggregate_per_cell(rows: DataFrame, cells: int, *measures: Column) -> np.ndarray:
    """One array for each measure, with 0 for a cell without rows."""
    values = np.zeros((len(measures), cells))
    for cell, *own in rows.groupBy("cell").agg(*measures).collect():
        values[:, cell] = own
    return values


def _route_data(
    centres: np.ndarray,
    groups: QueryGroups,
    slices: np.ndarray,
    batches: arrays.Batches,
) -> Iterator[pa.RecordBatch]:
    """A copy of each row, in its own slice of its cell, for each group that may need it."""
    for rows in arrays.slices(batches, _ROWS_PER_STEP):
        vectors = to_padded_matrix(rows["vector"])
        cell = rows["cell"].to_numpy()
        own_slice = rows["salt"].to_numpy() % slices[cell]
        for row, group in _iter_row_chunks(
            *groups.needing(vectors, voronoi.angles(vectors, centres))
        ):
            yield _build_point_batch(
                rows.take(row), group=group, cell=cell[row], slice=own_slice[row]
            )


def _route_queries(
    centres: np.ndarray,
    cells: Broadcast,
    groups: QueryGroups,
    slices: np.ndarray,
    batches: arrays.Batches,
) -> Iterator[pa.RecordBatch]:
    """A copy of each query, in its own group, for each slice of each cell that it may need."""
    for rows in arrays.slices(batches, _ROWS_PER_STEP):
        angles = voronoi.angles(to_padded_matrix(rows["vector"]), centres)
        group = groups.group_of(rows["cell"].to_numpy(), rows["salt"].to_numpy())
        is_needed = cells.value.ceilings(angles) >= rows["floor"].to_numpy()[:, None]
        for cell, count in enumerate(slices):
            needing = np.flatnonzero(is_needed[:, cell])
            copies = np.repeat(needing, count), np.tile(np.arange(count), len(needing))
            for row, number in _iter_row_chunks(*copies):
                tile = {
                    "group": group[row],
                    "cell": np.full(len(row), cell),
                    "slice": number,
                }
                yield _build_point_batch(rows.take(row), **tile)


def _iter_row_chunks(*columns: np.ndarray) -> Iterator[list[np.ndarray]]:
    for start in range(0, len(columns[0]), _ROWS_PER_STEP):
        yield [column[start : start + _ROWS_PER_STEP] for column in columns]


def _search_tile(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of one tile for each of its queries."""
    rows = rows.sort_by("id")
    asked = to_padded_matrix(queries["vector"])
    vectors = to_padded_matrix(rows["vector"])
    query_ids = queries["id"].to_numpy()
    ids = rows["id"].to_numpy()
    contenders = _prune_duplicate_vectors(ids, vectors, k)
    ids = ids[contenders]
    vectors = vectors[contenders]
    # A float holds every partial sum exactly while the norms' product fits its significand.
    largest = voronoi.norms(asked).max(initial=0) * voronoi.norms(vectors).max(
        initial=0
    )
    exact = np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else object
    asked = asked.astype(exact)
    vectors = vectors.astype(exact)
    first_own = np.searchsorted(ids, query_ids)
    own_rows = np.searchsorted(ids, query_ids, side="right") - first_own

    hits = [np.empty((3, 0), np.int64)]
    step = max(_SCORES_PER_STEP // max(len(ids), 1), 1)
    for start in range(0, len(asked) if len(ids) else 0, step):
        some = slice(start, start + step)
        scores = voronoi.inner_products(asked[some], vectors)
        owners = arrays.offsets_to_row_indices(
            arrays.lengths_to_offsets(own_rows[some])
        )
        scores[owners, arrays.concat_ranges(first_own[some], own_rows[some])] = -np.inf
        query, row = _top_k_indices(scores, min(k, len(ids)))
        hits.append([start + query, row, scores[query, row].astype(np.int64)])
    query, row, score = np.hstack(hits)
    columns = [query_ids[query], queries["salt"].to_numpy()[query], ids[row], score]
    return pa.table(columns, ["query_id", "salt", "vec_id", "score"])


def _prune_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """The rows, which come by id, but for those that always lose the tie to ``k`` equal vectors.

    Among 2k copies of which at most k share an id, k are left whichever id is the query's own.
    """
    offsets = np.arange(len(ids) + 1) * vectors.shape[1] * vectors.itemsize
    coded = arrays.binary_array(
        vectors.ravel().view(np.uint8), offsets
    ).dictionary_encode()
    rows = pd.DataFrame({"vector": coded.indices.to_numpy(), "id": ids})
    return (
        rows.groupby(["vector", "id"])
        .head(k)
        .groupby("vector")
        .head(2 * k)
        .index.to_numpy()
    )


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and column of each row's ``k`` highest finite scores; of tied ones, the first.

    At least k scores reach the k-th highest maximum of a row's strips, and as a rule few more, so
    only those are sorted.
    """
    width = scores.shape[1]
    strips = np.arange(0, width, max(width // (_STRIPS_PER_HIT * k), 1))
    least = np.sort(np.maximum.reduceat(scores, strips, axis=1))[:, [-k]]
    row, column = np.divmod(np.flatnonzero(scores >= least), width)
    values = scores[row, column]
    order = np.argsort(-values, kind="stable")
    order = order[np.argsort(row[order], kind="stable")]
    best = order[arrays.concat_ranges(0, np.bincount(row)) < k]
    best = best[values[best] != -np.inf]
    return row[best], column[best]
