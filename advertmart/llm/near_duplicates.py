"""Cluster near-duplicate documents using BagMinHash LSH and exact weighted Jaccard similarity.

Identical texts map to one node. Nodes whose signatures match in a band share a bucket, and two
nodes in a bucket are linked if their shingle bags meet the similarity threshold. Duplicate classes
are the connected components. Buckets are neither truncated nor expanded into all their pairs:

1. Compare each member with two pivots: the member with the largest total bucket size (likely the
   original of a set of edits) and the one with the fewest shingles (closest to a shared passage).
2. In buckets that still span several components, prune members with too many shingles that occur
   in no other component. This eliminates buckets caused by shared boilerplate.
3. Compare the remaining members in bounded-size tiles, emitting only edges that merge components.

Joins on text, bucket, pivot or component are salted, because one key can cover most of the corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmart.llm import arrays
from advertmart.llm.bag_minhash import ShingleBags, band_hashes
from advertmart.llm.corpus import settle, sortable_id, text_bytes, row_struct
from advertmart.llm.hot_keys import SLICE_ROWS, HotKeys
from advertmart.operators.graphs import connected_components
from advertmart.operators.joins import (
    fits_broadcast,
    join_null_safe,
    prefilter_by_key_hash,
)

_EDGES_PER_TASK = 250_000
_TEXTS_PER_STEP = 512
# Number of shingles with the same shuffle size as one narrow row.
_SHINGLES_PER_ROW = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Shingles are word n-grams, split on ASCII whitespace with A-Z lowercased. A pair with weighted
    Jaccard similarity s shares no bucket with probability (1 - s**band_size)**bands, which by
    default is 5 in a million at the threshold. ``tile_shingles`` and ``slice_rows`` only limit the
    work per task.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_size: int = 6
    tile_shingles: int = 250_000
    slice_rows: int = SLICE_ROWS

    def is_reached(self, intersection_size, union_size):
        """Return whether the similarity meets the threshold, for Spark columns or NumPy arrays."""
        return intersection_size / union_size >= self.threshold


def near_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the class's minimum id), ``class_size`` and ``is_first``.

    ``is_first`` marks the row with that id; if several texts share the id, the smallest digest
    breaks the tie. Duplicate rows get the same result. Null, empty and blank texts form one class.
    """
    members = _assign_classes(docs, config)
    hot_components = HotKeys.find(members, ["component"], config.slice_rows)
    return hot_components.join(members, _class_representatives(members)).selectExpr(
        "doc_id",
        "head.doc_id AS class_id",
        "class_size",
        "head.id = id AND head.node = node AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged copy of the first row of each class from ``near_duplicate_classes``.

    The input is anti-joined with the keys of the rows to drop. If those keys fit in a broadcast,
    only the texts of duplicated first rows are shuffled; otherwise each text is shuffled once.
    """
    join_keys = ["id", "node"]
    members = _assign_classes(docs, config)
    hot_components = HotKeys.find(members, ["component"], config.slice_rows)
    duplicates = settle(
        hot_components.join(
            members, _class_representatives(members).filter("class_size > 1")
        )
        .groupBy(*join_keys, F.expr("head.id = id AND head.node = node AS is_first"))
        .agg(F.count("*").alias("copies"))
        .filter("NOT is_first OR copies > 1")
    )
    hot_keys = HotKeys.find(duplicates, join_keys, config.slice_rows, F.col("copies"))
    keyed_docs = docs.select(row_struct(), sortable_id().alias("id"), _node_id())
    deduplicated = hot_keys.join(
        keyed_docs, _broadcast_if_small(duplicates.select(join_keys)), "left_anti"
    )
    if not (
        repeated_first_keys := duplicates.filter("is_first").select(join_keys)
    ).isEmpty():
        first_row_copies = hot_keys.join(
            keyed_docs, _broadcast_if_small(repeated_first_keys), "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            first_row_copies.dropDuplicates(join_keys)
        )
    return deduplicated.select("row.*")


def _node_id() -> Column:
    return F.substring(F.unhex(F.sha2(text_bytes(), 256)), 1, 16).alias("node")


def _class_representatives(members: DataFrame) -> DataFrame:
    representative = F.min(F.struct("id", "node", "doc_id")).alias("head")
    return members.groupBy("component").agg(
        representative, F.count("*").alias("class_size")
    )


def _assign_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``id``, ``node`` and ``component`` for every input row."""
    texts = docs.select(
        "doc_id", sortable_id().alias("id"), _node_id(), text_bytes().alias("text")
    )
    hashed_docs = settle(_with_bands(texts, config))
    entries = _bucket_entries(hashed_docs)
    shared_buckets = settle(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    hot_buckets = HotKeys.find(
        shared_buckets, ["bucket"], config.slice_rows, F.col("size")
    )
    members = settle(hot_buckets.join(entries, _broadcast_if_small(shared_buckets)))
    nodes = settle(members.groupBy("id", "node").agg(F.sum("size").alias("centrality")))
    bags = settle(_build_shingle_bags(texts, nodes, config))

    members = settle(_with_pivots(members.drop("id", "size"), nodes, hot_buckets))
    components = settle(_find_components(_pivot_links(members, bags, config)))
    non_pivots = members.filter("NOT array_contains(pivots.node, node)").drop("pivots")
    non_pivots = _fill_singleton_components(non_pivots.join(components, "node", "left"))
    unresolved = settle(_filter_mixed_buckets(non_pivots, hot_buckets))
    if not unresolved.isEmpty():
        bags = prefilter_by_key_hash(bags, unresolved.select("node"))
        pruned = settle(
            _prune_by_similarity_bound(unresolved, bags, config, hot_buckets)
        )
        candidates = settle(_filter_mixed_buckets(pruned, hot_buckets))
        links = components.toDF("a", "b").union(
            _tile_links(candidates, bags, config, hot_buckets)
        )
        components = settle(_find_components(links))
    rows = hashed_docs.select("doc_id", "id", "node")
    hot_nodes = HotKeys.find(rows, ["node"], config.slice_rows)
    return settle(_fill_singleton_components(hot_nodes.join(rows, components, "left")))


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links, _EDGES_PER_TASK)


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast ``keys`` if they fit. Spark's threshold ignores that the other side is far wider."""
    return F.broadcast(keys) if fits_broadcast(keys) else keys


def _fill_singleton_components(rows: DataFrame) -> DataFrame:
    return rows.withColumn("component", F.coalesce("component", "node"))


def _with_bands(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace ``text`` with its ``weight`` (shingle count) and its LSH ``buckets``."""

    def hash_batches(batches: arrays.Batches) -> arrays.Batches:
        for chunk in arrays.iter_chunks(batches, "text", arrays.CHUNK_SIZE // 4):
            for start in range(0, len(chunk), _TEXTS_PER_STEP):
                rows = chunk.slice(start, _TEXTS_PER_STEP)
                bags = ShingleBags.of(rows["text"], config.shingle_words)
                signatures = bags.signatures(config.bands * config.band_size)
                hashes = band_hashes(signatures, config.bands).ravel()
                buckets = arrays.list_array(
                    hashes, np.arange(len(rows) + 1) * config.bands
                )
                rows = rows.drop_columns("text").append_column("buckets", buckets)
                yield rows.append_column("weight", pa.array(np.diff(bags.offsets)))

    new_columns = {
        "buckets": F.lit(None).cast("array<bigint>"),
        "weight": F.lit(None).cast("bigint"),
    }
    return texts.mapInArrow(
        hash_batches, texts.drop("text").withColumns(new_columns).schema
    )


def _bucket_entries(hashed_docs: DataFrame) -> DataFrame:
    """Return ``id``, ``node``, ``weight`` and ``bucket`` for each band of each distinct text."""
    nodes = hashed_docs.groupBy("node").agg(
        F.min("id").alias("id"),
        *(F.first(name).alias(name) for name in ("weight", "buckets")),
    )
    return nodes.select("id", "node", "weight", F.explode("buckets").alias("bucket"))


def _build_shingle_bags(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and its shingle ``bag`` for each document in ``candidates``."""

    def shingle_batches(batches: arrays.Batches) -> arrays.Batches:
        for chunk in arrays.iter_chunks(batches, "text"):
            bags = ShingleBags.of(chunk["text"], config.shingle_words)
            yield pa.record_batch({"node": chunk["node"], "bag": bags.occurrences()})

    join_keys = ["id", "node"]
    candidate_texts = texts.join(
        _broadcast_if_small(candidates), join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    return candidate_texts.select("node", "text").mapInArrow(
        shingle_batches, "node binary, bag array<bigint>"
    )


def _with_pivots(
    members: DataFrame, nodes: DataFrame, hot_buckets: HotKeys
) -> DataFrame:
    pivot = F.struct("weight", "node")
    pivot_pair = F.array(F.min(pivot), F.max_by(pivot, F.struct("centrality", "node")))
    pivots = (
        members.join(nodes, "node").groupBy("bucket").agg(pivot_pair.alias("pivots"))
    )
    return hot_buckets.join(members, pivots)


def _pivot_links(
    members: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges from members ``a`` to similar pivots ``b`` (at most two per member and band)."""
    min_weight = F.least("weight", "pivot.weight")
    max_weight = F.greatest("weight", "pivot.weight")
    pairs = settle(
        members.withColumn("pivot", F.explode("pivots"))
        .filter(config.is_reached(min_weight, max_weight))
        .selectExpr("node AS a", "pivot.node AS b", "weight")
        .filter("a != b")
        .groupBy(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        .agg(F.expr("bool_or(a < b) AS rises"), F.max("weight").alias("weight"))
        .selectExpr("IF(rises, low, high) AS a", "IF(rises, high, low) AS b", "weight")
    )
    row_cost = F.col("weight") / _SHINGLES_PER_ROW
    hot_pivots = HotKeys.find(pairs, ["b"], config.slice_rows, row_cost)
    overlap = F.size(F.array_intersect("bag_a", "bag_b"))
    return (
        hot_pivots.join(
            pairs.join(bags.toDF("a", "bag_a"), "a"), bags.toDF("b", "bag_b")
        )
        .filter(config.is_reached(overlap, F.size("bag_a") + F.size("bag_b") - overlap))
        .select("a", "b")
    )


def _filter_mixed_buckets(members: DataFrame, hot_buckets: HotKeys) -> DataFrame:
    """Keep members of buckets that span several components, deduplicating identical buckets."""
    component_hash = F.xxhash64("component")
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(
            (F.min(component_hash) < F.max(component_hash)).alias("is_mixed"),
            F.bit_xor(F.xxhash64("node")).alias("nodes"),
        )
        .filter("is_mixed")
        .groupBy("nodes")
        .agg(F.min("bucket").alias("bucket"))
    )
    return hot_buckets.join(members, mixed_buckets, "left_semi")


def _prune_by_similarity_bound(
    members: DataFrame, bags: DataFrame, config: SimilarityConfig, hot_buckets: HotKeys
) -> DataFrame:
    """Keep members that could still meet the threshold with a node in another component.

    Shingles unique to a node's component cannot be in the intersection, and those unique to the
    other node's component enlarge the union. Together they give an upper bound on the similarity.
    """
    nodes = members.select("node", F.xxhash64("component").alias("label")).distinct()
    shingles = nodes.join(bags, "node").select(
        "node", "label", F.explode("bag").alias("element")
    )
    shingle_flags = shingles.groupBy("element").agg(
        (F.min("label") < F.max("label")).alias("is_shared")
    )
    shared_shingles = join_null_safe(
        shingles, shingle_flags.filter("is_shared"), ["element"], "left_semi"
    )
    member_stats = settle(
        members.join(
            shared_shingles.groupBy("node").agg(F.count("*").alias("shared")), "node"
        )
    )
    min_unshared = member_stats.groupBy("bucket").agg(
        F.expr("min(weight - shared) AS least_own")
    )
    return (
        hot_buckets.join(member_stats, min_unshared)
        .filter(
            config.is_reached(F.col("shared"), F.col("weight") + F.col("least_own"))
        )
        .select(*members.columns)
    )


def _tile_links(
    members: DataFrame, bags: DataFrame, config: SimilarityConfig, hot_buckets: HotKeys
) -> DataFrame:
    """Compare probes (members outside a bucket's highest-weight component) with all its members."""

    def tile_count_sql(weight_sql: str) -> str:
        return f"int(ceil(({weight_sql}) / {config.tile_shingles}))"

    tile_layouts = (
        members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(weight, component)).component AS heaviest"),
            F.expr(f"{tile_count_sql('sum(weight) - max(weight)')} AS probe_tiles"),
            F.expr(f"{tile_count_sql('sum(weight)')} AS target_tiles"),
        )
    )
    tile_assignments_sql = """inline(concat(
        transform(sequence(0, probe_tiles - 1), tile -> struct(
            FALSE AS is_probe, tile AS probe_tile, pmod(hash(node), target_tiles) AS target_tile)),
        transform(IF(component = heaviest, array(), sequence(0, target_tiles - 1)), tile -> struct(
            TRUE AS is_probe, pmod(hash(node), probe_tiles) AS probe_tile, tile AS target_tile))
    ))"""

    def find_links(tile: pa.Table) -> pa.Table:
        return _links_in_tile(tile, config)

    return (
        hot_buckets.join(members, tile_layouts)
        .selectExpr("bucket", "node", "component", tile_assignments_sql)
        .join(bags, "node")
        .groupBy("bucket", "probe_tile", "target_tile")
        .applyInArrow(find_links, "a binary, b binary")
    )


def _links_in_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return a spanning forest of matching components, using an inverted index of target shingles."""
    components = tile["component"].combine_chunks().dictionary_encode()
    bags = tile["bag"].combine_chunks()
    is_probe = tile["is_probe"].to_numpy()
    weights = bags.value_lengths().to_numpy()
    shingles = bags.flatten().to_numpy()
    offsets = arrays.lengths_to_offsets(weights)
    row_indices = arrays.offsets_to_row_indices(offsets)
    target_positions = np.flatnonzero(~is_probe[row_indices])
    target_positions = target_positions[np.argsort(shingles[target_positions])]
    index = shingles[target_positions]
    postings = row_indices[target_positions]

    labels = components.indices.to_numpy()
    roots = np.arange(len(components.dictionary))
    for probe in np.flatnonzero(is_probe):
        bag = shingles[offsets[probe] : offsets[probe + 1]]
        starts = index.searchsorted(bag)
        ends = index.searchsorted(bag, "right")
        overlaps = np.bincount(
            postings[arrays.concat_ranges(starts, ends - starts)], minlength=len(tile)
        )
        is_similar = config.is_reached(overlaps, weights + weights[probe] - overlaps)
        roots[np.isin(roots, roots[labels[is_similar]])] = roots[labels[probe]]
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    nodes = components.dictionary
    return pa.table({"a": nodes.take(non_roots), "b": nodes.take(roots[non_roots])})
