"""Cluster near-duplicate documents using DartMinHash LSH banding and exact verification.

No step materialises all pairs in a bucket, and bucket sizes are not capped:

1. Exact duplicates are collapsed, so only one document per distinct text enters the LSH buckets.
2. Each bucket member is compared with the bucket's pivot, the document with the smallest id. This
   connects a group of near duplicates of any size with about one comparison per member.
3. A bucket is unresolved if its non-pivot members still span several clusters, as with pages that
   share a template. An exact prefix filter regroups those members by the rare shingles a match
   must share, which leaves most of them with no candidates. Step 2 is repeated for these groups.
4. Buckets that remain unresolved are compared in tiles of bounded size, skipping pairs already in
   the same cluster. Each tile returns only the edges that merge clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm import arrays, dart_minhash, frames, tasks
from tillcast.llm.components import connected_components
from tillcast.llm.key_filter import KeyFilter
from tillcast.llm.texts import Texts

_EDGE_SCHEMA = "a BIGINT, b BIGINT"
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the weighted Jaccard similarity of their shingles is at least ``threshold``.

    With the defaults, the LSH false negative rate is 1 in 5,000 for a pair at the threshold and
    one in a million for a pair at 0.85. ``tile_bytes`` only bounds per-task memory.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_rows: int = 7
    tile_bytes: int = 1 << 19

    def reached(self, overlap: np.ndarray, total_weight: np.ndarray) -> np.ndarray:
        return overlap >= (self.threshold - _ROUNDING_TOLERANCE) * (
            total_weight - overlap
        )


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in each connected component of near duplicates.

    Shingles are word n-grams, split on ASCII whitespace with A to Z lowercased, and weighted by
    1 + ln(count). A text shorter than a shingle forms a single shingle. Null and blank texts never
    match, even each other. Rows with the same id share a cluster; a null id gives a null cluster.

    Input columns that share a name with an output column are replaced, and all others are
    preserved. Empty input gives empty output.
    """
    texts = docs.select(frames.doc_id().alias("doc_id"), frames.text().alias("text"))
    roots = _find_cluster_roots(texts.where(F.col("doc_id").isNotNull()), similarity)
    node_filter = KeyFilter(roots.select("node"))
    node = frames.doc_id()
    joined, lookup_col = frames.look_up_subset(
        node_filter.passing(docs, node),
        node_filter.failing(docs, node),
        roots,
        {"node": node},
    )
    class_id = F.coalesce(F.col(lookup_col)["root"], node)
    return joined.withColumn("class_id", class_id).drop(lookup_col)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, and all rows with a null id."""
    # Deduplicating by id shuffles the texts again and is rarely needed, so check for repeats first.
    row_number = F.lit(1)
    if not docs.groupBy(frames.doc_id()).count().where("count > 1").isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy(frames.doc_id()).orderBy(F.hash("text"))
        )

    def select_representatives(rows: DataFrame) -> DataFrame:
        classes = near_duplicate_classes(rows, similarity)
        return classes.where(F.col("class_id") == frames.doc_id()).withColumn(
            "place", row_number
        )

    deduplicated = frames.filter_by_operator(
        docs, select_representatives, F.col("place") == 1
    )
    return deduplicated.union(docs.where(frames.doc_id().isNull()))


@frames.stored
def _find_cluster_roots(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    signatures = _compute_signatures(texts, similarity)
    canonical_ids = frames.store(
        signatures.groupBy("digest").agg(F.min("doc_id").alias("first"))
    )
    with_canonical = signatures.join(canonical_ids, "digest")
    members = _bucket_members(with_canonical.where(F.col("doc_id") == F.col("first")))
    candidate_ids = members.select("doc_id")
    prefiltered = KeyFilter(candidate_ids).passing(texts, F.col("doc_id"))
    candidates = frames.store(
        prefiltered.join(candidate_ids.distinct().hint("shuffle_hash"), "doc_id")
    )

    classes = connected_components(
        _match_against_pivots(members, candidates, similarity)
    )
    unresolved = (
        _unresolved_members(members, classes).select("doc_id", "class_id").distinct()
    )
    if not unresolved.isEmpty():
        classes = _resolve_remaining_edges(
            frames.store(candidates.join(unresolved, "doc_id")), classes, similarity
        )
    return connected_components(
        classes.union(with_canonical.select("doc_id", "first")).toDF("a", "b")
    )


def _resolve_remaining_edges(
    texts: DataFrame, classes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Extend ``classes`` with enough edges to connect all matches in the unresolved ``texts``."""
    members = _prefix_filter_candidates(texts, similarity)
    texts = texts.drop("class_id")
    if members.isEmpty():
        return classes
    cross_cluster = members.where(F.col("class_id") != F.col("pivot_class"))
    classes = connected_components(
        _match_against_pivots(cross_cluster, texts, similarity).union(classes)
    )
    unresolved = _unresolved_members(members.drop("class_id"), classes)
    if unresolved.isEmpty():
        return classes
    return classes.union(_links_in_tiles(unresolved, texts, similarity))


@frames.stored
def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``digest`` and LSH ``buckets`` for each text with at least one word."""
    compute_keys = partial(_band_keys, similarity)
    signatures = tasks.add_columns(
        texts, compute_keys, [F.col("text")], "buckets ARRAY<BIGINT>"
    )
    digest = F.unhex(F.md5("text")).alias("digest")
    return signatures.where(F.size("buckets") > 0).select("doc_id", digest, "buckets")


def _band_keys(similarity: SimilarityConfig, strings: pa.Array) -> tasks.Columns:
    shingles = dart_minhash.build_shingles(Texts.of(strings), similarity.shingle_words)
    non_empty = np.diff(shingles.offsets) > 0
    num_hashes = similarity.bands * similarity.band_rows
    signatures = dart_minhash.compute_signatures(
        shingles.take(np.flatnonzero(non_empty)), num_hashes
    )
    keys = arrays.mix64(signatures).reshape(-1, similarity.band_rows).sum(axis=1)
    offsets = arrays.lengths_to_offsets(non_empty * similarity.bands)
    return {"buckets": arrays.to_list_array(keys.view(np.int64), offsets)}


@frames.stored
def _bucket_members(signed: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``pivot`` (the smallest id) for multi-document buckets."""
    members = frames.store(signed.select("doc_id", "buckets"))
    members = members.select("doc_id", F.explode("buckets").alias("bucket"))
    id_ranges = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    pivots = frames.store(id_ranges.where(F.col("pivot") < F.col("last")).drop("last"))
    return members.join(pivots.hint("shuffle_hash"), "bucket")


def _match_against_pivots(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = (
        members.where(F.col("doc_id") != F.col("pivot"))
        .select("doc_id", "pivot")
        .distinct()
    )
    text_pairs = pairs.join(texts, "doc_id").join(
        texts.toDF("pivot", "pivot_text"), "pivot"
    )
    text_pairs = text_pairs.select("doc_id", "pivot", "text", "pivot_text")
    return tasks.map_blocks(
        text_pairs, partial(_compare_pairs, similarity), _EDGE_SCHEMA
    )


def _compare_pairs(
    similarity: SimilarityConfig,
    a: pa.Array,
    b: pa.Array,
    a_texts: pa.Array,
    b_texts: pa.Array,
) -> Iterator[tasks.Columns]:
    left, right = (
        dart_minhash.build_shingles(Texts.of(strings), similarity.shingle_words)
        for strings in (a_texts, b_texts)
    )
    keys = [
        side.elements + arrays.row_indices(side.offsets).astype(np.uint64)
        for side in (left, right)
    ]
    right_indices = pd.Index(keys[1]).get_indexer(keys[0])
    overlap = left.sums(
        np.minimum(left.weights, np.append(right.weights, 0)[right_indices])
    )
    is_match = similarity.reached(overlap, left.sums() + right.sums()) & (overlap > 0)
    yield {"a": a.filter(is_match), "b": b.filter(is_match)}


@frames.stored
def _unresolved_members(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``class_id`` of non-pivot members of unresolved buckets."""
    non_pivots = members.where(F.col("doc_id") != F.col("pivot"))
    non_pivots = non_pivots.join(classes, F.col("doc_id") == F.col("node"), "left")
    non_pivots = frames.store(
        non_pivots.select(
            "bucket", "doc_id", F.coalesce("root", "doc_id").alias("class_id")
        )
    )
    bucket_flags = non_pivots.groupBy("bucket").agg(_has_multiple_clusters())
    return non_pivots.join(
        frames.store(bucket_flags.where("mixed")), "bucket", "left_semi"
    )


@frames.stored
def _prefix_filter_candidates(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build multi-cluster buckets so that matching ``texts`` from different clusters share one.

    With shingles ordered from rarest to most common, the overlap of two texts is bounded by either
    one's suffix weight (``rest``) from their first shared shingle. A shingle can therefore only be
    the first shared one for partners up to a maximum weight, and the lighter text of a pair must
    fall within its own bound.
    """
    texts = texts.withColumn("row", F.monotonically_increasing_id())
    schema = "doc_id BIGINT, class_id BIGINT, row BIGINT, bucket BIGINT, part DOUBLE, weight DOUBLE"
    inputs = texts.select("doc_id", "class_id", "row", "text")
    shingles = frames.store(
        tasks.map_blocks(inputs, partial(_shingle_rows, similarity), schema)
    )
    shingle_stats = shingles.groupBy("bucket").agg(
        F.count("*").alias("holders"), _has_multiple_clusters()
    )

    threshold = similarity.threshold - 2 * _ROUNDING_TOLERANCE
    weight = F.col("weight")
    suffix_weight = F.col("rest")
    suffix_window = Window.partitionBy("row").orderBy(F.desc("holders"), "bucket")
    prefixes = frames.store(
        shingles.join(
            frames.store(shingle_stats.where("mixed").drop("mixed")), "bucket"
        )
        .withColumn("rest", F.sum("part").over(suffix_window))
        .where(suffix_weight >= threshold * weight)
    )
    max_partner_weight = suffix_weight * (1 + threshold) / threshold - weight
    # Pivot on the text with the highest fraction of shared weight, as it is most likely to match.
    pivots = prefixes.groupBy("bucket").agg(
        F.min(F.when(weight <= max_partner_weight, weight)).alias("lightest"),
        F.max(F.struct(suffix_weight / weight, "doc_id", "class_id")).alias("best"),
        _has_multiple_clusters(),
    )
    pivot_cols = (
        F.col("best.doc_id").alias("pivot"),
        F.col("best.class_id").alias("pivot_class"),
    )
    return (
        prefixes.join(
            frames.store(pivots.where("mixed AND lightest IS NOT NULL")), "bucket"
        )
        .where(F.col("lightest") <= max_partner_weight)
        .select("bucket", "doc_id", "class_id", *pivot_cols)
    )


def _shingle_rows(
    similarity: SimilarityConfig,
    doc_ids: pa.Array,
    classes: pa.Array,
    rows: pa.Array,
    strings: pa.Array,
) -> Iterator[tasks.Columns]:
    shingles = dart_minhash.build_shingles(Texts.of(strings), similarity.shingle_words)
    doc_indices = arrays.row_indices(shingles.offsets)
    yield {
        "doc_id": doc_ids.take(doc_indices),
        "class_id": classes.take(doc_indices),
        "row": rows.take(doc_indices),
        "bucket": shingles.elements.view(np.int64),
        "part": shingles.weights,
        "weight": shingles.sums()[doc_indices],
    }


def _has_multiple_clusters() -> Column:
    return (F.min("class_id") < F.max("class_id")).alias("mixed")


def _links_in_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges between clusters by comparing the members of unresolved buckets in tiles.

    A bucket's largest cluster is hash-partitioned into tiles with negative ids, and the rest into
    tiles with non-negative ids. Each non-negative tile is compared with itself and all lower tiles.
    """
    sizes = texts.select("doc_id", F.octet_length("text").alias("size"))
    members = frames.store(members.join(sizes, "doc_id").distinct())
    members = members.join(_plan_bucket_tiles(members, similarity.tile_bytes), "bucket")

    in_main = F.col("class_id") == F.col("main")
    main_tiles = F.col("main_tiles")
    other_tiles = F.col("other_tiles")
    id_hash = F.xxhash64("doc_id")
    tile = F.when(in_main, -1 - F.pmod(id_hash, main_tiles)).otherwise(
        F.pmod(id_hash, other_tiles)
    )
    partners = F.sequence(F.when(in_main, 0).otherwise(-main_tiles), other_tiles - 1)
    assignments = members.select(
        "bucket",
        "doc_id",
        "class_id",
        tile.alias("tile"),
        F.explode(partners).alias("partner"),
    )
    tile_pairs = assignments.join(texts, "doc_id").select(
        "bucket",
        F.least("tile", "partner").alias("low"),
        F.greatest("tile", "partner").alias("high"),
        "class_id",
        "text",
    )
    find_edges = partial(_merge_clusters, similarity)
    return tasks.map_groups(
        tile_pairs, ["bucket", "low", "high"], find_edges, _EDGE_SCHEMA
    )


@frames.stored
def _plan_bucket_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Return each bucket's largest cluster (``main``) and tile counts, deduplicating buckets."""
    sizes = members.groupBy("bucket", "class_id").agg(
        F.sum("size").alias("size"),
        F.bit_xor(F.xxhash64("doc_id", "size")).alias("roster"),
    )
    largest = F.max(F.struct("size", "class_id"))
    other_bytes = F.sum("size") - F.max("size")
    tile_plans = sizes.groupBy("bucket").agg(
        largest["class_id"].alias("main"),
        F.ceil(F.max("size") / tile_bytes).alias("main_tiles"),
        F.ceil(other_bytes / tile_bytes).alias("other_tiles"),
        F.bit_xor("roster").alias("roster"),
    )
    return tile_plans.dropDuplicates(["main", "main_tiles", "other_tiles", "roster"])


def _merge_clusters(
    similarity: SimilarityConfig, class_ids: pa.Array, strings: pa.Array
) -> tasks.Columns:
    """Return a spanning forest of the edges between the clusters in one pair of tiles."""
    classes = class_ids.to_numpy().copy()
    shingles = dart_minhash.build_shingles(Texts.of(strings), similarity.shingle_words)
    weights = shingles.sums()
    codes, uniques = pd.factorize(shingles.elements)
    shingles = dart_minhash.WeightedSets(codes, shingles.weights, shingles.offsets)
    shingles = shingles.where(np.bincount(codes)[codes] > 1)

    edges: list[tuple[int, int]] = []
    row_weights = np.zeros(len(uniques))
    # Process small clusters first, so the loop can stop once only the largest remains.
    pending = np.argsort(
        pd.Series(classes).groupby(classes).transform("size").to_numpy()
    )
    while len(pending) and (classes[pending] != classes[pending[0]]).any():
        row, pending = pending[0], pending[1:]
        candidates = pending[classes[pending] != classes[row]]
        row_slice = slice(*shingles.offsets[row : row + 2])
        candidate_sets = shingles.take(candidates)
        row_weights[shingles.elements[row_slice]] = shingles.weights[row_slice]
        overlap = candidate_sets.sums(
            np.minimum(candidate_sets.weights, row_weights[candidate_sets.elements])
        )
        row_weights[shingles.elements[row_slice]] = 0
        matches = candidates[
            similarity.reached(overlap, weights[row] + weights[candidates])
            & (overlap > 0)
        ]
        matched_classes = np.unique(classes[matches])
        edges += [(classes[row], class_id) for class_id in matched_classes]
        classes[np.isin(classes, matched_classes)] = classes[row]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T.copy()
    return {"a": a, "b": b}
