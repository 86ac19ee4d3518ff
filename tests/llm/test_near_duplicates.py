import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    words_of,
)
from tillcast.llm import dart_minhash, near_duplicates, queries
from tillcast.llm.components import connected_components
from tillcast.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tillcast.llm.texts import Texts


def weights_of(text):
    words = words_of((text or "").encode().lower().decode())
    counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def weighted_jaccard(a, b):
    overlap = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return overlap / (sum(a.values()) + sum(b.values()) - overlap)


def reference_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def reference_clusters(rows):
    shingle_sets = [weights_of(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, weights in enumerate(shingle_sets):
        for shingle in weights:
            inverted_index[shingle].append(i)
    candidate_pairs = {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if weighted_jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8 - 1e-9
    ]
    return reference_components(
        [doc_id for doc_id, _ in rows], [(rows[a][0], rows[b][0]) for a, b in edges]
    )


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "texts",
    [
        (random_text(1, 300), mutate_text(random_text(1, 300), 1, 8)),
        ("a b c d e " * 40 + random_text(2, 5), "a b c d e " * 3 + random_text(2, 5)),
        (random_text(3, 30_000), random_text(3, 9000)),
        ("two words", "Two  words"),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(texts):
    shingle_sets = dart_minhash.build_shingles(Texts.of(pa.array(texts)), 5)
    a, b = dart_minhash.compute_signatures(shingle_sets, 4096)
    assert np.mean(a == b) == pytest.approx(
        weighted_jaccard(*map(weights_of, texts)), abs=0.025
    )


def test_signatures_are_independent_of_batching():
    texts = [random_text(seed, 1 + seed * 7) for seed in range(60)]
    batch_signatures = dart_minhash.compute_signatures(
        dart_minhash.build_shingles(Texts.of(pa.array(texts)), 5), 252
    )
    for text, signature in zip(texts, batch_signatures):
        shingle_sets = dart_minhash.build_shingles(Texts.of(pa.array([text])), 5)
        assert (
            dart_minhash.compute_signatures(shingle_sets, 252)[0] == signature
        ).all()


@pytest.mark.parametrize("chunk_edges", [80, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, chunk_edges):
    rng = random.Random(1)
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(999, leaf) for leaf in range(100, 200)]
        + [(5, 5)]
    )
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(150)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    edges_df = spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    actual = connected_components(edges_df, chunk_edges).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize(
    "bands", [{}, {"bands": 4, "band_rows": 1, "tile_bytes": 9000}]
)
def test_clusters_match_all_pairs_reference(spark, bands):
    """With a few coarse LSH bands, most matching pairs fall in buckets whose pivot has no match."""
    passage = random_text(1, 400)
    chain = [random_text(2, 200)]
    for step in range(8):
        chain.append(mutate_text(chain[-1], step, 2))
    texts = [f"{passage} {random_text(100 + i, 90)}" for i in range(12)]
    texts += [mutate_text(text, 7, 1) for text in texts[4:]]
    texts += (
        [mutate_text(passage, i, 1) for i in range(25)]
        + chain
        + [random_text(3, 50)] * 30
    )
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(4, 30_000),
        mutate_text(random_text(4, 30_000), 1, 100),
    ]
    rows = list(enumerate(texts))
    actual = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(**bands)
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == reference_clusters(rows)


@pytest.mark.parametrize("own_words", [[70], range(30, 96)], ids=["alike", "varied"])
def test_templated_pages_are_clustered_without_tiled_comparison(
    spark, monkeypatch, own_words
):
    """Two pages match if their combined unique text is short enough. Some also have a near-duplicate."""
    monkeypatch.delattr(near_duplicates, "_links_in_tiles")
    rng = random.Random(1)
    template = random_text(1, 400)
    texts = [
        f"{template} {random_text(100 + i, rng.choice(own_words))}" for i in range(150)
    ]
    rows = list(enumerate(texts + [f"{text} again" for text in texts[::3]]))
    actual = near_duplicate_classes(documents(spark, rows)).collect()
    assert {row.doc_id: row.class_id for row in actual} == reference_clusters(rows)


def test_clusters_match_reference_for_pages_built_from_common_passages(spark):
    """Every passage is frequent, so the prefix filter leaves many candidates for tiled comparison."""
    rng = random.Random(2)
    passages = [random_text(i, 30 + i) for i in range(22)]
    rows = [(i, " ".join(sorted(rng.sample(passages, 13)))) for i in range(300)]
    actual = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(tile_bytes=40_000)
    ).collect()
    expected = reference_clusters(rows)
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert 100 < len(set(expected.values())) < 295


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = random_text(1, 200)
    rows = [
        (3, text),
        (3, text),
        (4, mutate_text(text, 1, 1)),
        (None, text),
        (5, None),
        (6, None),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(map(tuple, deduplicated), key=str) == [
        (3, text),
        (5, None),
        (6, None),
        (None, text),
    ]


def test_query_matches_all_pairs_reference(spark, sample_dir):
    expected = reference_clusters(
        [(doc["doc_id"], doc["text"]) for doc in read_sample_rows(sample_dir)]
    )
    actual = queries.near_duplicate_groups(spark, sample_dir).collect()
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert sum(row.kept for row in actual) == len(set(expected.values())) < len(actual)
