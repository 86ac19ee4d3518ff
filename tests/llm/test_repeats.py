"""Tests for word-level and byte-level substring deduplication against a brute-force reference."""

import random
from functools import partial

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    positions_to_spans,
    read_sample_rows,
    sha256,
    spans_to_tuples,
    words_of,
)
from tillcast.llm import fingerprints, queries
from tillcast.llm.substring_dedup import remove_repeated_passages
from tillcast.llm.suffix_dedup import remove_repeated_bytes

PASSAGE = random_text(1, 70)
SHARED_LINE = "a shared line of some 30 bytes"
ROWS = [
    *enumerate(EDGE_CASE_TEXTS, start=100),
    (5, f"{random_text(2, 20)} {PASSAGE} {random_text(3, 5)} {PASSAGE}"),
    (-3, f"\n{PASSAGE[:330]}  "),
    (7, PASSAGE.replace(" ", "\t\n", 10)),
    (7, PASSAGE.replace(" ", "\t\n", 10)),
    (7, f"{random_text(4, 60)} {PASSAGE}"),
    (8, random_text(5, 60)),
    (8, random_text(5, 60) + " more"),
    (None, PASSAGE),
    (None, random_text(6, 60)),
    (9, random_text(6, 60)),
    (2**62, f"{random_text(7, 40_000)} {PASSAGE}\n"),
    (20, "na " * 900),
    (21, "na " * 2000 + "hey"),
    *(
        (30 + i, f"{random_text(30 + i, 6)} {SHARED_LINE} {random_text(i, 6)}")
        for i in range(60)
    ),
]
MULTI_LEVEL_OPTIONS = {"bucket_entries": 3000, "fan_out": 3}


def find_duplicate_positions(sequences, width):
    """For each ``(doc_id, sequence)``, return the positions in windows that also occur under a lower ID."""
    min_doc_ids = {}
    for doc_id, sequence in sequences:
        for start in range(len(sequence) - width + 1 if doc_id is not None else 0):
            window = sequence[start : start + width]
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    return [
        {
            position
            for start in range(len(sequence) - width + 1 if doc_id is not None else 0)
            if min_doc_ids[sequence[start : start + width]] < doc_id
            for position in range(start, start + width)
        }
        for doc_id, sequence in sequences
    ]


def drop_positions(sequence, positions):
    return [item for position, item in enumerate(sequence) if position not in positions]


def random_rows(seed):
    rng = random.Random(seed)
    return [
        (rng.randrange(50), "".join(rng.choices("ab é", k=rng.randrange(60))))
        for _ in range(80)
    ]


@pytest.mark.parametrize(
    ("rows", "window", "sizing"),
    [(ROWS, 50, {}), (ROWS, 50, MULTI_LEVEL_OPTIONS), (random_rows(1), 2, {})],
)
def test_passage_dedup_matches_reference(spark, rows, window, sizing):
    actual = remove_repeated_passages(
        documents(spark, rows), window, **sizing
    ).collect()
    assert sorted((row[:2] for row in actual), key=str) == sorted(rows, key=str)
    sequences = [(row.doc_id, tuple(words_of(row.text))) for row in actual]
    for row, (_, words), removed in zip(
        actual, sequences, find_duplicate_positions(sequences, window)
    ):
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert spans_to_tuples(row.removed_words) == positions_to_spans(removed)
        assert words_of(row.kept_text) == drop_positions(words, removed)
        assert removed or row.kept_text == (row.text or "")


@pytest.mark.parametrize(
    ("rows", "length", "sizing"),
    [
        (ROWS, 50, {}),
        (ROWS, 50, {"bucket_bytes": 600, **MULTI_LEVEL_OPTIONS}),
        (random_rows(2), 7, {"bucket_bytes": 100}),
        (random_rows(3), 1, {}),
    ],
)
def test_byte_dedup_matches_reference(spark, rows, length, sizing):
    actual = remove_repeated_bytes(documents(spark, rows), length, **sizing).collect()
    assert sorted((row[:2] for row in actual), key=str) == sorted(rows, key=str)
    sequences = [(row.doc_id, (row.text or "").encode()) for row in actual]
    for row, (_, data), removed in zip(
        actual, sequences, find_duplicate_positions(sequences, length)
    ):
        assert (row.n_bytes, row.n_removed) == (len(data), len(removed))
        assert spans_to_tuples(row.removed_bytes) == positions_to_spans(removed)
        assert row.kept_bytes == bytes(drop_positions(data, removed))


def test_passage_shared_by_all_documents_does_not_skew_groups(spark, monkeypatch):
    per_group = fingerprints._per_group
    map_blocks = fingerprints.tasks.map_blocks
    max_group_size = 150

    def bounded_per_group(df, buckets, width, group_fn, schema):
        def checked_group_fn(group_id, entries):
            if len(entries.keys) > max_group_size:
                raise OverflowError(f"a group has {len(entries.keys)} entries")
            return group_fn(group_id, entries)

        return per_group(df, buckets, width, checked_group_fn, schema)

    # Put each document in its own block, so the shared window can only be combined at higher aggregation levels.
    monkeypatch.setattr(fingerprints, "_per_group", bounded_per_group)
    monkeypatch.setattr(
        fingerprints.tasks, "map_blocks", partial(map_blocks, block_bytes=1)
    )
    docs = documents(spark, [random_text(1, 50)] * 4 * max_group_size)
    actual = remove_repeated_passages(docs, bucket_entries=2500, fan_out=8).orderBy(
        "doc_id"
    )
    assert [row.n_removed for row in actual.collect()] == [0] + [50] * (
        4 * max_group_size - 1
    )


def test_passage_query_matches_reference(spark, sample_dir):
    sequences = [
        (doc["doc_id"], tuple(words_of(doc["text"])))
        for doc in read_sample_rows(sample_dir)
    ]
    expected = [
        (
            doc_id,
            len(words),
            len(removed),
            sha256(" ".join(drop_positions(words, removed))),
        )
        for (doc_id, words), removed in zip(
            sequences, find_duplicate_positions(sequences, 50)
        )
    ]
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_byte_query_matches_reference(spark, sample_dir):
    sequences = [
        (doc["doc_id"], doc["text"].encode()) for doc in read_sample_rows(sample_dir)
    ]
    expected = [
        (
            doc_id,
            len(data),
            len(removed),
            len(positions_to_spans(removed)),
            sha256(bytes(drop_positions(data, removed))),
        )
        for (doc_id, data), removed in zip(
            sequences, find_duplicate_positions(sequences, 50)
        )
    ]
    assert sorted(queries.repeated_bytes(spark, sample_dir).collect()) == sorted(
        expected
    )
