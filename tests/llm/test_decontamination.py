import re
import string
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    positions_to_spans,
    read_sample_rows,
    sha256,
    spans_to_tuples,
)
from tillcast.llm import queries
from tillcast.llm.decontamination import (
    cut_benchmark_passages,
    drop_contaminated,
    find_contamination,
)

QUESTION = random_text(1, 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, QUESTION + " and a different ending"),
    (2, "Short Item"),
    (3, "é"),
    (None, "nameless phrase"),
    (4, None),
    (5, "?!"),
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"{random_text(2, 40)} {QUESTION}, {random_text(3, 10)} {QUESTION}",
    f"🙂 SHORT... item! {random_text(4, 37)}",
    f"short item {random_text(4, 39)}",
    " ".join(QUESTION.split()[:12]),
    " ".join(QUESTION.split()[12:24]),
    "a nameless phrase",
    "É",
    f"{random_text(5, 60_000)} {QUESTION}",
]


def tokenize_words(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def make_reference_search(items, window=13):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}

    def search(text):
        words, hit_positions, matched_ids = tokenize_words(text), set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        return (
            len(words),
            hit_positions,
            sorted(str(item) for item in matched_ids if item is not None),
        )

    return search


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id BIGINT, text STRING")


@pytest.mark.parametrize(
    ("window", "sizing"),
    [(13, {}), (13, {"shard_bytes": 300, "benchmark_bytes": 250}), (4, {})],
)
def test_hits_match_reference_search(spark, benchmark, window, sizing):
    search = make_reference_search(BENCHMARK_ITEMS, window)
    rows = find_contamination(
        documents(spark, TEXTS), benchmark, window, **sizing
    ).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        n_words, hit_positions, item_ids = search(row.text)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert spans_to_tuples(row.word_spans) == positions_to_spans(hit_positions)
        assert row.contaminated == (
            bool(hit_positions) and 20 * len(hit_positions) >= n_words
        )


def test_drops_contaminated_documents_and_preserves_others(spark, benchmark):
    clean_df = drop_contaminated(documents(spark, TEXTS), benchmark)
    contaminated_texts = {TEXTS[8], TEXTS[9], "a nameless phrase", "é"}
    assert sorted(clean_df.collect()) == [
        row for row in enumerate(TEXTS) if row[1] not in contaminated_texts
    ]


def test_passage_removal_uses_code_point_offsets(spark, benchmark):
    docs = documents(spark, ["🙂 SHORT... item! ﻿rest", "nothing here", None])
    rows = cut_benchmark_passages(docs, benchmark).orderBy("doc_id").collect()
    assert [row.text for row in rows] == ["🙂 ! ﻿rest", "nothing here", None]


def test_empty_benchmark_produces_no_hits(spark, benchmark):
    rows = find_contamination(
        documents(spark, TEXTS[:10]), benchmark.limit(0)
    ).collect()
    assert [row.n_hit for row in rows] == [0] * 10


def test_query_matches_reference_search(spark, sample_dir):
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(sample_dir, "benchmark")
    ]
    search = make_reference_search(items)
    expected = []
    for doc in read_sample_rows(sample_dir):
        n_words, hit_positions, item_ids = search(doc["text"])
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= n_words
        expected.append(
            (
                doc["doc_id"],
                n_words,
                len(hit_positions),
                len(item_ids),
                sha256(",".join(item_ids)),
                is_contaminated,
            )
        )
    assert sorted(
        queries.benchmark_contamination(spark, sample_dir).collect()
    ) == sorted(expected)
    assert any(row[-1] for row in expected)
