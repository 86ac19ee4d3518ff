"""Test collocation mining against brute-force n-gram counts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tillcast.llm import collocations
from tillcast.llm.collocations import mine_collocations
from tillcast.llm.phrase_counts import frequent_phrases, parse_corpus
from tillcast.session import with_settings


def reference_ngram_counts(rows: list[tuple], max_words: int = 4) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for n in range(1, max_words + 1):
                ngrams = zip(*(words[i:] for i in range(n)))
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def reference_collocations(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    counts, result = reference_ngram_counts(rows), []
    for lang in {lang for lang, _ in counts}:
        lang_counts = {
            words: count
            for (ngram_lang, words), count in counts.items()
            if ngram_lang == lang
        }
        total_words = sum(
            count for words, count in lang_counts.items() if len(words) == 1
        )
        frequent = {
            " ".join(w): (w, n)
            for w, n in lang_counts.items()
            if len(w) > 1 and n >= min_count
        }
        scored = []
        for phrase, (words, count) in frequent.items():
            other_phrases = (other for other in frequent if other != phrase)
            containing_counts = (
                frequent[other][1]
                for other in other_phrases
                if f" {phrase} " in f" {other} "
            )
            if 100 * max(containing_counts, default=0) < 80 * count:
                split_counts = [
                    (lang_counts[words[:k]], lang_counts[words[k:]])
                    for k in range(1, len(words))
                ]
                weakest_split = min(
                    split_counts, key=lambda split: 2_000_000 * count // sum(split)
                )
                scored.append(
                    (
                        phrase,
                        count,
                        *weakest_split,
                        2_000_000 * count // sum(weakest_split),
                        total_words,
                    )
                )
        scored.sort(key=lambda row: (-row[4], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    words = [
        "a",
        "B",
        "É",
        "é",
        "🙂",
        "￿",
        "c\x00",
        "d\xa0e",
        "new York",
        "as well as",
        "w x y z",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", " ;", "?!", "\r\n", "\v"]

    def make_text(length: int) -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(length)
        )

    passage = make_text(300)
    langs = ["en", "fr", None, "und", ""]
    rows = [(rng.choice(langs), make_text(rng.randrange(120))) for _ in range(80)]
    rows += [
        ("en", make_text(rng.randrange(9)) + passage + make_text(3)) for _ in range(6)
    ]
    return [
        *rows,
        *rows[:9],
        *(("en", text) for text in EDGE_CASE_TEXTS),
        ("de", "la " * 5000),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    colliding_columns = {
        name: F.lit(name) for name in ("chunk", "owns", "phrase", "count", "rank")
    }
    return spark.createDataFrame(rows, "lang STRING, text STRING").withColumns(
        colliding_columns
    )


@pytest.mark.parametrize(
    ("max_words", "spacing", "filter_bits"),
    [(4, 1, 1 << 20), (4, 5, 64), (5, 3, 1 << 20)],
)
def test_counts_are_exact_across_chunk_and_filter_sizes(
    docs, rows, max_words, spacing, filter_bits
):
    with with_settings(
        docs.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        actual_df = frequent_phrases(
            parse_corpus(docs, max_words, spacing), max_words, 3, filter_bits
        )
    counts = reference_ngram_counts(rows, max_words).items()
    expected = [
        (lang, " ".join(words), count) for (lang, words), count in counts if count >= 3
    ]
    assert sorted(actual_df.collect()) == sorted(expected)


def test_scores_ties_nesting_and_ranks_match_reference(docs, rows):
    expected = reference_collocations(rows, min_count=4, top=150)
    assert sorted(mine_collocations(docs, min_count=4, top=150).collect()) == expected
    phrases = {row[2] for row in expected}
    assert "w x y z" in phrases and "x y" not in phrases
    assert max(row[1] for row in expected) == 150


def test_dictionary_deduplicates_shared_passage(spark):
    """Each copy starts at a different offset, so fixed-size chunking would miss the duplicates."""
    passage = random_text(1, 5000)
    docs = documents(spark, [f"{random_text(n + 2, n)} {passage}" for n in range(50)])
    dictionary_df = parse_corpus(docs, 4)
    owned_words = F.col("owns")
    stored_words, total_words = dictionary_df.agg(
        F.sum(owned_words), F.sum(owned_words * F.col("frequency"))
    ).first()
    assert total_words == 50 * 5000 + sum(range(50))
    assert stored_words < total_words / 15


def test_long_text_is_not_truncated(spark):
    text = random_text(4, 400_000, vocabulary=10**6) + " last words." * 30
    actual = mine_collocations(documents(spark, [text])).collect()
    assert actual == [("und", 1, "last words", 30, 30, 30, 1_000_000, 400_060)]


def test_scoring_large_counts_avoids_int64_overflow(spark):
    count = 2**62 - 1
    left_count = 2**62 + 1
    right_count = 2**63 - 1
    rows = [("en", "a b", count), ("en", "a", left_count), ("en", "b", right_count)]
    counts_df = spark.createDataFrame(rows, "lang STRING, phrase STRING, count BIGINT")
    [scored] = collocations.score_phrases(counts_df, counts_df).collect()
    assert scored.score == 2_000_000 * count // (left_count + right_count)


def test_input_without_words_returns_no_rows(spark):
    for texts in ([], [None, "", " ...\n"]):
        assert mine_collocations(documents(spark, texts), min_count=1).collect() == []
