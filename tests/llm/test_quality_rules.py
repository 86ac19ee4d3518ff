import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    words_of,
)
from tillcast.llm import quality_rules, quantile_sketch, queries

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (*counts, len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words))


def reference_signals(text):
    n_words, word_chars, n_symbols, n_dup_lines, *_ = reference_counts(text)
    return {
        "n_words": n_words,
        "word_length": word_chars / n_words,
        "symbols_per_word": n_symbols / n_words,
        "capital_share": sum(char in string.ascii_uppercase for char in text)
        / word_chars,
        "punctuation_share": sum(char in string.punctuation for char in text)
        / word_chars,
        "duplicate_line_share": n_dup_lines
        / sum(map(any, map(words_of, text.split("\n")))),
    }


def exact_quartiles(signal_rows):
    columns = {name: [row[name] for row in signal_rows] for name in signal_rows[0]}
    return {
        name: np.quantile(values, [0.25, 0.5, 0.75], method="inverted_cdf")
        for name, values in columns.items()
    }


def within_iqr_bounds(signals, quartiles, relative_error):
    """Check all signals against their IQR bounds, shifting quartiles by ``relative_error`` (positive is lenient)."""
    noise_scale = max(
        1, (quartiles["n_words"][1] * (1 + relative_error) / signals["n_words"]) ** 0.5
    )
    for signal in quality_rules.QUALITY_SIGNALS:
        q1, _, q3 = quartiles[signal.name] * [1 - relative_error, 1, 1 + relative_error]
        margin = 3 * max((q3 - q1) * noise_scale, signal.least_spread)
        lower_bound = q1 - margin if signal.has_lower_limit else 0
        if not lower_bound <= signals[signal.name] <= q3 + margin:
            return False
    return True


def make_hashtag_text(seed):
    """Generate a text in which every fourth word is a hashtag."""
    words = random_text(seed, 120).split()
    return " ".join(f"#{word}" if i % 4 == 0 else word for i, word in enumerate(words))


def test_quality_metrics_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = ["a", "é", " ", " ", "\n", "\r\n", "#", "| "]
    texts = [*EDGE_CASE_TEXTS, random_text(1, 80_000, 12)]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    metric_columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    metrics_df = quality_rules.add_quality_metrics(documents(spark, texts))
    for text, *counts in metrics_df.select("text", *metric_columns).collect():
        assert tuple(counts) == reference_counts(text)


def test_sketches_merge_exactly_and_stay_within_error_bound(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 3000), np.zeros(500))
    df = spark.createDataFrame(list(enumerate(values.tolist())), "id INT, value DOUBLE")
    partial_sketches = quantile_sketch.build_sketches(
        df.withColumn("part", F.col("id") % 7), ["part"], F.col("value")
    )
    merged = quantile_sketch.merge(partial_sketches, [])
    assert sorted(merged.collect()) == sorted(
        quantile_sketch.build_sketches(df, [], F.col("value")).collect()
    )
    probabilities = {"tenth": 0.1, "median": 0.5, "tail": 0.99}
    actual = quantile_sketch.quantiles(merged, [], probabilities).first()
    for name, probability in probabilities.items():
        exact = np.quantile(values, probability, method="inverted_cdf")
        assert actual[name] == pytest.approx(exact, rel=quantile_sketch.RELATIVE_ERROR)


@pytest.mark.parametrize("broadcast_groups", [100, 0])
def test_thresholds_are_computed_per_source(spark, monkeypatch, broadcast_groups):
    monkeypatch.setattr(quality_rules, "_BROADCAST_GROUPS", broadcast_groups)
    rows = [(i, random_text(i, 120), "xx", "news") for i in range(300)]
    rows += [(1000 + i, make_hashtag_text(i), "xx", None) for i in range(60)]
    rows += [
        (-1, make_hashtag_text(1), "xx", "news"),
        (-2, make_hashtag_text(2), "xx", "too small for limits of its own"),
        (-3, random_text(3, 120).upper(), None, "news"),
        (-4, None, None, None),
        (None, random_text(4, 120), None, "news"),
    ]
    actual = quality_rules.apply_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(actual) == len(rows)
    assert {row.doc_id: row.broken_rules for row in actual if not row.kept} == {
        -1: ["symbols_per_word"],
        -2: ["symbols_per_word"],
        -3: ["capital_share"],
        -4: [],
    }


def test_query_matches_reference_counts_and_agrees_with_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    for doc in read_sample_rows(data_dir)[:1500]:
        assert rows_by_id[doc["doc_id"]][1:7] == reference_counts(doc["text"])
    labelled_rows = [
        (rows_by_id[row["doc_id"]], row["quality"])
        for row in read_sample_rows(data_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for row, is_good in labelled_rows
                if is_good and not row.base_failed
            ]
        )
        > 0.99
    )
    assert np.mean([row.kept for row, is_good in labelled_rows if not is_good]) < 0.02


def test_query_matches_exact_quartile_filter_within_sketch_error(spark, sample_dir):
    kept_ids = {
        row.doc_id
        for row in queries.quality_verdicts(spark, sample_dir).collect()
        if row.kept
    }
    docs = [
        doc
        for doc in read_sample_rows(sample_dir)
        if not reference_counts(doc["text"])[-1]
    ]
    signals_by_group = defaultdict(list)
    for doc in docs:
        doc["signals"] = reference_signals(doc["text"])
        doc["groups"] = [(doc["lang"], doc["source"]), (doc["lang"],), ()]
        for group in doc["groups"]:
            signals_by_group[group].append(doc["signals"])
    quartiles_by_group = {
        group: exact_quartiles(rows)
        for group, rows in signals_by_group.items()
        if len(rows) >= 50
    }

    def get_passing_ids(error):
        doc_quartiles = (
            next(filter(None, map(quartiles_by_group.get, doc["groups"])))
            for doc in docs
        )
        pairs = zip(docs, doc_quartiles)
        return {
            doc["doc_id"]
            for doc, quartiles in pairs
            if within_iqr_bounds(doc["signals"], quartiles, error)
        }

    strict_ids, lenient_ids = (
        get_passing_ids(sign * quantile_sketch.RELATIVE_ERROR) for sign in (-1, 1)
    )
    assert strict_ids <= kept_ids <= lenient_ids
    assert len(lenient_ids - strict_ids) <= 2 < len(docs) - len(lenient_ids)
