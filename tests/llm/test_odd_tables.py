"""Tests for every operator and stage on empty input and on edge-case rows and column names."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tillcast.llm import quality_classifier, sentence_pieces
from tillcast.llm.decontamination import find_contamination
from tillcast.llm.near_duplicates import near_duplicate_classes
from tillcast.llm.quality_rules import apply_rules
from tillcast.llm.sanitisation import sanitise
from tillcast.llm.secret_scan import find_secrets
from tillcast.llm.substring_dedup import remove_repeated_passages
from tillcast.llm.suffix_dedup import remove_repeated_bytes

# Column names the operators use internally, plus names that exercise case handling and quoting.
INTERNAL_COLUMN_NAMES = [
    *"found result original key text_tag positions node root group new_text count".split(),
    "FOUND_",
    "a.b",
    "two words",
]
OUTPUT_COLUMN_NAMES = (
    "n_words spans class_id kept score place decoded sanitised item_ids".split()
)


def classify(docs):
    ratings = docs.select("doc_id", (F.col("doc_id") % 3).alias("grade"))
    return quality_classifier.grade_documents(
        docs, quality_classifier.train(docs, ratings, hash_bits=10)
    )


OPERATORS = {
    "contamination": lambda docs: find_contamination(
        docs, docs.withColumn("item_id", F.lit(1))
    ),
    "passages": remove_repeated_passages,
    "bytes": remove_repeated_bytes,
    "pieces": lambda docs: sentence_pieces.round_trip(
        docs, sentence_pieces.load_model(docs.sparkSession)
    ),
    "secrets": find_secrets,
    "classes": near_duplicate_classes,
    "personal data": sanitise,
    "rules": apply_rules,
    "classifier": classify,
}
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, random_text(1, 80)),
        (20, random_text(1, 80)),
        (None, random_text(2, 80)),
    ]
    metadata_columns = {name: F.lit(None).cast("string") for name in ("lang", "source")}
    extra_columns = {
        name: F.lit(name) for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    }
    docs = documents(spark, rows).withColumns(
        metadata_columns | {"n_chars": F.lit(None).cast("long")}
    )
    return docs.select(
        "*", *(value.alias(name) for name, value in extra_columns.items())
    )


@pytest.fixture(scope="module")
def outcomes(spark, odd_docs, sample_dir):
    """Run all operators and stages concurrently, since each mostly waits on small Spark jobs."""

    def run(name, docs):
        result = (
            STAGES[name](spark, docs, sample_dir)
            if name in STAGES
            else OPERATORS[name](docs)
        )
        return result.columns, result.collect()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, input_name): pool.submit(run, name, docs)
            for name in (*OPERATORS, *STAGES)
            for input_name, docs in {
                "odd": odd_docs,
                "empty": odd_docs.limit(0),
            }.items()
        }


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_empty_input_returns_empty_output_with_same_columns(outcomes, name):
    assert outcomes[name, "empty"].result() == (outcomes[name, "odd"].result()[0], [])


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(outcomes, odd_docs, name):
    columns, rows = outcomes[name, "odd"].result()
    assert columns[: len(odd_docs.columns)] == odd_docs.columns
    assert len(set(columns)) == len(columns)
    assert sorted((row[:2] for row in rows), key=str) == sorted(
        (row[:2] for row in odd_docs.collect()), key=str
    )
    assert all(
        row[column] == column for row in rows for column in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize(
    ("name", "count"),
    [("quality_rules", 3), ("near_dedup", 10), ("decontamination", 11), ("pii", 11)],
)
def test_stage_output_columns_match_input(outcomes, odd_docs, name, count):
    columns, rows = outcomes[name, "odd"].result()
    assert (columns, len(rows)) == (odd_docs.columns, count)
    assert set(rows) <= set(odd_docs.collect())


def test_tokenization_stage_encodes_every_row(outcomes):
    _, rows = outcomes["sentence_pieces", "odd"].result()
    assert [(row.lossless, row.decoded) for row in rows] == [(True, "decoded")] * 11
