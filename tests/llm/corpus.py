"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [None, "", " \t\n", "﻿", "é", "a\x00b", "🙂 漢字 x\r\n", "one"]


def documents(spark: SparkSession, rows: list, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, or from plain texts numbered from 0."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    table = pa.table(
        {
            "doc_id": pa.array([pair[0] for pair in pairs], pa.int64()),
            "text": pa.array([pair[1] for pair in pairs], pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def _make_word(word_id: int) -> str:
    syllables = "ba ne ti ró mu la ke so vi ßu da pe no fi ga lu".split()
    return "".join(syllables[int(digit, 16)] for digit in f"{word_id:x}")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open ``(start, end)`` spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def spans_to_tuples(spans: list) -> list[tuple[int, int]]:
    return [(span.start, span.end) for span in spans]


def read_sample_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
