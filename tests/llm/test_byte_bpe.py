"""Test the byte-level BPE tokenizer against tiktoken."""

import base64
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    sha256,
)
from tillcast.llm import byte_bpe, queries
from tillcast.llm.byte_bpe import Vocabulary

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_FRAGMENTS = [*"'strevmldS  \n\t\x1c\xa0 !1²é漢🙂", "'re", "'ll", " the"]


def read_ranks(filename: str) -> dict[bytes, int]:
    lines = Path(os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_matches_tiktoken(
    vocabulary: Vocabulary, encoding: tiktoken.Encoding, texts: list
) -> None:
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [
        encoding.encode_ordinary(text or "") for text in texts
    ]
    assert vocabulary.decode(token_ids).to_pylist() == [
        (text or "").encode() for text in texts
    ]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return byte_bpe.load_ranks(spark)


@pytest.fixture(scope="module")
def library():
    return make_tiktoken_encoding(read_ranks(byte_bpe.DEFAULT_RANKS_FILE))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        max_size=6,
    )
)
def test_arbitrary_text_batches_match_tiktoken(vocabulary, library, texts):
    assert_matches_tiktoken(vocabulary, library, texts)


def test_unicode_pretokenization_matches_tiktoken(vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    assert_matches_tiktoken(
        vocabulary, library, ["".join(f"{chr(code)}'s" for code in code_points)]
    )


def test_long_pretokens_match_tiktoken(vocabulary, library):
    rng = random.Random(1)
    texts = ["a" * 100_001, " " * 30_000 + "x", "=-" * 20_000, "0" * 513, "漢" * 171]
    texts += [
        "".join(rng.choices(alphabet, k=20_000)) for alphabet in ("ACGT", "etaoinshr")
    ]
    assert_matches_tiktoken(vocabulary, library, texts)


@pytest.mark.parametrize("seed", range(20))
def test_shuffled_noncontiguous_ranks_match_tiktoken(seed):
    """Cover merges that create a lower-ranked pair, and tokens that no merge can produce."""
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(30)})
    ranks = SINGLE_BYTE_RANKS | dict(
        zip(tokens, rng.sample(range(256, 400), len(tokens)))
    )
    texts = [
        "".join(rng.choices("aab", k=size)) for size in (*range(40), 300, 513, 2000)
    ]
    assert_matches_tiktoken(
        Vocabulary.of(ranks), make_tiktoken_encoding(ranks), [*texts, "a" * 999]
    )


def test_loads_custom_ranks_file(spark):
    filename = "byte_bpe_multi_50k.tiktoken"
    custom_vocabulary = byte_bpe.load_ranks(
        spark, str(Path(os.environ["TOKENIZER_DIR"], filename))
    )
    assert_matches_tiktoken(
        custom_vocabulary,
        make_tiktoken_encoding(read_ranks(filename)),
        [*EDGE_CASE_TEXTS, random_text(1, 500)],
    )


def test_ranks_must_cover_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary.of({b"a": 0})


def test_handles_edge_case_rows_and_column_name_collisions(spark, vocabulary, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(2, 400_000)),
        (9, "twice"),
        (9, "twice"),
    ]
    extra_columns = {
        name: F.lit(name) for name in ("result", "token_ids", "decoded", "two words")
    }
    docs = documents(spark, rows).withColumns(extra_columns)
    decoded_df = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary)
    actual = decoded_df.collect()
    assert decoded_df.columns == docs.columns and len(actual) == len(rows)
    for row in actual:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert (row.decoded, row.result) == ((row.text or "").encode(), "result")
    assert byte_bpe.round_trip(docs.limit(0), vocabulary).collect() == []


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert byte_bpe.round_trip(docs, vocabulary).first().decoded == "a�b".encode()


def test_decode_skips_nulls_and_rejects_unknown_ids(spark, vocabulary, library):
    tokens_df = spark.createDataFrame(
        [(None,), ([None, 158, None],)], "token_ids ARRAY<INT>"
    )
    decoded = [row.decoded for row in byte_bpe.decode(tokens_df, vocabulary).collect()]
    assert decoded == [b"", library.decode_bytes([158])]
    with pytest.raises(PythonException):
        byte_bpe.decode(
            tokens_df.withColumn("token_ids", F.lit([50_256])), vocabulary
        ).collect()


def test_query_matches_tiktoken_on_sample_data(spark, sample_dir, library):
    def build_expected_row(doc: dict) -> tuple:
        ids = np.array(library.encode_ordinary(doc["text"]), "<u4")
        return doc["doc_id"], len(ids), sha256(ids.tobytes()), sha256(doc["text"])

    actual = queries.byte_pair_round_trip(spark, sample_dir).collect()
    assert sorted(actual) == sorted(
        map(build_expected_row, read_sample_rows(sample_dir))
    )
