import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    sha256,
)
from tillcast.llm import queries, sentence_pieces
from tillcast.llm.backtracking_bpe import BacktrackingEncoder


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentence_pieces.DEFAULT_MODEL)
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(spark):
    return sentence_pieces.load_model(spark)


def reference_bpe_merge(text, scores):
    parts = list(text)
    while candidates := [
        i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in scores
    ]:
        i = max(candidates, key=lambda i: (scores[parts[i] + parts[i + 1]], -i))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@settings(deadline=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4), st.integers(0, 5), min_size=1
    ),
    st.text("abcd", max_size=40),
)
def test_backtracking_matches_reference_bpe_including_ties(scores, text):
    scores = {"a": 0} | scores
    assert BacktrackingEncoder(scores).split(text) == reference_bpe_merge(text, scores)


def test_round_trip_matches_sentencepiece_on_edge_cases(spark, library, model):
    rng = random.Random(1)
    fragments = [
        *"ab e\n\t\r▁=-.é漢𓀀\x00�",
        "   ",
        "the",
        "tion",
        "<s>",
        "</s>",
        "<0x41>",
        "<unk>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" " * count + "x" for count in range(40)),
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)),
        "a" * 50_000,
        " " * 3001,
        random_text(1, 50_000).replace(" ", ""),
        random_text(2, 100_000),
    ]
    rows = sentence_pieces.round_trip(documents(spark, texts), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == library.encode(row.text or "", add_eos=True)
        assert (
            row.decoded
            == library.decode(row.token_ids)
            == (row.text or "").replace("▁", " ")
        )


def test_decode_matches_sentencepiece_on_arbitrary_ids(spark, library, model):
    rng = random.Random(2)
    id_pool = [
        0,
        1,
        2,
        13,
        35,
        259,
        261,
        262,
        28705,
        *(3 + byte for byte in "é漢🙂".encode()),
    ]
    id_lists = [rng.choices(id_pool, k=rng.randrange(8)) for _ in range(2000)] + [
        None,
        [None, 261],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "token_ids ARRAY<INT>")
    for row in sentence_pieces.decode(df, model).collect():
        assert row.decoded == library.decode(
            [token for token in row.token_ids or [] if token is not None]
        )


def test_encode_matches_sentencepiece(spark, library, model):
    [row] = sentence_pieces.encode(documents(spark, ["Hello,  wörld"]), model).collect()
    assert row.token_ids == library.encode("Hello,  wörld", add_eos=True)


def test_round_trip_query_matches_sentencepiece(spark, library, sample_dir):
    expected = []
    for doc in read_sample_rows(sample_dir):
        ids = library.encode(doc["text"], add_eos=True)
        digests = sha256(" ".join(map(str, ids))), sha256(library.decode(ids))
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(queries.piece_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
