"""End-to-end pipeline test on a synthetic corpus with a test case for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import random_text
from tillcast.llm import sentence_pieces


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    benchmark_text = random_text(1, 40)
    texts = {doc_id: random_text(100 + doc_id, 200) for doc_id in range(10, 80)}
    clean_texts = dict(texts)
    texts |= {
        # This low-quality duplicate has the lowest ID in its cluster and must not displace the clean text.
        0: texts[10].upper(),
        1: None,
        90: texts[11],
        91: texts[12] + " one more",
        92: f"{random_text(2, 100)} {benchmark_text}",
        93: f"{random_text(3, 100)} write to nobody@mail.example",
    }
    columns = {"doc_id": [*texts], "text": [*texts.values()]}
    columns |= {"lang": ["xx"] * len(texts), "source": ["web"] * len(texts)}
    columns["n_chars"] = [text and len(text) for text in texts.values()]
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*columns, "token_ids", "n_tokens", "lossless"]
    rows = sentence_pieces.decode(result, sentence_pieces.load_model(spark)).collect()
    assert {row.doc_id: row.decoded for row in rows} == clean_texts | {
        93: f"{random_text(3, 100)} write to <EMAIL>"
    }
    assert all(row.lossless and row.n_chars == len(row.text) for row in rows)
