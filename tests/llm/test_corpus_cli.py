"""Test the CLI end to end on a tiny corpus. The email address and credential are fake."""

from tests.llm.corpus import documents, random_text
from tillcast.llm.cli import main


def test_commands_chain_through_parquet_directories(spark, tmp_path):
    passage = random_text(1, 60)
    question = random_text(2, 20)
    texts = [passage, f"pwd = 'Zk3!vQ9#mT' {passage} ask x@mail.example {question}"]
    documents(spark, texts).write.parquet(str(tmp_path / "0"))
    benchmark = spark.createDataFrame([(1, question)], "item_id INT, text STRING")
    benchmark.write.parquet(str(tmp_path / "benchmark"))
    commands = [
        "cut-passages {} {}",
        f"decontaminate {{}} {tmp_path}/benchmark {{}} --cut",
        "mask-secrets {} {}",
        "mask-personal {} {}",
        "encode {} {}",
        "decode {} {}",
    ]
    for step, command in enumerate(commands):
        main(command.format(tmp_path / str(step), tmp_path / str(step + 1)).split())
    rows = (
        spark.read.parquet(str(tmp_path / str(len(commands))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded for row in rows] == [passage, "pwd = '<SECRET>' ask <EMAIL> "]
