"""Convert raw documents to token ids: filter, deduplicate, decontaminate, mask, and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the input schema. Stage order matters: low-quality documents are dropped before
the expensive comparisons, and masking runs after them so that it can't create false matches.

The first stage drops null and empty texts, and the second drops duplicate rows. Empty input
produces an empty result. Extra columns pass through every stage regardless of their names, except
that the last stage overwrites any that collide with its output columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import frames, sentence_pieces
from tillcast.llm.decontamination import drop_contaminated
from tillcast.llm.near_duplicates import drop_near_duplicates
from tillcast.llm.quality_rules import drop_low_quality
from tillcast.llm.queries import read_corpus_table
from tillcast.llm.sanitisation import mask_personal_data
from tillcast.sources.scratch import scratch_folder, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base quality rule or a threshold for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers (PII) and any terms that would reveal them."""
    return mask_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and ``lossless`` (whether the ids decode to the text)."""
    decoded_col = frames.unique_column_name(docs, "decoded")
    encoded_df = sentence_pieces.round_trip(
        docs, sentence_pieces.load_model(spark), decoded_col
    )
    metrics = {
        "n_tokens": F.size("token_ids").cast("long"),
        "lossless": F.col(decoded_col) == frames.text(),
    }
    return encoded_df.withColumns(metrics).drop(decoded_col)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark, name)
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{stage_dir.path}/data")
        docs = spark.read.parquet(f"{stage_dir.path}/data")
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs
