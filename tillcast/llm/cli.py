"""The command line: ``python -m tillcast.llm <command> <documents> <output>``.

Tables are Parquet files or folders. The output folder must not exist yet.
"""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import (
    byte_bpe,
    fixity,
    frames,
    quality_classifier,
    sentence_pieces,
    warc,
    whitening,
)
from tillcast.llm.collocations import mine_collocations
from tillcast.llm.decontamination import cut_benchmark_passages, drop_contaminated
from tillcast.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tillcast.llm.quality_rules import drop_low_quality
from tillcast.llm.sanitisation import RedactionPolicy, mask_personal_data
from tillcast.llm.secret_scan import mask_secrets
from tillcast.llm.substring_dedup import remove_repeated_passages
from tillcast.llm.suffix_dedup import remove_repeated_bytes
from tillcast.session import build_session

Command = Callable[[SparkSession, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    options.command(spark, options).write.parquet(options.output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *input_tables: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for table in (*input_tables, "output"):
            subparser.add_argument(table)
        return subparser

    add_command("filter", _filter, "documents").add_argument(
        "--fence", type=float, default=3
    )
    subparser = add_command("classify", _classify, "documents", "ratings")
    subparser.add_argument(
        "--at-least", type=float, help="lowest wanted grade (default: the best)"
    )
    subparser = add_command("near-dedup", _near_dedup, "documents")
    subparser.add_argument(
        "--threshold", type=float, default=SimilarityConfig.threshold
    )
    add_command("cut-passages", _dedup_passages, "documents").add_argument(
        "--words", type=int, default=50
    )
    add_command("cut-bytes", _dedup_substrings, "documents").add_argument(
        "--length", type=int, default=50
    )
    subparser = add_command("decontaminate", _decontaminate, "documents", "benchmark")
    subparser.add_argument(
        "--cut", action="store_true", help="cut the passages and drop nothing"
    )
    subparser = add_command("mask-personal", _mask_pii, "documents")
    subparser.add_argument(
        "--max-disclosure", type=float, default=RedactionPolicy.max_disclosure
    )
    subparser = add_command("mask-secrets", _mask_secrets, "documents")
    subparser.add_argument("--min-score", type=float, default=0.5)
    add_command("encode", _encode, "documents").add_argument(
        "--model", help="a SentencePiece model file"
    )
    add_command("decode", _decode, "documents").add_argument(
        "--model", help="a SentencePiece model file"
    )
    add_command("encode-bytes", _encode_bytes, "documents").add_argument(
        "--ranks", help="a rank file"
    )
    add_command("decode-bytes", _decode_bytes, "documents").add_argument(
        "--ranks", help="a rank file"
    )
    subparser = add_command("phrases", _mine_phrases, "documents")
    subparser.add_argument("--min-count", type=int, default=30)
    subparser.add_argument(
        "--top", type=int, default=2000, help="phrases to list per language"
    )
    subparser = add_command("whiten", _whiten, "embeddings")
    subparser.add_argument(
        "--components", type=int, help="how many to keep (default: all)"
    )
    add_command("audit", _audit).add_argument(
        "--replicas", nargs="+", required=True, metavar="folder"
    )
    return parser


def _filter(spark: SparkSession, options: Namespace) -> DataFrame:
    """Drop documents that are outliers for their language and source."""
    return drop_low_quality(spark.read.parquet(options.documents), fence=options.fence)


def _classify(spark: SparkSession, options: Namespace) -> DataFrame:
    """Learn from a table of doc_id and grade, and keep the documents likely to grade well."""
    docs = spark.read.parquet(options.documents)
    model = quality_classifier.train(docs, spark.read.parquet(options.ratings))
    return quality_classifier.select_documents(docs, model, at_least=options.at_least)


def _near_dedup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    docs = spark.read.parquet(options.documents)
    return drop_near_duplicates(docs, SimilarityConfig(options.threshold))


def _dedup_passages(spark: SparkSession, options: Namespace) -> DataFrame:
    """Cut the runs of words that an earlier document has."""
    docs = spark.read.parquet(options.documents)
    return frames.rewrite_text(
        docs, lambda df: remove_repeated_passages(df, options.words), F.col("kept_text")
    )


def _dedup_substrings(spark: SparkSession, options: Namespace) -> DataFrame:
    """Cut the byte strings that an earlier document has; a split character becomes U+FFFD."""
    docs = spark.read.parquet(options.documents)
    deduped_text = F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    return frames.rewrite_text(
        docs, lambda df: remove_repeated_bytes(df, options.length), deduped_text
    )


def _decontaminate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Drop the documents that hold benchmark text."""
    decontaminate = cut_benchmark_passages if options.cut else drop_contaminated
    return decontaminate(
        spark.read.parquet(options.documents), spark.read.parquet(options.benchmark)
    )


def _mask_pii(spark: SparkSession, options: Namespace) -> DataFrame:
    """Mask personal identifiers and the terms that disclose them."""
    docs = spark.read.parquet(options.documents)
    return mask_personal_data(docs, RedactionPolicy(options.max_disclosure))


def _mask_secrets(spark: SparkSession, options: Namespace) -> DataFrame:
    """Mask credentials."""
    return mask_secrets(
        spark.read.parquet(options.documents), min_score=options.min_score
    )


def _encode(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add each document's token ids."""
    model = sentence_pieces.load_model(spark, options.model)
    return sentence_pieces.encode(spark.read.parquet(options.documents), model)


def _decode(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add the text of each row's token ids."""
    model = sentence_pieces.load_model(spark, options.model)
    return sentence_pieces.decode(spark.read.parquet(options.documents), model)


def _encode_bytes(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add each document's byte-level BPE ids."""
    vocabulary = byte_bpe.load_ranks(spark, options.ranks)
    return byte_bpe.encode(spark.read.parquet(options.documents), vocabulary)


def _decode_bytes(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add the bytes of each row's byte-level BPE ids."""
    vocabulary = byte_bpe.load_ranks(spark, options.ranks)
    return byte_bpe.decode(spark.read.parquet(options.documents), vocabulary)


def _mine_phrases(spark: SparkSession, options: Namespace) -> DataFrame:
    """List each language's strongest collocations."""
    docs = spark.read.parquet(options.documents)
    return mine_collocations(docs, min_count=options.min_count, top=options.top)


def _whiten(spark: SparkSession, options: Namespace) -> DataFrame:
    """Add each embedding's uncorrelated components of unit variance."""
    embeddings = spark.read.parquet(options.embeddings)
    return whitening.whiten(embeddings, whitening.fit(embeddings, options.components))


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compare folders of WARC files that should be equal, and locate the damaged records."""
    archives = warc.read_archives(
        spark, {folder: folder for folder in options.replicas}
    )
    return fixity.audit(fixity.build_trees(archives), options.replicas)
