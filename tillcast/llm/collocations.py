"""Find the phrases whose words occur together far more often than apart, in each language.

Phrases are :mod:`counted <tillcast.llm.phrase_counts>` inside the distinct chunks of a
:mod:`prefix-free parse <tillcast.llm.prefix_free>`, and the frequent ones are scored with joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.phrase_counts import frequent_phrases, parse_corpus
from tillcast.session import get_parallelism


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``max_words`` words that occur ``min_count`` times.

    A to Z are read in lower case, and no phrase crosses punctuation or a line end. The columns
    are ``lang``, ``rank``, ``phrase``, those of :func:`score_phrases`, and ``lang_words``, the
    language's number of words. Ties go to the more frequent phrase, then by its UTF-8 bytes. A
    phrase is left out if a longer one accounts for ``nested_percent`` of its occurrences.

    Whole texts count, and repeated rows count each time. A null text has no words, and a null or
    absent ``lang`` is ``und``. Other columns are ignored. An empty table gives no rows.
    """
    dictionary = parse_corpus(docs, max_words)
    counts = frequent_phrases(dictionary, max_words, min_count)
    free = counts.join(
        _find_nested_phrases(counts, nested_percent), ["lang", "phrase"], "anti"
    )
    scored = score_phrases(free, counts)
    sizes = dictionary.groupBy("lang").agg(
        F.sum(F.col("owns") * F.col("frequency")).alias("lang_words")
    )
    ranked = _top_k_per_lang(scored, top).join(sizes, "lang")
    return ranked.select("lang", "rank", *scored.columns[1:], "lang_words")


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Give ``phrases`` of several words a ``score``, and ``left_count`` and ``right_count``.

    The score is the Dice coefficient of the two parts at the phrase's weakest cut, in millionths
    and rounded down. Of equally weak cuts the first counts.
    """
    words = F.split("phrase", " ")
    cut = F.col("cut")
    cuts = phrases.where(F.size(words) > 1).withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1))
    )
    parts = {
        "left": F.slice(words, 1, cut),
        "right": F.slice(words, cut + 1, F.size(words)),
    }
    for side, part in parts.items():
        known = counts.select("lang", "phrase", "count").toDF(
            "lang", side, f"{side}_count"
        )
        cuts = cuts.withColumn(side, F.array_join(part, " ")).join(
            known, ["lang", side]
        )

    score = F.call_function(
        "div",
        2_000_000 * _to_decimal("count"),
        _to_decimal("left_count") + _to_decimal("right_count"),
    )
    weakest = F.min(F.struct(score.alias("score"), "cut", "left_count", "right_count"))
    return (
        cuts.groupBy("lang", "phrase", "count")
        .agg(weakest.alias("at"))
        .select(
            "lang", "phrase", "count", "at.left_count", "at.right_count", "at.score"
        )
    )


def _find_nested_phrases(counts: DataFrame, percent: int) -> DataFrame:
    """The phrases that lie inside a longer one with at least ``percent`` of their count."""
    words = F.split("phrase", " ")
    length = F.col("length")
    first = F.col("first")
    inner = (
        counts.where(F.size(words) > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.size(words) - 1)))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size(words) - length + 1))
        )
        .groupBy(
            "lang", F.array_join(F.slice(words, first, length), " ").alias("phrase")
        )
        .agg(F.max("count").alias("longer_count"))
    )
    explained = 100 * _to_decimal("longer_count") >= percent * _to_decimal("count")
    return (
        counts.join(inner, ["lang", "phrase"]).where(explained).select("lang", "phrase")
    )


def _top_k_per_lang(scored: DataFrame, top: int) -> DataFrame:
    """Rank within slices of a language first, so that only their winners meet in one task."""

    def best(rows: DataFrame, *groups: Column | str) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(
            F.desc("score"), F.desc("count"), "phrase"
        )
        return rows.withColumn("rank", F.row_number().over(order)).where(
            F.col("rank") <= top
        )

    part = F.pmod(F.xxhash64("phrase"), get_parallelism(scored.sparkSession))
    return best(best(scored, "lang", part), "lang").withColumn(
        "rank", F.col("rank").cast("long")
    )


def _to_decimal(count: str) -> Column:
    """A count in a type whose products may pass 64 bits."""
    return F.col(count).cast("decimal(19, 0)")
