"""Detect direct identifiers and other patterns in text, with their offsets, in pure Spark SQL."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class IdentifierPattern:
    """A rule that detects the leftmost non-overlapping matches of ``pattern`` that pass ``valid``.

    ``hint`` is a cheap prefilter that must accept every text containing a valid match.
    ``canonical`` normalises a match so that different formats of the same value compare equal.
    """

    name: str
    pattern: str
    hint: Callable[[Column], Column] = F.isnotnull
    valid: Callable[[Column], Column] = F.isnotnull
    canonical: Callable[[Column], Column] = F.lower


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$")


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(12, 19) & F.call_function(
        "luhn_check", _extract_digits(value)
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Matches start at the end of the previous match or at the start of a run of their leading
# characters, and possessive quantifiers prevent backtracking. This gives the same results as the
# naive patterns, but in linear time and without recursion, regardless of run length.
IDENTIFIERS = (
    IdentifierPattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda text: text.contains("@"),
    ),
    IdentifierPattern(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda text: text.rlike(r"\.[0-9]++\.[0-9]++\.[0-9]"),
        _is_ipv4_address,
    ),
    IdentifierPattern(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda text: text.rlike(r"[0-9](?:[ -]?[0-9]){11}"),
        _is_card,
        _extract_digits,
    ),
    IdentifierPattern(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: text.contains("+"),
        _is_phone,
        _extract_digits,
    ),
)


def might_match(text: Column, patterns: Sequence[IdentifierPattern]) -> Column:
    return F.array_contains(F.array(*(rule.hint(text) for rule in patterns)), True)


def find_matches(texts: DataFrame, patterns: Sequence[IdentifierPattern]) -> DataFrame:
    """Return ``key``, ``kind``, ``start``, ``end`` and ``value`` for each valid match.

    ``texts`` must have a ``text`` column and a unique ``key``. Offsets are in code points. They are
    computed as running sums of match and gap lengths, so only the lengths and values are shuffled.
    """
    text = F.col("text")

    def extract_segments(rule: IdentifierPattern) -> Column:
        def build_segment(match: Column, gap: Column) -> Column:
            return F.struct(
                F.lit(rule.name).alias("kind"),
                F.length(gap).alias("gap"),
                F.length(match).alias("size"),
                F.when(rule.valid(match), rule.canonical(match)).alias("value"),
            )

        matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
        segments = F.zip_with(matches, F.split(text, rule.pattern), build_segment)
        return F.when(rule.hint(text), segments).otherwise(F.array())

    exploded = texts.select(
        "key", F.posexplode(F.concat(*map(extract_segments, patterns)))
    )
    segments = exploded.select("key", "pos", "col.*")
    offset_window = Window.partitionBy("key", "kind").orderBy("pos")
    with_offsets = segments.withColumn(
        "end", F.sum(F.col("gap") + F.col("size")).over(offset_window)
    )
    start = (F.col("end") - F.col("size")).alias("start")
    return with_offsets.where(F.col("value").isNotNull()).select(
        "key", "kind", start, "end", "value"
    )
