"""Exact summation of doubles, deterministic for any row order, partitioning or merge order.

A double is an integer multiple of 2**-1074. In base 2**32 it spans at most three adjacent digits
(limbs), which are extracted losslessly by scaling by powers of two. Spark sums the limbs as
integers per *band*, the position of the leading digit. Only native expressions are used, and
tasks partially aggregate their rows before the shuffle.

An *exact sum* is a row with three columns:

- ``row_count``: the number of rows, including those with a null value.
- ``digits``: the sum of the finite values, as a map from position to non-zero digit. Digits lie
  in [-2**31, 2**31), so the representation is unique and the leading digit determines the sign.
- ``special``: the sum of the non-finite values: NaN, an infinity, zero if there are none, or null
  if all values are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import clip, finite_or_null, is_finite, zero_if_null

_LIMB_BITS = 32
_LIMB_BASE = 1 << _LIMB_BITS
_LIMBS = ("low", "middle", "high")
_DIGIT_TYPE = "STRUCT<place: INT, digit: INT>"


def exact_sums(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact sum of column ``value`` per key, including null keys."""
    finite, scaled = F.col("finite"), F.col("scaled")
    # log2 may round across a band boundary, but three limbs leave enough headroom for that.
    band = clip(
        zero_if_null(F.floor(F.log2(F.abs(finite)) / _LIMB_BITS)), -32, 31
    ).cast("int")
    limbs = rows.select(
        *keys,
        F.lit(1).alias("row_count"),
        F.when(is_finite(value), 0.0).otherwise(F.col(value)).alias("special"),
        zero_if_null(finite_or_null(F.col(value))).alias("finite"),
    ).withColumns({"band": band, "scaled": finite / F.pow(2.0, _LIMB_BITS * band)})
    for limb in reversed(_LIMBS):
        int_part = scaled.cast("long")
        limbs = limbs.withColumns(
            {limb: int_part, "scaled": (scaled - int_part) * _LIMB_BASE}
        )
    return _sum_limbs(limbs, keys)


def merge_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge exact ``sums`` by key without loss of precision."""
    is_first = zero_if_null("place") == 0
    digits = F.posexplode_outer("digits").alias("place", "band", "high")
    limbs = sums.select("*", digits).withColumns(
        {
            "row_count": F.when(is_first, F.col("row_count")),
            "band": zero_if_null("band"),
            "high": zero_if_null("high"),
            "middle": F.lit(0),
            "low": F.lit(0),
        }
    )
    return _sum_limbs(limbs, keys)


def round_sums(sums: DataFrame) -> DataFrame:
    """Convert exact ``sums`` to the double columns ``finite_total`` and ``total``.

    ``finite_total`` is the sum of the finite values, rounded once to the nearest double with ties
    to even. ``total`` adds SQL semantics: all-null input gives null, and NaN and infinity propagate.
    """
    top = F.col("top")

    def get_digit(position: Column) -> Column:
        return zero_if_null(F.try_element_at("digits", position)).cast("long")

    # Below the top three digits only the sign matters, as a tie-breaker. Both halves are exactly
    # representable as doubles, so adding them is the only rounding step.
    next_position = F.array_max(
        F.filter(F.map_keys("digits"), lambda position: position < top - 2)
    )
    upper = (get_digit(top) * 2.0**16 + F.shiftright(get_digit(top - 1), 16)) * 2.0**48
    lower = get_digit(top - 1).bitwiseAND(0xFFFF) * 2.0**32 + get_digit(top - 2)
    significand = (upper + (lower + F.signum(get_digit(next_position)) / 4)) * 2.0**-64
    # The full scale factor may not be representable as a double, so apply it in two steps.
    sqrt_scale = F.pow(2.0, top * (_LIMB_BITS // 2))
    special = F.col("special")
    return (
        sums.withColumn("top", zero_if_null(F.array_max(F.map_keys("digits"))))
        .withColumn("finite_total", significand * sqrt_scale * sqrt_scale)
        .withColumn(
            "total", F.when(special == 0, F.col("finite_total")).otherwise(special)
        )
        .drop("top", "digits", "special")
    )


def _sum_limbs(limbs: DataFrame, keys: Sequence[str]) -> DataFrame:
    common_aggs = [F.sum(name).alias(name) for name in ("row_count", "special")]
    # A hot key can overflow 64 bits, so sum as decimals and split into a remainder and a carry.
    sums = [F.sum(F.col(limb).cast("decimal(19, 0)")) for limb in _LIMBS]
    remainders = [*((limb % _LIMB_BASE).cast("long") for limb in sums), F.lit(0)]
    carries = [
        F.lit(0),
        *(F.call_function("div", limb, F.lit(_LIMB_BASE)) for limb in sums),
    ]
    limb_array = F.array(
        *(rem + carry for rem, carry in zip(remainders, carries, strict=True))
    )
    return (
        limbs.groupBy(*keys, "band")
        .agg(*common_aggs, limb_array.alias("limbs"))
        .groupBy(*keys)
        .agg(*common_aggs, F.collect_list(F.struct("band", "limbs")).alias("bands"))
        .withColumn("digits", _propagate_carries(F.col("bands")))
        .drop("bands")
    )


def _propagate_carries(bands: Column) -> Column:
    """Propagate carries across a key's ``bands`` (at most 66) and return its digit map."""
    zero = F.lit(0).cast("long")

    def sum_at_position(position: Column) -> Column:
        def add_limb(acc: Column, entry: Column) -> Column:
            return acc + zero_if_null(
                F.get(entry["limbs"], position - entry["band"] + 2)
            )

        return F.struct(
            position.alias("place"), F.aggregate(bands, zero, add_limb).alias("amount")
        )

    def apply_carry(acc: Column, entry: Column) -> Column:
        amount = acc["carry"] + entry["amount"]
        carry = F.shiftright(amount + _LIMB_BASE // 2, _LIMB_BITS)
        digit = F.struct(
            entry["place"], (amount - carry * _LIMB_BASE).cast("int")
        ).cast(_DIGIT_TYPE)
        digits = F.array_append(acc["digits"], digit)
        return F.struct(carry.alias("carry"), digits.alias("digits"))

    def to_sparse_map(acc: Column) -> Column:
        return F.map_from_entries(
            F.filter(acc["digits"], lambda entry: entry["digit"] != 0)
        )

    positions = F.sequence(
        F.array_min(bands["band"]) - 2, F.array_max(bands["band"]) + 2
    )
    initial = F.struct(
        zero.alias("carry"), F.array().cast(f"ARRAY<{_DIGIT_TYPE}>").alias("digits")
    )
    return F.aggregate(
        F.transform(positions, sum_at_position), initial, apply_carry, to_sparse_map
    )
