"""Homomorphic fingerprints of the multiset of a text's paragraphs, in built-in functions only.

Each paragraph is hashed to a vector of `LANES` small odd numbers, and a fingerprint is the sum of
those vectors modulo 2 ** 32 (after Bellare and Micciancio, "A new paradigm for collision-free
hashing", 1997). So the order of paragraphs doesn't matter, and paragraphs can be inserted or
deleted without the rest of the text. Two different multisets agree in a lane with a chance of at
most 1 in 256. The hash guards against accidents, not against an attacker.

Because the vectors are small and centred, sums hardly ever wrap, and the dot product of two
fingerprints estimates how many paragraphs they share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendmart.functions.sqltext import quoted

NUM_LANES = 128
MODULUS = 1 << 32
HEX_DIGITS_PER_LANE = 8
LINE_BREAK_PATTERN = r"[\r\n]+"


def compute_fingerprint(text: Column, separator: str = LINE_BREAK_PATTERN) -> Column:
    """The fingerprint of a whole text, as an array of lanes from 0 to 2 ** 32 - 1.

    Paragraphs lie between matches of `separator`. Empty ones are ignored, so a null or empty text
    has all lanes 0. A repeated paragraph counts each time.
    """
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")
    digests = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add(sums: Column, digest: Column) -> Column:
        return F.transform(
            sums,
            lambda total, lane: total + F.xxhash64(lane, digest).bitwiseAND(510) - 255,
        )

    return F.aggregate(
        digests, F.array_repeat(F.lit(0).cast("long"), NUM_LANES), add, _apply_modulus
    )


def add_paragraphs(
    lanes: Column, text: Column, separator: str = LINE_BREAK_PATTERN
) -> Column:
    """The fingerprint after the paragraphs of `text` were added anywhere."""
    return _apply_modulus(
        F.zip_with(
            lanes, compute_fingerprint(text, separator), lambda old, new: old + new
        )
    )


def remove_paragraphs(
    lanes: Column, text: Column, separator: str = LINE_BREAK_PATTERN
) -> Column:
    """The fingerprint after the paragraphs of `text` were removed; the inverse of `inserted`."""
    return _apply_modulus(
        F.zip_with(
            lanes, compute_fingerprint(text, separator), lambda old, gone: old - gone
        )
    )


def estimate_similarity(a: Column, b: Column) -> Column:
    """From 0 to 1: an estimate of the share of paragraphs in common, as Dice's coefficient.

    It is exactly 1 for equal fingerprints only. For unrelated texts it is 0 give or take 0.09.
    """
    differences = _squared_norm(F.zip_with(a, b, lambda left, right: left - right))
    share_apart = F.try_divide(differences, _squared_norm(a) + _squared_norm(b))
    return F.when(a == b, 1.0).when(a != b, F.greatest(1 - share_apart, F.lit(0.0)))


def to_hex(lanes: Column) -> Column:
    """The lanes as one string of lower-case hexadecimal digits."""
    return F.lower(
        F.array_join(
            F.transform(
                lanes, lambda lane: F.lpad(F.hex(lane), HEX_DIGITS_PER_LANE, "0")
            ),
            "",
        )
    )


def from_hex(digits: Column) -> Column:
    """The inverse of `to_hex`."""
    lanes = F.regexp_extract_all(digits, F.lit(f".{{{HEX_DIGITS_PER_LANE}}}"), 0)
    return F.transform(lanes, lambda lane: F.conv(lane, 16, 10).cast("long"))


def with_fingerprints(
    documents: DataFrame, text_column: str = "text", separator: str = LINE_BREAK_PATTERN
) -> DataFrame:
    """Add the `fingerprint` of every row, without a shuffle. Repeated rows stay; no rows give no rows."""
    return documents.withColumn(
        "fingerprint", compute_fingerprint(F.col(quoted(text_column)), separator)
    )


def aggregate_fingerprints(fingerprinted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each group, the `fingerprint` of all its rows' paragraphs, such as a shard's or a source's.

    Tasks add up their own rows first, so a group may be of any size.
    """
    lanes = (
        F.sum(F.col("fingerprint")[lane].cast("decimal(28, 0)")) % MODULUS
        for lane in range(NUM_LANES)
    )
    sums = F.array(*(F.coalesce(lane.cast("long"), F.lit(0)) for lane in lanes))
    return fingerprinted.groupBy(*map(quoted, keys)).agg(sums.alias("fingerprint"))


def _apply_modulus(sums: Column) -> Column:
    return F.transform(sums, lambda total: total.bitwiseAND(MODULUS - 1))


def _squared_norm(lanes: Column) -> Column:
    """The sum of the squares of the lanes, each read as a signed 32-bit number."""
    return F.aggregate(
        lanes,
        F.lit(0.0),
        lambda total, lane: total + F.pow(F.shiftright(F.shiftleft(lane, 32), 32), 2),
    )
