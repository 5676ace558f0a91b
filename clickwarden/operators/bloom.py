"""Bloom filters stored as tables, so that both building and probing are distributed.

Each value sets a few bits of a single 64-bit word. Building is then a grouped ``bit_or`` and
probing is an equi-join on the word index, regardless of the filter size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwarden.functions.bits import bit_at
from clickwarden.functions.times import floor_to, int_div
from clickwarden.operators.salting import with_salted_aggregate
from clickwarden.session import MAX_BROADCAST_ROWS, prepare_lookup_table

# Under three bytes per value, for a false positive rate of about 0.2%.
VALUES_PER_WORD = 3
BITS_PER_VALUE = 6
WORDS_PER_PAGE = 256

PAGE_SCHEMA = "word_count long, first_word long, words array<long>"


def _word_index(value_col: str) -> Column:
    return F.pmod(F.xxhash64(value_col), "word_count")


def _bit_mask(value_col: str) -> Column:
    digest = F.xxhash64(F.lit("bits"), value_col)
    bit_positions = (
        F.shiftright(digest, 6 * i).bitwiseAND(63) for i in range(BITS_PER_VALUE)
    )
    return reduce(Column.bitwiseOR, map(bit_at, bit_positions))


def build_bloom_filters(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Build one filter per ``key``, sized for its distinct values, as :data:`PAGE_SCHEMA` pages."""
    members = df.select(key, value_col).distinct()
    words = (
        with_salted_aggregate(
            members, [key], "size", F.sum, F.lit(1), salt_by=value_col
        )
        .withColumn("word_count", int_div(F.col("size"), VALUES_PER_WORD) + 1)
        .groupBy(key, "word_count", _word_index(value_col).alias("word_no"))
        .agg(F.bit_or(_bit_mask(value_col)).alias("word"))
    )
    first_word = floor_to(F.col("word_no"), WORDS_PER_PAGE).alias("first_word")
    last_word = F.least(F.col("first_word") + WORDS_PER_PAGE, "word_count") - 1
    page = F.transform(
        F.sequence("first_word", last_word),
        lambda word_no: F.zeroifnull(F.col("used")[word_no]),
    )
    return (
        words.groupBy(key, "word_count", first_word)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word_no", "word"))).alias(
                "used"
            )
        )
        .select(key, "word_count", "first_word", page.alias("words"))
    )


def apply_bloom_filters(
    df: DataFrame, filters: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Keep rows whose value may be in the filter for their key. There are no false negatives."""
    sizes = prepare_lookup_table(
        filters.filter(F.col("first_word") == 0).select(key, "word_count")
    )
    words = filters.select(
        key, "first_word", F.posexplode("words").alias("place", "word")
    ).select(key, (F.col("first_word") + F.col("place")).alias("word_no"), "word")
    return (
        df.join(sizes, key)
        .withColumn("word_no", _word_index(value_col))
        .join(words, [key, "word_no"])
        .filter(F.col("word").bitwiseAND(_bit_mask(value_col)) == _bit_mask(value_col))
        .select(df.columns)
    )


def make_bloom_prefilter(
    members: DataFrame, value_col: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps rows whose ``value_col`` may be in ``members``.

    The filter is broadcast to avoid shuffling the rows, so its size is capped. Beyond the cap,
    the normally low false positive rate rises, but there are still no false negatives.
    """
    word_count = F.lit(min(members.count() // VALUES_PER_WORD + 1, MAX_BROADCAST_ROWS))

    def with_word_index(df: DataFrame) -> DataFrame:
        return df.withColumn("word_count", word_count).withColumn(
            "word_no", _word_index(value_col)
        )

    words = (
        with_word_index(members)
        .groupBy("word_no")
        .agg(F.bit_or(_bit_mask(value_col)).alias("word"))
    )

    def apply_prefilter(df: DataFrame) -> DataFrame:
        matches = F.col("word").bitwiseAND(_bit_mask(value_col)) == _bit_mask(value_col)
        return (
            with_word_index(df)
            .join(F.broadcast(words), "word_no")
            .filter(matches)
            .select(df.columns)
        )

    return apply_prefilter
