"""Skew-resistant joins and row replication that distribute a hot key across many tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwarden.session import get_shuffle_partitions

# Salt buckets are hash-partitioned, so an even distribution needs several per partition.
SALT_BUCKETS_PER_PARTITION = 16
COPIES_PER_CHUNK = 10_000


def reset_output_partitioning(df: DataFrame) -> DataFrame:
    """Return the same rows with their partitioning hidden from the query planner.

    Use this between an aggregation and a join on potentially skewed keys. Spark splits skewed
    join partitions only if the join shares no shuffle with the preceding or following operator,
    and it shares one whenever it knows the rows are already partitioned as required.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def replicate_rows(
    df: DataFrame, count_col: str, lot_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times (must be positive), in chunks spread across tasks."""
    chunk_offsets = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(lot_size))
    chunks_df = df.withColumn("made", F.explode(chunk_offsets))
    num_copies = F.least(F.col(count_col) - F.col("made"), F.lit(lot_size))
    return (
        chunks_df.repartition(
            get_shuffle_partitions(df.sparkSession), *chunks_df.columns
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), num_copies)))
        .drop(count_col, "made", "copy")
    )


def with_salted_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    agg_fn: Callable[[Column | str], Column],
    value_col: Column | str,
    *,
    salt_by: Column | str,
) -> DataFrame:
    """Add the per-group ``sum``, ``min`` or ``max`` of ``value_col`` as ``output_col``.

    Groups are split into salt buckets by the hash of ``salt_by``. Only the partial aggregates are
    combined in one task, and the total is joined back on the salted key. Keys must not be null.
    """
    num_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(num_buckets)))
    totals_df = (
        salted_df.groupBy(*keys, "salt")
        .agg(agg_fn(value_col).alias(output_col))
        .withColumn(output_col, agg_fn(output_col).over(Window.partitionBy(*keys)))
    )
    return salted_df.join(totals_df, [*keys, "salt"]).drop("salt")
