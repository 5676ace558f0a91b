"""Pair generation, intended only for reports that output one row per pair.

Each group is split into chunks of bounded size. Chunk pairs are repartitioned across the cluster
before being exploded, so the pairs of one large group are distributed over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwarden.functions.times import int_div
from clickwarden.operators.salting import with_salted_aggregate
from clickwarden.session import materialize, get_shuffle_partitions

CHUNK_SIZE = 500


def chunk_group_members(
    df: DataFrame, group_col: str, member_col: str, lot_size: int = CHUNK_SIZE
) -> DataFrame:
    """Split each group's distinct members into ``lot`` arrays of about ``lot_size``, one per row."""
    sized_df = with_salted_aggregate(
        df, [group_col], "size", F.sum, F.lit(1), salt_by=member_col
    )
    chunk_id = F.pmod(F.xxhash64(member_col), int_div(F.col("size"), lot_size) + 1)
    chunk_members = F.collect_list(
        F.struct(member_col, *df.drop(group_col, member_col).columns)
    )
    chunks_df = sized_df.groupBy(group_col, chunk_id).agg(
        F.sort_array(chunk_members).alias("lot")
    )
    return materialize(chunks_df.select(group_col, "lot"))


def explode_chunk_pairs(chunk_pairs_df: DataFrame) -> DataFrame:
    """Explode each row's chunks ``a`` and ``b`` into the Cartesian product of their members."""
    num_partitions = get_shuffle_partitions(chunk_pairs_df.sparkSession)
    repartitioned_df = chunk_pairs_df.repartition(
        num_partitions, F.col("a")[0], F.col("b")[0]
    )
    return repartitioned_df.withColumn("a", F.explode("a")).withColumn(
        "b", F.explode("b")
    )


def generate_group_pairs(
    df: DataFrame, group_col: str, member_col: str, lot_size: int = CHUNK_SIZE
) -> DataFrame:
    """Pair rows within each group as structs ``a`` and ``b``, with ``a <= b`` on ``member_col``."""
    chunks_df = chunk_group_members(df, group_col, member_col, lot_size)
    chunk_pairs_df = chunks_df.toDF(group_col, "a").join(
        chunks_df.toDF(group_col, "b"), group_col
    )
    return explode_chunk_pairs(chunk_pairs_df).filter(
        F.col(f"a.{member_col}") <= F.col(f"b.{member_col}")
    )
