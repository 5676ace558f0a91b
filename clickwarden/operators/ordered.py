"""Skew-resistant per-key calculations ordered by an integer column, the *axis*.

A plain ``Window.partitionBy(key)`` would sort all rows of a hot key in one task. These operators
split the axis, usually time, into blocks and share only the necessary data between blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwarden.functions.times import floor_to, int_div


def with_block_overlap(df: DataFrame, axis: str, width: int, reach: int) -> DataFrame:
    """Assign rows to a ``block``, copying those within ``reach`` of its end into the next block.

    A window partitioned by key and block can then look back up to ``reach`` from each row.
    ``block`` holds the block's start. Remove the copies afterwards with :func:`drop_block_overlap`.
    """
    if reach > width:
        raise ValueError("reach must not exceed the width of a block")
    current_block = floor_to(F.col(axis), width)
    overlap_block = floor_to(F.col(axis) + reach, width)
    blocks = F.when(current_block == overlap_block, F.array(current_block)).otherwise(
        F.array(current_block, overlap_block)
    )
    return df.withColumn("block", F.explode(blocks))


def drop_block_overlap(df: DataFrame, axis: str) -> DataFrame:
    """Drop the copied rows and the ``block`` column added by :func:`with_block_overlap`."""
    return df.filter(F.col(axis) >= F.col("block")).drop("block")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    axis: str,
    block_widths: Sequence[int],
    *,
    sums: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
    inclusive: bool = True,
    then_by: Sequence[str] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Add running sums and maxima per key, ordered by ``axis``.

    Each block of ``block_widths[0]`` is scanned independently, seeded with an extra row holding
    the totals of all preceding blocks. Those totals are computed recursively using the remaining,
    larger widths.

    If ``inclusive`` is false, the current row and its ties are excluded. ``then_by`` breaks ties
    to give every row a unique position. If ``df`` is an aggregate, pass its input as ``source``:
    block totals are then computed from it, which avoids running the aggregation twice.
    """
    sums, maxima = sums or {}, maxima or {}
    input_cols = {
        name: F.col(v) if isinstance(v, str) else v
        for name, v in {**sums, **maxima}.items()
    }
    partition_cols = list(keys)
    if block_widths:
        partition_cols.append(block_col := f"{axis}_block")
        input_cols[block_col] = floor_to(F.col(axis), block_widths[0])

    input_df = df.withColumns(input_cols)
    if block_widths:
        block_aggs = [F.sum(name).alias(name) for name in sums]
        block_aggs += [F.max(name).alias(name) for name in maxima]
        grouped_blocks = (
            input_df if source is None else source.withColumns(input_cols)
        ).groupBy(partition_cols)
        preceding_totals_df = with_running_aggregates(
            grouped_blocks.agg(*block_aggs),
            keys,
            block_col,
            block_widths[1:],
            sums={name: name for name in sums},
            maxima={name: name for name in maxima},
            inclusive=False,
        )
        input_df = input_df.unionByName(preceding_totals_df, allowMissingColumns=True)

    window_spec = Window.partitionBy(partition_cols).orderBy(axis, *then_by)
    frame_between = window_spec.rowsBetween if then_by else window_spec.rangeBetween
    frame = frame_between(Window.unboundedPreceding, 0 if inclusive else -1)
    running_aggs = {name: F.zeroifnull(F.sum(name).over(frame)) for name in sums}
    running_aggs |= {name: F.max(name).over(frame) for name in maxima}
    return (
        input_df.withColumns(running_aggs)
        .filter(F.col(axis).isNotNull())
        .drop(f"{axis}_block")
    )


def with_island(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
) -> DataFrame:
    """Group intervals at most ``max_gap`` apart into islands and add their start as ``island``.

    A key's intervals ``start_col``..``end_col`` are disjoint and processed in one task. They must
    be pre-aggregated so their number does not grow with traffic, e.g. one row per ten minutes.
    """
    window_spec = Window.partitionBy(*keys).orderBy(start_col)
    is_within_gap = F.col(start_col) - F.lag(end_col).over(window_spec) <= max_gap
    island_start = F.when(is_within_gap, None).otherwise(F.col(start_col))
    return intervals_df.withColumn("island", island_start).withColumn(
        "island", F.max("island").over(window_spec)
    )


def exact_quantile(value_col: str, per_mille: int | Column) -> Column:
    """Return an aggregate for the value at the 1-based rank ``ceil(total * per_mille / 1000)``.

    Expects a histogram where ``upto`` is the cumulative count ordered by ``value_col`` and
    ``total`` is the count of the whole group.
    """
    rank = int_div(F.col("total") * per_mille + 999, 1000)
    return F.min(F.when(F.col("upto") >= rank, F.col(value_col)))
