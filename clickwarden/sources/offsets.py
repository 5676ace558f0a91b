"""Committed offset tracking for consumer groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwarden.session import prepare_lookup_table
from clickwarden.sources.captures import SCHEMAS
from clickwarden.sources.tables import VersionedTable


def _latest(commits: DataFrame) -> DataFrame:
    latest = F.max(F.struct("committed_at", "next_offset")).alias("latest")
    keys = "consumer_group", "partition_no"
    return commits.groupBy(*keys).agg(latest).select(*keys, "latest.*")


class ConsumerGroup:
    """A consumer group's offsets, from the table at ``path`` plus any ``inherited`` commits."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        path: str,
        inherited: DataFrame | None = None,
    ) -> None:
        self.name = name
        self._spark = spark
        self._inherited = inherited
        self._table = VersionedTable(
            spark, path, SCHEMAS["offset_commits"], combine=_latest
        )

    def positions(self) -> DataFrame:
        """Return each partition's latest commit, breaking ties by the highest ``next_offset``."""
        commits = self._table.stored()
        if self._inherited is not None:
            commits = commits.unionByName(self._inherited)
        return _latest(commits.filter(F.col("consumer_group") == self.name)).drop(
            "consumer_group"
        )

    def next_offsets(self) -> dict[int, int]:
        """Return the next offset to read for each partition that has a commit."""
        return dict(self.positions().select("partition_no", "next_offset").collect())

    def unread_ranges(self, messages_df: DataFrame) -> DataFrame:
        """Snapshot each partition's unread offset range, ``[start_offset, end_offset)``.

        A partition without a commit starts at its end offset.
        """
        end_offsets_df = messages_df.groupBy("partition_no").agg(
            (F.max("msg_offset") + 1).alias("end_offset")
        )
        start_offset = F.coalesce("next_offset", "end_offset").alias("start_offset")
        ranges_df = end_offsets_df.join(self.positions(), "partition_no", "left")
        return prepare_lookup_table(
            ranges_df.select("partition_no", start_offset, "end_offset", "committed_at")
        )

    def commit(self, ranges_df: DataFrame) -> None:
        """Commit past the ranges, with timestamps that supersede even future-dated commits."""
        min_committed_at = F.timestamp_micros(F.unix_micros("committed_at") + 1)
        commit_columns = {
            "next_offset": F.greatest("start_offset", "end_offset"),
            "committed_at": F.greatest(F.current_timestamp(), min_committed_at),
        }
        self._save(ranges_df.withColumns(commit_columns))

    def commit_offsets(self, next_offsets: Mapping[int, int]) -> None:
        """Commit the next offset to read for each of the given partitions."""
        pairs = F.array(*(F.struct(*map(F.lit, pair)) for pair in next_offsets.items()))
        offset_rows = F.inline(
            pairs.cast("array<struct<partition_no: long, next_offset: long>>")
        )
        committed_at = F.current_timestamp().alias("committed_at")
        self._save(
            self._spark.range(1, numPartitions=1).select(offset_rows, committed_at)
        )

    def _save(self, commits: DataFrame) -> None:
        self._table.append(commits.withColumn("consumer_group", F.lit(self.name)))


def filter_by_offset_ranges(messages_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return the messages within the offset ranges from :meth:`ConsumerGroup.unread_ranges`."""
    is_in_range = F.col("msg_offset").between(
        F.col("start_offset"), F.col("end_offset") - 1
    )
    return (
        messages_df.join(ranges_df, "partition_no")
        .filter(is_in_range)
        .select(messages_df.columns)
    )
