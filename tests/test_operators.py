"""Compare operators with brute-force results, using low limits to exercise the hot-key paths."""

from collections import Counter
from itertools import combinations_with_replacement
from random import Random

import pytest
from pyspark.sql import functions as F

from clickwarden.operators import bloom, graphs, spacing
from clickwarden.operators.graphs import connected_components, find_nearest_sources
from clickwarden.operators.ordered import with_block_overlap, with_running_aggregates
from clickwarden.operators.pairs import generate_group_pairs
from clickwarden.operators.salting import replicate_rows, with_salted_aggregate
from clickwarden.operators.spacing import throttle_by_min_gap
from tests.support.tables import rows_of


@pytest.fixture(scope="module")
def points():
    """Return (key, position, value) rows with one hot key and positive and negative positions."""
    rng = Random(3)
    keys = ["hot"] * 6 + ["a", "b", ""]
    return [(rng.choice(keys), rng.randint(-300, 300), n % 7) for n in range(400)]


@pytest.fixture(scope="module")
def table(spark, points):
    return spark.createDataFrame(points, "key string, at long, value long")


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_carry_across_blocks(table, points, inclusive):
    expected = []
    for key, at, value in points:
        preceding = [
            v for k, position, v in points if k == key and position < at + inclusive
        ]
        expected.append((key, at, value, sum(preceding), max(preceding, default=None)))
    aggregates = {"sums": {"total": "value"}, "maxima": {"most": "value"}}
    result_df = with_running_aggregates(
        table, ["key"], "at", [7, 49], **aggregates, inclusive=inclusive
    )
    assert result_df.columns == [*table.columns, "total", "most"]
    assert Counter(rows_of(result_df)) == Counter(expected)


def test_block_overlap_rejects_reach_greater_than_width(table):
    with pytest.raises(ValueError, match="reach"):
        with_block_overlap(table, "at", width=10, reach=11)


def test_salted_aggregate_returns_full_group_totals(table, points):
    expected = [
        (*point, sum(v for k, _, v in points if k == point[0])) for point in points
    ]
    totals_df = with_salted_aggregate(
        table, ["key"], "total", F.sum, "value", salt_by="at"
    )
    assert rows_of(totals_df) == sorted(expected)


def test_replicates_rows_across_chunks(table, points):
    expected = [(key, at) for key, at, value in points for _ in range(value)]
    assert rows_of(
        replicate_rows(table.filter("value > 0"), "value", lot_size=3)
    ) == sorted(expected)


@pytest.mark.parametrize("max_folded_rows", [1000, 100], ids=["folded", "doubled"])
def test_throttle_enforces_min_gap(table, points, monkeypatch, max_folded_rows):
    monkeypatch.setattr(spacing, "_LOT_ROWS", 50)
    expected, next_allowed_at = Counter(), {}
    for key, at, _ in sorted(points):
        if at >= next_allowed_at.get(key, at):
            expected[key or None, at] += 1
            next_allowed_at[key] = at + 40
    nullable_key_df = table.withColumn("key", F.nullif("key", F.lit("")))
    throttled_df = throttle_by_min_gap(
        nullable_key_df, ["key"], "at", 40, max_folded_rows
    )
    assert Counter(rows_of(throttled_df)) == expected


def test_group_pairs_are_generated_exactly_once(spark):
    members_df = spark.createDataFrame(
        [(n % 2, n) for n in range(40)], "team int, member int"
    )
    pairs_df = generate_group_pairs(members_df, "team", "member", lot_size=3)
    expected = [
        (a, b) for a, b in combinations_with_replacement(range(40), 2) if a % 2 == b % 2
    ]
    assert rows_of(pairs_df.select("a.member", "b.member").toDF("a", "b")) == expected


@pytest.fixture(scope="module")
def cliques():
    """Return a graph containing a chain with unsorted names, a large clique and an isolated pair."""
    names = [f"n{node_id:03d}" for node_id in Random(5).sample(range(1000), 60)]
    return [names[i : i + 2] for i in range(16)] + [
        names[20:55],
        names[54:57],
        names[58:],
    ]


@pytest.fixture(scope="module")
def memberships(spark, cliques):
    rows = [
        (node, str(clique_id))
        for clique_id, clique in enumerate(cliques)
        for node in clique
    ]
    return spark.createDataFrame(rows, "node string, clique string")


def compute_hop_distances(source: str, cliques: list[list[str]]) -> dict[str, int]:
    hops = {source: 0}
    for distance in range(len(cliques)):
        for clique in [
            clique for clique in cliques if distance in map(hops.get, clique)
        ]:
            hops = dict.fromkeys(clique, distance + 1) | hops
    return hops


def test_components_are_labeled_by_smallest_node(memberships, cliques):
    nodes = sorted({node for clique in cliques for node in clique})
    expected = [(node, min(compute_hop_distances(node, cliques))) for node in nodes]
    assert rows_of(connected_components(memberships)) == expected


def test_finds_nearest_sources_in_large_and_small_components(
    spark, memberships, cliques
):
    sources = [
        cliques[2][0],
        cliques[8][0],
        cliques[14][0],
        cliques[16][3],
        cliques[-1][0],
    ]
    expected = {}
    for source in sources:
        for node, hops in compute_hop_distances(source, cliques).items():
            expected[node] = min(expected.get(node, (hops, source)), (hops, source))
    sources_df = spark.createDataFrame(
        [(source,) for source in [*sources, "absent"]], "node string"
    )
    result_df = find_nearest_sources(memberships, sources_df, max_searched=10)
    assert rows_of(result_df) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )


def test_bfs_materializes_only_the_frontier(spark, monkeypatch):
    rows = [
        (f"n{edge_id + offset}", edge_id) for edge_id in range(5) for offset in (0, 1)
    ]
    chain_df = spark.createDataFrame(rows, "node string, clique int")
    row_counts = []
    original_materialize = graphs.materialize

    def materialize_spy(df):
        row_counts.append((df := original_materialize(df)).count())
        return df

    monkeypatch.setattr(graphs, "materialize", materialize_spy)
    result_df = graphs._bfs_by_joins(
        chain_df.withColumn("source", F.col("node") == "n0")
    )
    assert rows_of(result_df) == [(f"n{hops}", hops, "n0") for hops in range(6)]
    assert row_counts == [1] * 11 + [0, 0]


def test_multi_page_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(40_000).select(F.lit(1).alias("day"), "id")
    filters_df = bloom.build_bloom_filters(values_df.filter("id < 5000"), "day", "id")
    matched_ids = [
        row.id
        for row in bloom.apply_bloom_filters(
            values_df, filters_df, "day", "id"
        ).collect()
    ]
    assert filters_df.count() > 1
    assert sorted(matched_ids)[:5000] == list(range(5000))
    assert len(matched_ids) - 5000 < 0.01 * 35_000
