"""Tests that approximate results stay within their stated error bounds."""

from collections import defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from clickwarden.plans import sketches
from clickwarden.plans.common_sql import COUNTED_CTE, SERVED_CTE, utc, windows
from clickwarden.plans.deny_list import approx_deny_filter
from tests.support.tables import index_rows_by_key, run_sql, copy_tables_with_overrides

HOUR, DAY = (f"date_trunc('{unit}', {utc('arrived_at')})" for unit in ("hour", "day"))


def assert_counts_close(estimated: dict, exact: dict) -> None:
    """Assert that event counts match exactly and distinct IP estimates are within tolerance."""
    assert estimated.keys() == exact.keys()
    for key, (event_count, ip_count) in exact.items():
        assert estimated[key][0] == event_count, key
        assert abs(estimated[key][1] - ip_count) <= max(2, 0.05 * ip_count), key


def test_approx_site_visitors(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""WITH {SERVED_CTE}
        SELECT site, grain,
               CASE grain WHEN 'hour' THEN {HOUR} WHEN 'day' THEN {DAY} END AS period_start,
               count(*), count(DISTINCT ip)
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM served WHERE ip IS NOT NULL)
        GROUP BY ALL""",
    )
    estimated = sketches.approx_site_visitors(spark, data_dir).toArrow()
    assert_counts_close(index_rows_by_key(estimated, 3), index_rows_by_key(exact, 3))


def test_approx_tracked_ips(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""WITH {COUNTED_CTE}, {windows("counted")}
        SELECT tick_s, sum(cnt)::BIGINT, count(*) FROM windows GROUP BY tick_s""",
    )
    estimated = sketches.approx_tracked_ips(spark, data_dir).toArrow()
    assert_counts_close(index_rows_by_key(estimated, 1), index_rows_by_key(exact, 1))


def assert_heavy_hitters_found(spark, data_dir: str) -> None:
    exact = run_sql(
        data_dir,
        f"""SELECT hour, ip, sum(events) OVER (PARTITION BY hour)::BIGINT, events
        FROM (SELECT {HOUR} AS hour, ip, count(*) AS events
              FROM site_events WHERE ip IS NOT NULL GROUP BY ALL)""",
    )
    exact, estimated = index_rows_by_key(exact, 2), index_rows_by_key(
        sketches.approx_heavy_ips(spark, data_dir).toArrow(), 2
    )
    assert estimated.keys() >= {
        key for key, (total, ip_events) in exact.items() if ip_events * 100 >= total
    }
    for key, (hour_events, estimate) in estimated.items():
        total, ip_events = exact[key]
        assert hour_events == total
        assert ip_events * 200 >= total >= abs(estimate - ip_events) * 200


def test_approx_heavy_ips(spark, data_dir):
    assert_heavy_hitters_found(spark, data_dir)


def test_approx_window_quantiles(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""WITH {COUNTED_CTE}, {windows("counted")}
        SELECT make_timestamp(tick_s * 1000000)::DATE, list(cnt ORDER BY cnt)
        FROM windows GROUP BY ALL""",
    )
    expected = {
        (day, per_mille): (len(counts), counts[(len(counts) * per_mille - 1) // 1000])
        for (day,), (counts,) in index_rows_by_key(exact, 1).items()
        for per_mille in (500, 900, 990, 999)
    }
    assert (
        index_rows_by_key(
            sketches.approx_window_quantiles(spark, data_dir).toArrow(), 2
        )
        == expected
    )


def assert_overlaps_close(spark, data_dir: str) -> None:
    ips_by_site = defaultdict(set)
    visits_sql = (
        f"WITH {SERVED_CTE} SELECT DISTINCT site, ip FROM served WHERE ip IS NOT NULL"
    )
    for site, ip in index_rows_by_key(run_sql(data_dir, visits_sql), 2):
        ips_by_site[site].add(ip)
    estimated = index_rows_by_key(
        sketches.approx_site_overlap(spark, data_dir).toArrow(), 2
    )
    assert estimated.keys() == set(combinations(sorted(ips_by_site), 2))
    for (a, b), (union, intersection) in estimated.items():
        exact_union = len(ips_by_site[a] | ips_by_site[b])
        tolerance = max(2, 0.05 * exact_union)
        assert abs(union - exact_union) <= tolerance
        assert abs(intersection - len(ips_by_site[a] & ips_by_site[b])) <= tolerance
        assert 0 <= intersection <= union


def test_approx_site_overlap(spark, data_dir):
    assert_overlaps_close(spark, data_dir)


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(
    spark, empty_dir, tmp_path
):
    events_sql = """
    SELECT CASE WHEN n % 100 = 0 THEN 'heavy' WHEN n % 201 = 1 THEN 'nearly heavy'
                ELSE (n % 200001)::VARCHAR END AS ip,
           'click' AS event_type, make_timestamp(n) AS event_time, (n % 2)::VARCHAR AS url,
           event_time AS arrived_at
    FROM range(300000) numbers(n)"""
    sites_sql = "SELECT unnest(['0', '1']) AS site"
    data_dir = copy_tables_with_overrides(
        empty_dir, tmp_path / "crowd", site_events=events_sql, site_list=sites_sql
    )
    assert_heavy_hitters_found(spark, data_dir)
    assert_overlaps_close(spark, data_dir)

    visitors = sketches.approx_site_visitors(spark, data_dir, out=str(tmp_path))
    sql = "SELECT url, count(*), count(DISTINCT ip) FROM site_events GROUP BY url"
    site_totals = visitors.filter("grain = 'all'").drop("grain", "period_start")
    assert_counts_close(
        index_rows_by_key(site_totals.toArrow(), 1),
        index_rows_by_key(run_sql(data_dir, sql), 1),
    )
    stored_sketches = spark.read.parquet(str(tmp_path / "visitor_sketches" / "data"))
    assert all(len(row.sketch) < 17_000 for row in stored_sketches.collect())


def test_approx_deny_filter(spark, data_dir, tmp_path):
    listed = f"SELECT DISTINCT {utc('registered_at')}::DATE, ip FROM registry_entries"
    visits = f"SELECT {DAY}::DATE, ip, count(*) FROM site_events WHERE ip IS NOT NULL GROUP BY ALL"
    listed, visits = (
        index_rows_by_key(run_sql(data_dir, sql), 2) for sql in (listed, visits)
    )
    matches = index_rows_by_key(
        approx_deny_filter(spark, data_dir, out=str(tmp_path)).toArrow(), 2
    )
    assert matches.items() <= visits.items()
    assert matches.keys() >= visits.keys() & listed.keys()
    assert (
        len(matches.keys() - listed.keys())
        <= 0.02 * len(visits.keys() - listed.keys()) + 5
    )

    stored_filters = spark.read.parquet(str(tmp_path / "filters" / "data"))
    for day, num_words in (
        stored_filters.groupBy("listed_day").agg(F.sum(F.size("words"))).collect()
    ):
        assert (
            8 * num_words <= 3 * sum(listed_day == day for listed_day, _ in listed) + 8
        )
