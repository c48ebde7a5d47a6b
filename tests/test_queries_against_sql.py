"""Tests that each query expressible in SQL matches its reference SQL run in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ridegauge.queries.catalog import get_all_queries
from tests.compare import assert_matches_sql

QUERIES = get_all_queries()


@pytest.fixture(scope="class")
def comparisons(request, spark, rough_tables) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons concurrently, since a single query on so little data leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(assert_matches_sql, QUERIES[name], spark, rough_tables)
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [
        "service_date_frequency",
        "feed_health",
        "hourly_drift_rollup",
        "route_punctuality",
    ],
)
def test_results_do_not_depend_on_time_zone_or_ansi_mode(
    spark, small_tables, setting, name
):
    setting("spark.sql.session.timeZone", "Pacific/Marquesas")
    setting("spark.sql.ansi.enabled", "false")
    assert_matches_sql(QUERIES[name], spark, small_tables)
