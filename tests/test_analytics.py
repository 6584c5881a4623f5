"""Analytics jobs against their reference SQL at sf0.01."""

import pytest

from routewise.jobs import analytics as A
from routewise.jobs import analytics_sql as Q
from tests.oracle import assert_same

CASES = [
    ("star_join", Q.STAR_JOIN_SQL, False),
    ("filter_usage", Q.FILTER_USAGE_SQL, False),
    ("search_summary", Q.SEARCH_SUMMARY_SQL, False),
    ("most_searched", Q.MOST_SEARCHED_SQL, True),
    ("most_saved", Q.MOST_SAVED_SQL, True),
    ("top_destinations", Q.TOP_DESTINATIONS_SQL, True),
    ("search_trend", Q.SEARCH_TREND_SQL, True),
    ("usage_rollup", Q.USAGE_ROLLUP_SQL, False),
    ("drilldown_months", Q.DRILLDOWN_MONTHS_SQL, True),
    ("drilldown_days", Q.DRILLDOWN_DAYS_SQL, True),
    ("drilldown_routes", Q.DRILLDOWN_ROUTES_SQL, False),
    ("drilldown", Q.DRILLDOWN_SQL, False),
    ("route_usage_report", Q.ROUTE_USAGE_REPORT_SQL, True),
    ("route_popularity", Q.ROUTE_POPULARITY_SQL, True),
    ("refresh_facts", Q.REFRESH_WAREHOUSE_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf001, name, sql, ordered):
    assert_same(getattr(A, name)(spark, sf001), sql, sf001, ordered=ordered)
