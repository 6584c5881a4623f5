"""Catalogue, account and change jobs against their reference SQL at sf0.01."""

import pytest

from routewise.jobs import accounts, accounts_sql as AQ, catalog, catalog_sql as CQ, changes, warehouse
from tests.oracle import assert_same

CASES = [
    (catalog.popular_routes, CQ.POPULAR_ROUTES_SQL, True),
    (catalog.route_leaderboard, CQ.ROUTE_LEADERBOARD_SQL, True),
    (catalog.locations, CQ.LOCATIONS_SQL, True),
    (catalog.route_slugs, CQ.ROUTE_SLUGS_SQL, False),
    (catalog.canonical_route_ids, CQ.CANONICAL_ROUTE_IDS_SQL, False),
    (catalog.routes_by_id, CQ.ROUTES_BY_ID_SQL, False),
    (catalog.search_routes, CQ.SEARCH_ROUTES_SQL, True),
    (catalog.route_search_counts, CQ.ROUTE_SEARCH_COUNTS_SQL, False),
    (accounts.user_activity, AQ.USER_ACTIVITY_SQL, True),
    (accounts.search_users, AQ.SEARCH_USERS_SQL, True),
    (accounts.comments_feed, AQ.COMMENTS_FEED_SQL, True),
    (accounts.route_comments, AQ.ROUTE_COMMENTS_SQL, False),
    (accounts.users_with_saves, AQ.USERS_WITH_SAVES_SQL, False),
    (accounts.is_route_saved, AQ.IS_ROUTE_SAVED_SQL, False),
    (accounts.eligible_actions, AQ.ELIGIBLE_ACTIONS_SQL, False),
    (accounts.user_profiles, AQ.USER_PROFILES_SQL, False),
    (accounts.recent_searches, AQ.RECENT_SEARCHES_SQL, False),
    (accounts.recent_saves, AQ.RECENT_SAVES_SQL, False),
    (accounts.site_stats, AQ.SITE_STATS_SQL, False),
    (accounts.activity_recency, AQ.ACTIVITY_RECENCY_SQL, False),
    (changes.delete_history, AQ.DELETE_HISTORY_SQL, False),
    (changes.remove_saves, AQ.REMOVE_SAVES_SQL, False),
    (changes.delete_comments, AQ.DELETE_COMMENTS_SQL, False),
    (warehouse.extract_searches, AQ.EXTRACT_SEARCHES_SQL, False),
    (warehouse.extract_saves, AQ.EXTRACT_SAVES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf001, job, sql, ordered):
    assert_same(job(spark, sf001), sql, sf001, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd, job, sql, ordered):
    assert_same(job(spark, odd), sql, odd, ordered=ordered)
