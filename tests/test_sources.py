"""Sources other than JSON lines: paginated API pages."""

from __future__ import annotations

from tests.compare import assert_same_rows
from tallyforge.plans.customers import api_page_flatten
from tallyforge.sources.api_pages import FLATTENED_PAGES_SQL, flatten_pages


def test_api_pages_match_reference_sql(spark, duck, data_dir):
    assert_same_rows(api_page_flatten(spark, data_dir), duck.execute(FLATTENED_PAGES_SQL).fetchall())


def test_feed_stops_at_first_empty_or_missing_page(spark):
    # Made-up pages for the test: feed a ends at empty page 3 (page 4 is stale),
    # feed b at missing page 2, feed c lacks page 1, feed d repeats page 1.
    rows = [
        ("a", 1, '{"page": 1, "data": [{"customer_id": "c1"}, {"customer_id": "c2", "loyalty_tier": "x"}]}'),
        ("a", 2, '{"page": 2, "data": [{"customer_id": "c3", "email": null}]}'),
        ("a", 3, '{"page": 3, "data": []}'),
        ("a", 4, '{"page": 4, "data": [{"customer_id": "stale"}]}'),
        ("b", 1, '{"page": 1, "data": [{"customer_id": "b1"}]}'),
        ("b", 3, '{"page": 3, "data": [{"customer_id": "b3"}]}'),
        ("c", 2, '{"page": 2, "data": [{"customer_id": "c-late"}]}'),
        ("d", 1, '{"page": 1, "data": [{"customer_id": "d1"}]}'),
        ("d", 1, '{"page": 1, "data": [{"customer_id": "d1"}]}'),
        ("d", 2, '{"page": 2, "has_more": false}'),
    ]
    pages = spark.createDataFrame(rows, "feed string, page int, body string")
    got = sorted((r.feed, r.page, r.position, r.customer_id) for r in flatten_pages(pages).collect())
    assert got == [("a", 1, 0, "c1"), ("a", 1, 1, "c2"), ("a", 2, 0, "c3"), ("b", 1, 0, "b1"), ("d", 1, 0, "d1")]
