"""Landed pages of a paginated JSON API, flattened into records.

A feed is read from page 1 upward and ends before the first page number
that is missing or whose body holds no ``data`` (absent or empty). Stale
pages after that end are ignored even if they hold data. The end of every
feed is found with set operations (an anti join for gaps, a min over empty
pages), never by walking pages one at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields of one customer record in a page's ``data`` array; other fields are ignored.
RECORD_FIELDS = ["customer_id", "full_name", "segment", "country_code", "email", "record_id"]

PAGE_SCHEMA = "struct<data: array<struct<" + ", ".join(f"{f}: string" for f in RECORD_FIELDS) + ">>>"


def feed_ends(pages: DataFrame) -> DataFrame:
    """Per feed, the first page number that is not read (all pages before it are kept)."""
    present = pages.select("feed", "page").distinct()
    after_present = present.select("feed", (F.col("page") + F.lit(1)).alias("page"))
    gaps = after_present.join(present, ["feed", "page"], "left_anti").groupBy("feed").agg(F.min("page").alias("gap"))
    starts = present.groupBy("feed").agg(F.min("page").alias("first"))
    data = F.from_json(F.col("body"), PAGE_SCHEMA)["data"]
    empty = pages.where(data.isNull() | (F.size(data) == F.lit(0))).groupBy("feed").agg(F.min("page").alias("empty"))
    return (
        starts.join(gaps, "feed", "left")
        .join(empty, "feed", "left")
        .select(
            "feed",
            F.least(
                F.when(F.col("first") > F.lit(1), F.lit(1)).otherwise(F.col("gap")),
                F.coalesce(F.col("empty"), F.col("gap")),
            ).alias("end_page"),
        )
    )


def flatten_pages(pages: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """One row per element of ``data`` on the kept pages: feed, page, position, record fields and the ``carried`` page columns."""
    unique = pages.where(F.col("page") >= F.lit(1)).dropDuplicates(["feed", "page"])
    kept = unique.join(feed_ends(unique), "feed").where(F.col("page") < F.col("end_page"))
    data = F.from_json(F.col("body"), PAGE_SCHEMA)["data"]
    return kept.select("feed", "page", *carried, F.posexplode(data).alias("position", "record")).select(
        "feed", "page", F.col("position").cast("int").alias("position"), *[F.col(f"record.{f}").alias(f) for f in RECORD_FIELDS], *carried
    )


# Reference SQL (DuckDB dialect) for the page flattening, used by the tests.
FLATTENED_PAGES_SQL = """
WITH p AS (
  SELECT feed, page, any_value(body) AS body FROM api_pages WHERE page >= 1 GROUP BY feed, page
), j AS (
  SELECT feed, page,
    CASE WHEN json_valid(body) AND json_type(json_extract(body, '$.data')) = 'ARRAY'
         THEN json_extract(body, '$.data') END AS data
  FROM p
), e AS (
  SELECT feed, min(page) AS empty FROM j WHERE data IS NULL OR json_array_length(data) = 0 GROUP BY feed
), g AS (
  SELECT a.feed, min(a.page + 1) AS gap FROM j a
  WHERE NOT EXISTS (SELECT 1 FROM j b WHERE b.feed = a.feed AND b.page = a.page + 1) GROUP BY a.feed
), s AS (
  SELECT feed, min(page) AS first FROM j GROUP BY feed
), ends AS (
  SELECT s.feed, least(CASE WHEN s.first > 1 THEN 1 ELSE g.gap END, coalesce(e.empty, g.gap)) AS end_page
  FROM s JOIN g ON s.feed = g.feed LEFT JOIN e ON s.feed = e.feed
), kept AS (
  SELECT j.feed, j.page, j.data FROM j JOIN ends ON j.feed = ends.feed WHERE j.page < ends.end_page
), items AS (
  SELECT feed, page, CAST(i - 1 AS INTEGER) AS position, json_extract(data, '$[' || (i - 1) || ']') AS rec
  FROM kept, range(1, CAST(json_array_length(data) AS BIGINT) + 1) t(i)
)
SELECT feed, page, position,
  json_extract_string(rec, '$.customer_id') AS customer_id, json_extract_string(rec, '$.full_name') AS full_name,
  json_extract_string(rec, '$.segment') AS segment, json_extract_string(rec, '$.country_code') AS country_code,
  json_extract_string(rec, '$.email') AS email, json_extract_string(rec, '$.record_id') AS record_id
FROM items
"""
