"""Expected-result SQL (DuckDB dialect) for the crawl-feed jobs, over a ``page_crawls`` view."""

FEED = """
WITH fetches AS (
  SELECT DISTINCT crawl_id, page_id, crawled_at, received_at, status, outlinks FROM page_crawls
), flagged AS (
  SELECT *,
    CASE WHEN crawled_at IS NULL THEN 'null_crawled_at'
         WHEN status = 200 AND list_bool_or(list_transform(regexp_extract_all(coalesce(outlinks, ''), '\\S+'),
              lambda t: NOT regexp_full_match(t, '[+-]?[0-9]+') OR TRY_CAST(t AS BIGINT) IS NULL))
         THEN 'bad_outlinks' END AS reason
  FROM fetches
), accepted AS (
  SELECT * FROM flagged WHERE reason IS NULL AND status IN (200, 404, 410)
)
"""


def _merged(where: str = "TRUE") -> str:
    return FEED + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY crawled_at DESC, crawl_id DESC) AS k
  FROM accepted WHERE {where})
SELECT page_id,
       list_transform(regexp_extract_all(coalesce(outlinks, ''), '\\S+'), lambda t: CAST(t AS BIGINT)) AS outlinks,
       crawled_at AT TIME ZONE 'UTC' AS crawled_at, crawl_id
FROM ranked WHERE k = 1 AND status = 200
"""


MERGE_PAGE_CRAWLS_SQL = _merged()
CRAWL_GRAPH_AS_OF_SQL = _merged("crawled_at <= TIMESTAMPTZ '2026-06-15 00:00:00+00'")

CRAWL_QUARANTINE_SQL = FEED + "SELECT crawl_id, page_id, status, reason FROM flagged WHERE reason IS NOT NULL"

CRAWL_REDELIVERIES_SQL = """
SELECT crawl_id, any_value(page_id) AS page_id, count(*) AS copies FROM page_crawls GROUP BY crawl_id HAVING count(*) > 1
"""

CRAWL_FRESHNESS_SQL = FEED + """
SELECT page_id, count(*) AS crawls, max(crawled_at) AT TIME ZONE 'UTC' AS last_crawled_at,
       arg_max(status, (crawled_at, crawl_id)) FILTER (WHERE crawled_at IS NOT NULL) AS last_status,
       count(*) FILTER (WHERE status IN (500, 503)) AS failed_crawls
FROM fetches GROUP BY page_id
"""

CRAWL_STATUS_WINDOWS_SQL = FEED + """
SELECT date_trunc('hour', crawled_at AT TIME ZONE 'UTC') AS window_start, status,
       count(*) AS crawls, count(DISTINCT page_id) AS pages
FROM fetches
WHERE crawled_at IS NOT NULL AND received_at <= crawled_at + INTERVAL 6 HOUR
GROUP BY 1, 2
"""
