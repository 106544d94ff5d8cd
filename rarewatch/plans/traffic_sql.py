"""Reference SQL (DuckDB dialect) for the request-log jobs in ``traffic`` that SQL can state."""

DEDUP_REQUEST_LOG_SQL = """
WITH d AS (SELECT request_id, received_at, count(*) AS n FROM score_requests GROUP BY ALL)
SELECT request_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS receptions, sum(n)::BIGINT AS deliveries, count(*) > 1 AS retried
FROM d GROUP BY request_id
"""

QUERIES = {"dedup_request_log": DEDUP_REQUEST_LOG_SQL}
