-- Uses: decoded_responses
WITH failures AS (
    SELECT *, requested_at > lag(requested_at) OVER (PARTITION BY ticker ORDER BY requested_at) + INTERVAL 25 HOURS
                  AS is_new
    FROM decoded_responses WHERE status != 'ok'
)
SELECT ticker, min(requested_at) AS first_failure_at, max(requested_at) AS last_failure_at, count(*) AS failure_count
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY ticker ORDER BY requested_at) AS outage FROM failures)
GROUP BY ticker, outage
