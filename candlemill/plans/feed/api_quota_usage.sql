SELECT account_id, requested_at::DATE AS request_day, count(*) AS request_count,
       greatest(25 - count(*), 0) AS remaining, count(*) > 25 AS over_limit,
       list(requested_at ORDER BY requested_at)[26] AS first_excess_at
FROM (SELECT DISTINCT response_id, delivery_id, requested_at FROM api_responses)
JOIN deliveries USING (delivery_id)
GROUP BY ALL
