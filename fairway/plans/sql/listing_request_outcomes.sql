-- How each listing request ended.
WITH calls AS (SELECT listing_id, count(*) AS n FROM {{listing_call_ids}} GROUP BY listing_id)
SELECT request_id, port_code, kind, call_year, call_month, count(*) OVER (PARTITION BY request_id) AS n_attempts,
    http_status AS last_status,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status = 429 THEN 'throttled'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN NOT usable THEN 'bad_payload'
        WHEN n IS NULL THEN 'empty'
        ELSE 'listed'
    END AS outcome,
    coalesce(n, 0) AS n_calls, len(items) - coalesce(n, 0) AS n_skipped
FROM {{listing_responses}} LEFT JOIN calls USING (listing_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC, listing_id DESC) = 1
