-- Responses and calls in every batch of 2025.
WITH months AS (SELECT port_code, 2025 AS call_year, unnest(range(1, 13))::INT AS call_month FROM ports),
batches AS (SELECT *, unnest(['dn', 'ln']) AS kind FROM months),
responses AS (
    SELECT port_code, call_year, call_month, kind, count(*) AS n_responses, count(*) FILTER (usable) AS n_usable
    FROM {{listing_responses}}
    GROUP BY ALL
),
calls AS (
    SELECT port_code, call_year, call_month, kind, count(*) AS n_listed, count(DISTINCT nomor_pkk) AS n_distinct
    FROM {{listing_call_ids}}
    GROUP BY ALL
)
SELECT batches.*, coalesce(n_responses, 0) AS n_responses, coalesce(n_usable, 0) AS n_usable,
    coalesce(n_listed, 0) AS n_listed, coalesce(n_distinct, 0) AS n_distinct
FROM batches
LEFT JOIN responses USING (port_code, call_year, call_month, kind)
LEFT JOIN calls USING (port_code, call_year, call_month, kind)
