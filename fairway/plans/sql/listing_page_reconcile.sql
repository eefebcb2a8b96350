-- Call numbers that are listed without a usable page, or fetched without being listed.
WITH listed AS (SELECT nomor_pkk, count(*) AS n FROM {{listing_call_ids}} GROUP BY ALL),
fetched AS (
    SELECT nomor_pkk, count(*) AS n, bool_or(usable) AS has_page, max(fetched_at) AS last_fetched_at,
        first(http_status ORDER BY fetched_at DESC, page_id DESC) AS last_status
    FROM {{page_fetches}}
    GROUP BY ALL
)
SELECT nomor_pkk,
    CASE WHEN listed.n IS NULL THEN 'unlisted' WHEN fetched.n IS NULL THEN 'never_fetched' ELSE 'no_usable_page' END
        AS problem,
    coalesce(listed.n, 0) AS n_listed, coalesce(fetched.n, 0) AS n_fetches, last_fetched_at, last_status
FROM listed FULL JOIN fetched USING (nomor_pkk)
WHERE listed.n IS NULL OR has_page IS NOT true
