-- The different usable pages of each call that a run looks up, each under the id of its last fetch.
WITH fetches AS (
    SELECT *, row_number() OVER (PARTITION BY nomor_pkk ORDER BY fetched_at DESC, page_id DESC) AS age
    FROM {{page_fetches}}
    WHERE usable AND nomor_pkk IN (SELECT lookup_pkk FROM crawl_runs WHERE lookup_pkk <> '')
)
SELECT arg_min(page_id, age) AS page_id, nomor_pkk, count(*) AS n_fetches, min(fetched_at) AS first_fetched_at,
    max(fetched_at) AS last_fetched_at, min(age) = 1 AS is_current, html
FROM fetches
GROUP BY nomor_pkk, html
