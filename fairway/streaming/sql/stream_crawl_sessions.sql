-- Each port's runs of page fetches with no pause of more than half an hour.
WITH paused AS (
    SELECT port_code, fetched_at, usable,
        fetched_at > lag(fetched_at) OVER (PARTITION BY port_code ORDER BY fetched_at) + INTERVAL 30 MINUTES AS resumes
    FROM {{page_fetches}}
    WHERE port_code IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY port_code ORDER BY fetched_at) AS number FROM paused
)
SELECT port_code, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_fetches,
    count(*) FILTER (usable) AS n_usable
FROM numbered
GROUP BY port_code, number
