-- The time from ordering a pilot to departure, by port and category.
WITH grouped AS (
    SELECT port_code, category, count(*) AS n_orders,
        list_sort(list(date_diff('second', ordered_at, etd)) FILTER (etd >= ordered_at)) AS notices
    FROM {{pilotage_orders}}
    WHERE port_code IS NOT NULL
    GROUP BY ALL
)
SELECT port_code, category, n_orders, coalesce(len(notices), 0) AS n_timed, list_avg(notices) AS mean_seconds,
    notices[(len(notices) + 1) // 2] AS median_seconds, notices[(9 * len(notices) + 9) // 10] AS p90_seconds,
    notices[-1] AS max_seconds
FROM grouped
