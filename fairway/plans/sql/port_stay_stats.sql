-- The stays of piloted ships by port and category.
WITH grouped AS (
    SELECT port_code, category, count(*) AS n_orders,
        list_sort(list(date_diff('second', eta, etd)) FILTER (etd > eta)) AS stays
    FROM {{pilotage_orders}}
    WHERE port_code IS NOT NULL
    GROUP BY ALL
)
SELECT port_code, category, n_orders, coalesce(len(stays), 0) AS n_stays, list_avg(stays) AS mean_seconds,
    stays[(len(stays) + 1) // 2] AS median_seconds, stays[(9 * len(stays) + 9) // 10] AS p90_seconds,
    stays[-1] AS max_seconds
FROM grouped
