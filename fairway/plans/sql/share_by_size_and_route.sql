-- The listed operator's share by size class and route type.
SELECT
    CASE
        WHEN coalesce(gt, 0) = 0 THEN 'unknown'
        WHEN gt < 500 THEN 'small'
        WHEN gt < 3000 THEN 'medium'
        WHEN gt < 10000 THEN 'large'
        ELSE 'very_large'
    END AS size_class,
    coalesce(translate(route_type, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), 'UNKNOWN') AS route,
    count(*) AS n_orders, count(*) FILTER (category = 'PELINDO') AS n_pelindo, n_pelindo / n_orders AS order_share,
    count(*) / sum(count(*)) OVER () AS segment_weight
FROM {{pilotage_orders}}
GROUP BY size_class, route
