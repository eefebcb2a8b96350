-- The listed operator's share by port and day of arrival.
SELECT port_code, eta::DATE AS arrival_day, count(*) AS n_orders, count(*) FILTER (category = 'PELINDO') AS n_pelindo,
    coalesce(sum(gt), 0)::BIGINT AS gt_total, n_pelindo / n_orders AS order_share
FROM {{pilotage_orders}}
WHERE port_code IS NOT NULL AND eta IS NOT NULL
GROUP BY port_code, arrival_day
