-- The listed operator's share of orders and tonnage by port and month.
SELECT port_code, order_month, port_name, count(*) AS n_orders, count(*) FILTER (category = 'PELINDO') AS n_pelindo,
    coalesce(sum(gt), 0)::BIGINT AS gt_total, coalesce(sum(gt) FILTER (category = 'PELINDO'), 0)::BIGINT AS gt_pelindo,
    n_pelindo / n_orders AS order_share, gt_pelindo / nullif(gt_total, 0) AS gt_share
FROM {{pilotage_orders}} LEFT JOIN ports USING (port_code)
WHERE port_code IS NOT NULL AND order_month IS NOT NULL
GROUP BY port_code, order_month, port_name
