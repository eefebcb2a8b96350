-- Orders, ships and share for every combination of sea area, kind and year.
WITH located AS (
    SELECT *, year(order_month)::INT AS order_year FROM {{pilotage_orders}} LEFT JOIN ports USING (port_code)
)
SELECT grouping(sea_area, kind, order_year)::INT AS rolled_up, sea_area, kind, order_year, count(*) AS n_orders,
    count(*) FILTER (category = 'PELINDO') AS n_pelindo, count(DISTINCT ship) AS n_ships,
    coalesce(sum(gt), 0)::BIGINT AS gt_total, n_pelindo / n_orders AS order_share
FROM located
GROUP BY CUBE (sea_area, kind, order_year)
HAVING count(*) > 0
