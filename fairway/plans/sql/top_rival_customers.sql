-- Each port's ten companies that give rivals the most orders.
WITH companies AS (
    SELECT port_code, company, count(*) FILTER (category = 'NON PELINDO') AS n_rival,
        coalesce(sum(gt) FILTER (category = 'NON PELINDO'), 0)::BIGINT AS gt_rival, count(*) AS n_orders
    FROM {{pilotage_orders}}
    WHERE port_code IS NOT NULL AND company IS NOT NULL
    GROUP BY ALL
)
SELECT port_code,
    (row_number() OVER (PARTITION BY port_code ORDER BY n_rival DESC, gt_rival DESC, company))::INT AS place,
    company, n_rival, gt_rival, n_orders, n_rival / n_orders AS rival_share
FROM companies
WHERE n_rival > 0
QUALIFY place <= 10
