-- The Herfindahl index and the leading operator by port and year.
WITH operators AS (
    SELECT port_code, year(order_month)::INT AS order_year, if(category = 'PELINDO', category, verifier) AS name,
        count(*) AS n
    FROM {{pilotage_orders}}
    WHERE port_code IS NOT NULL AND order_month IS NOT NULL AND verifier IS NOT NULL
    GROUP BY ALL
),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY port_code, order_year) AS part FROM operators)
SELECT port_code, order_year, sum(n)::BIGINT AS n_orders, count(*) AS n_operators, sum(part * part) AS hhi,
    first(name ORDER BY n DESC, name) AS leader, max(part) AS leader_share
FROM shares
GROUP BY port_code, order_year
