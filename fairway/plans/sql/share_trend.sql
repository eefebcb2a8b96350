-- Each port's unbroken monthly series of shares.
WITH placed AS (
    SELECT port_code, order_month, (category = 'PELINDO')::INT AS listed
    FROM {{pilotage_orders}}
    WHERE port_code IS NOT NULL AND order_month IS NOT NULL
),
calendar AS (
    SELECT port_code, unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS this_month
    FROM placed
    GROUP BY port_code
),
looking_back AS (
    SELECT calendar.*, listed, date_diff('month', order_month, this_month) AS age
    FROM calendar LEFT JOIN placed
        ON placed.port_code = calendar.port_code AND order_month BETWEEN this_month - INTERVAL 1 YEAR AND this_month
)
SELECT port_code, this_month AS order_month, count(*) FILTER (age = 0) AS n_orders,
    count(*) FILTER (age < month(this_month)) AS ytd_orders, avg(listed) FILTER (age = 0) AS month_share,
    avg(listed) FILTER (age <= 2) AS rolling_share, avg(listed) FILTER (age < month(this_month)) AS ytd_share,
    avg(listed) FILTER (age = 12) AS year_ago_share
FROM looking_back
GROUP BY port_code, this_month
