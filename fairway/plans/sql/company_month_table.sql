-- Orders by company, year and category, with a column per month.
SELECT coalesce(company, '') AS company, year(order_month)::INT AS order_year, category,
    count(*) FILTER (month(order_month) = 1) AS m01,
    count(*) FILTER (month(order_month) = 2) AS m02,
    count(*) FILTER (month(order_month) = 3) AS m03,
    count(*) FILTER (month(order_month) = 4) AS m04,
    count(*) FILTER (month(order_month) = 5) AS m05,
    count(*) FILTER (month(order_month) = 6) AS m06,
    count(*) FILTER (month(order_month) = 7) AS m07,
    count(*) FILTER (month(order_month) = 8) AS m08,
    count(*) FILTER (month(order_month) = 9) AS m09,
    count(*) FILTER (month(order_month) = 10) AS m10,
    count(*) FILTER (month(order_month) = 11) AS m11,
    count(*) FILTER (month(order_month) = 12) AS m12,
    count(*) AS n_orders, coalesce(sum(gt), 0)::BIGINT AS gt_total
FROM {{pilotage_orders}}
WHERE order_month IS NOT NULL
GROUP BY ALL
