-- Active companies by the month of their first order with the listed operator and the months since.
WITH activity AS (
    SELECT DISTINCT company, order_month, min(order_month) OVER (PARTITION BY company) AS cohort_month
    FROM {{pilotage_orders}}
    WHERE category = 'PELINDO' AND company IS NOT NULL AND order_month IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT company) AS cohort_size FROM activity GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since, cohort_size,
    count(*) AS n_active, count(*) / cohort_size AS retention
FROM activity JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
