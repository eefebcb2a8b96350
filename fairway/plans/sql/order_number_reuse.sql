-- Order numbers that several calls carry.
SELECT order_number, count(*) AS n_calls, count(DISTINCT port_code) AS n_ports, count(DISTINCT verifier) AS n_verifiers,
    min(no_pkk) AS first_call, max(no_pkk) AS last_call, count(DISTINCT category) = 2 AS mixed_category
FROM {{pilotage_orders}}
WHERE order_number IS NOT NULL
GROUP BY order_number
HAVING count(*) > 1
