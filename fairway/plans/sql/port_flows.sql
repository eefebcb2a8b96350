-- Legs, ships and median transit time between ports.
WITH successive AS (
    SELECT ship, lag(port_code) OVER voyage AS from_port, port_code AS to_port,
        date_diff('second', lag(etd) OVER voyage, eta) AS transit
    FROM {{pilotage_orders}}
    WHERE ship IS NOT NULL AND port_code IS NOT NULL AND eta IS NOT NULL
    WINDOW voyage AS (PARTITION BY ship ORDER BY eta, no_pkk)
)
SELECT from_port, to_port, count(*) AS n_legs, count(DISTINCT ship) AS n_ships,
    count(*) FILTER (transit > 0) AS n_timed,
    list_sort(list(transit) FILTER (transit > 0))[(n_timed + 1) // 2] AS median_seconds
FROM successive
WHERE from_port <> to_port
GROUP BY from_port, to_port
