-- Peak occupancy and time in use of each berth.
WITH stays AS (
    SELECT port_code, berth, no_pkk, eta, etd, max(etd) OVER earlier AS covered_until
    FROM {{pilotage_orders}}
    WHERE port_code IS NOT NULL AND berth IS NOT NULL AND etd > eta
    WINDOW earlier AS (PARTITION BY port_code, berth ORDER BY eta, no_pkk ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
),
arrivals AS (
    SELECT *, (
        SELECT count(*) FROM stays AS other
        WHERE other.port_code = stays.port_code AND other.berth = stays.berth
            AND other.eta <= stays.eta AND stays.eta < other.etd
    ) AS present
    FROM stays
)
SELECT port_code, berth, count(*) AS n_stays, max(present) AS peak_ships,
    first(eta ORDER BY present DESC, eta) AS peak_at,
    sum(greatest(date_diff('second', greatest(eta, covered_until), etd), 0))::BIGINT AS busy_seconds,
    sum(date_diff('second', eta, etd))::BIGINT AS ship_seconds
FROM arrivals
GROUP BY port_code, berth
