-- Orders whose category differs from that of the company's previous order in the port.
WITH paired AS (
    SELECT *, row_number() OVER sequence AS number, lag(no_pkk) OVER sequence AS previous_no_pkk,
        lag(category) OVER sequence AS previous_category
    FROM {{pilotage_orders}}
    WHERE company IS NOT NULL AND port_code IS NOT NULL AND eta IS NOT NULL
    WINDOW sequence AS (PARTITION BY company, port_code ORDER BY eta, no_pkk)
)
SELECT no_pkk, company, port_code, eta, if(category = 'PELINDO', 'won', 'lost') AS direction, previous_no_pkk,
    number - lag(number) OVER (PARTITION BY company, port_code ORDER BY number) AS streak_before
FROM paired
WHERE category IS DISTINCT FROM previous_category
QUALIFY streak_before IS NOT NULL
