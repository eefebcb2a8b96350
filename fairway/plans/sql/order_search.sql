-- The second page of twenty among the orders that contain "lines".
SELECT (row_number() OVER (ORDER BY eta DESC NULLS LAST, no_pkk))::INT AS place, no_pkk, ship, company, verifier, eta,
    category, count(*) OVER () AS n_matches
FROM {{pilotage_orders}}
WHERE regexp_matches(concat_ws(' ', no_pkk, ship, company, verifier), '[Ll][Ii][Nn][Ee][Ss]')
QUALIFY place BETWEEN 21 AND 40
