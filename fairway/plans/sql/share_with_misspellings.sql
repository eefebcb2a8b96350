-- Each port's share without and with the verifiers that narrowly miss the list.
SELECT port_code, count(*) AS n_orders, count(*) FILTER (category = 'PELINDO') AS n_pelindo,
    count(verifikator) AS n_misspelt, n_pelindo / n_orders AS order_share,
    (n_pelindo + n_misspelt) / n_orders AS corrected_share
FROM {{pilotage_orders}} LEFT JOIN {{verifier_near_matches}} ON verifier = verifikator
WHERE port_code IS NOT NULL
GROUP BY port_code
