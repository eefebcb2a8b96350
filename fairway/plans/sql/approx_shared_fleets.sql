-- Pairs of companies with three or more ships whose fleets have a Jaccard similarity of at least 0.4.
WITH memberships AS (SELECT DISTINCT company, ship FROM {{pilotage_orders}} WHERE ship IS NOT NULL),
fleets AS (SELECT *, count(*) OVER (PARTITION BY company) AS n_ships FROM memberships QUALIFY n_ships >= 3)
SELECT a.company AS company_a, b.company AS company_b, count(*) AS n_shared,
    count(*) / (a.n_ships + b.n_ships - count(*)) AS jaccard
FROM fleets AS a JOIN fleets AS b ON a.ship = b.ship AND a.company < b.company
GROUP BY a.company, b.company, a.n_ships, b.n_ships
HAVING 5 * count(*) >= 2 * (a.n_ships + b.n_ships - count(*))
