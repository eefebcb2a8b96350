-- Calls of one ship whose stays overlap.
WITH stays AS (SELECT * FROM {{pilotage_orders}} WHERE etd > eta)
SELECT one.no_pkk AS first_call, other.no_pkk AS second_call, one.ship,
    date_diff('second', other.eta, least(one.etd, other.etd)) AS overlap_seconds,
    one.port_code = other.port_code AS same_port
FROM stays AS one JOIN stays AS other
    ON one.ship = other.ship AND (one.eta, one.no_pkk) < (other.eta, other.no_pkk) AND other.eta < one.etd
