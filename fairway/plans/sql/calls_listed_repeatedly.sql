-- Call numbers with several listing entries.
SELECT nomor_pkk, count(*) AS n_entries, count(DISTINCT listing_id) AS n_responses,
    count(DISTINCT (calls.port_code, calls.kind, calls.call_year, calls.call_month)) AS n_batches,
    first(listing_id ORDER BY fetched_at, listing_id) AS first_listing_id,
    timezone('UTC', min(fetched_at)) AS first_listed_at, timezone('UTC', max(fetched_at)) AS last_listed_at
FROM {{listing_call_ids}} AS calls JOIN listing_fetches USING (listing_id)
GROUP BY nomor_pkk
HAVING count(*) > 1
