-- Each listing entry with the first usable page fetched within the following hour.
WITH entries AS (
    SELECT listing_id, item_index, nomor_pkk, timezone('UTC', fetched_at) AS listed_at
    FROM {{listing_call_ids}} JOIN listing_fetches USING (listing_id)
),
landed AS (SELECT * FROM {{page_fetches}} WHERE usable)
SELECT entries.*, page_id, date_diff('microsecond', listed_at, fetched_at) // 1000000 AS delay_seconds,
    page_id IS NULL AS overdue
FROM entries LEFT JOIN landed
    ON landed.nomor_pkk = entries.nomor_pkk AND fetched_at BETWEEN listed_at AND listed_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY listing_id, item_index ORDER BY fetched_at, page_id) = 1
