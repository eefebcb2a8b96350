-- Each listing entry with the newest usable page of its call.
WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY nomor_pkk) AS n_fetches
    FROM {{page_fetches}}
    QUALIFY row_number() OVER (PARTITION BY nomor_pkk ORDER BY usable DESC, fetched_at DESC, page_id DESC) = 1
)
SELECT listing_id, item_index, nomor_pkk, page_id, fetched_at, length(html)::INT AS html_chars, n_fetches
FROM {{listing_call_ids}} JOIN newest USING (nomor_pkk)
WHERE usable
