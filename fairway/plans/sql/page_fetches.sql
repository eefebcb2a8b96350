-- Each fetch of a detail page, and whether it brought one back.
SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at),
    coalesce(http_status = 200 AND html <> '', false) AS usable
FROM detail_pages
