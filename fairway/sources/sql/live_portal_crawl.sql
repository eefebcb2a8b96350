-- What each crawl asks of the recorded portal and gets, by port.
WITH crawl_runs AS (SELECT *, crawl_id AS run_id, '' AS lookup_pkk FROM portal_crawls),
batches AS MATERIALIZED (SELECT run_id AS crawl_id, port_code, listing_path AS address FROM {{batch_worklist}}),
answers AS MATERIALIZED (
    SELECT * FROM portal_answers
    QUALIFY row_number() OVER (PARTITION BY crawl_id, address, attempt ORDER BY answer_id DESC) = 1
),
listing_fetches AS MATERIALIZED (
    SELECT *, answer_id AS listing_id, body AS payload, NULL::TIMESTAMPTZ AS fetched_at,
        NULL AS port_code, NULL AS kind, NULL AS call_year, NULL AS call_month
    FROM answers
    WHERE attempt BETWEEN 1 AND 3
),
first_usable AS (
    SELECT crawl_id, address, min(attempt) AS attempt, arg_min(listing_id, attempt) AS listing_id
    FROM {{listing_responses}}
    WHERE usable
    GROUP BY ALL
),
pages AS (
    SELECT listing_id, count(*) AS n_pages, count(body) AS n_usable, sum(length(body)) AS html_chars
    FROM first_usable
    JOIN {{listing_call_ids}} AS calls USING (listing_id)
    LEFT JOIN answers ON answers.crawl_id = first_usable.crawl_id AND answers.address = 'detail?nomor_pkk=' || nomor_pkk
        AND answers.attempt = 1 AND http_status = 200 AND body <> ''
    GROUP BY ALL
)
SELECT crawl_id, port_code, count(*) AS n_batches, count(*) - count(attempt) AS n_failed,
    sum(coalesce(attempt, 3))::BIGINT AS n_attempts, coalesce(sum(n_pages), 0)::BIGINT AS n_pages,
    coalesce(sum(n_usable), 0)::BIGINT AS n_usable, coalesce(sum(html_chars), 0)::BIGINT AS html_chars
FROM batches LEFT JOIN first_usable USING (crawl_id, address) LEFT JOIN pages USING (listing_id)
GROUP BY ALL
