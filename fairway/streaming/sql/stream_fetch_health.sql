-- Failed page fetches in hour-long windows that start every quarter of an hour.
WITH repeated AS (SELECT fetched_at, http_status, usable, unnest([0, 15, 30, 45]) AS minutes_back FROM {{page_fetches}})
SELECT time_bucket(INTERVAL 15 MINUTES, fetched_at) - to_minutes(minutes_back) AS window_start, count(*) AS n_fetches,
    count(*) FILTER (NOT usable) AS n_failed, count(*) FILTER (http_status = 429) AS n_throttled,
    n_failed / n_fetches AS failure_rate, n_fetches >= 5 AND 5 * n_failed >= n_fetches AS alert
FROM repeated
GROUP BY window_start
