-- Nulls, blanks, variety and mode of each report column.
WITH cells AS (
    FROM report_rows UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id, exported_at))))
),
frequencies AS (SELECT column_name, text, count(*) AS n FROM cells GROUP BY ALL)
SELECT column_name,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (text = ''), 0)::BIGINT AS n_empty,
    coalesce(sum(n) FILTER (text <> ''), 0)::BIGINT AS n_filled,
    count(*) FILTER (text <> '') AS n_distinct,
    (max(length(text)) FILTER (text <> ''))::INT AS max_length,
    first(text ORDER BY n DESC, text) FILTER (text <> '') AS top_value,
    max(n) FILTER (text <> '') AS top_count
FROM frequencies
GROUP BY column_name
