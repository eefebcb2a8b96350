-- Each run's batches and their listing addresses.
WITH options AS (
    SELECT run_id, coalesce(call_year, 2025) AS call_year, month(timezone('UTC', started_at)) AS this_month,
        coalesce([code FOR code IN port_codes IF code IS NOT NULL], []) AS codes,
        coalesce([number FOR number IN call_months IF number IS NOT NULL], []) AS months,
        coalesce([kind FOR kind IN kinds IF kind IS NOT NULL], []) AS kinds
    FROM crawl_runs
    WHERE coalesce(lookup_pkk, '') = ''
),
per_port AS (
    SELECT *, unnest(if(codes = [] OR 'all' IN codes, (SELECT list(port_code) FROM ports), codes)) AS port_code
    FROM options
),
per_month AS (SELECT *, unnest(if(months = [], range(1, this_month + 1), months))::INT AS call_month FROM per_port),
per_kind AS (SELECT *, unnest(if(kinds = [], ['dn', 'ln'], kinds)) AS kind FROM per_month)
SELECT run_id, port_code, kind, call_year, call_month,
    printf('%s/%s/%d/%02d', port_code, kind, call_year, call_month) AS listing_path
FROM per_kind
