-- Every call number in a usable listing response.
WITH items AS (
    SELECT *, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS item_index FROM {{listing_responses}}
),
numbered AS (
    SELECT *, (
        SELECT arg_max_null(if(member.type = 'VARCHAR', member.value ->> '$', NULL), member.id)
        FROM json_each(item) AS member
        WHERE member.key = 'nomor_pkk'
    ) AS nomor_pkk
    FROM items
)
SELECT listing_id, item_index, port_code, kind, call_year, call_month, nomor_pkk FROM numbered WHERE nomor_pkk <> ''
