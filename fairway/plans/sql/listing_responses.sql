-- Each listing response, whether it is usable, and the elements of its last "data" member.
WITH checked AS (
    SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at),
        CASE WHEN http_status = 200 AND json_valid(payload) THEN payload END::JSON AS document
    FROM listing_fetches
),
objects AS (SELECT *, coalesce(json_type(document) = 'OBJECT', false) AS usable FROM checked)
SELECT * EXCLUDE (document), coalesce(json_extract(
    (SELECT arg_max(member.value, member.id) FROM json_each(document) AS member WHERE usable AND member.key = 'data'),
    '$[*]'
), []) AS items
FROM objects
