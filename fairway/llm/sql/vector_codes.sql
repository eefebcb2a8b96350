WITH vectors AS (
    SELECT row_number() OVER (ORDER BY vec_id, components) AS number, *
    FROM (
        SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS components
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    )
), cells AS (
    SELECT number, place // (len(components) // 16) AS part, place, components[place + 1] AS x
    FROM vectors, range(len(components)) AS places (place)
), first_books AS (
    SELECT part, number - 1 AS entry, place, x AS centre FROM cells WHERE number <= 64
), first_members AS (
    SELECT number, part, entry FROM cells JOIN first_books USING (part, place) GROUP BY number, part, entry
    QUALIFY row_number() OVER (PARTITION BY number, part ORDER BY sum((x - centre) * (x - centre)), entry) = 1
), second_books AS (
    SELECT part, entry, place, coalesce(floor(sum(x) / count(x))::BIGINT, min(first_books.centre)) AS centre
    FROM first_books LEFT JOIN (FROM cells JOIN first_members USING (number, part)) USING (part, entry, place)
    GROUP BY part, entry, place
), second_members AS (
    SELECT number, part, entry FROM cells JOIN second_books USING (part, place) GROUP BY number, part, entry
    QUALIFY row_number() OVER (PARTITION BY number, part ORDER BY sum((x - centre) * (x - centre)), entry) = 1
), books AS (
    SELECT part, entry, place, coalesce(floor(sum(x) / count(x))::BIGINT, min(second_books.centre)) AS centre
    FROM second_books LEFT JOIN (FROM cells JOIN second_members USING (number, part)) USING (part, entry, place)
    GROUP BY part, entry, place
), members AS (
    SELECT number, part, entry, sum((x - centre) * (x - centre)) AS distance
    FROM cells JOIN books USING (part, place) GROUP BY number, part, entry
    QUALIFY row_number() OVER (PARTITION BY number, part ORDER BY distance, entry) = 1
)
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (SELECT sha256(string_agg(centre, ',' ORDER BY part, entry, place)) FROM books) AS codebooks_sha256
FROM vectors JOIN members USING (number)
GROUP BY number, vec_id, label
