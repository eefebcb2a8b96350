-- Company spellings grouped through chains of single edits.
WITH RECURSIVE spellings AS (
    SELECT nama_perusahaan AS company, upper(regexp_replace(nama_perusahaan, '[^A-Za-z0-9]', '', 'g')) AS plain,
        count(*) AS n_rows
    FROM report_rows
    WHERE plain <> ''
    GROUP BY ALL
),
names AS (SELECT DISTINCT plain FROM spellings),
links AS (
    SELECT one.plain AS one, other.plain AS other
    FROM names AS one JOIN names AS other ON abs(length(one.plain) - length(other.plain)) <= 1
    WHERE levenshtein(one.plain, other.plain) <= 1
),
reached AS (
    SELECT plain, plain AS relative FROM names
    UNION
    SELECT plain, other FROM reached JOIN links ON one = relative
),
families AS (SELECT plain, min(relative) AS family FROM reached GROUP BY plain)
SELECT company, first(company) OVER (PARTITION BY family ORDER BY n_rows DESC, company) AS canonical, n_rows,
    count(*) OVER (PARTITION BY family) AS n_spellings
FROM spellings JOIN families USING (plain)
