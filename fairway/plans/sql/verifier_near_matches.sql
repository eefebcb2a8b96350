-- Unlisted pilotage verifiers within two edits of a listed one.
WITH entries AS (
    SELECT verifier, upper(regexp_replace(verifier, '[^A-Za-z0-9]', '', 'g')) AS plain FROM {{relabel_verifiers}}
),
spellings AS (
    SELECT verifikator, upper(regexp_replace(verifikator, '[^A-Za-z0-9]', '', 'g')) AS plain, count(*) AS n_rows
    FROM report_rows
    WHERE layanan = 'SPK PANDU' AND verifikator NOT IN (SELECT verifier FROM entries)
    GROUP BY ALL
)
SELECT verifikator, verifier AS suggested, levenshtein(spellings.plain, entries.plain)::INT AS distance, n_rows
FROM spellings JOIN entries ON levenshtein(spellings.plain, entries.plain) <= 2
WHERE spellings.plain <> ''
QUALIFY row_number() OVER (PARTITION BY verifikator ORDER BY distance, verifier) = 1
