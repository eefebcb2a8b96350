-- Every verifier under both lists.
WITH mentions AS (
    SELECT coalesce(verifikator, '') AS verifier, row_id, nullif(no_pkk, '') AS no_pkk
    FROM report_rows
    WHERE layanan = 'SPK PANDU'
    UNION ALL BY NAME
    SELECT verifier, list_name FROM verifier_lists WHERE list_name IN ('extract', 'relabel')
)
SELECT verifier, count(row_id) AS n_rows, count(DISTINCT no_pkk) AS n_calls,
    if(bool_or(list_name = 'extract'), 'PELINDO', 'NON PELINDO') AS extract_label,
    if(bool_or(list_name = 'relabel'), 'PELINDO', 'NON PELINDO') AS relabel_label,
    extract_label <> relabel_label AS disagrees
FROM mentions
GROUP BY verifier
