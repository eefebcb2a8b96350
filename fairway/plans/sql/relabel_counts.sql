-- Archive rows by old and new label.
WITH changes AS (
    SELECT coalesce(kategori_spk, '') AS old_label,
        CASE
            WHEN layanan IS DISTINCT FROM 'SPK PANDU' THEN 'DROPPED'
            WHEN verifikator IN {{relabel_verifiers}} THEN 'PELINDO'
            ELSE 'NON PELINDO'
        END AS new_label
    FROM report_rows
)
SELECT old_label, new_label, count(*) AS n_rows, (sum(count(*)) OVER (PARTITION BY new_label))::BIGINT AS n_new_label,
    (SELECT count(*) FROM changes) AS rows_before,
    (SELECT count(*) FROM changes WHERE new_label <> 'DROPPED') AS rows_after
FROM changes
GROUP BY old_label, new_label
