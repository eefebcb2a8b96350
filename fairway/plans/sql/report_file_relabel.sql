-- The archive's pilotage rows in the order of their ids, with new labels and without missing markers.
WITH cleaned AS (
    SELECT row_number() OVER (ORDER BY row_id) - 1 AS position,
        CASE WHEN NOT list_contains((SELECT list(text) FROM {{missing_values}} AS missing(text)),
        COLUMNS(* EXCLUDE (row_id, exported_at))) THEN COLUMNS(* EXCLUDE (row_id, exported_at)) END
    FROM report_rows
    WHERE layanan = 'SPK PANDU'
)
SELECT * REPLACE (if(verifikator IN {{relabel_verifiers}}, 'PELINDO', 'NON PELINDO') AS kategori_spk) FROM cleaned
