-- Each port's pilotage rows in the order of their ids, with new labels and without missing markers.
WITH cleaned AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY row_id) - 1 AS position,
        CASE WHEN NOT list_contains((SELECT list(text) FROM {{missing_values}} AS missing(text)),
        COLUMNS(* EXCLUDE (file_name, row_id))) THEN COLUMNS(* EXCLUDE (file_name, row_id)) END
    FROM {{rows_by_port_file}}
    WHERE layanan = 'SPK PANDU'
)
SELECT * REPLACE (if(verifikator IN {{relabel_verifiers}}, 'PELINDO', 'NON PELINDO') AS kategori_spk) FROM cleaned
