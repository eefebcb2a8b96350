-- Each port's rows in the order of their ids, with null for what is blank.
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY row_id) - 1 AS position,
    nullif(COLUMNS(* EXCLUDE (file_name, row_id)), '')
FROM {{rows_by_port_file}}
