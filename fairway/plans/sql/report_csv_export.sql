-- The archive as it reads back from CSV, where an empty text is null.
SELECT nullif(COLUMNS(* EXCLUDE (row_id, exported_at)), '') FROM report_rows
