-- The archive's rows, each with the name of its port's file.
SELECT if(regexp_matches(no_pkk, '^PKK\.[DL]N\.[A-Z]{5}\.'), no_pkk[8:12], 'no-port') || '.csv' AS file_name,
    * EXCLUDE (exported_at)
FROM report_rows
