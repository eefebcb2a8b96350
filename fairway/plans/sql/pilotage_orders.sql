-- One typed, labelled order per call.
WITH in_force AS (
    SELECT no_pkk, gt, nama_kapal AS ship, nama_perusahaan AS company, jenis_trayek AS route_type,
        lokasi_sandar AS berth, verifikator AS verifier, nomor_spk AS order_number, [eta, etd, waktu_spk] AS texts
    FROM report_rows
    WHERE layanan = 'SPK PANDU' AND no_pkk <> ''
    QUALIFY row_number() OVER (PARTITION BY no_pkk ORDER BY exported_at DESC, row_id DESC) = 1
),
typed AS (
    SELECT *, regexp_matches(no_pkk, '^PKK\.[DL]N\.[A-Z]{5}\.') AS well_formed,
        (SELECT list(text) FROM {{missing_values}} AS missing(text)) AS markers,
        [
            CASE
                WHEN regexp_full_match(text, '(19|20)\d\d-\d\d-\d\d \d\d:\d\d:\d\d')
                    THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(text, '\d\d-\d\d-(19|20)\d\d \d\d:\d\d')
                    THEN try_strptime(text, '%d-%m-%Y %H:%M')
            END FOR text IN texts
        ] AS times
    FROM in_force
)
SELECT no_pkk, if(well_formed, no_pkk[8:12], NULL) AS port_code, if(well_formed, lower(no_pkk[5:6]), NULL) AS kind,
    if(ship IN markers, NULL, ship) AS ship,
    if(company IN markers, NULL, company) AS company,
    if(route_type IN markers, NULL, route_type) AS route_type,
    if(berth IN markers, NULL, berth) AS berth,
    if(verifier IN markers, NULL, verifier) AS verifier,
    if(order_number IN markers, NULL, order_number) AS order_number,
    times[1] AS eta, times[2] AS etd, times[3] AS ordered_at, date_trunc('month', times[1])::DATE AS order_month,
    CASE WHEN regexp_full_match(gt, '[0-9]{1,9}') THEN gt::BIGINT END AS gt,
    if(verifier NOT IN markers AND verifier IN {{relabel_verifiers}}, 'PELINDO', 'NON PELINDO') AS category
FROM typed
