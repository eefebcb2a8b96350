-- Calls added or corrected since the first of July 2024.
WITH versions AS (
    SELECT * REPLACE (timezone('UTC', exported_at) AS exported_at)
    FROM report_rows
    WHERE layanan = 'SPK PANDU' AND no_pkk <> ''
),
earlier AS (
    SELECT DISTINCT ON (no_pkk) * FROM versions WHERE exported_at < '2024-07-01' ORDER BY exported_at DESC, row_id DESC
),
later AS (SELECT DISTINCT ON (no_pkk) * FROM versions ORDER BY exported_at DESC, row_id DESC)
SELECT no_pkk, if(earlier.row_id IS NULL, 'added', 'changed') AS change_kind,
    if(earlier.row_id IS NULL, '', concat_ws(
        ',',
        if(coalesce(earlier.nama_kapal, '') <> coalesce(later.nama_kapal, ''), 'nama_kapal', NULL),
        if(coalesce(earlier.eta, '') <> coalesce(later.eta, ''), 'eta', NULL),
        if(coalesce(earlier.etd, '') <> coalesce(later.etd, ''), 'etd', NULL),
        if(coalesce(earlier.nama_perusahaan, '') <> coalesce(later.nama_perusahaan, ''), 'nama_perusahaan', NULL),
        if(coalesce(earlier.gt, '') <> coalesce(later.gt, ''), 'gt', NULL),
        if(coalesce(earlier.jenis_trayek, '') <> coalesce(later.jenis_trayek, ''), 'jenis_trayek', NULL),
        if(coalesce(earlier.singgah, '') <> coalesce(later.singgah, ''), 'singgah', NULL),
        if(coalesce(earlier.tipe, '') <> coalesce(later.tipe, ''), 'tipe', NULL),
        if(coalesce(earlier.layanan, '') <> coalesce(later.layanan, ''), 'layanan', NULL),
        if(coalesce(earlier.verifikator, '') <> coalesce(later.verifikator, ''), 'verifikator', NULL),
        if(coalesce(earlier.nomor_produk, '') <> coalesce(later.nomor_produk, ''), 'nomor_produk', NULL),
        if(coalesce(earlier.lokasi_sandar, '') <> coalesce(later.lokasi_sandar, ''), 'lokasi_sandar', NULL),
        if(coalesce(earlier.nomor_spk, '') <> coalesce(later.nomor_spk, ''), 'nomor_spk', NULL),
        if(coalesce(earlier.waktu_spk, '') <> coalesce(later.waktu_spk, ''), 'waktu_spk', NULL),
        if(coalesce(earlier.kategori_spk, '') <> coalesce(later.kategori_spk, ''), 'kategori_spk', NULL)
    )) AS changed_columns,
    earlier.exported_at AS old_exported_at, later.exported_at AS new_exported_at
FROM later LEFT JOIN earlier USING (no_pkk)
WHERE change_kind = 'added' OR changed_columns <> ''
