-- The archive without copies and without rows that repeat the one before them for their call and service.
WITH valued AS (
    SELECT DISTINCT *, [
        coalesce(cell, '') FOR cell IN [
            no_pkk, nama_kapal, eta, etd, nama_perusahaan, gt, jenis_trayek, singgah, tipe, layanan, verifikator,
            nomor_produk, lokasi_sandar, nomor_spk, waktu_spk, kategori_spk
        ]
    ] AS cells
    FROM report_rows
)
SELECT * EXCLUDE (cells) REPLACE (timezone('UTC', exported_at) AS exported_at)
FROM valued
QUALIFY cells[1] = ''
    OR cells IS DISTINCT FROM lag(cells) OVER (PARTITION BY cells[1], cells[10] ORDER BY exported_at, row_id)
