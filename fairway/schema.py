"""Landing table schemas and portal constants shared across jobs.

A data directory stores each table as ``<name>.parquet``, either a single file or a directory of files.
"""

# Headers of the pilotage report, in file order. The first eight describe the call, the others one of its services.
REPORT_HEADERS = [
    "No PKK",
    "Nama Kapal",
    "ETA",
    "ETD",
    "Nama Perusahaan",
    "GT",
    "Jenis Trayek",
    "Singgah",
    "Tipe",
    "Layanan",
    "Verifikator",
    "Nomor Produk",
    "Lokasi Sandar",
    "Nomor SPK",
    "Waktu SPK",
    "Kategori SPK",
]
REPORT_COLUMNS = [header.lower().replace(" ", "_") for header in REPORT_HEADERS]
REPORT_SCHEMA = ", ".join(f"{name} string" for name in REPORT_COLUMNS)

PORTS_SCHEMA = "port_code string, port_name string, sea_area string"
VERIFIER_LISTS_SCHEMA = "verifier string, list_name string"
CRAWL_RUNS_SCHEMA = """
    run_id bigint, started_at timestamp, port_codes array<string>, call_year int, call_months array<int>,
    kinds array<string>, lookup_pkk string
"""
PORTAL_CRAWLS_SCHEMA = """
    crawl_id bigint, started_at timestamp, port_codes array<string>, call_year int, call_months array<int>,
    kinds array<string>
"""
PORTAL_ANSWERS_SCHEMA = "answer_id bigint, crawl_id bigint, address string, attempt int, http_status int, body string"
LISTING_FETCHES_SCHEMA = """
    listing_id bigint, request_id bigint, port_code string, kind string, call_year int, call_month int,
    attempt int, fetched_at timestamp, http_status int, payload string
"""
DETAIL_PAGES_SCHEMA = "page_id bigint, nomor_pkk string, port_code string, fetched_at timestamp, http_status int, html string"
TABLE_PAGES_SCHEMA = (
    "table_page_id bigint, url string, fetched_at timestamp, html string"
)
REPORT_ROWS_SCHEMA = f"row_id bigint, exported_at timestamp, {REPORT_SCHEMA}"
CSV_FILES_SCHEMA = (
    "file_id bigint, file_name string, landed_at timestamp, csv_text string"
)
SHIP_EXPORTS = """
    export_id bigint, scraped_at timestamp, no_pkk string, nama_kapal string, nakhoda string, ship_info string
"""

# Key columns of a batch (the unit in which the portal lists calls), and the batches a run covers by default.
# The kinds are domestic and foreign calls.
BATCH_KEYS = ["port_code", "kind", "call_year", "call_month"]
ALL_PORTS = "all"
ALL_KINDS = ("dn", "ln")
DEFAULT_YEAR = 2025
ALL_MONTHS = tuple(range(1, 13))

# Service codes for the pilotage order and for a ship's arrival and departure services.
PILOTAGE_SERVICE = "SPK PANDU"
ARRIVAL_SERVICES = ["RPKRO", "PPK", "PKK", "SPM"]
DEPARTURE_SERVICES = ["SPOG", "SPB", PILOTAGE_SERVICE]

# Values of the report's "Tipe" column for the two phases of a call.
ARRIVAL_TYPE = "Kedatangan"
DEPARTURE_TYPE = "Keberangkatan"

# Ship attribute keys. All but the first hold multiple values delimited by " / ".
COMPANY_KEY = "Nama Perusahaan"
IDENTIFIERS_KEY = "Bendera / Call Sign / IMO"
TONNAGES_KEY = "GT / DWT"
DRAFTS_KEY = "Draft Depan / Belakang / Max"
DIMENSIONS_KEY = "Panjang / Lebar"

# Category labels for orders handled by the listed operator (Pelindo) and by any other operator.
PELINDO_CATEGORY = "PELINDO"
NON_PELINDO_CATEGORY = "NON PELINDO"

# Names of the two lists of operator name variants: one for extraction, one for relabelling.
EXTRACT_LIST = "extract"
RELABEL_LIST = "relabel"

# Port codes that "all" expands to in a new data directory.
BUILT_IN_PORTS = """
    IDGRE IDJKT IDSUB IDPNK IDSRG IDMES IDBPN IDMAK IDPLM IDBJM
    IDTGR IDBTH IDBLW IDKOE IDAMI IDTRK IDBDO IDPBL IDTTE IDBTJ
    IDKDI IDKBR IDPDG IDUPG IDMDC IDBJW IDTKG IDBKS IDSWQ IDTIM
    IDAMQ IDFKQ IDNAH IDMEQ IDWMU IDJBR IDSIQ IDTJQ IDGTO IDKAU
    IDKBU IDDUM IDBTN IDCXP IDBJU IDCEB IDLBR IDKUM IDSMQ IDSTU
""".split()

# Variants of the listed operator's name in the verifier field, as used by extraction.
OPERATOR_NAME_VARIANTS = [
    "PT. PELABUHAN INDONESIA (Persero)",
    "PT PELABUHAN INDONESIA (PERSERO) REGIONAL 2 PONTIANAK",
    "PT. PELABUHAN INDONESIA (PERSERO) REGIONAL 2 BANTEN",
    "PT. PELABUHAN INDONESIA (PERSERO) REGIONAL 3 Tj. Emas",
    "PT. PELABUHAN INDONESIA (Persero) Cab. Gresik",
    "PT. PELABUHAN INDONESIA (PERSERO) REGIONAL 4 CAB. MAKASSAR",
    "PT. PELABUHAN INDONESIA (PERSERO) REGIONAL 4 CAB. BALIKPAPAN",
    "PT PELINDO JASA MARITIM",
    "PT. PELABUHAN INDONESIA (Persero) CABANG KUPANG",
    "PT. PELABUHAN INDONESIA (Persero) Cab. Belawan",
    "PT. PELABUHAN INDONESIA (Persero) Cab. Palembang",
    "PT. PELABUHAN INDONESIA (PERSERO) REGIONAL 4 CAB. TERNATE",
    "PT. PELABUHAN INDONESIA (PERSERO) REGIONAL 4 CAB. KENDARI",
    "PT. PELABUHAN INDONESIA (Persero) Cab. Pulau Ba'ai",
    "PT. PELABUHAN INDONESIA (PERSERO) REGIONAL 4 CAB. TARAKAN",
    "PELABUHAN INDONESIA",
    "PT. PELABUHAN INDONESIA (Persero) Cab. Tanjung Pandan",
    "PT. PELABUHAN INDONESIA (PERSERO) REGIONAL 4 CAB. AMBON",
    "PT. PELABUHAN INDONESIA (PERSERO) REGIONAL 4 CAB. GORONTALO",
    "KANTOR KESYAHBANDARAN DAN OTORITAS PELABUHAN UTAMA TANJUNG PRIOK",
    "PT. PELABUHAN INDONESIA (Persero) Batulicin",
    "PT. Pelabuhan Indonesia (Persero) Regional 1 Cabang Dumai",
    "PT. PELABUHAN INDONESIA (Persero) CABANG SATUI",
    "PT. PELABUHAN INDONESIA (Persero) CABANG SAMPIT",
    "PT Pelabuhan Indonesia",
    "PT. PELABUHAN INDONESIA (Persero) CABANG LEMBAR",
    "PT. PELABUHAN INDONESIA (Persero) Cab. Cilacap",
    "PT. PELABUHAN INDONESIA (Persero) CABANG TANJUNG WANGI",
    "PT PELABUHAN INDONESIA (PERSERO)",
]

# Seed rows for ``verifier_lists`` in a new data directory. Relabelling spells the harbour master's office differently.
BUILT_IN_VERIFIERS = [
    *((variant, EXTRACT_LIST) for variant in OPERATOR_NAME_VARIANTS),
    *(
        (variant.replace("KESYAHBANDARAN", "KESYAHBANDAR"), RELABEL_LIST)
        for variant in OPERATOR_NAME_VARIANTS
    ),
]
