"""Reference implementations of the CSV ingestion jobs."""

from tests.brute_force import label

HEADERS = (
    "No PKK,Nama Kapal,ETA,ETD,Nama Perusahaan,GT,Jenis Trayek,Singgah,"
    "Tipe,Layanan,Verifikator,Nomor Produk,Lokasi Sandar,Nomor SPK,Waktu SPK,Kategori SPK"
).split(",")
NA_VALUES = [
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "<NA>",
        "#NA",
        "#N/A",
        "#N/A N/A",
        "NULL",
        "null",
        "None",
    ),
    *("NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
]


def value(text: str | None) -> str | None:
    return None if text in NA_VALUES else text


def split(text: str) -> list[list[str]] | None:
    """Parse CSV text into records one character at a time. Return None if a quoted field is unterminated."""
    records, fields, state = [], [""], "record_start"
    for position, character in enumerate(text):
        if state == "quoted" and character == '"':
            state = "after_quote"
        elif state == "quoted":
            fields[-1] += character
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "after_quote" else ""
            state = "quoted"
        elif character == ",":
            fields, state = [*fields, ""], "field_start"
        elif character == "\n":
            records += [] if state == "record_start" else [fields]
            fields, state = [""], "record_start"
        elif text[position : position + 2] != "\r\n":
            fields[-1] += character
            state = "plain"
    return (
        None
        if state == "quoted"
        else records + ([] if state == "record_start" else [fields])
    )


def read(file: dict) -> tuple[str | None, list, list]:
    """Return a file's parse error (or None), its header and its records, padded to the header's length."""
    records = split((file["csv_text"] or "").removeprefix("\ufeff"))
    if records == []:
        return "empty", [], []
    if records is None or max(map(len, records)) > len(records[0]):
        return "malformed", [], []
    header, *data = records
    return (
        None,
        header,
        [
            [value(text) for text in record] + [None] * (len(header) - len(record))
            for record in data
        ],
    )


def csv_file_scan(tables):
    for file in tables["csv_files"]:
        _, header, records = read(file)
        for record_index, record in enumerate(records):
            yield from (
                (file["file_id"], record_index, column_index, *cell)
                for column_index, cell in enumerate(zip(header, record))
            )


def csv_union_by_name(tables):
    for file in tables["csv_files"]:
        _, header, records = read(file)
        for record in records if "No PKK" in header else []:
            yield "file", file["file_id"], *(
                record[header.index(name)] if name in header else None
                for name in HEADERS
            )
    for row in tables["report_rows"]:
        yield "archive", row["row_id"], *map(value, list(row.values())[2:])


def relabel_records(tables, header: list, records: list) -> list[list]:
    pilotage_records = [
        list(record)
        for record in records
        if record[header.index("Layanan")] == "SPK PANDU"
    ]
    for record in pilotage_records:
        record[header.index("Kategori SPK")] = label(
            tables, "relabel", record[header.index("Verifikator")]
        )
    return pilotage_records


def csv_folder_relabel(tables):
    for file in tables["csv_files"]:
        error, header, records = read(file)
        missing_columns = [
            name
            for name in ("Verifikator", "Layanan", "Kategori SPK")
            if name not in header
        ]
        if missing_columns:
            yield file["file_id"], error or "missing_column", (
                None if error else missing_columns[0]
            ), None, None, None, None
        else:
            labels = [
                record[header.index("Kategori SPK")]
                for record in relabel_records(tables, header, records)
            ]
            counts = (
                len(records),
                len(labels),
                labels.count("PELINDO"),
                labels.count("NON PELINDO"),
            )
            yield file["file_id"], "rewritten", None, *counts
