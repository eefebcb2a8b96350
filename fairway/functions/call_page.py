"""Extract the title, ship details, schedule, services and report row from a port-call page's parsed outline.

The outline schema is documented in :mod:`fairway.sources.markup`. Field extraction operates on one row per page, so it
requires no shuffle and also works on streaming DataFrames. The largest expressions take hundreds of JVM calls to build;
they are immutable and session-independent, so they are cached.
"""

import re
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_min,
    array_position,
    array_repeat,
    btrim,
    coalesce,
    col,
    flatten,
    get,
    inline_outer,
    instr,
    least,
    length,
    lit,
    map_from_entries,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)

from fairway.functions.values import WHITE_SPACE
from fairway.schema import (
    ARRIVAL_SERVICES,
    COMPANY_KEY,
    DEPARTURE_SERVICES,
    DEPARTURE_TYPE,
    DIMENSIONS_KEY,
    DRAFTS_KEY,
    EXTRACT_LIST,
    IDENTIFIERS_KEY,
    PELINDO_CATEGORY,
    PILOTAGE_SERVICE,
    REPORT_COLUMNS,
    NON_PELINDO_CATEGORY,
    TONNAGES_KEY,
)
from fairway.sources.markup import (
    FETCH_KEYS,
    TITLE_TAGS,
    newest_per_call,
    parse_page_outlines,
)

# Title format: call number (starting with the marker), separator, ship name.
CALL_MARKER = "PKK."
TITLE_SEPARATOR = " - "

# Maximum length in characters of a title, or an estimate including its label, when extracted from free text.
MAX_TITLE_LENGTH = 120
MAX_ESTIMATE_LENGTH = 80
NON_LINE_BREAK_PATTERN = r"[^\x0a-\x0d\x1c-\x1e\x85\u2028\u2029]"

# Indices of the two key-value tables on a page.
SHIP_TABLE_INDEX = 0
DATES_TABLE_INDEX = 1

# Output columns for each composite ship field.
COMPOSITE_FIELDS = {
    IDENTIFIERS_KEY: ["bendera", "call_sign", "imo"],
    TONNAGES_KEY: ["gt", "dwt"],
    DRAFTS_KEY: ["draft_depan", "draft_belakang", "draft_max"],
    DIMENSIONS_KEY: ["panjang", "lebar"],
}

# Service table columns, from left to right. A valid service row must have cells up to and including the status.
SERVICE_FIELDS = [
    "layanan",
    "waktu_permohonan",
    "waktu_persetujuan",
    "proses",
    "status",
    "verifikator",
    "nomor_produk",
    "lokasi_sandar",
    "status_integrasi",
]
MIN_SERVICE_CELLS = SERVICE_FIELDS.index("status") + 1


def slice_by_span(array_col: str, span: Column) -> Column:
    """Return the slice of the outline column ``array_col`` covered by ``span``, or null if the span is null."""
    # Inside a lambda, ``slice`` would copy the whole array for every span.
    return transform(
        array_repeat(span["start"], span["size"]),
        lambda start, idx: get(array_col, start + idx),
    )


def text_of(span: Column, separator: str = " ") -> Column:
    """Return the text of a cell, heading or badge."""
    return array_join(slice_by_span("pieces", span), separator)


def with_title(outlines: DataFrame) -> DataFrame:
    """Add ``title``, ``title_source``, ``no_pkk`` and ``nama_kapal``; all are null if the page has no call number.

    The title is the highest-priority heading containing a call number, and its tag is the source. If no heading
    matches, fall back to the page text from the first call number to the end of that line.
    """
    headings = transform(
        "headings",
        lambda heading, idx: struct(
            array_position(lit(TITLE_TAGS), heading["tag"]).alias("trust"),
            idx.alias("at"),
            heading["tag"].alias("tag"),
            text_of(heading, "").alias("text"),
        ),
    )
    best_heading = array_min(
        F.filter(headings, lambda heading: heading["text"].contains(CALL_MARKER))
    )
    title_pattern = f"{re.escape(CALL_MARKER)}{NON_LINE_BREAK_PATTERN}{{0,{MAX_TITLE_LENGTH - len(CALL_MARKER)}}}"
    title = coalesce(
        best_heading["text"],
        regexp_substr(array_join("pieces", " "), lit(title_pattern)),
    )
    call_number = substring_index("title", TITLE_SEPARATOR, 1)
    return outlines.withColumn("title", title).withColumns(
        {
            "title_source": when(
                col("title").isNotNull(), coalesce(best_heading["tag"], lit("text"))
            ),
            "no_pkk": call_number,
            "nama_kapal": substr(
                "title", length(call_number) + len(TITLE_SEPARATOR) + 1
            ),
        }
    )


@cache
def fact_tables() -> Column:
    """Parse the page's ship and dates tables, where present, into arrays of ``key``/``value`` structs.

    A row contains either one ``key | value`` pair or any number of ``key | : | value`` triples, where a blank cell
    counts as a colon. Duplicate keys keep their first position and their last value.
    """

    def classify_cell(cell: Column) -> Column:
        is_colon = (cell["size"] == 1) & (get("pieces", cell["start"]) == ":")
        return when(is_colon | (cell["size"] == 0), ":").otherwise("x")

    def parse_row(cells: Column) -> Column:
        # Encode each cell as one character so a regex can match non-overlapping triples from left to right.
        is_pair = size(cells) == 2
        encoded_row = array_join(transform(cells, classify_cell), "")
        roles = split(
            when(is_pair, "kv").otherwise(regexp_replace(encoded_row, ".:.", "k:v")), ""
        )
        key_indices = array_compact(
            transform(roles, lambda role, idx: when(role == "k", idx))
        )
        entries = transform(
            key_indices,
            lambda idx: struct(
                btrim(text_of(cells[idx]), lit(": ")).alias("key"),
                text_of(cells[idx + when(is_pair, 1).otherwise(2)]).alias("value"),
            ),
        )
        return F.filter(entries, lambda entry: is_pair | (entry["key"] != ""))

    def parse_table(table: Column) -> Column:
        rows = transform(
            slice_by_span("rows", table), lambda row: slice_by_span("cells", row)
        )
        return flatten(transform(rows, parse_row))

    return merge_repeated_keys(transform(F.slice("tables", 1, 2), parse_table))


def merge_repeated_keys(entry_arrays: Column) -> Column:
    """Deduplicate each inner array of ``key``/``value`` structs, keeping each key's first position and last value.

    Sorting makes duplicate keys adjacent, which avoids quadratic time on arrays with thousands of keys.
    """

    def sort_by_key(entries: Column) -> Column:
        return sort_array(
            transform(
                entries,
                lambda x, idx: struct(
                    x["key"].alias("key"), idx.alias("at"), x.alias("entry")
                ),
            )
        )

    def deduplicate_sorted(entries: Column) -> Column:
        firsts = F.filter(
            entries, lambda x, idx: ~x["key"].eqNullSafe(get(entries, idx - 1)["key"])
        )
        lasts = F.filter(
            entries, lambda x, idx: ~x["key"].eqNullSafe(get(entries, idx + 1)["key"])
        )
        merged = zip_with(
            firsts,
            lasts,
            lambda first, last: struct(first["at"], last["entry"].alias("entry")),
        )
        return sort_array(merged)["entry"]

    return transform(transform(entry_arrays, sort_by_key), deduplicate_sorted)


def with_particulars(outlines: DataFrame, *keys: str) -> DataFrame:
    """Add ``nama_perusahaan`` and the parts of the composite fields ``keys`` from ``facts``, defaulting to ``''``."""
    ship = col("ship")
    columns = {"nama_perusahaan": coalesce(ship[COMPANY_KEY], lit(""))}
    for key in keys:
        parts = split(ship[key], " / ")
        for idx, name in enumerate(COMPOSITE_FIELDS[key]):
            columns[name] = coalesce(btrim(get(parts, idx), lit(WHITE_SPACE)), lit(""))
    return outlines.withColumn(
        "ship", map_from_entries(get("facts", SHIP_TABLE_INDEX))
    ).withColumns(columns)


def with_schedule(outlines: DataFrame) -> DataFrame:
    """Add ``eta``, ``etd``, their source columns, ``jenis_trayek`` (route) and ``singgah`` (stop) from ``facts``.

    Each estimate is looked up by label: first in the dates table's keys, then in its values, then in the page text if
    the page has tables. Labels match as substrings, so the key ``Detail`` matches ``ETA``, consistent with the archived
    reports. Missing values default to ``''``.
    """
    text = array_join("pieces", " | ")
    dates = map_from_entries("dates")
    columns = {
        "jenis_trayek": coalesce(dates["Jenis Trayek"], lit("")),
        "singgah": coalesce(dates["Singgah"], lit("")),
    }
    for label in ("ETA", "ETD"):
        key_matches = F.filter(
            "dates", lambda entry: entry["key"].rlike(f"(?i){label}")
        )
        by_key = try_element_at(key_matches, lit(-1))["value"]
        by_value = get(
            F.filter("dates.value", lambda value: value.rlike(f"(?i){label}")), 0
        )
        is_in_text = (size("tables") > 0) & text.contains(label)
        after_label = substring(
            text, instr(text, label) + len(label), MAX_ESTIMATE_LENGTH - len(label)
        )
        by_text = btrim(
            regexp_extract(after_label, "[ :|-]*([^|]*)", 1), lit(WHITE_SPACE)
        )
        source = (
            when(by_key.isNotNull(), "key")
            .when(by_value.isNotNull(), "value")
            .when(is_in_text, "text")
        )
        columns[label.lower()] = coalesce(
            by_key, by_value, when(is_in_text, by_text).otherwise("")
        )
        columns[f"{label.lower()}_source"] = source.otherwise("none")
    return outlines.withColumn("dates", get("facts", DATES_TABLE_INDEX)).withColumns(
        columns
    )


@cache
def page_services(*phases: str) -> Column:
    """Return the page's services as an array of structs, ordered by table and then row.

    Each struct has ``service_index``, ``phase`` and the nine ``SERVICE_FIELDS``, which default to ``''``. Any table
    after the ship table that contains the service header is a service table; its first row is skipped. The phase is
    ``arrival``, ``departure`` or ``other``. If ``phases`` is given, only services in those phases are returned.
    """

    def parse_row(row: Column, idx: Column) -> Column:
        cells = slice_by_span(
            "cells", row.withField("size", least(row["size"], lit(len(SERVICE_FIELDS))))
        )
        code = text_of(get("cells", row["start"]))
        phase = when(code.isin(ARRIVAL_SERVICES), "arrival").when(
            code.isin(DEPARTURE_SERVICES), "departure"
        )
        return struct(
            idx.alias("service_index"),
            phase.otherwise("other").alias("phase"),
            cells.alias("cells"),
        )

    def with_cell_texts(service: Column) -> Column:
        return service.withField(
            "texts", transform(service["cells"], lambda cell: text_of(cell))
        )

    def build_record(service: Column) -> Column:
        texts, blank = service["texts"], lit("")
        fields = [
            coalesce(get(texts, idx), blank).alias(name)
            for idx, name in enumerate(SERVICE_FIELDS)
        ]
        return struct(
            service["service_index"].alias("service_index"),
            service["phase"].alias("phase"),
            *fields,
        )

    candidate_tables = transform(
        F.filter("tables", lambda _, idx: idx > 0),
        lambda table: slice_by_span("rows", table),
    )
    service_rows = transform(
        F.filter(candidate_tables, lambda rows: array_contains(rows["marked"], True)),
        lambda rows: F.filter(
            rows, lambda row, idx: (idx > 0) & (row["size"] >= MIN_SERVICE_CELLS)
        ),
    )
    services = transform(flatten(service_rows), parse_row)
    if phases:
        services = F.filter(services, lambda service: service["phase"].isin(*phases))
    return transform(transform(services, with_cell_texts), build_record)


def extract_pilotage_rows(
    pages: DataFrame, verifier_lists: DataFrame, *, current_only: bool = False
) -> DataFrame:
    """Return ``FETCH_KEYS`` and the sixteen report columns for the usable ``pages`` that qualify for the report.

    A page qualifies if it has a title and its first departure service is pilotage. Later pilotage services on the page
    are ignored, consistent with the archive. The category depends on whether the verifier exactly matches an entry in
    the extraction list. With ``current_only``, only each call's latest page counts, with no fallback to older pages.
    """
    return extract_pilotage_rows_from_outlines(
        parse_page_outlines(pages, *FETCH_KEYS),
        verifier_lists,
        current_only=current_only,
    )


def extract_pilotage_rows_from_outlines(
    outlines: DataFrame, verifier_lists: DataFrame, *, current_only: bool = False
) -> DataFrame:
    """Extract the same rows as ``extract_pilotage_rows`` from already parsed pages."""
    verifiers = verifier_lists.filter(col("list_name") == EXTRACT_LIST).distinct()
    first_departure = F.slice(page_services("departure"), 1, 1)
    outlines = outlines.select("*", inline_outer(first_departure))
    # Skip extraction for a page without pilotage, but keep a placeholder row: it may supersede a page with pilotage.
    pilotage_data = when(
        col("layanan") == PILOTAGE_SERVICE,
        array(struct(outlines.drop(*FETCH_KEYS).columns)),
    )
    rows = (
        outlines.select(*FETCH_KEYS, inline_outer(pilotage_data))
        .transform(with_title)
        .withColumn("facts", fact_tables())
        .transform(with_schedule)
        .transform(with_particulars, TONNAGES_KEY)
        .join(verifiers, col("verifikator") == col("verifier"), "left")
        .withColumns(
            {
                "tipe": lit(DEPARTURE_TYPE),
                "nomor_spk": col("nomor_produk"),
                "waktu_spk": when(
                    col("nomor_produk") != "", col("waktu_permohonan")
                ).otherwise(""),
                "kategori_spk": when(
                    col("verifier").isNotNull(), PELINDO_CATEGORY
                ).otherwise(NON_PELINDO_CATEGORY),
            }
        )
        .select(*FETCH_KEYS, *REPORT_COLUMNS, "title")
    )
    return (
        (newest_per_call(rows) if current_only else rows)
        .filter(col("title").isNotNull())
        .drop("title")
    )
