"""Reference implementations of the pilotage report jobs."""

import json
from itertools import product

from tests.brute_force import group_by, label
from tests.brute_force.pages import current, usable


def entries(tables) -> list[tuple]:
    """Return (listing ID, item index, port code, kind, year, month, call number) for each valid listing entry."""
    listing_entries = []
    for fetch in tables["listing_fetches"]:
        try:
            items = json.loads(fetch["payload"])["data"]
        except (ValueError, TypeError, KeyError):
            continue
        batch = (
            fetch["port_code"],
            fetch["kind"],
            fetch["call_year"],
            fetch["call_month"],
        )
        for item_index, item in enumerate(
            items if fetch["http_status"] == 200 and isinstance(items, list) else []
        ):
            match item:
                case {"nomor_pkk": str(call_number)} if call_number:
                    listing_entries.append(
                        (fetch["listing_id"], item_index, *batch, call_number)
                    )
    return listing_entries


def build_labelled_row(tables, page) -> tuple:
    service = page.first("departure")
    return *page.report_row("Keberangkatan", service), label(
        tables, "extract", service.verifier
    )


def reported(tables) -> dict[str, tuple]:
    return {
        call_number: build_labelled_row(tables, page)
        for call_number, (_, page) in current(tables).items()
        if page.is_reported
    }


def batches(tables, run) -> list[tuple]:
    options = run["port_codes"], run["call_months"], run["kinds"]
    ports, months, kinds = (
        [value for value in option or [] if value is not None] for option in options
    )
    if not ports or "all" in ports:
        ports = [port["port_code"] for port in tables["ports"]]
    year = 2025 if run["call_year"] is None else run["call_year"]
    return list(
        product(
            ports,
            kinds or ["dn", "ln"],
            [year],
            months or range(1, run["started_at"].month + 1),
        )
    )


def pilotage_report_resume(tables):
    year_batches = set(
        batches(
            tables,
            {
                "port_codes": [],
                "call_year": 2025,
                "call_months": range(1, 13),
                "kinds": [],
            },
        )
    )
    rows = reported(tables)
    return [
        (*entry[:6], *rows[entry[6]])
        for entry in entries(tables)
        if entry[2:6] in year_batches and entry[6] in rows
    ]


def pilotage_report(tables):
    return (row[6:] for row in pilotage_report_resume(tables))


def pilotage_report_runs(tables):
    entries_by_batch = group_by(entries(tables), lambda entry: entry[2:6])
    rows = reported(tables)
    for run in tables["crawl_runs"]:
        for port, requested_batches in group_by(
            [] if run["lookup_pkk"] else batches(tables, run), lambda batch: batch[0]
        ).items():
            call_numbers = [
                entry[6]
                for batch in requested_batches
                for entry in entries_by_batch[batch]
            ]
            labels = [
                rows[call_number][-1]
                for call_number in call_numbers
                if call_number in rows
            ]
            n_empty = sum(not entries_by_batch[batch] for batch in requested_batches)
            yield run["run_id"], port, len(requested_batches), n_empty, len(
                call_numbers
            ), len(labels), labels.count("PELINDO")


def single_call_report(tables):
    rows = reported(tables)
    lookups = [
        (run["run_id"], run["lookup_pkk"])
        for run in tables["crawl_runs"]
        if run["lookup_pkk"]
    ]
    return (
        (run_id, *rows[call_number])
        for run_id, call_number in lookups
        if call_number in rows
    )


def stream_pilotage_report(tables):
    for fetch, page in usable(tables):
        if page.is_reported:
            yield fetch["page_id"], fetch["fetched_at"], *build_labelled_row(
                tables, page
            )


def report_upsert(tables):
    versions = sorted(
        tables["report_rows"], key=lambda row: (row["exported_at"], row["row_id"])
    )
    pilotage_rows = (
        row for row in versions if row["layanan"] == "SPK PANDU" and row["no_pkk"]
    )
    stored_rows = {
        row["no_pkk"]: (*list(row.values())[2:], row["exported_at"], "kept")
        for row in pilotage_rows
    }
    for call_number, (_, fetched_at, *row) in {
        row[2]: row for row in stream_pilotage_report(tables)
    }.items():
        if call_number not in stored_rows or fetched_at > stored_rows[call_number][-2]:
            stored_rows[call_number] = (
                *row,
                fetched_at,
                "updated" if call_number in stored_rows else "inserted",
            )
    return stored_rows.values()


def crawl_coverage(tables):
    pages = current(tables)
    calls_with_title = {
        call_number for call_number, (_, page) in pages.items() if page.title
    }
    stages = (
        {fetch["nomor_pkk"] for fetch in tables["detail_pages"]},
        set(pages),
        calls_with_title,
        set(reported(tables)),
    )
    for batch, batch_entries in group_by(
        entries(tables), lambda entry: entry[2:6]
    ).items():
        calls = {entry[6] for entry in batch_entries}
        yield *batch, len(calls), *(len(calls & stage) for stage in stages), len(
            calls & stages[1]
        ) / len(calls)


stored_call_reports = single_call_report
