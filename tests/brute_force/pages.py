"""Reference implementations of the page parsing jobs."""

import math
import re
from collections import Counter, namedtuple
from datetime import datetime
from functools import cache, cached_property
from itertools import groupby

from tests.brute_force import group_by, label
from tests.brute_force.csv_files import HEADERS
from tests.brute_force.tree import parse

PHASE_BY_SERVICE = dict.fromkeys(["RPKRO", "PPK", "PKK", "SPM"], "arrival")
PHASE_BY_SERVICE |= dict.fromkeys(["SPOG", "SPB", "SPK PANDU"], "departure")
Service = namedtuple(
    "Service",
    "phase code requested approved took status verifier document berth integration",
)
EMPTY_SERVICE = Service(*[""] * 10)


class Page:
    def __init__(self, html: str):
        self.root = parse(html)
        self.tables = [table.below("tr") for table in self.root.below("table")]
        self.texts = [
            [[cell.text() for cell in row.below("th", "td")] for row in rows]
            for rows in self.tables
        ]

    @cached_property
    def title(self) -> tuple | None:
        """Return (title, source, call number, ship name), or None if the page has no title."""
        text_match = re.search(
            r"PKK\.[^\n-\r\x1c-\x1e\x85\u2028\u2029]{0,116}", self.root.text()
        )
        candidates = [
            (node.text(""), tag)
            for tag in "h1 h2 h3 h4 title".split()
            for node in self.root.below(tag)
        ]
        candidates.append((text_match[0] if text_match else "", "text"))
        titles = (
            (text, source, *text.partition(" - ")[::2])
            for text, source in candidates
            if "PKK." in text
        )
        return next(titles, None)

    def facts(self, table_index: int) -> dict:
        pairs = []
        for cells in (self.texts + [[], []])[table_index]:
            separator_mask = "".join(
                "s" if text in (":", "") else "x" for text in cells
            )
            candidates = [
                (cells[match.start()], cells[match.end() - 1])
                for match in re.finditer(".s.", separator_mask)
            ]
            pairs += (
                [cells]
                if len(cells) == 2
                else [pair for pair in candidates if pair[0].strip(": ")]
            )
        return {key.strip(": "): value for key, value in pairs}

    def parts(self, key: str, count: int) -> list[str]:
        return [
            part.strip()
            for part in self.facts(0).get(key, "").split(" / ") + [""] * count
        ][:count]

    def estimate(self, token: str) -> tuple[str, str]:
        candidates = [
            (value, "key")
            for key, value in reversed(self.facts(1).items())
            if token in key.upper()
        ]
        candidates += [
            (value, "value")
            for value in self.facts(1).values()
            if token in value.upper()
        ]
        if self.tables and (
            match := re.search(token + "(.{0,77})", self.root.text(" | "), re.DOTALL)
        ):
            candidates.append(
                (re.match(r"[ :|-]*([^|]*)", match[1])[1].strip(), "text")
            )
        return [*candidates, ("", "none")][0]

    @cached_property
    def route(self) -> tuple[str, str]:
        return self.facts(1).get("Jenis Trayek", ""), self.facts(1).get("Singgah", "")

    @cached_property
    def services(self) -> list[Service]:
        return [
            Service(PHASE_BY_SERVICE.get(cells[0], "other"), *(cells + [""] * 4)[:9])
            for rows, texts in list(zip(self.tables, self.texts))[1:]
            if any(row.mentions("Layanan") for row in rows)
            for cells in texts[1:]
            if len(cells) > 4
        ]

    def phase(self, name: str) -> list[Service]:
        return [service for service in self.services if service.phase == name]

    def first(self, phase: str) -> Service:
        return [*self.phase(phase), EMPTY_SERVICE][0]

    def report_row(self, tipe: str, service: Service) -> tuple:
        spk_number = service.document if "SPK" in service.code else ""
        estimates = self.estimate("ETA")[0], self.estimate("ETD")[0]
        ship_fields = (
            self.facts(0).get("Nama Perusahaan", ""),
            self.parts("GT / DWT", 1)[0],
        )
        service_fields = (
            service.code,
            service.verifier,
            service.document,
            service.berth,
            spk_number,
            spk_number and service.requested,
        )
        return (
            *self.title[2:],
            *estimates,
            *ship_fields,
            *self.route,
            tipe,
            *service_fields,
        )

    @cached_property
    def is_reported(self) -> bool:
        return bool(self.title) and self.first("departure").code == "SPK PANDU"

    def badge(self) -> str | None:
        def find_badges(node):
            return [
                descendant
                for descendant in (node.below() if node else [])
                if "badge" in descendant.attributes.get("class", "")
            ]

        labels = [
            text_node
            for text_node in self.root.below("#piece")
            if re.search("nakhoda|captain", text_node.content.lower())
        ]
        nearby_badges = [
            badge
            for text_node in labels
            for badge in find_badges(text_node.parent)
            + find_badges(text_node.parent.next_element())
        ]
        return (
            nearby_badges[0].text("")
            if nearby_badges
            else next(
                (badge.text("") or None for badge in find_badges(self.root)), None
            )
        )


read = cache(Page)


def captain(text: str | None) -> str:
    for word in "nakhoda NAKHODA Nakhoda captain CAPTAIN Captain".split():
        text = "".join((text or "").split(word))
    return text.strip(" :,-").strip()


def parse_portal_time(text: str | None) -> datetime | None:
    for time_format in ("%Y-%m-%d %H:%M:%S", "%d-%m-%Y %H:%M"):
        try:
            timestamp = datetime.strptime(text or "", time_format)
        except ValueError:
            continue
        if timestamp.strftime(time_format) == text and 1900 <= timestamp.year < 2100:
            return timestamp
    return None


def usable(tables) -> list[tuple[dict, Page]]:
    """Return the usable fetches with their parsed pages, oldest first."""
    fetches = sorted(
        tables["detail_pages"],
        key=lambda fetch: (fetch["fetched_at"], fetch["page_id"]),
    )
    return [
        (fetch, read(fetch["html"]))
        for fetch in fetches
        if fetch["http_status"] == 200 and fetch["html"]
    ]


def current(tables) -> dict[str, tuple[dict, Page]]:
    return {fetch["nomor_pkk"]: (fetch, page) for fetch, page in usable(tables)}


def page_text(tables):
    for fetch, page in usable(tables):
        yield fetch["page_id"], len(page.root.below("#piece")), len(
            page.tables
        ), page.root.text()


def page_titles(tables):
    return (
        (fetch["page_id"], *page.title) for fetch, page in usable(tables) if page.title
    )


def captain_names(tables):
    return (
        (fetch["page_id"], page.badge(), captain(page.badge()))
        for fetch, page in usable(tables)
    )


def page_table_cells(tables):
    for fetch, page in usable(tables):
        for table_index, rows in enumerate(page.tables):
            for row_index, cells in enumerate(node.below("th", "td") for node in rows):
                for cell_index, cell in enumerate(cells):
                    yield fetch[
                        "page_id"
                    ], table_index, row_index, cell_index, cell.tag == "th", cell.text()


def page_facts(tables):
    for fetch, page in usable(tables):
        for table_index in (0, 1):
            for position, (key, value) in enumerate(page.facts(table_index).items()):
                yield fetch["page_id"], table_index, key, position, value


def ship_particulars(tables):
    keys = (
        "Bendera / Call Sign / IMO",
        "GT / DWT",
        "Draft Depan / Belakang / Max",
        "Panjang / Lebar",
    )
    for fetch, page in usable(tables):
        parts = (part for key in keys for part in page.parts(key, key.count("/") + 1))
        yield fetch["page_id"], page.facts(0).get("Nama Perusahaan", ""), *parts


def call_schedule(tables):
    for fetch, page in usable(tables):
        yield fetch["page_id"], *page.estimate("ETA"), *page.estimate(
            "ETD"
        ), *page.route


def call_cards(tables):
    for call_number, (fetch, page) in current(tables).items():
        estimates = page.estimate("ETA")[0], page.estimate("ETD")[0]
        facts = "\n".join(f"{key}: {value}" for key, value in page.facts(0).items())
        yield call_number, fetch["page_id"], page.title and page.title[0], captain(
            page.badge()
        ), *estimates, facts


def service_records(tables):
    for fetch, page in usable(tables):
        yield from (
            (fetch["page_id"], index, *service)
            for index, service in enumerate(page.services)
        )


def phase_summary(tables):
    for fetch, page in usable(tables):
        for phase in ("arrival", "departure"):
            statuses = [service.status for service in page.phase(phase)]
            first_service = page.first(phase)
            yield fetch["page_id"], phase, len(statuses), "; ".join(
                statuses
            ), *first_service[1:5], *first_service[6:]


def service_unpivot(tables):
    for fetch, page in usable(tables):
        rows = [
            ("Kedatangan", page.first("arrival")),
            ("Keberangkatan", page.first("departure")),
        ]
        rows += [(service.code, service) for service in page.phase("other")]
        yield from (
            (fetch["page_id"], index, *page.report_row(*row))
            for index, row in enumerate(rows)
            if page.title
        )


def page_validation(tables):
    for fetch in tables["detail_pages"]:
        page = read(fetch["http_status"] == 200 and fetch["html"] or "")
        codes = [service.code for service in page.phase("departure")]
        checks = {
            "fetch_failed": fetch["http_status"] != 200,
            "empty_page": not fetch["html"],
            "no_title": not page.title,
            "no_tables": not page.tables,
            "no_departure": not codes,
            "reported": page.is_reported,
            "pilotage_not_first": "SPK PANDU" in codes,
            "no_pilotage": True,
        }
        outcome = next(name for name, applies in checks.items() if applies)
        yield fetch["page_id"], fetch["nomor_pkk"], outcome, page.title and page.title[
            2
        ] == fetch["nomor_pkk"]


def page_layout_drift(tables):
    def get_layout_key(fetched_page):
        fetch, page = fetched_page
        source = page.title[1] if page.title else "none"
        return (
            fetch["fetched_at"].date().replace(day=1),
            source,
            "|".join(sorted(page.facts(0))),
        )

    pages_by_layout = group_by(usable(tables), get_layout_key)
    for key, pages in pages_by_layout.items():
        month_total = sum(
            len(other_pages)
            for other_key, other_pages in pages_by_layout.items()
            if other_key[0] == key[0]
        )
        n_blank = sum(page.parts("GT / DWT", 1) == [""] for _, page in pages)
        is_new = key == min(
            other_key for other_key in pages_by_layout if other_key[1:] == key[1:]
        )
        yield *key, len(pages), len(pages) / month_total, n_blank, is_new


def all_pilotage_services(tables):
    for call_number, (fetch, page) in current(tables).items():
        for index, service in enumerate(page.services):
            if page.title and service.code == "SPK PANDU":
                order = (
                    service.status,
                    service.verifier,
                    service.document,
                    service.document and service.requested,
                )
                category = label(tables, "extract", service.verifier)
                yield call_number, index, fetch[
                    "page_id"
                ], *order, category, service is page.first("departure")


def hidden_pilotage_by_port(tables):
    port_by_page = {
        fetch["page_id"]: fetch["port_code"] or "" for fetch in tables["detail_pages"]
    }
    first_services = [
        min(services)
        for services in group_by(
            all_pilotage_services(tables), lambda row: row[0]
        ).values()
    ]
    for port, calls in group_by(
        first_services, lambda row: port_by_page[row[2]]
    ).items():
        pelindo_flags = [category == "PELINDO" for *_, category, _ in calls]
        reported_pelindo_flags = [
            category == "PELINDO" for *_, category, in_report in calls if in_report
        ]
        reported_share = (
            sum(reported_pelindo_flags) / len(reported_pelindo_flags)
            if reported_pelindo_flags
            else None
        )
        yield port, len(calls), len(calls) - len(
            reported_pelindo_flags
        ), reported_share, sum(pelindo_flags) / len(pelindo_flags)


def service_status_history(tables):
    all_observations = [
        (fetch["nomor_pkk"], code, services[0].status, fetch["fetched_at"])
        for fetch, page in usable(tables)
        for code, services in group_by(
            page.services, lambda service: service.code
        ).items()
    ]
    for key, observations in group_by(
        all_observations, lambda observation: observation[:2]
    ).items():
        runs = [
            list(run)
            for _, run in groupby(observations, lambda observation: observation[2])
        ]
        for version, run in enumerate(runs, 1):
            yield *key, version, *run[0][2:], (
                runs[version][0][3] if version < len(runs) else None
            ), len(run)


def service_approval_times(tables):
    port_services = [
        (fetch["port_code"] or "", service)
        for fetch, page in current(tables).values()
        for service in page.services
    ]
    for key, group in group_by(
        port_services, lambda pair: (pair[0], pair[1].code)
    ).items():
        times = [
            (parse_portal_time(service.requested), parse_portal_time(service.approved))
            for _, service in group
        ]
        durations = sorted(
            int((end - start).total_seconds())
            for start, end in times
            if start and end and end >= start
        )
        percentiles = [
            (
                durations[math.ceil(len(durations) * decile / 10) - 1]
                if durations
                else None
            )
            for decile in (5, 9)
        ]
        yield *key, len(group), len(durations), (
            sum(durations) / len(durations) if durations else None
        ), *percentiles


def service_sequence_variants(tables):
    pages = [page for _, page in current(tables).values()]
    sequence_counts = Counter(
        tuple(service.code for service in page.services if service.phase != "other")
        for page in pages
    )
    for sequence, count in sequence_counts.items():
        departures = [
            code for code in sequence if PHASE_BY_SERVICE[code] == "departure"
        ]
        rank = 1 + sum(other_count > count for other_count in sequence_counts.values())
        yield ">".join(
            sequence
        ), count, count / sequence_counts.total(), rank, "SPK PANDU" in sequence and departures[
            0
        ] != "SPK PANDU"


def stream_current_calls(tables):
    n_pages = Counter(fetch["nomor_pkk"] for fetch, _ in usable(tables))
    for call_number, (fetch, page) in current(tables).items():
        statuses = (
            "; ".join(service.status for service in page.phase(phase))
            for phase in ("arrival", "departure")
        )
        yield call_number, fetch["page_id"], fetch[
            "fetched_at"
        ], page.title and page.title[3], *statuses, n_pages[call_number]


def table_records_export(tables):
    for fetch in sorted(
        tables["table_pages"], key=lambda fetch: fetch["table_page_id"]
    ):
        rows = [*read(fetch["html"] or "").tables, []][0]
        column_names = {}
        if rows and rows[0].below("th"):
            column_names, rows = {
                position: cell.text()
                for position, cell in enumerate(rows[0].below("th", "td"))
            }, rows[1:]
        for record_index, cells in enumerate(
            filter(None, (row.below("td") for row in rows))
        ):
            record = {
                column_names.get(position, f"col_{position}"): cell.text()
                for position, cell in enumerate(cells)
            }
            yield from (
                (fetch["table_page_id"], record_index, *field)
                for field in record.items()
            )


def table_key_union(tables):
    for position, (name, occurrences) in enumerate(
        group_by(table_records_export(tables), lambda field: field[2]).items()
    ):
        yield name, position, occurrences[0][0], len(occurrences), len(
            {occurrence[0] for occurrence in occurrences}
        )


def build_table_records(tables) -> list[dict]:
    fields_by_record = group_by(table_records_export(tables), lambda field: field[:2])
    return [dict(field[2:] for field in fields) for fields in fields_by_record.values()]


def named_files_publish(tables):
    for index, row in enumerate(
        sorted(tables["report_rows"], key=lambda row: row["row_id"])
    ):
        yield "report.csv", index, "|".join(HEADERS), "|".join(
            value or "" for value in list(row.values())[2:]
        )
    for index, record in enumerate(build_table_records(tables)):
        yield "records.json", index, "|".join(record), "|".join(record.values())


def parsed_page_store(tables):
    fetches = [
        fetch
        for fetch in tables["detail_pages"]
        if fetch["http_status"] == 200 and fetch["html"]
    ]
    fetches.sort(key=lambda fetch: (fetch["fetched_at"], fetch["page_id"]))
    latest_by_call = {fetch["nomor_pkk"]: fetch for fetch in fetches}
    for html, duplicates in group_by(fetches, lambda fetch: fetch["html"]).items():
        page, parse_run = read(html), (
            1 if f"{duplicates[0]['fetched_at']:%Y-%m}" < "2025-07" else 2
        )
        n_cells = sum(len(cells) for rows in page.texts for cells in rows)
        counts = (
            len(page.root.below("#piece")),
            n_cells,
            len(page.facts(0)) + len(page.facts(1)),
            len(page.services),
        )
        for fetch in duplicates:
            fetch_fields = (
                fetch["page_id"],
                fetch["nomor_pkk"],
                parse_run,
                len(duplicates),
                latest_by_call[fetch["nomor_pkk"]] is fetch,
            )
            yield *fetch_fields, page.title and page.title[0], *counts
