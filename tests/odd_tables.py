"""Small fuzz tables covering ties, nulls, duplicates, malformed documents and hot keys with a third of the rows.

All names, numbers and corrupted strings are synthetic test data.
"""

import json
import random
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from tests import odd_values as odd
from tests.brute_force.csv_files import HEADERS

# Both timestamps are close enough to month end that a different time zone would shift them into the next month.
START_TIME = datetime(2025, 1, 31, 22, tzinfo=UTC)
FIRST_ARRIVAL = datetime(2023, 10, 31, 20, tzinfo=UTC)

PORTS = ["QXAAA", "QXBBB", "QXCCC", "QXDDD", "QXEEE"]
CALL_NUMBERS = [
    f"PKK.{'DL'[number % 2]}N.{PORTS[number % 5]}.2501.{number:03d}"
    for number in range(120)
]


class FuzzRandom(random.Random):
    def hot(self, choices: Sequence):
        """Return the first choice with probability 1/3; otherwise sample uniformly from all choices."""
        return choices[0] if self.random() < 1 / 3 else self.choice(choices)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.8 else self.choice(alternatives)

    def moment(self) -> datetime:
        """Sample from a small set of timestamps so that ties and gaps of exactly 30 minutes are common."""
        return START_TIME + timedelta(
            minutes=30 * self.randrange(40), microseconds=self.hot([0, 0, 1, 999_999])
        )

    def tag_soup(self) -> str:
        return "".join(self.choices(odd.MARKUP, k=self.randrange(60)))


def generate_fuzz_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every table, keyed by table name."""
    rng = FuzzRandom(seed)
    return {
        "ports": [
            ("QXAAA", "A", "North"),
            ("QXBBB", None, "North"),
            ("QXCCC", "C", None),
            ("QXZZZ", "Idle", "South"),
        ],
        "verifier_lists": _make_verifier_lists(),
        "crawl_runs": _make_crawl_runs(),
        "listing_fetches": _make_listing_fetches(rng),
        "detail_pages": [_make_detail_page(rng, page_id) for page_id in range(400)],
        "report_rows": _make_report_rows(rng),
        "csv_files": _make_csv_files(rng),
        "ship_exports": _make_ship_exports(rng),
        "table_pages": [_make_table_page(rng, page_id) for page_id in range(60)],
        "portal_crawls": [run[:-1] for run in _make_crawl_runs()[:4]],
        "portal_answers": _make_portal_responses(rng),
    }


def _make_verifier_lists() -> list[tuple]:
    shared_verifiers = (
        "PT LISTED",
        "PT LISTED",
        "PT Listed (Induk)",
        "NA",
        "NEVER SEEN",
    )
    shared_rows = [
        (verifier, list_name)
        for verifier in shared_verifiers
        for list_name in ("extract", "relabel")
    ]
    return [
        *shared_rows,
        ("ONLY EXTRACT", "extract"),
        ("ONLY RELABEL", "relabel"),
        ("PT RIVAL", "other"),
    ]


def _make_crawl_runs() -> list[tuple]:
    call_numbers = [*CALL_NUMBERS[:40] * 2, "a/b"]
    lookup_runs = [
        (run_id, START_TIME, ["all"], 2025, None, None, call_number)
        for run_id, call_number in enumerate(call_numbers, 10)
    ]
    return [
        (1, START_TIME, None, None, None, None, None),
        (2, START_TIME, [None], 2024, [None], [], ""),
        (
            3,
            START_TIME,
            ["QXAAA", "QXAAA", None, "QXDDD", "ALL", " qxaaa"],
            2025,
            [1, 1, 13, -1],
            ["dn", "DN"],
            None,
        ),
        (4, START_TIME, ["QXEEE", "all"], 2025, [12, 2], ["ln", None], None),
        *lookup_runs,
    ]


def _make_listing_fetches(rng: FuzzRandom) -> list[dict]:
    def make_payload() -> str:
        return json.dumps(
            {
                "data": [
                    {"nomor_pkk": rng.hot(CALL_NUMBERS[:1] + CALL_NUMBERS[4:])}
                    for _ in range(rng.randrange(9))
                ]
            }
        )

    responses = [(200, payload) for payload in odd.PAYLOADS]
    responses += [(rng.mostly(200, 429, 503, None), make_payload()) for _ in range(120)]
    return [
        {
            "listing_id": listing_id,
            "request_id": rng.hot(range(80)),
            "port_code": rng.hot(PORTS),
            "kind": rng.hot(["dn", "ln", "DN"]),
            "call_year": rng.mostly(2025, 2024),
            "call_month": rng.hot([1, 2, 12, 13]),
            "attempt": rng.randint(1, 3),
            "fetched_at": rng.moment(),
            "http_status": status,
            "payload": payload,
        }
        for listing_id, (status, payload) in enumerate(responses)
    ]


def _make_portal_responses(rng: FuzzRandom) -> list[tuple]:
    def make_listing_response() -> tuple[str, str | None]:
        url_path = f"{rng.hot(PORTS)}/{rng.hot(['dn', 'ln'])}/{rng.mostly(2025, 2024)}/{rng.hot([1, 2, 13]):02d}"
        payload = json.dumps(
            {
                "data": [
                    {"nomor_pkk": rng.hot(CALL_NUMBERS[:12])}
                    for _ in range(rng.randrange(9))
                ]
            }
        )
        return url_path, rng.mostly(payload, *odd.PAYLOADS)

    def make_detail_response() -> tuple[str, str | None]:
        return f"detail?nomor_pkk={rng.hot(CALL_NUMBERS[:10])}", rng.hot(
            ["<p>é🚢", " ", "", None]
        )

    responses = [
        rng.choice([make_listing_response, make_detail_response])() for _ in range(500)
    ]
    return [
        (
            response_id,
            rng.hot([3, 1, 2, 4, 5]),
            url_path,
            rng.hot([1, 2, 3, 4]),
            rng.mostly(200, 503, None),
            body,
        )
        for response_id, (url_path, body) in enumerate(responses)
    ]


def _make_html_row(*cells: str, tag: str = "td") -> str:
    return "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells) + "</tr>"


def _make_fact_table(rng: FuzzRandom, fields: dict[str, str]) -> str:
    sampled_fields = rng.choices(list(fields.items()), k=len(fields))
    rows = [
        _make_html_row(key, *rng.choice([[":"], ["&nbsp;"], []]), value)
        for key, value in sampled_fields
    ]
    noise_row = _make_html_row(
        *rng.choices(
            ["", ":", "GT / DWT", "x :", "Detail", "KETAPANG"], k=rng.randrange(9)
        )
    )
    return f"<table>{''.join(rows)}{noise_row}</table>"


def _make_service_table(rng: FuzzRandom) -> str:
    def make_row() -> str:
        cells = [
            rng.hot(
                [
                    "SPK PANDU",
                    "SPB",
                    "SPOG",
                    "PKK",
                    "PPK",
                    "SPK TUNDA",
                    "spk pandu",
                    "",
                    "SPK<br>PANDU",
                ]
            ),
            rng.hot(odd.TIMES),
            rng.hot(odd.TIMES[1:]),
            "1 menit",
            rng.hot(["OK", "ok", "WAIT", ""]),
            rng.hot(odd.VERIFIERS),
            rng.choice(["", "DOC/1"]),
            *("Berth", "Sent", "surplus"),
        ]
        return _make_html_row(*cells[: rng.hot([9, 4, 5, 7, 10])])

    header = rng.mostly(
        _make_html_row("Layanan", *"abcd", tag="th"), "", "<tr><!-- Layanan --></tr>"
    )
    return (
        f"<table>{header}{''.join(make_row() for _ in range(rng.randrange(5)))}</table>"
    )


def _make_call_html(rng: FuzzRandom, call_number: str) -> str:
    titles = [
        f"<h2>{call_number} - KM A</h2>",
        f"<title>{call_number}</title><h4><b>{call_number}</b> - B</h4>",
        f"<p>{call_number} - C\n.",
        "",
    ]
    captains = [
        '<p>Nakhoda<b class="badge">Captain: X,</b></p>',
        '<dt>captain</dt><dd><i class="badge"/></dd>',
    ]
    ship_fields = {
        "Nama Perusahaan": "A &amp; B",
        "GT / DWT": rng.choice(["1 / 2", "1/2", " / 3"]),
        "Panjang / Lebar": "1",
    }
    voyage_fields = {
        "ETA": rng.choice(odd.TIMES),
        "Rencana etd": "soon",
        "Jenis Trayek": "Liner",
        "Singgah": 'A "B",\nC',
    }
    fragments = [
        rng.hot(titles),
        rng.choice(captains),
        _make_fact_table(rng, ship_fields),
        _make_fact_table(rng, voyage_fields),
    ]
    fragments += [_make_service_table(rng) for _ in range(rng.mostly(3, 0, 1))]
    fragments.insert(rng.randrange(len(fragments)), rng.mostly("", rng.tag_soup()))
    return "".join(fragments).replace("</td>", rng.mostly("</td>", "</TD>", ""))


def _make_detail_page(rng: FuzzRandom, page_id: int) -> tuple:
    call_number = rng.hot(CALL_NUMBERS[:110])
    html = rng.mostly(
        rng.mostly(_make_call_html(rng, call_number), rng.tag_soup()),
        rng.tag_soup(),
        " ",
        "",
        None,
    )
    return (
        page_id,
        call_number,
        rng.hot([*PORTS[:3], None]),
        rng.moment(),
        rng.mostly(200, 429, 500, None),
        html,
    )


def _make_report_row(rng: FuzzRandom, row_id: int) -> dict:
    def fuzz_timestamp(timestamp: datetime) -> str | None:
        return rng.mostly(
            f"{timestamp:%Y-%m-%d %H:%M:%S}",
            f"{timestamp:%d-%m-%Y %H:%M}",
            rng.choice([*odd.TIMES, None]),
        )

    call_number = f"PKK.{rng.choice('DL')}N.{rng.hot(PORTS)}.{rng.randrange(300)}"
    eta = FIRST_ARRIVAL + timedelta(
        days=45 * rng.hot(range(11)), hours=6 * rng.randrange(30)
    )
    export_day = rng.choice(
        [START_TIME, *(datetime(2024, month, 1, tzinfo=UTC) for month in (6, 6, 7, 8))]
    )
    return {
        "row_id": row_id,
        "exported_at": export_day + timedelta(hours=rng.choice([0, 0, 19])),
        "no_pkk": rng.hot(
            [
                CALL_NUMBERS[0],
                rng.choice(CALL_NUMBERS),
                None,
                "",
                f"pkk.dn.QXAAA.{row_id}",
                *[call_number] * 30,
            ]
        ),
        "nama_kapal": rng.hot(odd.SHIPS),
        "eta": fuzz_timestamp(eta),
        "etd": fuzz_timestamp(
            eta + timedelta(hours=rng.choice([-6, 0, 3, 3, 6, 6, 12, 48, 5_000]))
        ),
        "nama_perusahaan": rng.hot(odd.COMPANIES),
        "gt": rng.choice(odd.TONNAGES),
        "jenis_trayek": rng.choice(
            ["Liner", "LINER", "liner ", "é", "unknown", "nan", None]
        ),
        "singgah": rng.choice([*odd.TEXTS, "x" * 12_000, "", None]),
        "tipe": "Keberangkatan",
        "layanan": rng.mostly("SPK PANDU", "SPK PANDU ", "SPB", None),
        "verifikator": rng.hot([*odd.VERIFIERS, None]),
        "nomor_produk": rng.choice(["DOC/1", "", None]),
        "lokasi_sandar": rng.hot(["Berth 1", "berth 1", "Berth 2", "", None]),
        "nomor_spk": rng.hot(["SPK/1", f"SPK/{rng.randrange(400)}", "-", None]),
        "waktu_spk": fuzz_timestamp(eta),
        "kategori_spk": rng.choice(["OLD", "", None]),
    }


def _make_report_rows(rng: FuzzRandom) -> list[dict]:
    rows = [_make_report_row(rng, row_id) for row_id in range(900)]
    return rows + rng.sample(rows, 60)


def _make_csv_files(rng: FuzzRandom) -> list[tuple]:
    def make_field(header: str) -> str:
        choices = {"Layanan": ["SPK PANDU", "SPB"], "Verifikator": odd.VERIFIERS}.get(
            header, odd.TEXTS
        )
        return '"' + rng.hot(choices).replace('"', '""') + '"'

    def make_csv_text() -> str:
        headers = rng.sample([*HEADERS, "Extra"], rng.randint(14, 17))
        records = [
            ",".join(map(make_field, headers[: rng.mostly(17, 9)]))
            for _ in range(rng.randrange(8))
        ]
        return rng.choice(["", "﻿"]) + rng.choice(["\n", "\r\n"]).join(
            [",".join(headers), *records]
        )

    csv_texts = odd.CSV_TEXTS + [make_csv_text() for _ in range(20)]
    return [
        (file_id, "report.csv", START_TIME, content)
        for file_id, content in enumerate(csv_texts)
    ]


def _make_ship_exports(rng: FuzzRandom) -> list[dict]:
    def make_ship_info() -> str:
        base_id = rng.hot(range(60))
        call_sign = rng.choice([base_id, base_id + 1, base_id + 1, "-"])
        imo = rng.mostly(base_id, "")
        fields = {
            "Nama Perusahaan": rng.choice(["PT A", "-"]),
            "Bendera / Call Sign / IMO :": f"FLAG / {call_sign} / {imo}",
            "GT / DWT": rng.choice(["10 / 20", " 30  /  x", "1.5 / 2", "4/5"]),
        }
        return rng.choice([json.dumps, repr])(fields)

    return [
        {
            "export_id": export_id,
            "scraped_at": FIRST_ARRIVAL
            + timedelta(days=45 * rng.randrange(11), hours=rng.choice([0, 60])),
            "no_pkk": rng.choice(CALL_NUMBERS),
            "nama_kapal": rng.hot(["KM HOT", "KM A", "KM B", "NA", "", None]),
            "nakhoda": rng.choice(
                ["Nakhoda : A", "\xa0CAPnakhodaTAIN B -\t", "cApTaIn C", ":", None]
            ),
            "ship_info": ship_info,
        }
        for export_id, ship_info in enumerate(
            odd.SHIP_INFO_VALUES + [make_ship_info() for _ in range(400)]
        )
    ]


def _make_table_page(rng: FuzzRandom, page_id: int) -> tuple:
    header = _make_html_row(
        *rng.choices(["No", "no", "", "col_3", "a.b", 'x,"y"'], k=rng.randrange(5)),
        tag="th",
    )
    rows = "".join(
        _make_html_row(*rng.choices(odd.TEXTS, k=rng.randrange(6)))
        for _ in range(rng.randrange(5))
    )
    html = (
        "<table>"
        + rng.mostly(header, "")
        + rows.replace("<tr>", rng.mostly("<tr>", "<tr><th>row</th>"))
    )
    return (
        page_id,
        "https://portal.example/board",
        rng.moment(),
        rng.mostly(html, rng.tag_soup(), "", None),
    )
