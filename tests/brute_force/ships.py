"""Reference implementations of the raw ship export jobs. Assumes numbers use Python's default formatting."""

import ast
import json
import re

from tests.brute_force import group_by
from tests.brute_force.pages import captain
from tests.brute_force.pages import read as read_page

TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "list",
    type(None): "null",
}


def reading(cell: str | None) -> tuple[str, object]:
    text = (cell or "").strip()
    parsers = {
        "json": (json.loads, text),
        "requoted": (json.loads, re.sub("''?", '"', text)),
        "literal": (ast.literal_eval, text),
    }
    for name, (parser, source) in parsers.items():
        try:
            return name, parser(source)
        except (ValueError, SyntaxError):
            pass
    return "unreadable" if text else "missing", None


def content(export: dict) -> dict:
    value = reading(export["ship_info"])[1]
    return value if isinstance(value, dict) else {}


def leaves(fields: dict) -> dict:
    objects = {key: value for key, value in fields.items() if isinstance(value, dict)}
    flattened = {
        f"{key}.{name}": leaf
        for key, value in objects.items()
        for name, leaf in leaves(value).items()
    }
    return {
        key: value for key, value in fields.items() if key not in objects
    } | flattened


def clean_export(export: dict) -> dict:
    fields = {
        key.strip().rstrip(":").strip(): text
        for key, text in content(export).items()
        if isinstance(text, str)
    }
    identifiers = fields.get("Bendera / Call Sign / IMO", "").split(" / ") + ["", ""]
    tonnages = fields.get("GT / DWT", "").split(" / ") + [""]
    texts = [fields.get("Nama Perusahaan", ""), *identifiers[:3], *tonnages[:2]]
    texts = [text.strip() if re.search("[A-Za-z1-9]", text) else None for text in texts]
    numbers = [
        int(text) if re.fullmatch("[0-9]{1,9}", text or "") else None
        for text in texts[4:]
    ]
    columns = "company flag call_sign imo gt dwt captain".split()
    return dict(zip(columns, [*texts[:4], *numbers, captain(export["nakhoda"])]))


def ship_info_parse(tables):
    for export in tables["ship_exports"]:
        parse_method, value = reading(export["ship_info"])
        company = content(export).get("Nama Perusahaan")
        company = company if isinstance(company, str) else None
        yield export["export_id"], parse_method, isinstance(value, dict), len(
            content(export)
        ), company


def ship_info_expand(tables):
    for export in tables["ship_exports"]:
        for path, leaf in leaves(content(export)).items():
            if leaf is not None:
                text = (
                    leaf
                    if isinstance(leaf, str)
                    else json.dumps(leaf, separators=(",", ":"), ensure_ascii=False)
                )
                yield export["export_id"], path, text


def ship_info_schema(tables):
    field_types = [
        (path, TYPE_NAMES[type(leaf)], export["export_id"])
        for export in tables["ship_exports"]
        for path, leaf in leaves(content(export)).items()
    ]
    for path, rows in group_by(field_types, lambda row: row[0]).items():
        counts = (
            sum(row[1] == dtype for row in rows)
            for dtype in ("string", "number", "boolean", "list", "null")
        )
        yield path, len(rows), *counts, min(row[2] for row in rows)


def ship_export_clean(tables):
    return (
        (export["export_id"], *clean_export(export).values())
        for export in tables["ship_exports"]
    )


def ship_register(tables):
    exports = sorted(
        tables["ship_exports"],
        key=lambda export: (export["scraped_at"], export["export_id"]),
    )
    for imo, rows in group_by(
        (export | clean_export(export) for export in exports), lambda row: row["imo"]
    ).items():
        columns = "nama_kapal company flag call_sign gt dwt captain".split()
        latest = (
            next((row[name] for row in reversed(rows) if row[name]), None)
            for name in columns
        )
        ship_names = {row["nama_kapal"] for row in rows if row["nama_kapal"]}
        if imo:
            yield imo, *latest, len(rows), len(ship_names), rows[0]["scraped_at"], rows[
                -1
            ]["scraped_at"]


def ship_identity_groups(tables):
    groups = []
    for export in tables["ship_exports"]:
        ship = clean_export(export)
        keys = {("export", export["export_id"])} | {
            (name, ship[name]) for name in ("imo", "call_sign") if ship[name]
        }
        merged = keys.union(*(group for group in groups if group & keys))
        groups = [merged, *(group for group in groups if not group & keys)]
    for group in groups:
        ids = [value for kind, value in group if kind == "export"]
        yield from (
            (export_id, min(ids), len(ids), sum(kind == "imo" for kind, _ in group))
            for export_id in ids
        )


def board_ship_sightings(tables):
    sightings = {}
    for page in sorted(
        tables["table_pages"],
        key=lambda page: (page["fetched_at"], page["table_page_id"]),
    ):
        rows = [
            cells for table in read_page(page["html"] or "").texts for cells in table
        ]
        for text, cells in {
            text: cells for cells in reversed(rows) for text in cells
        }.items():
            sightings.setdefault(text, []).append(
                (page["fetched_at"], page["url"], " | ".join(cells))
            )
    for imo, ship_name, *_ in ship_register(tables):
        matches = sightings.get(ship_name, [])
        sighting_fields = (matches[0][0], *matches[-1]) if matches else [None] * 4
        yield imo, ship_name, len(matches), len(
            {url for _, url, _ in matches}
        ), *sighting_fields
