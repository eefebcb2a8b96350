"""Edge-case values for the fuzz tables. All names, numbers and corrupted strings are synthetic test data."""

VERIFIERS = [
    *("PT LISTED", "PT Listed (Induk)", "ONLY EXTRACT", "ONLY RELABEL"),
    *("pt listed", "PT LISTED ", "PT LISTEDXY", "PT LISTEDXYZ"),
    *("PT RIVAL", "PELINDO", "NA", "--", ""),
]

COMPANIES = [
    *(
        "PT. Sea Lines",
        "PT SEA LINES",
        "PT SEA LINE",
        "PT SEA LIN",
        "PT TEA LIN",
        "LİNES",
    ),
    *("Z" * 70, "Z" * 69 + "Y", "Z" * 64, "Z" * 63, "A", "B", "PT ABC", "PT ACB"),
    *("N/A", "-", "é", "", None),
]

SHIPS = [
    "KM HOT",
    "km hot",
    "NA",
    None,
    *(f"KM {letter}" for letter in "ABCDEFGHIJKLMNOPQRSTÉ😀�"),
]

TONNAGES = [
    "0",
    "499",
    "500",
    "2999",
    "3000",
    "10000",
    "007",
    "1.234",
    "1234567890",
    "12\n",
    "١٢",
    None,
]

TIMES = [
    *("2025-01-05 10:00:00", "2025-01-05 10:30:07", "06-01-2025 09:15"),
    *(
        "2025-02-30 10:00:00",
        "29-02-1900 10:00",
        "2025-01-05 24:00:00",
        "2025-01-05 10:00:60",
    ),
    *("1899-12-31 23:59:59", "2025-1-5 10:00:00", "2025-01-05", "-", ""),
]

TEXTS = [
    *("plain", " padded ", "\xa0", "007", "#1", "NA", "null", "船😀", "�"),
    *(
        "a,b",
        'say "hi"',
        '"',
        '""',
        '\\"',
        "back\\slash\\",
        "two\nlines",
        "two\r\nlines",
        "cr\ronly",
    ),
]

MARKUP = [
    *(
        "<table>",
        "</table>",
        "<TABLE class=x>",
        "<tr>",
        "</tr>",
        '<TR data-part="Layanan">',
        "<tr Layanan>",
    ),
    *(
        "<td>",
        "</td>",
        "<TD>",
        "</TD >",
        "<th>",
        "</th>",
        "<td/>",
        "<br>",
        "</br>",
        "</nothing>",
    ),
    *(
        "<h1>",
        "</h1>",
        "<h3>",
        "</h3>",
        "<h5>",
        "<b>",
        "</b>",
        "<p>",
        "</p>",
        "<div>",
        "</div>",
        "<a href=x/>",
        "</a>",
    ),
    *(
        '<span class="x badge">',
        "</span>",
        "<i class=Badge>",
        "<img class='badge' alt=\"a>b\">",
        "<p title='<td>'>",
    ),
    *("<!-- <td>Layanan -->", "<!DOCTYPE html>", "<?skip this?>"),
    *(
        '<script>var t="<td>PKK.0 ETA</p>";</script>',
        "<STYLE>td{}</STYLE>",
        "<script/>",
    ),
    *(
        "Layanan",
        "Nakhoda :",
        "CAPTAIN",
        "PKK.",
        "PKK.7 - KM A - B",
        " - ",
        ":",
        "SPK PANDU",
        "SPB",
    ),
    *("ETA", "ETD : soon | late", "Detail", "KETAPANG", "GT / DWT", "12 / 3"),
    *("&nbsp;", "&amp;lt;", "&#80;KK.9", "1 < 2", "3 > 2", "two\x85lines"),
]

PAYLOADS = [
    None,
    "",
    "<html>down</html>",
    "{}",
    '{"data": null}',
    '{"data": []}',
    '{"data": {"nomor_pkk": "OBJECT"}}',
    '{"data": "[{\\"nomor_pkk\\": \\"STRING\\"}]"}',
    '{"Data": [{"nomor_pkk": "WRONG CASE"}]}',
    '[{"data": [{"nomor_pkk": "IN ARRAY"}]}]',
    '{"data": [{"nomor_pkk": "CUT OFF"}',
    '{"data": [{"nomor_pkk": "TRAILING"}]} x',
    '{"data": [{"nomor_pkk": "TRAILING"}]}]',
    '{"data": [{"nomor_pkk": "TWO"}]}, {"data": []}',
    "{'data': [{'nomor_pkk': 'SINGLE QUOTES'}]}",
    '{"data": [{"nomor_pkk": "OVERRIDDEN"}], "data": 3}',
    '{"data": 1, "data": [{"nomor_pkk": "FIRST", "nomor_pkk": "LAST"}, {"nomor_pkk": "FIRST", "nomor_pkk": null}]}',
    '{"data": [7, null, [], "{\\"nomor_pkk\\": \\"ENCODED\\"}", {"NOMOR_PKK": "X"}, {"nomor_pkk": "12"}]}',
    '{"data": [{"nomor_pkk": 12}, {"nomor_pkk": true}, {"nomor_pkk": ""}, {"nomor_pkk": ["A"]}]}',
    ' \n{"data": [{"nomor_pkk": " caf\\u00e9 \\ud83d\\ude00"}]}\t',
]

CSV_TEXTS = [
    None,
    "",
    "﻿",
    "\n\r\n",
    "Verifikator,Layanan,Kategori SPK",
    "No PKK;Layanan\n1;SPK PANDU\n",
    "Verifikator,Layanan\nPT LISTED,SPK PANDU\n",
    "Verifikator,Kategori SPK\n",
    'No PKK,GT\n1,"never closed\n2,3\n',
    'No PKK,GT\n1,"never closed""',
    "No PKK,GT\n1,2,3\n",
    "No PKK,GT\n1,2,\n",
    '\n\nNo PKK,,No PKK\r\n\r\n"a"b"c,d"e,"f""g"\r\n \n""\n,\n"NA",x\ry,z\r',
    '﻿Layanan,"Kategori SPK",Layanan,Verifikator,Kategori SPK\nSPK PANDU,old,SPB,ONLY RELABEL,NA\nSPB,,SPK PANDU',
]

SHIP_INFO_VALUES = [
    None,
    " \xa0",
    "junk",
    "17",
    "null",
    "['a']",
    '{"Nama Perusahaan": "cut',
    '{"a": 1} trailing',
    "__import__('os').getcwd()",
    "{''Nama Perusahaan'': ''DOUBLED''}",
    "{'Nama Perusahaan': \"D'OR\", 'Laik': True, 'Pemilik': None, 'List': ['é', -1.5, {'k': False}]}",
    '{"Nama Perusahaan": "first", "Nama Perusahaan": 5, " Nama Perusahaan ::": " padded ", "nama_kapal": "clash"}',
    '{"Mesin": {"Merek": "nested", "Daya": {"kW": 1}, "None": {}}, "Mesin.Merek": "dotted"}',
    '{"": "", "a`b": [], "A`B": 2}',
    '{"GT / DWT": "0 / 0012", "Bendera / Call Sign / IMO": "- /  / 0000000", "Note": "'
    + "long " * 3_000
    + '"}',
]
