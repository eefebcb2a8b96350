"""Tests for SQL queries over HTML tables. The inline pages and ships are synthetic test data."""

import json
from datetime import timedelta

from fairway.plans import boards
from tests.brute_force import pages as slow_pages
from tests.odd_tables import START_TIME
from tests.support import assert_same_rows, get_executed_plan, load_tables, write_tables


def test_lateral_join_matches_reference_cells_without_shuffle(spark, data_dir):
    query = "SELECT page_id, cell.* FROM detail_pages, LATERAL table_cells(html) AS cell WHERE http_status = 200"

    cells_df = boards.sql(spark, data_dir, query)

    assert_same_rows(cells_df, slow_pages.page_table_cells(load_tables(data_dir)))
    plan = get_executed_plan(cells_df.filter("is_header AND cell_index = 8"))
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "EqualTo(http_status,200)" in plan
    )


def test_table_functions_handle_null_empty_and_malformed_html(spark, empty_dir):
    pages_sql = """
        VALUES (1, NULL), (2, ''), (3, '</td><table'), (4, '<table><tr></tr><TR><th>a<td>' || string(x'ff'))
        AS pages (id, html)
    """

    cells_df = boards.sql(
        spark,
        empty_dir,
        f"SELECT id, c.* FROM {pages_sql}, LATERAL table_cells_outer(html) AS c",
    )
    rows_df = spark.sql(
        f"SELECT id, row_index, cells.cell_text FROM {pages_sql}, LATERAL table_rows(html)"
    )

    expected_cells = [(4, 0, 1, 0, True, "a \ufffd"), (4, 0, 1, 1, False, "\ufffd")]
    assert_same_rows(
        cells_df, [(page_id, *[None] * 5) for page_id in (1, 2, 3)] + expected_cells
    )
    assert_same_rows(rows_df, [(4, 0, []), (4, 1, ["a \ufffd", "\ufffd"])])
    assert spark.sql("SELECT * FROM table_cells(NULL)").isEmpty()


def test_ship_sightings_match_hand_computed_results(spark, tmp_path):
    def build_html_table(*rows):
        return (
            "<table>"
            + "".join(
                f"<tr><td>{'</td><td>'.join(row.split(','))}</td></tr>" for row in rows
            )
            + "</table>"
        )

    next_day = START_TIME + timedelta(days=1)
    pages = [
        (1, "plan", next_day, build_html_table("KM A,early")),
        (
            2,
            "queue",
            next_day,
            build_html_table("km a,KM A 2", "1,KM A,KM A", "2,KM A")
            + build_html_table("KM A"),
        ),
        (3, "plan", START_TIME, build_html_table("KM A,KM B")),
        (4, "plan", START_TIME, None),
    ]
    exports = [
        (
            export_id,
            START_TIME,
            None,
            name,
            None,
            json.dumps({"Bendera / Call Sign / IMO": f"ID / X / {export_id}"}),
        )
        for export_id, name in enumerate(
            ["KM A", "KM A", "KM B", "KM C", None], start=1
        )
    ]

    sightings_df = boards.board_ship_sightings(
        spark, write_tables(tmp_path, table_pages=pages, ship_exports=exports)
    )

    assert_same_rows(
        sightings_df,
        [
            *(
                (imo, "KM A", 3, 2, START_TIME, next_day, "queue", "1 | KM A | KM A")
                for imo in "12"
            ),
            ("3", "KM B", 1, 1, START_TIME, START_TIME, "plan", "KM A | KM B"),
            ("4", "KM C", 0, 0, None, None, None, None),
            ("5", None, 0, 0, None, None, None, None),
        ],
    )
