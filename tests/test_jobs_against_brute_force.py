"""Tests comparing jobs with brute-force reference implementations."""

import math
from operator import itemgetter

import numpy as np
import pytest

from fairway.plans import (
    boards,
    extraction,
    identity,
    listings,
    pages,
    parsed_pages,
    publishing,
    report_files,
    services,
    ships,
    traffic,
)
from fairway.streaming import live
from tests.brute_force import csv_files as slow_files
from tests.brute_force import extraction as slow_extraction
from tests.brute_force import pages as slow_pages
from tests.brute_force import ships as slow_ships
from tests.support import assert_same_rows, load_tables, records, run_sql

JOBS = {
    pages.page_text: slow_pages,
    pages.page_titles: slow_pages,
    pages.captain_names: slow_pages,
    pages.page_table_cells: slow_pages,
    pages.page_facts: slow_pages,
    pages.ship_particulars: slow_pages,
    pages.call_schedule: slow_pages,
    pages.call_cards: slow_pages,
    services.service_records: slow_pages,
    services.phase_summary: slow_pages,
    services.service_unpivot: slow_pages,
    pages.page_validation: slow_pages,
    pages.page_layout_drift: slow_pages,
    services.all_pilotage_services: slow_pages,
    services.hidden_pilotage_by_port: slow_pages,
    services.service_status_history: slow_pages,
    services.service_approval_times: slow_pages,
    services.service_sequence_variants: slow_pages,
    live.stream_current_calls: slow_pages,
    pages.table_records_export: slow_pages,
    pages.table_key_union: slow_pages,
    publishing.named_files_publish: slow_pages,
    parsed_pages.parsed_page_store: slow_pages,
    boards.board_ship_sightings: slow_ships,
    extraction.pilotage_report: slow_extraction,
    extraction.pilotage_report_runs: slow_extraction,
    extraction.pilotage_report_resume: slow_extraction,
    extraction.single_call_report: slow_extraction,
    parsed_pages.stored_call_reports: slow_extraction,
    extraction.report_upsert: slow_extraction,
    listings.crawl_coverage: slow_extraction,
    live.stream_pilotage_report: slow_extraction,
    report_files.csv_file_scan: slow_files,
    report_files.csv_union_by_name: slow_files,
    report_files.csv_folder_relabel: slow_files,
    ships.ship_info_parse: slow_ships,
    ships.ship_info_expand: slow_ships,
    ships.ship_info_schema: slow_ships,
    ships.ship_export_clean: slow_ships,
    ships.ship_register: slow_ships,
    identity.ship_identity_groups: slow_ships,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_brute_force_reference(spark, data_dir, job):
    expected = list(getattr(JOBS[job], job.__name__)(load_tables(data_dir)))

    assert expected
    assert_same_rows(job(spark, data_dir), expected)


def test_orders_join_latest_export_as_of_arrival(spark, data_dir):
    exports = [
        export | slow_ships.clean_export(export)
        for export in load_tables(data_dir)["ship_exports"]
    ]
    exports = sorted(
        (export for export in exports if export["gt"]),
        key=itemgetter("scraped_at", "export_id"),
    )

    def build_expected_row(order):
        history = (
            export
            for export in exports
            if order["ship"] and order["eta"] and export["nama_kapal"] == order["ship"]
        )
        match = [
            {},
            *(
                export
                for export in history
                if export["scraped_at"].replace(tzinfo=None) <= order["eta"]
            ),
        ][-1]
        gt = match.get("gt") if order["gt"] is None else order["gt"]
        return order["no_pkk"], *map(match.get, ("export_id", "flag", "imo", "dwt")), gt

    orders = run_sql("pilotage_orders", data_dir).to_pylist()
    assert_same_rows(
        ships.orders_with_particulars(spark, data_dir), map(build_expected_row, orders)
    )


def test_port_ranks_match_exact_pagerank_solution(spark, data_dir):
    flows = run_sql("port_flows", data_dir).to_pylist()
    ports = sorted(
        {flow[endpoint] for flow in flows for endpoint in ("from_port", "to_port")}
    )
    adjacency = np.zeros((len(ports), len(ports)), int)
    for flow in flows:
        adjacency[ports.index(flow["from_port"]), ports.index(flow["to_port"])] = flow[
            "n_legs"
        ]
    transitions = np.array(
        [
            row / row.sum() if row.any() else np.full(len(ports), 1 / len(ports))
            for row in adjacency
        ]
    )
    scores = np.linalg.solve(
        np.eye(len(ports)) - 0.85 * transitions.T,
        np.full(len(ports), 0.15 / len(ports)),
    )

    expected = zip(
        ports,
        scores.tolist(),
        adjacency.sum(axis=0).tolist(),
        adjacency.sum(axis=1).tolist(),
    )
    assert_same_rows(traffic.port_rank(spark, data_dir), expected)


def test_fastest_routes_match_floyd_warshall(spark, data_dir):
    flows = run_sql("port_flows", data_dir).to_pylist()
    edges = {
        (flow["from_port"], flow["to_port"]): flow["median_seconds"]
        for flow in flows
        if flow["median_seconds"]
    }
    ports = {port for pair in edges for port in pair}
    shortest = {pair: (seconds, 1) for pair, seconds in edges.items()}
    for via in ports:
        for start in ports:
            for end in ports - {start}:
                if (start, via) in shortest and (via, end) in shortest:
                    candidate = tuple(
                        map(sum, zip(shortest[start, via], shortest[via, end]))
                    )
                    shortest[start, end] = min(
                        shortest.get((start, end), (math.inf,)), candidate
                    )

    expected = ((*pair, *route, edges.get(pair)) for pair, route in shortest.items())
    assert_same_rows(traffic.port_fastest_routes(spark, data_dir), expected)


def test_fetch_queue_has_each_call_id_once_with_a_source_listing(spark, data_dir):
    listed = {
        (entry[6], entry[0], entry[2])
        for entry in slow_extraction.entries(load_tables(data_dir))
    }
    queued = [
        tuple(row.values())
        for row in records(live.stream_new_call_ids(spark, data_dir))
    ]

    assert sorted(row[0] for row in queued) == sorted({entry[0] for entry in listed})
    assert set(queued) <= listed
