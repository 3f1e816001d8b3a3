"""Test reports that cannot be expressed in SQL and the tables written by maintenance jobs."""

from collections import Counter

from ampyard.operators import graph
from ampyard.plans import board, fleet, intake
from ampyard.sources.tables import read_tables
from tests.support.rows import (
    INPUT_TABLES,
    assert_same_rows,
    group_rows,
    pick,
    read_rows,
    collect_rows,
)


def assign_first_fit(station, plans):
    occupied = set()
    chargers = range(1, station["capacity"] + 1)

    def find_first_free_charger(slots):
        return next(
            (
                charger_no
                for charger_no in chargers
                if all((charger_no, slot) not in occupied for slot in slots)
            ),
            None,
        )

    for plan in sorted(
        plans, key=lambda plan: (plan["reserved_slots"][:1], plan["car_id"])
    ):
        single_charger = find_first_free_charger(plan["reserved_slots"])
        for slot in plan["reserved_slots"]:
            charger = single_charger or find_first_free_charger([slot])
            occupied.add((charger, slot))
            yield station | plan | {
                "slot_idx": slot,
                "charger_no": charger,
                "one_charger": bool(single_charger),
            }


def overlay_output_tables(input_dir, output_dir, *table_names):
    """Read the input tables from ``input_dir``, replacing ``table_names`` with those in ``output_dir``."""
    return {
        name: read_rows(output_dir if name in table_names else input_dir, name)
        for name in INPUT_TABLES
    }


def test_charger_timeline_matches_sequential_first_fit(spark, data_dir):
    plans = group_rows(read_rows(data_dir, "car_plans"), "station_id")
    stations = read_rows(data_dir, "stations")
    expected = [
        row
        for station in stations
        for row in assign_first_fit(station, plans[station["station_id"]])
    ]
    result_df = board.charger_timeline(spark, data_dir)
    assert_same_rows(result_df, pick(expected, *result_df.columns))


def test_soc_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    reports = [
        row
        | {
            "policy": "ai" if row["car_group"] == "ai" else "heuristic",
            "report_date": row["ts"].date(),
        }
        for row in {
            row["seq"]: row for row in read_rows(data_dir, "telemetry")
        }.values()
        if row["car_id"] and row["ts"] and row["current_soc"] is not None
    ]
    groups = group_rows(reports, "fleet_id", "policy", "report_date")
    rows = collect_rows(fleet.soc_quantiles(spark, data_dir))
    assert len(rows) == len(groups)
    for row in rows:
        socs = [
            report["current_soc"]
            for report in groups[row["fleet_id"], row["policy"], row["report_date"]]
        ]
        assert row["reports"] == len(socs)
        for quantile, value in (
            (0.1, row["soc_p10"]),
            (0.5, row["soc_p50"]),
            (0.9, row["soc_p90"]),
        ):
            assert value in socs
            assert (
                sum(soc < value for soc in socs) <= (quantile + 0.001) * len(socs) + 1
            )
            assert (
                sum(soc <= value for soc in socs) >= (quantile - 0.001) * len(socs) - 1
            )


def test_car_state_merge_is_idempotent(spark, awkward_dir, folder_of, tmp_path):
    first_df = intake.car_state_merge(spark, awkward_dir, tmp_path)
    rerun_df = intake.car_state_merge(
        spark, folder_of(**overlay_output_tables(awkward_dir, tmp_path, "car_states"))
    )
    assert_same_rows(rerun_df.drop("change"), first_df.drop("change"))


def test_price_upsert_is_idempotent(spark, awkward_dir, folder_of, tmp_path):
    first_df = intake.price_upsert(spark, awkward_dir, tmp_path)
    rerun_df = intake.price_upsert(
        spark,
        folder_of(**overlay_output_tables(awkward_dir, tmp_path, "station_prices")),
    )
    assert_same_rows(rerun_df, first_df)


def test_reapplying_commands_leaves_bookings_unchanged(
    spark, awkward_dir, folder_of, tmp_path
):
    changes = collect_rows(board.board_apply(spark, awkward_dir, tmp_path))
    rerun_df = board.board_apply(
        spark, folder_of(**overlay_output_tables(awkward_dir, tmp_path, "bookings"))
    )
    assert_same_rows(
        rerun_df,
        [row | {"change": "kept"} for row in changes if row["change"] != "removed"],
    )


def test_clock_advance_saves_state_matching_reported_counts(
    spark, awkward_dir, folder_of, tmp_path
):
    first_run_by_fleet = {
        row["fleet_id"]: row
        for row in collect_rows(board.clock_advance(spark, awkward_dir, tmp_path))
    }
    next_state_dir = folder_of(
        **overlay_output_tables(
            awkward_dir, tmp_path / "state", "fleets", "bookings", "car_plans"
        )
    )
    for row in collect_rows(board.clock_advance(spark, next_state_dir)):
        previous = first_run_by_fleet.pop(row["fleet_id"])
        assert row["interval_idx"] == (previous["interval_idx"] + 1) % 96
        assert (
            row["bookings_kept"] + row["bookings_expired"] == previous["bookings_kept"]
        )
        assert row["plans_kept"] + row["plans_dropped"] == previous["plans_kept"]
    assert not first_run_by_fleet


def test_node_degrees_match_written_edges(spark, awkward_dir, tmp_path):
    nodes = collect_rows(board.graph_snapshot(spark, awkward_dir, tmp_path))
    edges = read_rows(tmp_path / "graph", "links")
    for endpoint_col, degree_col in (("source", "out_degree"), ("target", "in_degree")):
        assert Counter(edge[endpoint_col] for edge in edges) == Counter(
            {row["node_id"]: row[degree_col] for row in nodes}
        )


def test_nodes_and_reserved_slots_are_not_broadcast(spark, awkward_dir, capsys):
    *input_dfs, bookings_df = read_tables(
        spark, awkward_dir, "car_states", "stations", "car_plans", "bookings"
    )
    for df in (
        graph.build_graph_nodes(*input_dfs, bookings_df),
        graph.build_reservation_edges(*input_dfs),
    ):
        assert df.collect()
        df.explain()
        assert "Broadcast" not in capsys.readouterr().out
