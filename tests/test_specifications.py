"""Check that every job with a reference SQL query matches its result and uses a scalable query plan."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from ampyard import catalog
from tests.support.rows import assert_same_rows, run_query

JOBS = catalog.discover_jobs()
SPECIFICATIONS = catalog.get_reference_queries()

# Physical plan nodes that indicate a cross join, a single-partition shuffle or a row-at-a-time Python UDF.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "SinglePartition",
    "BatchEvalPython",
)

# Jobs that split skewed keys, search an adaptive spatial grid or use a tiled join.
SPLITTING_JOBS = [
    "best_station",
    "car_station_edges",
    "charger_slots",
    "curve_snapshots",
    "delivery_report",
    "discharge_forecast",
    "dynamic_price_replay",
    "emergency_routing",
    "event_union",
    "plan_conflicts",
    "policy_state",
    "price_asof_command",
    "priority_buckets",
    "replan_queue",
    "routing_matrix",
]


def check_job_against_sql(spark, data_dir, name):
    """Compare a job with its reference SQL and check the plans of all DataFrames it returns or writes."""
    written_dfs, get_writer = [], DataFrame.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame,
            "write",
            property(lambda df: written_dfs.append(df) or get_writer(df)),
        )
        result_df = JOBS[name](spark, data_dir)
    expected = run_query(data_dir, SPECIFICATIONS[name])
    assert expected, "The data set does not exercise this job."
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)
    with redirect_stdout(io.StringIO()) as plans:
        for df in (*written_dfs, result_df):
            df.explain()
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in plans.getvalue()
    ]


@pytest.mark.parametrize("name", SPECIFICATIONS)
def test_job_matches_reference_sql(spark, data_dir, name):
    check_job_against_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", SPLITTING_JOBS)
def test_splitting_skewed_keys_preserves_results(spark, awkward_dir, limits, name):
    limits(window_rows=16, cell_stations=4, tile_side=3)
    check_job_against_sql(spark, awkward_dir, name)


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(spark, folder_of, name):
    assert JOBS[name](spark, folder_of()).collect() == []
