"""Invariants shared by all jobs, and query plan checks for performance at scale."""

import re
from pathlib import Path
from unittest import mock

import pytest

from tests.support import (
    assert_same_rows,
    query_expected_rows,
    get_query_plan,
    collect_rows,
    run_jobs_concurrently,
    settings,
    write_tables,
    written_plans,
)
from wardlake import loading, network, plans, reports, revenue
from wardlake.jobs import JOBS
from wardlake.loading.database import classify_rows
from wardlake.reports.catalog import register_catalog
from wardlake.schema import TABLES
from wardlake.sources import Store, materialize, open_tables

# These jobs summarize tables or reports, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "database_build": 13,
    "publish_tables": 13,
    "report_run": 10,
    "retention_purge": 6,
    "patient_age": 1,
    "delete_by_keys": 14,
    "named_database": 32,
}
SLOW_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")
EXPECTED_COLUMNS = dict(
    re.findall(
        r"(?m)^(\w+): (.*)", Path(__file__).with_name("result_columns.txt").read_text()
    )
)


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    """Return each job's plan, columns and rows on empty tables, plus the plans of all writes."""
    input_dir = write_tables(tmp_path_factory.mktemp("empty"), {})

    def run_job(name: str) -> tuple[str, str, list[dict]]:
        result_df = JOBS[name](spark, input_dir)
        return (
            get_query_plan(result_df),
            ", ".join(map(" ".join, result_df.dtypes)),
            collect_rows(result_df),
        )

    with written_plans() as write_plans:
        return run_jobs_concurrently(request, run_job), write_plans


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_expected_schema_without_slow_operators(on_empty, name):
    results, write_plans = on_empty
    plan, columns, rows = results[name].result()
    assert not [
        operator
        for operator in SLOW_OPERATORS
        for plan_text in (plan, *write_plans)
        if operator in plan_text
    ]
    assert columns == EXPECTED_COLUMNS.get(name, columns)
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_revenue_period_filter_is_pushed_down_to_visit_scan(spark, sample_dir):
    plan = get_query_plan(reports.monthly_department_revenue(spark, sample_dir))
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(visit_start.*LessThan\(visit_start", plan
    )


@pytest.mark.parametrize("name", reports.__all__)
def test_reports_prune_wide_columns_and_do_not_force_table_broadcasts(
    distributed, sample_dir, name
):
    plan = get_query_plan(JOBS[name](distributed, sample_dir))
    assert not re.search("ReadSchema:.*(notes|coverages)", plan)
    assert all(
        "_hot_key" in join_keys
        for join_keys in re.findall(r"BroadcastHashJoin\n.*\nRight keys(.*)", plan)
    )


def test_bucketed_snapshot_joins_visits_without_shuffle(
    distributed, sample_dir, tmp_path
):
    output_dir = str(tmp_path / "the clinic's copy")
    loading.publish_tables(distributed, sample_dir, output_dir, buckets=4)
    assert not [
        table for table in distributed.catalog.listTables() if not table.isTemporary
    ]
    for name in (
        "department_revenue_risk",
        "department_monthly_billing",
        "patient_utilization",
    ):
        report_df = JOBS[name](distributed, output_dir)
        assert "hashpartitioning(visit_id" not in get_query_plan(report_df)
        assert_same_rows(report_df, query_expected_rows(sample_dir, name))


def test_top_billed_visits_applies_rank_limit_before_shuffle(distributed, sample_dir):
    with mock.patch(
        "wardlake.operators.ordered.materialize", wraps=materialize
    ) as materialize_spy:
        reports.top_billed_visits(distributed, sample_dir)
    assert re.search(
        r"rank\(total_amount#\d+\), 3, Partial",
        get_query_plan(*materialize_spy.call_args.args),
    )


def test_bp_trend_filter_is_pushed_down_through_salted_join(distributed, sample_dir):
    plan = get_query_plan(
        reports.patient_bp_trend(distributed, sample_dir).where("patient_id = 12")
    )
    assert len(re.findall(r"PushedFilters:.*EqualTo\(patient_id,12\)", plan)) == 2


def test_top_billed_visits_ranks_before_reading_names(distributed, sample_dir):
    with written_plans() as write_plans:
        reports.top_billed_visits(distributed, sample_dir)
    assert write_plans and not any("first_name" in plan for plan in write_plans)


def test_bucket_count_is_independent_of_shuffle_partitions(spark, sample_dir, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        loading.publish_tables(spark, sample_dir, str(tmp_path), buckets=4)
    assert (
        sum(
            files.bucketing == ("visit_id", 4)
            for files in Store(spark, str(tmp_path)).files.values()
        )
        == 5
    )


def test_revenue_rollup_aggregates_before_expand(spark, sample_dir):
    assert re.search(
        r"Expand \(\d+\)\s+\+- HashAggregate",
        get_query_plan(revenue.revenue_rollup(spark, sample_dir)),
    )


def test_fact_table_month_filter_is_pushed_down_to_visit_scan(spark, sample_dir):
    with written_plans() as write_plans:
        plans.visit_fact_table(spark, sample_dir, months=["2024-02"])
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(visit_start.*LessThan\(visit_start",
        write_plans[-1],
    )
    assert write_plans[-1].count("Join type: LeftSemi") == 4


def test_table_is_sampled_for_hot_keys_once(distributed, sample_dir):
    db = open_tables(distributed, sample_dir)
    dataframe_cls = type(db["invoice"])
    with mock.patch.object(
        dataframe_cls, "sample", autospec=True, side_effect=dataframe_cls.sample
    ) as sample_spy:
        classify_rows(db["clinical_visit"], TABLES["clinical_visit"], db)
        assert sample_spy.call_count == 1
        register_catalog(distributed, db)
        sample_spy.reset_mock()
        register_catalog(distributed, db)
        assert sample_spy.call_count == 0


def test_community_detection_cleans_up_superseded_iterations(
    spark, hostile_dir, tmp_path
):
    with mock.patch(
        "wardlake.sources.scratch.shared_folder", return_value=str(tmp_path)
    ), written_plans() as write_plans:
        network.provider_communities(spark, hostile_dir)
    assert len(list(tmp_path.glob("*/rows-*"))) < len(write_plans) * 0.6
