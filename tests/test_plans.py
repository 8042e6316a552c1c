"""Plan shapes: pruned scans, pushed filters, no Python in the hot path, bounded top-k."""

from __future__ import annotations

from civicpulse.plans import lookups, rankings, reports
from civicpulse.schema import PLATE_TABLES
from civicpulse.sources.feeds import load_request_rows
from tests.conftest import tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def rows(spark, tables=None):
    return load_request_rows(spark, tables_dir("sf0.01"), tables)


def test_reports_use_no_python(spark):
    r = rows(spark)
    for d in reports.DEFINITIONS:
        plan = plan_of(reports.ordered(reports.report_counts(r, d), d))
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_read_only_used_columns(spark):
    plan = plan_of(reports.requests_per_type_day(rows(spark)))
    assert "vehicle_make" not in plan and "latitude" not in plan and "street_address" not in plan
    assert "ReadSchema: struct<request_number:string,request_type:string,creation_date:string>" in plan


def test_feed_filter_reaches_the_stacked_table_scan(spark):
    plan = plan_of(reports.report_counts(rows(spark), reports.SSA_DAY))
    assert "PushedFilters: [In(feed, [abandoned-vehicles,garbage-carts,graffiti-removal,pot-holes-reported])" in plan


def test_row_filters_run_before_the_shuffle(spark):
    plan = plan_of(reports.report_counts(rows(spark), reports.TYPE_DAY))
    before_exchange = plan.split("Exchange hashpartitioning")[1]
    assert "Filter" in before_exchange and "partial_count" in plan


def test_plate_report_reads_one_table(spark):
    plan = plan_of(reports.complaints_per_plate(rows(spark, PLATE_TABLES)))
    assert plan.count("Scan parquet") == 1 and "vehicle_reports" in plan


def test_feed_filter_prunes_union_branches(spark):
    # Over all five tables, the plate filter removes the branches whose feed is a different literal.
    plan = optimized_of(reports.report_counts(rows(spark), reports.PLATES))
    assert "cart_requests" not in plan and "graffiti_requests" not in plan and "pothole_requests" not in plan


def test_top_k_avoids_a_full_sort(spark):
    q4 = reports.report_counts(rows(spark), reports.SSA_DAY)
    plan = plan_of(lookups.top_ssa_overall(q4))
    assert "TakeOrderedAndProject" in plan


def test_partial_aggregation_before_shuffle(spark):
    plan = plan_of(reports.report_counts(rows(spark), reports.PLATES))
    assert "partial_count" in plan


def test_rankings_limit_groups_before_the_shuffle(spark):
    q4 = reports.report_counts(rows(spark), reports.SSA_DAY)
    plan = plan_of(rankings.top_ssa_each_day(q4))
    assert "WindowGroupLimit" in plan


def test_one_pass_refresh_scans_each_table_once(spark):
    plan = plan_of(reports.all_report_counts(rows(spark)))
    assert plan.count("Scan parquet") == 5


def test_area_report_reads_the_four_area_tables(spark):
    from civicpulse.schema import SSA_TABLES

    plan = plan_of(reports.requests_per_ssa_day(rows(spark, SSA_TABLES)))
    assert plan.count("Scan parquet") == 4 and "street_requests" not in plan
