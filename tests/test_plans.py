"""Physical plan properties the design depends on at scale."""

import pytest

from dimhistory.plans import hierarchy_reports, history_reports, merge_reports, quality_reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_is_one_join_with_one_exchange_per_side(spark, sf001):
    text = plan(merge_reports.scd2_merge(spark, sf001))
    assert text.count("SortMergeJoin") == 1
    assert text.count("Exchange hashpartitioning") == 2
    assert "Generate inline" in text


def test_snapshot_scan_is_pruned(spark, sf001):
    text = plan(merge_reports.hierarchy_snapshot(spark, sf001))
    assert "PushedFilters: [In(delivery_id" in text
    assert "admin_l7d" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "Exchange" not in text


@pytest.mark.parametrize(
    "query",
    [
        merge_reports.change_report,
        quality_reports.extract_validation,
        quality_reports.history_validation,
        hierarchy_reports.orphan_units,
        history_reports.version_overlaps,
        history_reports.snapshot_diff,
        history_reports.redelivery_diff,
        history_reports.rekey_candidates,
    ],
    ids=lambda q: q.__name__,
)
def test_no_pairs_without_a_key(spark, sf001, query):
    text = plan(query(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


@pytest.mark.parametrize(
    "query",
    [history_reports.snapshot_diff, quality_reports.name_text_anomalies, quality_reports.level_counts_by_date],
    ids=lambda q: q.__name__,
)
def test_multi_date_reports_read_only_counted_files(spark, sf001, query):
    text = plan(query(spark, sf001))
    assert "PushedFilters: [In(delivery_id" in text or "PushedFilters: [IsNotNull(delivery_id), In(delivery_id" in text
