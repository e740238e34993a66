"""The snapshot and merge reports agree with their SQL statement of the same result."""

import pytest

from dimhistory.plans import merge_reports as mr
from tests.compare import assert_same

CASES = [
    (mr.hierarchy_snapshot, mr.HIERARCHY_SNAPSHOT_SQL),
    (mr.load_level, mr.LOAD_LEVEL_SQL),
    (mr.resolve_parent, mr.RESOLVE_PARENT_SQL),
    (mr.history_parse, mr.HISTORY_PARSE_SQL),
    (mr.open_versions, mr.OPEN_VERSIONS_SQL),
    (mr.closed_versions, mr.CLOSED_VERSIONS_SQL),
    (mr.scd2_merge, mr.SCD2_MERGE_SQL),
    (mr.snapshot_full_join, mr.SNAPSHOT_FULL_JOIN_SQL),
    (mr.change_detection, mr.CHANGE_DETECTION_SQL),
    (mr.scd2_inserts, mr.SCD2_INSERTS_SQL),
    (mr.scd2_deletes, mr.SCD2_DELETES_SQL),
    (mr.scd2_unchanged, mr.SCD2_UNCHANGED_SQL),
    (mr.scd2_expire, mr.SCD2_EXPIRE_SQL),
    (mr.scd2_successors, mr.SCD2_SUCCESSORS_SQL),
    (mr.scd2_initial_load, mr.SCD2_INITIAL_LOAD_SQL),
    (mr.change_report, mr.CHANGE_REPORT_SQL),
    (mr.change_summary, mr.CHANGE_SUMMARY_SQL),
    (mr.history_change_feed, mr.HISTORY_CHANGE_FEED_SQL),
    (mr.history_text_format, mr.HISTORY_TEXT_FORMAT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert assert_same(query(spark, sf001), sf001, sql) > 0


REFUSE_ON_ODD = {"scd2_merge", "scd2_initial_load", "history_text_format"}


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_rows(spark, data_root, query, sql):
    folder = f"{data_root}/odd"
    if query.__name__ in REFUSE_ON_ODD:
        # the odd snapshot has NULL and repeated keys: a merge must refuse it
        with pytest.raises(Exception, match="NULL key|repeats key"):
            query(spark, folder).collect()
    else:
        assert_same(query(spark, folder), folder, sql)
