"""History, diff and merge-check reports: SQL where it states the result, laws elsewhere."""

import datetime as dt
from collections import defaultdict

import pytest
from dimhistory.plans import history_reports as hr
from dimhistory.plans import merge_reports as mr
from tests.compare import assert_same

CASES = [
    (hr.history_as_of, hr.HISTORY_AS_OF_SQL),
    (hr.dictionary_as_of_diff, hr.DICTIONARY_AS_OF_DIFF_SQL),
    (hr.unit_timeline, hr.UNIT_TIMELINE_SQL),
    (hr.history_activity_by_day, hr.HISTORY_ACTIVITY_BY_DAY_SQL),
    (hr.history_gaps, hr.HISTORY_GAPS_SQL),
    (hr.version_overlaps, hr.VERSION_OVERLAPS_SQL),
    (hr.history_preview, hr.HISTORY_PREVIEW_SQL),
    (hr.history_compaction, hr.HISTORY_COMPACTION_SQL),
    (hr.level_drift, hr.LEVEL_DRIFT_SQL),
    (hr.rekey_candidates, hr.REKEY_CANDIDATES_SQL),
    (hr.snapshot_diff, hr.SNAPSHOT_DIFF_SQL),
    (hr.redelivery_diff, hr.REDELIVERY_DIFF_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


def test_merge_invariants_hold(spark, sf001):
    assert hr.merge_invariant_check(spark, sf001).count() == 0
    assert_same(hr.merge_invariant_check(spark, sf001), sf001, hr.MERGE_INVARIANT_CHECK_SQL)


def test_merge_invariants_catch_a_broken_merge(spark, sf001):
    from pyspark.sql import functions as F

    from dimhistory.operators import diffs, scd2
    from dimhistory.plans import inputs

    snapshot, history = inputs.snapshot(spark, sf001), inputs.history(spark, sf001)
    classified = scd2.classify(snapshot, scd2.open_versions(history))
    merged = scd2.merge(snapshot, history, "2024-03-01")
    # a merge that lost every closed row of one key and opened a stale extra version
    broken = merged.filter(F.col("VALID_TO") == F.lit("9999-12-31").cast("date")).unionByName(
        merged.limit(1).withColumn("OSM_ID", F.lit("no such unit")).withColumn("VALID_TO", F.lit("9999-12-31").cast("date"))
    )
    problems = {r.problem for r in diffs.merge_violations(broken, snapshot, history, classified).collect()}
    assert {"closed_lost", "stale_open", "count"} <= problems


def test_remerge_changes_nothing(spark, sf001):
    assert_same(hr.remerge_idempotence(spark, sf001), sf001, mr.SCD2_MERGE_SQL)


def _by_key(rows):
    out = defaultdict(list)
    for r in rows:
        out[r.OSM_ID].append(r)
    for versions in out.values():
        versions.sort(key=lambda r: (r.VALID_FROM, r.VALID_TO))
    return out


def test_compaction_laws(spark, sf001):
    before = _by_key(set(mr.history_parse(spark, sf001).collect()))
    after = _by_key(hr.history_compaction(spark, sf001).collect())
    assert set(before) == set(after)
    one = dt.timedelta(days=1)
    for key, versions in after.items():
        for a, b in zip(versions, versions[1:]):
            back_to_back = b.VALID_FROM == a.VALID_TO + one
            assert not (back_to_back and a.NAME == b.NAME and a.PAR_OSM_ID == b.PAR_OSM_ID), key
        # every original version is covered by one output version with its tracked values
        for v in before[key]:
            assert any(
                o.VALID_FROM <= v.VALID_FROM and v.VALID_TO <= o.VALID_TO
                and o.NAME == v.NAME and o.PAR_OSM_ID == v.PAR_OSM_ID
                for o in versions
            ), (key, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_legacy_repair_gives_a_valid_history(spark, data_root, folder):
    repaired = hr.legacy_history_repair(spark, f"{data_root}/{folder}").collect()
    assert repaired
    open_end = dt.date(9999, 12, 31)
    for key, versions in _by_key(repaired).items():
        assert key is not None
        assert sum(v.VALID_TO == open_end for v in versions) <= 1
        for v in versions:
            assert v.VALID_FROM is not None and v.VALID_TO is not None and v.VALID_FROM <= v.VALID_TO
        for a, b in zip(versions, versions[1:]):
            assert a.VALID_TO < b.VALID_FROM


def test_overlaps_match_brute_force_pairs_on_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    assert_same(hr.version_overlaps(spark, folder), folder, hr.VERSION_OVERLAPS_SQL)
    assert_same(hr.history_gaps(spark, folder), folder, hr.HISTORY_GAPS_SQL)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_rows(spark, data_root, query, sql):
    folder = f"{data_root}/odd"
    if query is hr.history_preview:
        with pytest.raises(Exception, match="NULL key|repeats key"):
            query(spark, folder).collect()
    else:
        assert_same(query(spark, folder), folder, sql)
