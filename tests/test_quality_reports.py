"""Delivery and history checks agree with their SQL; sketches stay within their error bounds."""

from collections import defaultdict

import pytest

from dimhistory.plans import quality_reports as qr
from tests.compare import assert_same, duckdb_rows

CASES = [
    (qr.history_validation, qr.HISTORY_VALIDATION_SQL),
    (qr.history_validation_summary, qr.HISTORY_VALIDATION_SUMMARY_SQL),
    (qr.extract_header_check, qr.EXTRACT_HEADER_CHECK_SQL),
    (qr.latest_delivery_select, qr.LATEST_DELIVERY_SELECT_SQL),
    (qr.missing_level_files, qr.MISSING_LEVEL_FILES_SQL),
    (qr.level_counts_by_date, qr.LEVEL_COUNTS_BY_DATE_SQL),
    (qr.extract_validation, qr.EXTRACT_VALIDATION_SQL),
    (qr.level_extract_scan, qr.LEVEL_EXTRACT_SCAN_SQL),
    (qr.key_numeric_collisions, qr.KEY_NUMERIC_COLLISIONS_SQL),
    (qr.name_text_anomalies, qr.NAME_TEXT_ANOMALIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_validation_on_odd_rows(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_same(qr.history_validation(spark, path), path, qr.HISTORY_VALIDATION_SQL)


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.admin_l2d: r.units_estimate for r in qr.approx_distinct_units_by_country(spark, sf001).collect()}
    exact = {k: n for (k, n) in duckdb_rows(sf001, qr.EXACT_DISTINCT_UNITS_BY_COUNTRY_SQL)}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_top_names_within_bounds(spark, sf001):
    counts = defaultdict(dict)
    for level, name, n in duckdb_rows(sf001, qr.EXACT_NAME_COUNTS_SQL):
        counts[level][name] = n
    got = defaultdict(dict)
    for r in qr.approx_top_names(spark, sf001).collect():
        got[r.LEVEL][r.NAME] = r.count_estimate
    for level, names in counts.items():
        n = sum(names.values())
        ranked = sorted(names.values(), reverse=True)
        tenth = ranked[min(9, len(ranked) - 1)]
        assert len(got[level]) <= 10
        for name, est in got[level].items():
            assert abs(est - names[name]) <= 0.01 * n
            assert names[name] >= tenth - 0.02 * n
        for name, true in names.items():
            if true > tenth + 0.02 * n:
                assert name in got[level]


@pytest.mark.parametrize("table", ["boundary_history", "boundary_history_legacy"])
def test_refusals_agree_with_findings(spark, data_root, table):
    from dimhistory.operators import validation
    from dimhistory.plans import inputs

    for folder in ("sf0.01", "odd"):
        text = inputs.history_text(spark, f"{data_root}/{folder}", table)
        findings = validation.history_findings(text, "2024-03-01", table)
        refusals = validation.history_refusals(text, "2024-03-01")
        found = {r.problem for r in findings.select("problem").distinct().collect()}
        refused = {r.problem for r in refusals.select("problem").distinct().collect()}
        assert refused <= found and bool(refused) == bool(found)


def test_numeric_collisions_take_whole_text_only(spark):
    from dimhistory.operators.profiling import numeric_key_collisions

    # made-up ids, including one with a trailing line break and one with padding
    ids = spark.createDataFrame([("7",), ("07",), ("-0",), ("0",), ("12",), ("12\n",), (" 12",), ("99999999999999999999",)], "osm_id string")
    got = {r.int_value: (list(r.spellings), r.units) for r in numeric_key_collisions(ids).collect()}
    assert got == {7: (["07", "7"], 2), 0: (["-0", "0"], 2)}


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_rows(spark, data_root, query, sql):
    folder = f"{data_root}/odd"
    assert_same(query(spark, folder), folder, sql)
