"""Checks and profiles of the delivered files and the stored histories.

These answer "may this be merged?" before a refresh, and "what does the data
look like?" for the people who maintain the dictionary.  Each function takes
the session and a folder of tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimhistory import model
from dimhistory.functions import blank_as_null
from dimhistory.operators import profiling, validation
from dimhistory.operators.hierarchy import build_snapshots
from dimhistory.plans import inputs
from dimhistory.plans.inputs import HISTORY_TABLE, LEGACY_HISTORY_TABLE, REPORT_RUN_DATE
from dimhistory.plans.merge_reports import CHOSEN_FILES_SQL, DICTIONARY_LINES_SQL, _stored_date_sql
from dimhistory.sources.deliveries import lines_with_files

# --- stored histories ----------------------------------------------------------------------

_FINDINGS_ONE_SOURCE_SQL = """
parsed_{t} AS (
  SELECT *, nullif(osm_id, '') AS k, {vf} AS vf,
         CASE WHEN valid_to IN ('31-12-9999', '9999-12-31') THEN DATE '9999-12-31' ELSE {vt} END AS vt
  FROM {t}),
findings_{t} AS (
  SELECT '{t}' AS source, osm_id, par_osm_id, name, level, valid_from, valid_to, p.problem
  FROM parsed_{t},
       LATERAL (SELECT unnest([
         CASE WHEN k IS NULL THEN 'null_key' END,
         CASE WHEN vf IS NULL THEN 'bad_from' END,
         CASE WHEN vt IS NULL THEN 'bad_to' END,
         CASE WHEN vt < vf THEN 'inverted' END,
         CASE WHEN vf > DATE '2024-03-01' OR (vt <> DATE '9999-12-31' AND vt > DATE '2024-03-01')
              THEN 'after_run_date' END]) AS problem) AS p
  WHERE p.problem IS NOT NULL
  UNION ALL
  SELECT '{t}', osm_id, par_osm_id, name, level, valid_from, valid_to, 'open_twice'
  FROM parsed_{t}
  WHERE k IS NOT NULL AND vt = DATE '9999-12-31'
    AND k IN (SELECT k FROM parsed_{t} WHERE k IS NOT NULL AND vt = DATE '9999-12-31'
              GROUP BY k HAVING count(*) >= 2))"""


def _findings_sql(table: str) -> str:
    return _FINDINGS_ONE_SOURCE_SQL.format(
        t=table, vf=_stored_date_sql("valid_from"), vt=_stored_date_sql("valid_to")
    )


HISTORY_FINDINGS_SQL = (
    "WITH" + _findings_sql(HISTORY_TABLE) + "," + _findings_sql(LEGACY_HISTORY_TABLE)
    + ",\nfindings AS (SELECT * FROM findings_boundary_history UNION ALL SELECT * FROM findings_boundary_history_legacy)"
)
HISTORY_VALIDATION_SQL = HISTORY_FINDINGS_SQL + "\nSELECT * FROM findings"
HISTORY_VALIDATION_SUMMARY_SQL = HISTORY_FINDINGS_SQL + """
SELECT source, problem, count(*) AS findings, count(DISTINCT osm_id) AS keys FROM findings GROUP BY 1, 2"""


def history_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validation findings of the stored history and of the legacy history, for the report day."""
    parts = [
        validation.history_findings(inputs.history_text(spark, folder, t), REPORT_RUN_DATE, t)
        for t in (HISTORY_TABLE, LEGACY_HISTORY_TABLE)
    ]
    return parts[0].unionByName(parts[1])


def history_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Findings and distinct keys per history table and problem: the go or no-go view."""
    return validation.history_findings_summary(history_validation(spark, folder))


# --- delivered files -----------------------------------------------------------------------

EXTRACT_HEADER_CHECK_SQL = """
WITH h AS (
  SELECT delivery_id, file_name, string_split(header, ';') AS cols,
         ['OSM_ID', 'NAME', 'ADMIN_L2D', 'ADMIN_L3D', 'ADMIN_L4D', 'ADMIN_L5D', 'ADMIN_L6D',
          'ADMIN_L8D', 'ADMIN_L9D', 'ADMIN_L10D'] AS req
  FROM extract_files)
SELECT delivery_id, file_name,
       list_filter(req, lambda x: NOT list_contains(cols, x)) AS missing,
       list_filter(cols, lambda x: NOT list_contains(req, x)) AS extra,
       list_filter(cols, lambda x: list_contains(req, x)) <> list_filter(req, lambda x: list_contains(cols, x)) AS reordered,
       len(list_filter(req, lambda x: NOT list_contains(cols, x))) = 0 AS ok
FROM h"""


def extract_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Required, extra and reordered columns in each delivered file's header."""
    return validation.header_check(inputs.deliveries(spark, folder).files)


LATEST_DELIVERY_SELECT_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY extract_date, file_level
                               ORDER BY delivered_at DESC, delivery_id DESC) AS rn
  FROM extract_files),
first_by_date AS (SELECT extract_date, min(delivered_at) AS first_at FROM extract_files GROUP BY 1)
SELECT c.extract_date, c.file_level, c.delivery_id, c.delivered_at,
       coalesce((SELECT list_sort(list(r.delivery_id)) FROM ranked r
                 WHERE r.extract_date = c.extract_date AND r.file_level = c.file_level AND r.rn > 1),
                []) AS superseded,
       coalesce(c.delivered_at > (SELECT min(first_at) FROM first_by_date f WHERE f.extract_date > c.extract_date),
                false) AS late
FROM ranked c WHERE c.rn = 1"""


def latest_delivery_select(spark: SparkSession, folder: str) -> DataFrame:
    """The counted file of each extract date and level, with superseded and late flags."""
    return validation.delivery_selection(inputs.deliveries(spark, folder).files)


MISSING_LEVEL_FILES_SQL = "WITH" + CHOSEN_FILES_SQL + """,
wanted AS (SELECT DISTINCT extract_date, unnest([2, 3, 4, 5, 6, 8, 9]) AS file_level FROM extract_files)
SELECT w.extract_date, w.file_level,
       CASE WHEN c.delivery_id IS NULL THEN 'missing' ELSE 'header_only' END AS status
FROM wanted w LEFT JOIN chosen c ON c.extract_date = w.extract_date AND c.file_level = w.file_level
WHERE c.delivery_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM boundary_extract e WHERE e.delivery_id = c.delivery_id)"""


def missing_level_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract date: loaded levels whose file is missing or header-only."""
    return validation.level_file_status(inputs.deliveries(spark, folder))


LEVEL_COUNTS_BY_DATE_SQL = "WITH" + CHOSEN_FILES_SQL + """
SELECT c.extract_date, c.file_level, count(e.delivery_id) AS lines,
       count(DISTINCT nullif(e.osm_id, '')) AS distinct_keys
FROM chosen c LEFT JOIN boundary_extract e ON e.delivery_id = c.delivery_id
GROUP BY 1, 2"""


def level_counts_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and distinct units of the counted file of every extract date and level."""
    return validation.level_counts(inputs.deliveries(spark, folder))


EXTRACT_VALIDATION_SQL = "WITH" + CHOSEN_FILES_SQL + """,
per_key AS (
  SELECT f.extract_date, e.delivery_id, nullif(e.osm_id, '') AS osm_id, count(*) AS lines
  FROM boundary_extract e JOIN extract_files f ON f.delivery_id = e.delivery_id
  GROUP BY 1, 2, 3)
SELECT extract_date, delivery_id, 'blank_key' AS problem, osm_id, lines FROM per_key WHERE osm_id IS NULL
UNION ALL
SELECT extract_date, delivery_id, 'repeated_key', osm_id, lines FROM per_key
WHERE osm_id IS NOT NULL AND lines >= 2
UNION ALL
SELECT p.extract_date, NULL, 'cross_level_key', p.osm_id, sum(p.lines)
FROM per_key p JOIN chosen c ON c.delivery_id = p.delivery_id
WHERE p.osm_id IS NOT NULL AND c.file_level IN (2, 3, 4, 5, 6, 8, 9)
GROUP BY p.extract_date, p.osm_id HAVING count(*) >= 2"""


def extract_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Blank and repeated keys per delivery, and keys shared by two files of one snapshot."""
    return validation.extract_findings(inputs.deliveries(spark, folder))


LEVEL_EXTRACT_SCAN_SQL = """
SELECT f.delivery_id, f.extract_date, f.file_level, f.file_name,
       nullif(e.osm_id, '') AS OSM_ID, nullif(e.name, '') AS NAME,
       nullif(e.admin_l2d, '') AS ADMIN_L2D, nullif(e.admin_l3d, '') AS ADMIN_L3D,
       nullif(e.admin_l4d, '') AS ADMIN_L4D, nullif(e.admin_l5d, '') AS ADMIN_L5D,
       nullif(e.admin_l6d, '') AS ADMIN_L6D, nullif(e.admin_l8d, '') AS ADMIN_L8D,
       nullif(e.admin_l9d, '') AS ADMIN_L9D, nullif(e.admin_l10d, '') AS ADMIN_L10D
FROM boundary_extract e JOIN extract_files f ON f.delivery_id = e.delivery_id"""


def level_extract_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line as typed columns, tagged with its file's date and level.

    Fails when a file's header lacks a required column.
    """
    deliveries = inputs.deliveries(spark, folder)
    validation.require_complete_headers(deliveries.files)
    return scan_lines(deliveries)


def scan_lines(deliveries) -> DataFrame:
    """Delivered lines with their file's date, level and name; empty text as NULL."""
    tagged = lines_with_files(deliveries)
    return tagged.select(
        "delivery_id",
        "extract_date",
        "file_level",
        "file_name",
        *[blank_as_null(c).alias(c) for c in model.REQUIRED_EXTRACT_COLUMNS],
    )


# --- profiles ------------------------------------------------------------------------------

KEY_NUMERIC_COLLISIONS_SQL = """
WITH s AS (
  SELECT DISTINCT osm_id AS spelling FROM boundary_extract
  WHERE regexp_full_match(osm_id, '-?[0-9]+') AND TRY_CAST(osm_id AS BIGINT) IS NOT NULL)
SELECT CAST(spelling AS BIGINT) AS int_value, list_sort(list(spelling)) AS spellings, count(*) AS units
FROM s GROUP BY 1 HAVING count(*) >= 2"""


def key_numeric_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Ids equal as numbers but spelled differently, over every delivered line."""
    return profiling.numeric_key_collisions(inputs.deliveries(spark, folder).lines, model.KEY)


def name_text_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Names in the counted files of every date that may break CSV files or displays."""
    return profiling.name_anomalies(build_snapshots(inputs.deliveries(spark, folder)))


def approx_distinct_units_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct units under each country, over every delivered line."""
    lines = inputs.deliveries(spark, folder).lines
    out = profiling.approx_distinct_by(lines, "ADMIN_L2D", model.KEY)
    return out.withColumnRenamed("ADMIN_L2D", "admin_l2d")


def approx_top_names(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated ten most frequent names per level in the report day's snapshot."""
    return profiling.approx_top_values(inputs.snapshot(spark, folder), model.LEVEL, model.NAME)


# SQL used only by tests for the exact counterpart of the approximate reports.
EXACT_DISTINCT_UNITS_BY_COUNTRY_SQL = """
SELECT nullif(admin_l2d, '') AS admin_l2d, count(DISTINCT nullif(osm_id, '')) AS units
FROM boundary_extract WHERE nullif(admin_l2d, '') IS NOT NULL GROUP BY 1"""

EXACT_NAME_COUNTS_SQL = "WITH" + CHOSEN_FILES_SQL + "," + DICTIONARY_LINES_SQL + """
SELECT LEVEL, NAME, count(*) AS n FROM dictionary_lines
WHERE extract_date = DATE '2024-03-01' AND NAME IS NOT NULL GROUP BY 1, 2"""

NAME_TEXT_ANOMALIES_SQL = "WITH" + CHOSEN_FILES_SQL + "," + DICTIONARY_LINES_SQL + r""",
issues AS (
  SELECT extract_date, OSM_ID, NAME, unnest([
    CASE WHEN regexp_matches(NAME, '^[\p{Z}\t\n\x0B\f\r\x{85}]|[\p{Z}\t\n\x0B\f\r\x{85}]$') THEN 'padded' END,
    CASE WHEN contains(NAME, chr(10)) OR contains(NAME, chr(13)) THEN 'line_break' END,
    CASE WHEN contains(NAME, chr(9)) THEN 'tab' END,
    CASE WHEN contains(NAME, ';') THEN 'separator' END,
    CASE WHEN contains(NAME, '"') THEN 'quote' END,
    CASE WHEN length(NAME) > 255 THEN 'long' END,
    CASE WHEN nfc_normalize(NAME) <> NAME THEN 'not_nfc' END]) AS issue
  FROM dictionary_lines WHERE NAME IS NOT NULL)
SELECT extract_date, OSM_ID, issue, CAST(length(NAME) AS INTEGER) AS length FROM issues WHERE issue IS NOT NULL"""
