"""Reports on the daily merge: the snapshot, the stored history and how they combine.

Every function takes the session and a folder of tables (see
:mod:`dimhistory.plans.inputs`) and returns a lazy DataFrame.  The SQL
constants state the same results in plain SQL over the tables registered as
views under their own names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory import model
from dimhistory.operators import scd2
from dimhistory.operators.hierarchy import load_level as _load_level
from dimhistory.operators.hierarchy import resolve_parent as _resolve_parent
from dimhistory.plans import inputs
from dimhistory.plans.inputs import REPORT_RUN_DATE
from dimhistory.sources.history import closed_versions as _closed
from dimhistory.sources.history import format_history
from dimhistory.sources.history import open_versions as _open

# --- shared SQL building blocks ------------------------------------------------------------

CHOSEN_FILES_SQL = """
chosen AS (
  SELECT delivery_id, extract_date, file_level FROM (
    SELECT *, row_number() OVER (PARTITION BY extract_date, file_level
                                 ORDER BY delivered_at DESC, delivery_id DESC) AS rn
    FROM extract_files) AS ranked
  WHERE rn = 1)"""

DICTIONARY_LINES_SQL = """
dictionary_lines AS (
  SELECT c.extract_date, c.file_level AS LEVEL,
         nullif(e.osm_id, '') AS OSM_ID,
         coalesce(nullif(e.admin_l10d, ''), nullif(e.admin_l9d, ''), nullif(e.admin_l8d, ''),
                  nullif(e.admin_l6d, ''), nullif(e.admin_l5d, ''), nullif(e.admin_l4d, ''),
                  nullif(e.admin_l3d, ''), nullif(e.admin_l2d, '')) AS PAR_OSM_ID,
         nullif(e.name, '') AS NAME
  FROM boundary_extract AS e JOIN chosen AS c ON e.delivery_id = c.delivery_id
  WHERE c.file_level IN (2, 3, 4, 5, 6, 8, 9))"""

SNAPSHOT_SQL = """
snapshot AS (
  SELECT OSM_ID, PAR_OSM_ID, NAME, LEVEL FROM dictionary_lines
  WHERE extract_date = DATE '2024-03-01')"""


def _stored_date_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({col}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%d-%m-%Y') AS DATE) END"
    )


HISTORY_SQL = f"""
history AS (
  SELECT nullif(osm_id, '') AS OSM_ID, nullif(par_osm_id, '') AS PAR_OSM_ID, nullif(name, '') AS NAME,
         TRY_CAST(nullif(level, '') AS INTEGER) AS LEVEL,
         {_stored_date_sql('valid_from')} AS VALID_FROM,
         CASE WHEN valid_to IN ('31-12-9999', '9999-12-31') THEN DATE '9999-12-31'
              ELSE {_stored_date_sql('valid_to')} END AS VALID_TO
  FROM boundary_history),
open_v AS (SELECT * FROM history WHERE VALID_TO = DATE '9999-12-31'),
closed_v AS (SELECT * FROM history WHERE VALID_TO IS DISTINCT FROM DATE '9999-12-31')"""

PAIRED_SQL = """
paired AS (
  SELECT coalesce(s.OSM_ID, o.OSM_ID) AS OSM_ID,
         s.LEVEL IS NOT NULL AS in_new, o.VALID_TO IS NOT NULL AS in_old,
         s.NAME AS new_name, s.PAR_OSM_ID AS new_par, s.LEVEL AS new_level,
         o.NAME AS old_name, o.PAR_OSM_ID AS old_par, o.LEVEL AS old_level,
         o.VALID_FROM AS old_from, o.VALID_TO AS old_to,
         CASE WHEN o.VALID_TO IS NULL THEN 'insert'
              WHEN s.LEVEL IS NULL THEN 'delete'
              WHEN s.NAME IS NOT DISTINCT FROM o.NAME
               AND s.PAR_OSM_ID IS NOT DISTINCT FROM o.PAR_OSM_ID THEN 'unchanged'
              ELSE 'update' END AS change_type
  FROM snapshot AS s FULL JOIN open_v AS o ON s.OSM_ID = o.OSM_ID)"""

MERGE_INPUTS_SQL = "WITH" + ",".join([CHOSEN_FILES_SQL, DICTIONARY_LINES_SQL, SNAPSHOT_SQL, HISTORY_SQL, PAIRED_SQL])

MERGED_HISTORY_SQL = """
merged AS (
  SELECT OSM_ID, new_par AS PAR_OSM_ID, new_name AS NAME, new_level AS LEVEL,
         DATE '2024-03-01' AS VALID_FROM, DATE '9999-12-31' AS VALID_TO
  FROM paired WHERE change_type IN ('insert', 'update')
  UNION ALL
  SELECT OSM_ID, old_par, old_name, old_level, old_from, DATE '2024-03-01'
  FROM paired WHERE change_type = 'delete'
  UNION ALL
  SELECT OSM_ID, old_par, old_name, old_level, old_from, old_to
  FROM paired WHERE change_type = 'unchanged'
  UNION ALL
  SELECT OSM_ID, old_par, old_name, old_level, old_from, DATE '2024-02-29'
  FROM paired WHERE change_type = 'update' AND old_from <> DATE '2024-03-01'
  UNION ALL
  SELECT OSM_ID, PAR_OSM_ID, NAME, LEVEL, VALID_FROM, VALID_TO FROM closed_v)"""

def snapshot_sql(name: str, day: str, earliest: bool = False) -> str:
    """A CTE named ``name``: the snapshot of ``day`` from its latest (or earliest) files."""
    order = "delivered_at ASC, delivery_id ASC" if earliest else "delivered_at DESC, delivery_id DESC"
    return f"""
{name} AS (
  SELECT nullif(e.osm_id, '') AS OSM_ID,
         coalesce(nullif(e.admin_l10d, ''), nullif(e.admin_l9d, ''), nullif(e.admin_l8d, ''),
                  nullif(e.admin_l6d, ''), nullif(e.admin_l5d, ''), nullif(e.admin_l4d, ''),
                  nullif(e.admin_l3d, ''), nullif(e.admin_l2d, '')) AS PAR_OSM_ID,
         nullif(e.name, '') AS NAME, f.file_level AS LEVEL
  FROM boundary_extract AS e JOIN (
    SELECT delivery_id, file_level FROM (
      SELECT *, row_number() OVER (PARTITION BY extract_date, file_level ORDER BY {order}) AS rn
      FROM extract_files WHERE extract_date = DATE '{day}') AS r
    WHERE rn = 1 AND file_level IN (2, 3, 4, 5, 6, 8, 9)) AS f ON e.delivery_id = f.delivery_id)"""


def merge_step_sql(step: str, snapshot: str, history: str, day: str, day_before: str) -> str:
    """CTEs ``{step}_paired`` and ``{step}_merged``: ``snapshot`` merged into ``history`` on ``day``."""
    return f"""
{step}_open AS (SELECT * FROM {history} WHERE VALID_TO = DATE '9999-12-31'),
{step}_paired AS (
  SELECT coalesce(s.OSM_ID, o.OSM_ID) AS OSM_ID,
         s.NAME AS new_name, s.PAR_OSM_ID AS new_par, s.LEVEL AS new_level,
         o.NAME AS old_name, o.PAR_OSM_ID AS old_par, o.LEVEL AS old_level, o.VALID_FROM AS old_from,
         o.VALID_TO AS old_to,
         CASE WHEN o.VALID_TO IS NULL THEN 'insert' WHEN s.LEVEL IS NULL THEN 'delete'
              WHEN s.NAME IS NOT DISTINCT FROM o.NAME AND s.PAR_OSM_ID IS NOT DISTINCT FROM o.PAR_OSM_ID
              THEN 'unchanged' ELSE 'update' END AS change_type
  FROM {snapshot} AS s FULL JOIN {step}_open AS o ON s.OSM_ID = o.OSM_ID),
{step}_merged AS (
  SELECT OSM_ID, new_par AS PAR_OSM_ID, new_name AS NAME, new_level AS LEVEL,
         DATE '{day}' AS VALID_FROM, DATE '9999-12-31' AS VALID_TO
  FROM {step}_paired WHERE change_type IN ('insert', 'update')
  UNION ALL SELECT OSM_ID, old_par, old_name, old_level, old_from, DATE '{day}'
  FROM {step}_paired WHERE change_type = 'delete'
  UNION ALL SELECT OSM_ID, old_par, old_name, old_level, old_from, old_to
  FROM {step}_paired WHERE change_type = 'unchanged'
  UNION ALL SELECT OSM_ID, old_par, old_name, old_level, old_from, DATE '{day_before}'
  FROM {step}_paired WHERE change_type = 'update' AND old_from <> DATE '{day}'
  UNION ALL SELECT OSM_ID, PAR_OSM_ID, NAME, LEVEL, VALID_FROM, VALID_TO
  FROM {history} WHERE VALID_TO IS DISTINCT FROM DATE '9999-12-31')"""


# --- the snapshot --------------------------------------------------------------------------

HIERARCHY_SNAPSHOT_SQL = (
    "WITH" + ",".join([CHOSEN_FILES_SQL, DICTIONARY_LINES_SQL, SNAPSHOT_SQL]) + "\nSELECT * FROM snapshot"
)


def hierarchy_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The parent-child dictionary of the report day, from the counted file of each loaded level."""
    return inputs.snapshot(spark, folder)


LOAD_LEVEL_SQL = (
    "WITH" + ",".join([CHOSEN_FILES_SQL, DICTIONARY_LINES_SQL])
    + """
SELECT OSM_ID, PAR_OSM_ID, NAME, LEVEL, DATE '2024-03-01' AS VALID_FROM, DATE '9999-12-31' AS VALID_TO
FROM dictionary_lines WHERE extract_date = DATE '2024-03-01' AND LEVEL = 8"""
)


def load_level(spark: SparkSession, folder: str, level: int = 8) -> DataFrame:
    """Dictionary rows of one level file (level 8 by default), stamped open from the report day."""
    return _load_level(inputs.deliveries(spark, folder), level, REPORT_RUN_DATE)


RESOLVE_PARENT_SQL = """
SELECT delivery_id, nullif(osm_id, '') AS osm_id,
       coalesce(nullif(admin_l10d, ''), nullif(admin_l9d, ''), nullif(admin_l8d, ''), nullif(admin_l6d, ''),
                nullif(admin_l5d, ''), nullif(admin_l4d, ''), nullif(admin_l3d, ''), nullif(admin_l2d, '')) AS par_osm_id,
       CASE WHEN nullif(admin_l10d, '') IS NOT NULL THEN 10 WHEN nullif(admin_l9d, '') IS NOT NULL THEN 9
            WHEN nullif(admin_l8d, '') IS NOT NULL THEN 8 WHEN nullif(admin_l6d, '') IS NOT NULL THEN 6
            WHEN nullif(admin_l5d, '') IS NOT NULL THEN 5 WHEN nullif(admin_l4d, '') IS NOT NULL THEN 4
            WHEN nullif(admin_l3d, '') IS NOT NULL THEN 3 WHEN nullif(admin_l2d, '') IS NOT NULL THEN 2 END AS parent_level
FROM boundary_extract"""


def resolve_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest loaded ancestor of every delivered line, every delivery included."""
    return _resolve_parent(inputs.deliveries(spark, folder).lines)


# --- the stored history --------------------------------------------------------------------

HISTORY_PARSE_SQL = "WITH" + HISTORY_SQL + "\nSELECT * FROM history"
OPEN_VERSIONS_SQL = "WITH" + HISTORY_SQL + "\nSELECT * FROM open_v"
CLOSED_VERSIONS_SQL = "WITH" + HISTORY_SQL + "\nSELECT * FROM closed_v"


def history_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The stored history text as typed versions."""
    return inputs.history(spark, folder)


def open_versions(spark: SparkSession, folder: str) -> DataFrame:
    """The current dictionary held in the stored history."""
    return _open(inputs.history(spark, folder))


def closed_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Past versions of the stored history."""
    return _closed(inputs.history(spark, folder))


# --- the merge -----------------------------------------------------------------------------

SCD2_MERGE_SQL = MERGE_INPUTS_SQL + "," + MERGED_HISTORY_SQL + "\nSELECT * FROM merged"


def scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The new type 2 history after merging the report day's snapshot into the stored history."""
    return scd2.merge(inputs.snapshot(spark, folder), inputs.history(spark, folder), REPORT_RUN_DATE)


SNAPSHOT_FULL_JOIN_SQL = MERGE_INPUTS_SQL + """
SELECT OSM_ID, in_new, in_old, new_name, new_par AS new_par_osm_id, new_level,
       old_name, old_par AS old_par_osm_id, old_level, old_from AS old_valid_from
FROM paired"""


def snapshot_full_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each key of the snapshot or the open versions, with both sides' values."""
    return scd2.full_join_view(inputs.classified(spark, folder))


CHANGE_DETECTION_SQL = MERGE_INPUTS_SQL + """
SELECT OSM_ID,
       new_name IS DISTINCT FROM old_name AS name_changed,
       new_par IS DISTINCT FROM old_par AS parent_changed,
       (new_name IS DISTINCT FROM old_name) OR (new_par IS DISTINCT FROM old_par) AS changed,
       new_level IS DISTINCT FROM old_level AS level_changed
FROM paired WHERE in_new AND in_old"""


def change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Which tracked attributes changed for keys both in the snapshot and open in the history."""
    return scd2.change_detection(inputs.classified(spark, folder))


SCD2_INSERTS_SQL = MERGE_INPUTS_SQL + """
SELECT OSM_ID, new_par AS PAR_OSM_ID, new_name AS NAME, new_level AS LEVEL,
       DATE '2024-03-01' AS VALID_FROM, DATE '9999-12-31' AS VALID_TO
FROM paired WHERE change_type = 'insert'"""

SCD2_DELETES_SQL = MERGE_INPUTS_SQL + """
SELECT OSM_ID, old_par AS PAR_OSM_ID, old_name AS NAME, old_level AS LEVEL,
       old_from AS VALID_FROM, DATE '2024-03-01' AS VALID_TO
FROM paired WHERE change_type = 'delete'"""

SCD2_UNCHANGED_SQL = MERGE_INPUTS_SQL + """
SELECT OSM_ID, old_par AS PAR_OSM_ID, old_name AS NAME, old_level AS LEVEL,
       old_from AS VALID_FROM, old_to AS VALID_TO
FROM paired WHERE change_type = 'unchanged'"""

SCD2_EXPIRE_SQL = MERGE_INPUTS_SQL + """
SELECT OSM_ID, old_par AS PAR_OSM_ID, old_name AS NAME, old_level AS LEVEL,
       old_from AS VALID_FROM, DATE '2024-02-29' AS VALID_TO
FROM paired WHERE change_type = 'update'"""

SCD2_SUCCESSORS_SQL = MERGE_INPUTS_SQL + """
SELECT OSM_ID, new_par AS PAR_OSM_ID, new_name AS NAME, new_level AS LEVEL,
       DATE '2024-03-01' AS VALID_FROM, DATE '9999-12-31' AS VALID_TO
FROM paired WHERE change_type = 'update'"""


def scd2_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Versions opened for keys without an open version."""
    return scd2.inserts(inputs.classified(spark, folder), REPORT_RUN_DATE)


def scd2_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Open versions closed because their key left the snapshot."""
    return scd2.deletes(inputs.classified(spark, folder), REPORT_RUN_DATE)


def scd2_unchanged(spark: SparkSession, folder: str) -> DataFrame:
    """Open versions carried forward as stored."""
    return scd2.unchanged(inputs.classified(spark, folder))


def scd2_expire(spark: SparkSession, folder: str) -> DataFrame:
    """Old versions of changed keys, closed the day before the run."""
    return scd2.expired(inputs.classified(spark, folder), REPORT_RUN_DATE)


def scd2_successors(spark: SparkSession, folder: str) -> DataFrame:
    """New open versions of changed keys."""
    return scd2.successors(inputs.classified(spark, folder), REPORT_RUN_DATE)


SCD2_INITIAL_LOAD_SQL = (
    "WITH" + ",".join([CHOSEN_FILES_SQL, DICTIONARY_LINES_SQL, SNAPSHOT_SQL])
    + "\nSELECT *, DATE '2024-03-01' AS VALID_FROM, DATE '9999-12-31' AS VALID_TO FROM snapshot"
)


def scd2_initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """First load: the snapshot becomes the history, each row open from the run date."""
    return scd2.initial_load(inputs.snapshot(spark, folder), REPORT_RUN_DATE)


CHANGE_REPORT_SQL = MERGE_INPUTS_SQL + """
SELECT OSM_ID, change_type, old_name, new_name, old_par AS old_par_osm_id, new_par AS new_par_osm_id,
       old_level, new_level
FROM paired"""

CHANGE_SUMMARY_SQL = MERGE_INPUTS_SQL + """
SELECT change_type, CASE WHEN change_type = 'delete' THEN old_level ELSE new_level END AS LEVEL,
       count(*) AS keys
FROM paired GROUP BY 1, 2"""


def change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every key of the merge with its change class and before and after values."""
    return scd2.change_report(inputs.classified(spark, folder))


def change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Keys per change class and level."""
    return scd2.change_summary(change_report(spark, folder))


HISTORY_CHANGE_FEED_SQL = MERGE_INPUTS_SQL + """
SELECT OSM_ID, new_par AS PAR_OSM_ID, new_name AS NAME, new_level AS LEVEL,
       DATE '2024-03-01' AS VALID_FROM, DATE '9999-12-31' AS VALID_TO,
       CASE change_type WHEN 'insert' THEN 'insert' ELSE 'successor' END AS change_type,
       DATE '2024-03-01' AS change_date
FROM paired WHERE change_type IN ('insert', 'update')
UNION ALL
SELECT OSM_ID, old_par, old_name, old_level, old_from, DATE '2024-03-01', 'delete', DATE '2024-03-01'
FROM paired WHERE change_type = 'delete'
UNION ALL
SELECT OSM_ID, old_par, old_name, old_level, old_from, DATE '2024-02-29', 'expire', DATE '2024-03-01'
FROM paired WHERE change_type = 'update' AND old_from <> DATE '2024-03-01'"""


def history_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """History rows the merge opens or closes, for downstream consumers."""
    return scd2.change_feed(inputs.classified(spark, folder), REPORT_RUN_DATE)


HISTORY_TEXT_FORMAT_SQL = MERGE_INPUTS_SQL + "," + MERGED_HISTORY_SQL + """
SELECT OSM_ID AS osm_id, PAR_OSM_ID AS par_osm_id, NAME AS name, CAST(LEVEL AS VARCHAR) AS level,
       strftime(VALID_FROM, '%Y-%m-%d') AS valid_from,
       CASE WHEN VALID_TO = DATE '9999-12-31' THEN '31-12-9999' ELSE strftime(VALID_TO, '%Y-%m-%d') END AS valid_to
FROM merged"""


def history_text_format(spark: SparkSession, folder: str) -> DataFrame:
    """The merged history in its stored text form."""
    text = format_history(scd2_merge(spark, folder))
    return text.select(*[F.col(c).alias(c.lower()) for c in model.HISTORY_COLUMNS])
