"""Reports on the stored history and on how snapshots and deliveries differ.

Each function takes the session and a folder of tables and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimhistory import model
from dimhistory.operators import diffs, scd2, timeline
from dimhistory.operators.hierarchy import build_snapshots
from dimhistory.plans import inputs
from dimhistory.plans.inputs import AS_OF_DAY, LATER_DAY, LEGACY_HISTORY_TABLE, REPORT_RUN_DATE
from dimhistory.plans.merge_reports import (
    CHOSEN_FILES_SQL,
    DICTIONARY_LINES_SQL,
    HISTORY_SQL,
    MERGE_INPUTS_SQL,
    MERGED_HISTORY_SQL,
)
from dimhistory.session import checkpoint
from dimhistory.sources.history import open_versions

# --- the stored history --------------------------------------------------------------------

HISTORY_AS_OF_SQL = "WITH" + HISTORY_SQL + """
SELECT * FROM history WHERE VALID_FROM <= DATE '2023-06-30' AND DATE '2023-06-30' <= VALID_TO"""


def history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary as it was valid on a past day."""
    return timeline.as_of(inputs.history(spark, folder), AS_OF_DAY)


DICTIONARY_AS_OF_DIFF_SQL = "WITH" + HISTORY_SQL + """,
valid AS (
  SELECT day, history.*, row_number() OVER (
           PARTITION BY day, OSM_ID ORDER BY VALID_FROM DESC, VALID_TO DESC, NAME DESC NULLS LAST,
                        PAR_OSM_ID DESC NULLS LAST, LEVEL DESC NULLS LAST) AS place
  FROM history, (VALUES (DATE '2023-06-30'), (DATE '2023-12-31')) AS days(day)
  WHERE OSM_ID IS NOT NULL AND VALID_FROM <= day AND day <= VALID_TO),
o AS (SELECT * FROM valid WHERE place = 1 AND day = DATE '2023-06-30'),
n AS (SELECT * FROM valid WHERE place = 1 AND day = DATE '2023-12-31'),
pairs AS (
  SELECT coalesce(o.OSM_ID, n.OSM_ID) AS OSM_ID,
         CASE WHEN o.OSM_ID IS NULL THEN 'added' WHEN n.OSM_ID IS NULL THEN 'removed'
              WHEN o.NAME IS DISTINCT FROM n.NAME OR o.PAR_OSM_ID IS DISTINCT FROM n.PAR_OSM_ID
                   OR o.LEVEL IS DISTINCT FROM n.LEVEL THEN 'changed'
              WHEN o.VALID_FROM <> n.VALID_FROM THEN 'renewed' END AS diff,
         o.NAME AS old_name, n.NAME AS new_name, o.PAR_OSM_ID AS old_par_osm_id, n.PAR_OSM_ID AS new_par_osm_id,
         o.LEVEL AS old_level, n.LEVEL AS new_level, o.VALID_FROM AS old_valid_from, n.VALID_FROM AS new_valid_from
  FROM o FULL JOIN n ON o.OSM_ID = n.OSM_ID)
SELECT * FROM pairs WHERE diff IS NOT NULL"""


def dictionary_as_of_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Units whose version on one past day differs from the one half a year later."""
    return timeline.as_of_diff(inputs.history(spark, folder), AS_OF_DAY, LATER_DAY)


UNIT_TIMELINE_SQL = "WITH" + HISTORY_SQL + """
SELECT OSM_ID, count(*) AS versions, min(VALID_FROM) AS first_from, max(VALID_TO) AS last_to,
       coalesce(bool_or(VALID_TO = DATE '9999-12-31'), false) AS is_open,
       count(DISTINCT NAME) AS names, count(DISTINCT PAR_OSM_ID) AS parents
FROM history GROUP BY OSM_ID"""


def unit_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per unit: its versions, first and last day, and whether it is current."""
    return timeline.key_timeline(inputs.history(spark, folder))


HISTORY_GAPS_SQL = "WITH" + HISTORY_SQL + """,
v AS (SELECT DISTINCT * FROM history WHERE OSM_ID IS NOT NULL AND VALID_FROM IS NOT NULL AND VALID_TO IS NOT NULL),
r AS (
  SELECT *, max(VALID_TO) OVER (PARTITION BY OSM_ID ORDER BY VALID_FROM, VALID_TO, NAME NULLS FIRST,
                                 PAR_OSM_ID NULLS FIRST, LEVEL NULLS FIRST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM v)
SELECT DISTINCT OSM_ID, CAST(reach + INTERVAL 1 DAY AS DATE) AS gap_from,
       CAST(VALID_FROM - INTERVAL 1 DAY AS DATE) AS gap_to,
       CAST(date_diff('day', CAST(reach + INTERVAL 1 DAY AS DATE), VALID_FROM) AS INTEGER) AS days
FROM r WHERE reach IS NOT NULL AND VALID_FROM > reach + INTERVAL 1 DAY"""


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a unit had no valid version, between two of its versions."""
    return timeline.gaps(inputs.history(spark, folder))


VERSION_OVERLAPS_SQL = "WITH" + HISTORY_SQL + """,
v AS (SELECT DISTINCT * FROM history WHERE OSM_ID IS NOT NULL AND VALID_FROM IS NOT NULL AND VALID_TO IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY OSM_ID ORDER BY VALID_FROM, VALID_TO, NAME NULLS FIRST,
                                   PAR_OSM_ID NULLS FIRST, LEVEL NULLS FIRST) AS rk FROM v)
SELECT a.OSM_ID, a.VALID_FROM AS a_from, a.VALID_TO AS a_to, b.VALID_FROM AS b_from, b.VALID_TO AS b_to,
       CAST(date_diff('day', greatest(a.VALID_FROM, b.VALID_FROM), least(a.VALID_TO, b.VALID_TO)) + 1 AS INTEGER)
         AS overlap_days
FROM r a JOIN r b ON a.OSM_ID = b.OSM_ID AND a.rk < b.rk
WHERE a.VALID_FROM <= b.VALID_TO AND b.VALID_FROM <= a.VALID_TO"""


def version_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of versions of one unit whose validity intervals share days."""
    return timeline.overlaps(inputs.history(spark, folder))


HISTORY_ACTIVITY_BY_DAY_SQL = "WITH" + HISTORY_SQL + """,
events AS (
  SELECT VALID_FROM AS day, 1 AS opened, 0 AS closed FROM history
  UNION ALL
  SELECT VALID_TO, 0, 1 FROM history WHERE VALID_TO <> DATE '9999-12-31')
SELECT day, sum(opened) AS opened, sum(closed) AS closed FROM events WHERE day IS NOT NULL GROUP BY day"""


def history_activity_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Versions opened and closed per day in the stored history, to spot mass changes."""
    return timeline.activity_by_day(inputs.history(spark, folder))


HISTORY_COMPACTION_SQL = "WITH" + HISTORY_SQL + """,
v AS (SELECT DISTINCT * FROM history),
o AS (
  SELECT *, row_number() OVER w AS seq,
         CASE WHEN VALID_FROM = CAST(lag(VALID_TO) OVER w + INTERVAL 1 DAY AS DATE)
               AND NAME IS NOT DISTINCT FROM lag(NAME) OVER w
               AND PAR_OSM_ID IS NOT DISTINCT FROM lag(PAR_OSM_ID) OVER w THEN 0 ELSE 1 END AS starts
  FROM v
  WINDOW w AS (PARTITION BY OSM_ID ORDER BY VALID_FROM NULLS FIRST, VALID_TO NULLS FIRST, NAME NULLS FIRST,
               PAR_OSM_ID NULLS FIRST, LEVEL NULLS FIRST)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY OSM_ID ORDER BY seq) AS run FROM o)
SELECT OSM_ID, first(PAR_OSM_ID ORDER BY seq) AS PAR_OSM_ID, first(NAME ORDER BY seq) AS NAME,
       last(LEVEL ORDER BY seq) AS LEVEL, first(VALID_FROM ORDER BY seq) AS VALID_FROM,
       last(VALID_TO ORDER BY seq) AS VALID_TO
FROM r GROUP BY OSM_ID, run"""


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The history with back-to-back versions of equal tracked values collapsed."""
    return timeline.compact(inputs.history(spark, folder))


def legacy_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """A valid history rebuilt from the one left by the older, defective job."""
    return timeline.repair_legacy(inputs.history_text(spark, folder, LEGACY_HISTORY_TABLE))


HISTORY_PREVIEW_SQL = MERGE_INPUTS_SQL + "," + MERGED_HISTORY_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY OSM_ID NULLS FIRST, VALID_FROM NULLS FIRST, VALID_TO NULLS FIRST,
                                 NAME NULLS FIRST, PAR_OSM_ID NULLS FIRST, LEVEL NULLS FIRST) AS INTEGER) AS rank,
         OSM_ID, PAR_OSM_ID, NAME, LEVEL, VALID_FROM, VALID_TO
  FROM merged) AS ranked
WHERE rank <= 20"""


def history_preview(spark: SparkSession, folder: str, rows: int = 20) -> DataFrame:
    """The first rows of the merged history in a fixed order, numbered from 1."""
    merged = scd2.merge(inputs.snapshot(spark, folder), inputs.history(spark, folder), REPORT_RUN_DATE)
    order = [
        F.col(c).asc_nulls_first()
        for c in (model.KEY, model.VALID_FROM, model.VALID_TO, model.NAME, model.PARENT, model.LEVEL)
    ]
    top = merged.orderBy(*order).limit(rows)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *model.HISTORY_COLUMNS
    )


# --- merge checks --------------------------------------------------------------------------

LEVEL_DRIFT_SQL = MERGE_INPUTS_SQL + """
SELECT OSM_ID, old_level AS stored_level, new_level AS snapshot_level
FROM paired WHERE change_type = 'unchanged' AND old_level IS DISTINCT FROM new_level"""


def level_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Units whose level changed while name and parent did not."""
    return diffs.level_drift(inputs.classified(spark, folder))


REKEY_CANDIDATES_SQL = MERGE_INPUTS_SQL + """
SELECT d.OSM_ID AS old_osm_id, i.OSM_ID AS new_osm_id, i.new_name AS NAME, i.new_par AS PAR_OSM_ID,
       i.new_level AS LEVEL
FROM paired d JOIN paired i
  ON d.old_name = i.new_name AND d.old_par IS NOT DISTINCT FROM i.new_par AND d.old_level = i.new_level
WHERE d.change_type = 'delete' AND i.change_type = 'insert'"""


def rekey_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Units deleted and inserted on the report day that look identical apart from the key."""
    return diffs.rekey_candidates(scd2.change_report(inputs.classified(spark, folder)))


MERGE_INVARIANT_CHECK_SQL = MERGE_INPUTS_SQL + "," + MERGED_HISTORY_SQL + """,
open_m AS (SELECT * FROM merged WHERE VALID_TO = DATE '9999-12-31'),
closed_h AS (SELECT OSM_ID, PAR_OSM_ID, NAME, LEVEL, VALID_FROM, VALID_TO, count(*) AS n
             FROM closed_v GROUP BY ALL)
SELECT 'open_mismatch' AS problem, s.OSM_ID FROM snapshot AS s
WHERE (SELECT count(*) FROM open_m AS o WHERE o.OSM_ID = s.OSM_ID AND o.NAME IS NOT DISTINCT FROM s.NAME
       AND o.PAR_OSM_ID IS NOT DISTINCT FROM s.PAR_OSM_ID) <> 1
UNION ALL
SELECT DISTINCT 'stale_open', o.OSM_ID FROM open_m AS o
WHERE NOT EXISTS (SELECT 1 FROM snapshot AS s WHERE s.OSM_ID = o.OSM_ID)
UNION ALL
SELECT 'closed_lost', h.OSM_ID FROM closed_h AS h
WHERE h.n > (SELECT count(*) FROM merged AS m WHERE m.OSM_ID IS NOT DISTINCT FROM h.OSM_ID
             AND m.PAR_OSM_ID IS NOT DISTINCT FROM h.PAR_OSM_ID AND m.NAME IS NOT DISTINCT FROM h.NAME
             AND m.LEVEL IS NOT DISTINCT FROM h.LEVEL AND m.VALID_FROM IS NOT DISTINCT FROM h.VALID_FROM
             AND m.VALID_TO IS NOT DISTINCT FROM h.VALID_TO)
UNION ALL
SELECT 'inverted', OSM_ID FROM merged WHERE VALID_TO < VALID_FROM
UNION ALL
SELECT 'count', NULL WHERE (SELECT count(*) FROM merged) <> (SELECT count(*) FROM history)
  + (SELECT count(*) FROM paired WHERE change_type IN ('insert', 'update'))"""


def merge_invariant_check(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the laws a correct merge keeps; empty for a sound merge."""
    snapshot = inputs.snapshot(spark, folder)
    history = inputs.history(spark, folder)
    classified = scd2.classify(snapshot, open_versions(history))
    merged = scd2.merge(snapshot, history, REPORT_RUN_DATE)
    return diffs.merge_violations(merged, snapshot, history, classified)


def remerge_idempotence(spark: SparkSession, folder: str, next_day: str = "2024-03-02") -> DataFrame:
    """The merged history merged again with the same snapshot a day later; equals the first merge."""
    snapshot = inputs.snapshot(spark, folder)
    merged = checkpoint(scd2.merge(snapshot, inputs.history(spark, folder), REPORT_RUN_DATE))
    return scd2.merge(snapshot, merged, next_day)


# --- snapshots and deliveries --------------------------------------------------------------

SNAPSHOT_DIFF_SQL = "WITH" + CHOSEN_FILES_SQL + "," + DICTIONARY_LINES_SQL + """,
dates AS (SELECT extract_date AS from_date, lead(extract_date) OVER (ORDER BY extract_date) AS to_date
          FROM (SELECT DISTINCT extract_date FROM extract_files) AS d),
steps AS (SELECT * FROM dates WHERE to_date IS NOT NULL),
o AS (SELECT s.from_date, s.to_date, l.* FROM steps s JOIN dictionary_lines l ON l.extract_date = s.from_date),
n AS (SELECT s.from_date, s.to_date, l.* FROM steps s JOIN dictionary_lines l ON l.extract_date = s.to_date)
SELECT coalesce(o.from_date, n.from_date) AS from_date, coalesce(o.to_date, n.to_date) AS to_date,
       coalesce(o.OSM_ID, n.OSM_ID) AS OSM_ID,
       CASE WHEN o.OSM_ID IS NULL THEN 'added' WHEN n.OSM_ID IS NULL THEN 'removed' ELSE 'changed' END AS diff,
       o.NAME AS old_name, n.NAME AS new_name, o.PAR_OSM_ID AS old_par_osm_id, n.PAR_OSM_ID AS new_par_osm_id,
       o.LEVEL AS old_level, n.LEVEL AS new_level
FROM o FULL JOIN n ON o.from_date = n.from_date AND o.OSM_ID = n.OSM_ID
WHERE o.OSM_ID IS NULL OR n.OSM_ID IS NULL OR o.NAME IS DISTINCT FROM n.NAME
   OR o.PAR_OSM_ID IS DISTINCT FROM n.PAR_OSM_ID OR o.LEVEL IS DISTINCT FROM n.LEVEL"""


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day differences between consecutive snapshots, without the history."""
    deliveries = inputs.deliveries(spark, folder)
    return diffs.consecutive_snapshot_diff(build_snapshots(deliveries), deliveries.files)


def redelivery_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What each re-delivered file changed compared with the delivery it replaced."""
    return diffs.redelivery_diff(inputs.deliveries(spark, folder))


_LINE_SQL = """
SELECT DISTINCT delivery_id, nullif(osm_id, '') AS k, nullif(name, '') AS n, nullif(admin_l2d, '') AS a2,
       nullif(admin_l3d, '') AS a3, nullif(admin_l4d, '') AS a4, nullif(admin_l5d, '') AS a5,
       nullif(admin_l6d, '') AS a6, nullif(admin_l7d, '') AS a7, nullif(admin_l8d, '') AS a8,
       nullif(admin_l9d, '') AS a9, nullif(admin_l10d, '') AS a10
FROM boundary_extract WHERE nullif(osm_id, '') IS NOT NULL"""

REDELIVERY_DIFF_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY extract_date, file_level
                               ORDER BY delivered_at DESC, delivery_id DESC) AS rn
  FROM extract_files),
pairs AS (SELECT o.extract_date, o.file_level, o.delivery_id AS old_id, c.delivery_id AS new_id
          FROM ranked o JOIN ranked c ON c.extract_date = o.extract_date AND c.file_level = o.file_level
          WHERE o.rn > 1 AND c.rn = 1),
lines AS ({_LINE_SQL}),
o AS (SELECT p.*, l.* EXCLUDE (delivery_id) FROM pairs p JOIN lines l ON l.delivery_id = p.old_id),
n AS (SELECT p.*, l.* EXCLUDE (delivery_id) FROM pairs p JOIN lines l ON l.delivery_id = p.new_id),
o_only AS (SELECT * FROM o EXCEPT SELECT * FROM n),
n_only AS (SELECT * FROM n EXCEPT SELECT * FROM o),
differing AS (SELECT extract_date, file_level, old_id, new_id, k FROM o_only
              UNION SELECT extract_date, file_level, old_id, new_id, k FROM n_only)
SELECT d.extract_date, d.file_level, d.old_id AS old_delivery_id, d.new_id AS new_delivery_id, d.k AS osm_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.old_id = d.old_id AND o.k = d.k) THEN 'added'
            WHEN NOT EXISTS (SELECT 1 FROM n WHERE n.old_id = d.old_id AND n.k = d.k) THEN 'removed'
            ELSE 'changed' END AS diff
FROM differing d"""
