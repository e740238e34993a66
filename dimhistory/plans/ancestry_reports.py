"""Reports on how chains of ancestors change over time.

Each function takes the session and a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory import model
from dimhistory.functions import blank_as_null, nearest_parent
from dimhistory.operators import ancestry_history as paths
from dimhistory.operators.hierarchy import build_snapshots
from dimhistory.operators.profiling import skew_profile
from dimhistory.plans import inputs
from dimhistory.plans.ancestor_index import refresh_ancestor_index
from dimhistory.plans.merge_reports import CHOSEN_FILES_SQL, DICTIONARY_LINES_SQL, HISTORY_SQL
from dimhistory.session import scratch_path
from dimhistory.sources.deliveries import chosen_files

# Every unit's days cut into spans, each with the version that counts then (NULL start of version: none).
TIMELINE_SQL = """
sound AS (SELECT * FROM history WHERE VALID_FROM <= VALID_TO),
cuts AS (
  SELECT OSM_ID, DATE '0001-01-01' AS span_from FROM history WHERE OSM_ID IS NOT NULL
  UNION SELECT OSM_ID, VALID_FROM FROM sound WHERE OSM_ID IS NOT NULL
  UNION SELECT OSM_ID, CAST(VALID_TO + INTERVAL 1 DAY AS DATE) FROM sound
        WHERE OSM_ID IS NOT NULL AND VALID_TO < DATE '9999-12-31'),
spans AS (
  SELECT OSM_ID, span_from, coalesce(CAST(lead(span_from) OVER (PARTITION BY OSM_ID ORDER BY span_from) - INTERVAL 1 DAY AS DATE),
                                     DATE '9999-12-31') AS span_to
  FROM cuts),
timeline AS (
  SELECT s.OSM_ID, s.span_from, s.span_to, h.NAME, h.PAR_OSM_ID, h.LEVEL, h.VALID_FROM
  FROM spans AS s LEFT JOIN sound AS h
    ON h.OSM_ID = s.OSM_ID AND h.VALID_FROM <= s.span_from AND s.span_from <= h.VALID_TO
  QUALIFY row_number() OVER (PARTITION BY s.OSM_ID, s.span_from
                             ORDER BY h.VALID_FROM DESC NULLS LAST, h.VALID_TO DESC, h.NAME DESC NULLS LAST,
                                      h.PAR_OSM_ID DESC NULLS LAST, h.LEVEL DESC NULLS LAST) = 1)"""

# Walk up from every span, cutting it where the next ancestor's own parent changes; a walk that cannot
# go on is done.  Neighbouring spans with one path are then joined.
PATH_PERIODS_SQL = """
walk(OSM_ID, walk_from, walk_to, path, nxt, done) AS (
  SELECT OSM_ID, span_from, span_to, CAST([] AS VARCHAR[]), PAR_OSM_ID, false FROM timeline WHERE VALID_FROM IS NOT NULL
  UNION ALL
  SELECT w.OSM_ID, greatest(w.walk_from, t.span_from), least(w.walk_to, t.span_to),
         CASE WHEN t.VALID_FROM IS NULL THEN w.path ELSE list_append(w.path, w.nxt) END,
         t.PAR_OSM_ID, t.VALID_FROM IS NULL
  FROM walk AS w LEFT JOIN timeline AS t
    ON t.OSM_ID = w.nxt AND t.span_from <= w.walk_to AND w.walk_from <= t.span_to
       AND w.nxt <> w.OSM_ID AND NOT list_contains(w.path, w.nxt)
  WHERE NOT w.done),
marked AS (
  SELECT *, CASE WHEN path = lag(path) OVER o AND walk_from = lag(walk_to) OVER o + INTERVAL 1 DAY THEN 0 ELSE 1 END AS starts
  FROM walk WHERE done WINDOW o AS (PARTITION BY OSM_ID ORDER BY walk_from)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY OSM_ID ORDER BY walk_from) AS run FROM marked),
path_periods AS (
  SELECT OSM_ID, min(walk_from) AS path_from, max(walk_to) AS path_to, any_value(path) AS path FROM numbered GROUP BY OSM_ID, run)"""

ANCESTRY_HISTORY_SQL = "WITH RECURSIVE" + ",".join([HISTORY_SQL, TIMELINE_SQL, PATH_PERIODS_SQL]) + "\nSELECT * FROM path_periods"


def ancestry_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each unit had the same full chain of ancestors."""
    return paths.path_periods(inputs.history(spark, folder))


# The chain of every unit in every snapshot; of rows that share a key the greatest parent counts.
DATED_CHAINS_SQL = "WITH RECURSIVE" + CHOSEN_FILES_SQL + "," + DICTIONARY_LINES_SQL + """,
units AS (SELECT extract_date, OSM_ID, max(PAR_OSM_ID) AS parent FROM dictionary_lines WHERE OSM_ID IS NOT NULL GROUP BY 1, 2),
walk(extract_date, OSM_ID, parent, path, nxt) AS (
  SELECT extract_date, OSM_ID, parent, CAST([] AS VARCHAR[]), parent FROM units
  UNION ALL
  SELECT w.extract_date, w.OSM_ID, w.parent, list_append(w.path, w.nxt), u.parent
  FROM walk AS w JOIN units AS u ON u.extract_date = w.extract_date AND u.OSM_ID = w.nxt
  WHERE w.nxt <> w.OSM_ID AND NOT list_contains(w.path, w.nxt)),
chain AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY extract_date, OSM_ID ORDER BY len(path) DESC) = 1)"""

ANCESTRY_CHANGES_SQL = DATED_CHAINS_SQL + """,
steps AS (SELECT extract_date AS from_date, lead(extract_date) OVER (ORDER BY extract_date) AS to_date
          FROM (SELECT DISTINCT extract_date FROM extract_files) AS d)
SELECT s.from_date, s.to_date, o.OSM_ID, o.path AS old_path, n.path AS new_path,
       o.parent IS DISTINCT FROM n.parent AS parent_changed
FROM steps AS s JOIN chain AS o ON o.extract_date = s.from_date
     JOIN chain AS n ON n.extract_date = s.to_date AND n.OSM_ID = o.OSM_ID
WHERE o.path <> n.path"""


def ancestry_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Units whose chain of ancestors, not only the direct parent, changed between two consecutive snapshots."""
    deliveries = inputs.deliveries(spark, folder)
    return paths.path_changes(build_snapshots(deliveries), deliveries.files)


ANCESTOR_INDEX_REFRESH_SQL = DATED_CHAINS_SQL + """,
entries AS (SELECT extract_date, OSM_ID, unnest(path) AS ancestor_id, CAST(unnest(range(1, len(path) + 1)) AS INTEGER) AS distance FROM chain),
steps AS (SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous FROM (SELECT DISTINCT extract_date FROM extract_files) AS d)
SELECT s.extract_date, n.OSM_ID, n.ancestor_id, n.distance, 'add' AS action
FROM steps AS s JOIN entries AS n ON n.extract_date = s.extract_date
WHERE NOT EXISTS (SELECT 1 FROM entries AS o WHERE o.extract_date = s.previous AND o.OSM_ID = n.OSM_ID AND o.ancestor_id = n.ancestor_id AND o.distance = n.distance)
UNION ALL
SELECT s.extract_date, o.OSM_ID, o.ancestor_id, o.distance, 'remove'
FROM steps AS s JOIN entries AS o ON o.extract_date = s.previous
WHERE NOT EXISTS (SELECT 1 FROM entries AS n WHERE n.extract_date = s.extract_date AND o.OSM_ID = n.OSM_ID AND o.ancestor_id = n.ancestor_id AND o.distance = n.distance)"""

LOST_ANCESTORS_SQL = DATED_CHAINS_SQL + """,
named AS (
  SELECT DISTINCT c.extract_date, e.osm_id AS OSM_ID, unnest([2, 3, 4, 5, 6, 8, 9]) AS ancestor_level,
         unnest([e.admin_l2d, e.admin_l3d, e.admin_l4d, e.admin_l5d, e.admin_l6d, e.admin_l8d, e.admin_l9d]) AS ancestor_id
  FROM boundary_extract AS e JOIN chosen AS c ON e.delivery_id = c.delivery_id
  WHERE c.file_level IN (2, 3, 4, 5, 6, 8, 9) AND e.osm_id <> '')
SELECT n.extract_date, n.OSM_ID, n.ancestor_level, n.ancestor_id,
       EXISTS (SELECT 1 FROM units AS u WHERE u.extract_date = n.extract_date AND u.OSM_ID = n.ancestor_id) AS in_snapshot
FROM named AS n JOIN chain AS p ON p.extract_date = n.extract_date AND p.OSM_ID = n.OSM_ID
WHERE n.ancestor_id <> '' AND n.ancestor_id <> n.OSM_ID AND NOT list_contains(p.path, n.ancestor_id)"""


def lost_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Ancestors that a delivered line names but the stored parent links do not reach, for every extract date."""
    deliveries = inputs.deliveries(spark, folder)
    files = chosen_files(deliveries.files, model.LOADED_LEVELS).select("delivery_id", "extract_date")
    named = [
        F.struct(F.lit(level).alias("ancestor_level"), blank_as_null(model.ancestor_column(level)).alias("ancestor_id")) for level in model.LOADED_LEVELS
    ]
    lines = deliveries.lines.join(files, "delivery_id").select(
        "extract_date", blank_as_null(model.KEY).alias(model.KEY), nearest_parent().alias(model.PARENT), F.array(*named).alias("named")
    )
    return paths.lost_ancestors(lines, deliveries.files)


COUNTRY_SKEW_PROFILE_SQL = "WITH" + ",".join([CHOSEN_FILES_SQL, HISTORY_SQL]) + """,
lines AS (
  SELECT e.delivery_id, nullif(e.osm_id, '') AS OSM_ID,
         CASE WHEN f.file_level = 2 THEN nullif(e.osm_id, '') ELSE nullif(e.admin_l2d, '') END AS country
  FROM boundary_extract AS e JOIN extract_files AS f ON f.delivery_id = e.delivery_id),
units AS (
  SELECT l.* FROM lines AS l JOIN chosen AS c ON c.delivery_id = l.delivery_id
  WHERE c.extract_date = DATE '2024-03-01' AND c.file_level IN (2, 3, 4, 5, 6, 8, 9)),
home AS (SELECT OSM_ID, max(country) AS country FROM units WHERE OSM_ID IS NOT NULL GROUP BY OSM_ID),
counted AS (
  SELECT country, 1 AS l, 0 AS u, 0 AS v FROM lines
  UNION ALL SELECT country, 0, 1, 0 FROM units
  UNION ALL SELECT coalesce(own.country, above.country), 0, 0, 1
  FROM history AS h LEFT JOIN home AS own ON own.OSM_ID = h.OSM_ID LEFT JOIN home AS above ON above.OSM_ID = h.PAR_OSM_ID)
SELECT country, sum(l) AS lines, sum(l) / sum(sum(l)) OVER () AS line_share, sum(u) AS units, sum(u) / sum(sum(u)) OVER () AS unit_share,
       sum(v) AS versions, sum(v) / sum(sum(v)) OVER () AS version_share
FROM counted GROUP BY country"""


def country_skew_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's share of delivered lines, units of the report day and stored versions."""
    deliveries = inputs.deliveries(spark, folder)
    counted = chosen_files(deliveries.files, model.LOADED_LEVELS).filter(F.col("extract_date") == F.lit(inputs.REPORT_RUN_DATE).cast("date"))
    files = deliveries.files.select("delivery_id", "file_level").join(
        counted.select("delivery_id", F.lit(True).alias("counts")), "delivery_id", "left"
    )
    country = F.when(F.col("file_level") == 2, blank_as_null(model.KEY)).otherwise(blank_as_null(model.ancestor_column(2)))
    lines = deliveries.lines.join(files, "delivery_id").select(
        blank_as_null(model.KEY).alias(model.KEY), country.alias("country"), F.coalesce("counts", F.lit(False)).alias("counts")
    )
    return skew_profile(lines, inputs.history(spark, folder))


def ancestor_index_refresh(spark: SparkSession, folder: str, index_dir: str | None = None) -> DataFrame:
    """The changes that keep a stored table of all unit and ancestor pairs in step with each extract date."""
    return refresh_ancestor_index(spark, inputs.deliveries(spark, folder), index_dir or scratch_path(spark, "ancestor-index"))
