"""Reports on the shape of the hierarchy: chains, subtrees, countries, broken links.

Each function takes the session and a folder of tables and works on the
report day's snapshot (or, for ``history_orphans``, on the stored history).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimhistory.operators import ancestry, scd2
from dimhistory.plans import inputs
from dimhistory.plans.merge_reports import (
    CHOSEN_FILES_SQL,
    DICTIONARY_LINES_SQL,
    HISTORY_SQL,
    PAIRED_SQL,
    SNAPSHOT_SQL,
)
from dimhistory.sources.history import open_versions

_SNAPSHOT_CTES = "WITH" + ",".join([CHOSEN_FILES_SQL, DICTIONARY_LINES_SQL, SNAPSHOT_SQL])

# Chains by recursion, one per snapshot row: follow the parent while it exists in the snapshot and
# is not already on the chain; the longest walk of a row is its chain, and how the last step
# stopped is its end.
CHAIN_WALK_SQL = """
snapshot_rows AS (SELECT row_number() OVER () AS rid, * FROM snapshot),
nodes AS (SELECT DISTINCT OSM_ID, PAR_OSM_ID, NAME FROM snapshot WHERE OSM_ID IS NOT NULL),
walk(rid, OSM_ID, cur, path, names) AS (
  SELECT rid, OSM_ID, PAR_OSM_ID, CAST([] AS VARCHAR[]), CAST([] AS VARCHAR[]) FROM snapshot_rows
  UNION ALL
  SELECT w.rid, w.OSM_ID, p.PAR_OSM_ID, list_append(w.path, w.cur), list_append(w.names, p.NAME)
  FROM walk AS w JOIN nodes AS p ON p.OSM_ID = w.cur
  WHERE w.cur IS DISTINCT FROM w.OSM_ID AND NOT list_contains(w.path, w.cur)),
chain AS (
  SELECT s.OSM_ID, s.NAME AS own_name, s.LEVEL, w.path, w.names,
         CASE WHEN w.cur IS NULL THEN 'root'
              WHEN w.cur = w.OSM_ID OR list_contains(w.path, w.cur) THEN 'cycle'
              ELSE 'orphan' END AS "end",
         CASE WHEN len(w.path) > 0 THEN w.path[len(w.path)] ELSE s.OSM_ID END AS root_id,
         CASE WHEN len(w.path) > 0 THEN w.names[len(w.names)] ELSE s.NAME END AS root_name
  FROM snapshot_rows AS s
  JOIN (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY len(path) DESC) AS rn FROM walk) AS w
    ON w.rid = s.rid AND w.rn = 1)"""
_CHAIN_CTES = "WITH RECURSIVE" + ",".join([CHOSEN_FILES_SQL, DICTIONARY_LINES_SQL, SNAPSHOT_SQL, CHAIN_WALK_SQL])

UNIT_ANCESTRY_SQL = _CHAIN_CTES + """
SELECT OSM_ID, path, CAST(len(path) AS INTEGER) AS depth, root_id, "end" FROM chain"""

UNIT_FULL_NAMES_SQL = _CHAIN_CTES + """
SELECT OSM_ID,
       CASE WHEN len(list_filter(list_append(list_reverse(names), own_name), lambda n: n IS NOT NULL)) > 0
            THEN array_to_string(list_filter(list_append(list_reverse(names), own_name), lambda n: n IS NOT NULL), ' / ')
       END AS full_name
FROM chain"""

SUBTREE_SIZES_SQL = _CHAIN_CTES + """,
kids AS (SELECT PAR_OSM_ID AS k, count(*) AS n FROM snapshot WHERE PAR_OSM_ID IS DISTINCT FROM OSM_ID GROUP BY 1),
below AS (SELECT a AS k, count(*) AS n FROM (SELECT unnest(path) AS a FROM chain) AS x GROUP BY 1)
SELECT s.OSM_ID, s.LEVEL, coalesce(kids.n, 0) AS children, coalesce(below.n, 0) AS descendants
FROM snapshot AS s LEFT JOIN kids ON kids.k = s.OSM_ID LEFT JOIN below ON below.k = s.OSM_ID"""

UNITS_PER_COUNTRY_SQL = _CHAIN_CTES + """
SELECT root_id, any_value(root_name) AS root_name, LEVEL, count(*) AS units FROM chain GROUP BY root_id, LEVEL"""


def _chains(spark: SparkSession, folder: str) -> DataFrame:
    return ancestry.chains(inputs.snapshot(spark, folder))


def unit_ancestry(spark: SparkSession, folder: str) -> DataFrame:
    """Every unit's chain of ancestors up to its root, and how the chain ends."""
    return ancestry.ancestry(_chains(spark, folder))


def unit_full_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every unit's full name from the top of its chain down to itself."""
    return ancestry.full_names(_chains(spark, folder))


def subtree_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Direct children and all descendants of every unit."""
    snapshot = inputs.snapshot(spark, folder)
    return ancestry.subtree_sizes(snapshot, ancestry.chains(snapshot))


def units_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Units per top-level unit and level, following the parent chains."""
    return ancestry.units_per_root(_chains(spark, folder))


def changes_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """How the report day's changes spread over top-level units."""
    snapshot = inputs.snapshot(spark, folder)
    report = scd2.change_report(scd2.classify(snapshot, open_versions(inputs.history(spark, folder))))
    return ancestry.changes_by_root(report, ancestry.ancestry(ancestry.chains(snapshot)))


CHANGES_BY_COUNTRY_SQL = "WITH RECURSIVE" + ",".join(
    [CHOSEN_FILES_SQL, DICTIONARY_LINES_SQL, SNAPSHOT_SQL, CHAIN_WALK_SQL, HISTORY_SQL, PAIRED_SQL]
) + """
SELECT CASE WHEN p.change_type = 'delete' THEN (SELECT min(c.root_id) FROM chain AS c WHERE c.OSM_ID = p.old_par)
            ELSE (SELECT min(c.root_id) FROM chain AS c WHERE c.OSM_ID = p.OSM_ID) END AS root_id,
       p.change_type, count(*) AS keys
FROM paired AS p GROUP BY 1, 2"""

ORPHAN_UNITS_SQL = _SNAPSHOT_CTES + """
SELECT OSM_ID, PAR_OSM_ID, LEVEL FROM snapshot s
WHERE PAR_OSM_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM snapshot p WHERE p.OSM_ID = s.PAR_OSM_ID)"""

SELF_PARENT_UNITS_SQL = _SNAPSHOT_CTES + """
SELECT OSM_ID, NAME, LEVEL FROM snapshot WHERE PAR_OSM_ID = OSM_ID"""

PARENT_LEVEL_CHECK_SQL = _SNAPSHOT_CTES + """
SELECT s.OSM_ID, s.LEVEL, s.PAR_OSM_ID, p.LEVEL AS parent_level
FROM snapshot s JOIN snapshot p ON p.OSM_ID = s.PAR_OSM_ID
WHERE p.LEVEL >= s.LEVEL"""

HISTORY_ORPHANS_SQL = "WITH" + HISTORY_SQL + """
SELECT o.OSM_ID, o.PAR_OSM_ID, o.LEVEL,
       EXISTS (SELECT 1 FROM closed_v c WHERE c.OSM_ID = o.PAR_OSM_ID) AS parent_closed
FROM open_v o
WHERE o.PAR_OSM_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM open_v p WHERE p.OSM_ID = o.PAR_OSM_ID)"""


def orphan_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units whose parent is not itself in the snapshot."""
    return ancestry.orphans(inputs.snapshot(spark, folder))


def self_parent_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units that are their own parent."""
    return ancestry.self_parents(inputs.snapshot(spark, folder))


def parent_level_check(spark: SparkSession, folder: str) -> DataFrame:
    """Units whose parent does not sit at a smaller level number."""
    return ancestry.parent_level_violations(inputs.snapshot(spark, folder))


def history_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Current versions pointing to a parent with no current version."""
    history = inputs.history(spark, folder)
    return ancestry.current_orphans(open_versions(history), history)
