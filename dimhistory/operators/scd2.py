"""Type 2 slowly changing dimension merge of a snapshot into a stored history.

The merge makes one pass.  Snapshot and open versions are each reduced to one
row per key (counting the rows found, which is how repeated keys are caught),
and the two are joined once with a full outer join on the key.  Both sides of
the join come out of an aggregation hash-partitioned on the key, so the join
adds no exchange of its own.  Each key then gets exactly one change class and
emits one or two history rows through ``inline``; closed versions bypass the
join altogether and are appended by name.

Rules for a run date D, where OPEN is 9999-12-31:

=========  =======================================  ==========================================
class      condition                                rows emitted
=========  =======================================  ==========================================
insert     key only in the snapshot                 snapshot row [D, OPEN]
delete     key only among open versions             old row [old from, D]
unchanged  NAME and PAR_OSM_ID equal, NULL = NULL   old row as stored (its LEVEL is kept)
update     otherwise                                old row [old from, D-1] and snapshot row
                                                    [D, OPEN]; an old row that began on D is
                                                    replaced by the snapshot row alone
=========  =======================================  ==========================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory import model
from dimhistory.functions import day, same
from dimhistory.sources.history import closed_versions, open_versions

INSERT, DELETE, UNCHANGED, UPDATE = "insert", "delete", "unchanged", "update"

_NEW = "new"
_OLD = "old"


def pair_with_open(snapshot: DataFrame, open_rows: DataFrame) -> DataFrame:
    """Every snapshot row paired with the open version of its key (full outer join).

    Columns: OSM_ID and the structs ``new`` (PAR_OSM_ID, NAME, LEVEL) and ``old``
    (PAR_OSM_ID, NAME, LEVEL, VALID_FROM, VALID_TO), NULL on the side where the
    key is absent.  Repeated keys give one pair per combination, as in SQL, so
    reports keep every row; NULL keys never match.
    """
    new = snapshot.select(
        F.col(model.KEY).alias("_nk"), F.struct(model.PARENT, model.NAME, model.LEVEL).alias(_NEW)
    )
    old = open_rows.select(
        F.col(model.KEY).alias("_ok"),
        F.struct(model.PARENT, model.NAME, model.LEVEL, model.VALID_FROM, model.VALID_TO).alias(_OLD),
    )
    joined = new.join(old, F.col("_nk") == F.col("_ok"), "full")
    return joined.select(F.coalesce("_nk", "_ok").alias(model.KEY), _NEW, _OLD)


def pair_unique(snapshot: DataFrame, open_rows: DataFrame) -> DataFrame:
    """One row per key found in the snapshot or among the open versions, for the merge.

    As :func:`pair_with_open`, plus ``new_count`` and ``old_count`` (NULL where
    the key is absent).  Each side is first reduced to one row per key; the
    count catches repeated keys, which the merge then refuses.  Both reduced
    sides are hash-partitioned on the key, so the join adds no exchange.
    """
    new = snapshot.groupBy(model.KEY).agg(
        F.count(F.lit(1)).alias("new_count"),
        F.any_value(F.struct(model.PARENT, model.NAME, model.LEVEL)).alias(_NEW),
    )
    old = open_rows.groupBy(model.KEY).agg(
        F.count(F.lit(1)).alias("old_count"),
        F.any_value(
            F.struct(model.PARENT, model.NAME, model.LEVEL, model.VALID_FROM, model.VALID_TO)
        ).alias(_OLD),
    )
    return new.join(old, model.KEY, "full")


def _new(c: str) -> Column:
    return F.col(f"{_NEW}.{c}")


def _old(c: str) -> Column:
    return F.col(f"{_OLD}.{c}")


def name_changed() -> Column:
    return ~same(_new(model.NAME), _old(model.NAME))


def parent_changed() -> Column:
    return ~same(_new(model.PARENT), _old(model.PARENT))


def change_type() -> Column:
    """The single change class of a paired key."""
    in_new = F.col(_NEW).isNotNull()
    in_old = F.col(_OLD).isNotNull()
    tracked_same = F.lit(True)
    for c in model.TRACKED_COLUMNS:
        tracked_same = tracked_same & same(_new(c), _old(c))
    return (
        F.when(~in_old, F.lit(INSERT))
        .when(~in_new, F.lit(DELETE))
        .when(tracked_same, F.lit(UNCHANGED))
        .otherwise(F.lit(UPDATE))
    )


def classify(snapshot: DataFrame, open_rows: DataFrame) -> DataFrame:
    """Paired rows with their ``change_type``; every row kept (for reports)."""
    return pair_with_open(snapshot, open_rows).withColumn("change_type", change_type())


def classify_unique(snapshot: DataFrame, open_rows: DataFrame) -> DataFrame:
    """One pair per key with its ``change_type`` and the counts the merge checks."""
    return pair_unique(snapshot, open_rows).withColumn("change_type", change_type())


def _pair_problem() -> Column:
    """Error text for a pair the merge must refuse, else NULL."""
    key_null = F.col(model.KEY).isNull()
    return (
        F.when(key_null & F.col("new_count").isNotNull(), F.lit("snapshot has a NULL key"))
        .when(key_null & F.col("old_count").isNotNull(), F.lit("history has an open version with a NULL key"))
        .when(F.col("new_count") > 1, F.concat(F.lit("snapshot repeats key "), F.col(model.KEY)))
        .when(F.col("old_count") > 1, F.concat(F.lit("history has two open versions of key "), F.col(model.KEY)))
    )


def history_row_problem(run_date) -> Column:
    """Error text for a stored version a merge on ``run_date`` must refuse, else NULL."""
    d = day(run_date)
    vf, vt = F.col(model.VALID_FROM), F.col(model.VALID_TO)
    return (
        F.when(F.col(model.KEY).isNull(), F.lit("history has a version with a NULL key"))
        .when(vf.isNull(), F.concat(F.lit("history has no valid VALID_FROM for key "), F.col(model.KEY)))
        .when(vt.isNull(), F.concat(F.lit("history has no valid VALID_TO for key "), F.col(model.KEY)))
        .when(vt < vf, F.concat(F.lit("history has an inverted interval for key "), F.col(model.KEY)))
        .when(
            (vf > d) | ((vt != F.lit(model.OPEN_END)) & (vt > d)),
            F.concat(F.lit("history records a day after the run date for key "), F.col(model.KEY)),
        )
    )


def guarded(versions: DataFrame, run_date) -> DataFrame:
    """The versions, failing the job at the first one a merge must refuse.

    The check is a filter, so it runs for every version whichever columns of the result are read, a
    bare count included.  Catalyst puts the values that later filters ask for into neighbouring filters
    (``VALID_TO`` becomes the open end below a filter on open versions), which would refuse sound versions.
    It leaves filters alone that are not deterministic, hence the row id, which is never negative.
    """
    problem = history_row_problem(run_date)
    sound = F.monotonically_increasing_id() >= 0
    return versions.filter(F.when(problem.isNotNull(), F.raise_error(problem).cast("boolean")).otherwise(sound))


def _old_row(valid_to: Column) -> Column:
    return F.struct(
        F.col(model.KEY).alias(model.KEY),
        _old(model.PARENT).alias(model.PARENT),
        _old(model.NAME).alias(model.NAME),
        _old(model.LEVEL).alias(model.LEVEL),
        _old(model.VALID_FROM).alias(model.VALID_FROM),
        valid_to.alias(model.VALID_TO),
    )


def _new_row(run_date) -> Column:
    return F.struct(
        F.col(model.KEY).alias(model.KEY),
        _new(model.PARENT).alias(model.PARENT),
        _new(model.NAME).alias(model.NAME),
        _new(model.LEVEL).alias(model.LEVEL),
        day(run_date).alias(model.VALID_FROM),
        F.lit(model.OPEN_END).alias(model.VALID_TO),
    )


def emitted_rows(run_date) -> Column:
    """Array of the history rows a classified pair emits on ``run_date``."""
    d = day(run_date)
    ct = F.col("change_type")
    return (
        F.when(ct == INSERT, F.array(_new_row(run_date)))
        .when(ct == DELETE, F.array(_old_row(d)))
        .when(ct == UNCHANGED, F.array(_old_row(_old(model.VALID_TO))))
        .when(_old(model.VALID_FROM) == d, F.array(_new_row(run_date)))
        .otherwise(F.array(_old_row(F.date_sub(d, 1)), _new_row(run_date)))
    )


def merge_classified(classified: DataFrame, closed: DataFrame, run_date, guard: bool = True) -> DataFrame:
    """History rows from pairs of :func:`classify_unique` plus the untouched closed versions."""
    rows = emitted_rows(run_date)
    if guard:
        problem = _pair_problem()
        rows = F.when(problem.isNotNull(), F.raise_error(problem)).otherwise(rows)
    merged = classified.select(F.inline(rows))
    return merged.unionByName(closed.select(*model.HISTORY_COLUMNS))


def merge(snapshot: DataFrame, history: DataFrame, run_date, guard: bool = True) -> DataFrame:
    """New type 2 history: ``snapshot`` merged into ``history`` on ``run_date``.

    With ``guard`` (the default) the plan itself fails the job on a NULL or
    repeated key in the snapshot, a key open twice, a NULL key, a missing or
    inverted interval, or a recorded day after the run date, so a refused
    merge can never be written.
    """
    current, closed = open_versions(history), closed_versions(history)
    if guard:
        current, closed = guarded(current, run_date), guarded(closed, run_date)
    return merge_classified(classify_unique(snapshot, current), closed, run_date, guard)


def initial_load(snapshot: DataFrame, run_date, guard: bool = True) -> DataFrame:
    """First load: every snapshot row opens a version on ``run_date``."""
    if not guard:
        return snapshot.select(
            *model.SNAPSHOT_COLUMNS, day(run_date).alias(model.VALID_FROM), F.lit(model.OPEN_END).alias(model.VALID_TO)
        )
    empty_open = snapshot.select(
        F.col(model.KEY), *[F.lit(None).cast(t).alias(c) for c, t in (
            (model.PARENT, "string"), (model.NAME, "string"), (model.LEVEL, "int"),
            (model.VALID_FROM, "date"), (model.VALID_TO, "date"))]
    ).limit(0)
    classified = classify_unique(snapshot, empty_open)
    rows = F.when(_pair_problem().isNotNull(), F.raise_error(_pair_problem())).otherwise(
        F.array(_new_row(run_date))
    )
    return classified.select(F.inline(rows))


# --- the parts of a merge, one change class each -------------------------------------------


def _old_side(valid_to: Column) -> list[Column]:
    return [
        F.col(model.KEY),
        _old(model.PARENT).alias(model.PARENT),
        _old(model.NAME).alias(model.NAME),
        _old(model.LEVEL).alias(model.LEVEL),
        _old(model.VALID_FROM).alias(model.VALID_FROM),
        valid_to.alias(model.VALID_TO),
    ]


def _new_side(run_date) -> list[Column]:
    return [
        F.col(model.KEY),
        _new(model.PARENT).alias(model.PARENT),
        _new(model.NAME).alias(model.NAME),
        _new(model.LEVEL).alias(model.LEVEL),
        day(run_date).alias(model.VALID_FROM),
        F.lit(model.OPEN_END).alias(model.VALID_TO),
    ]


def inserts(classified: DataFrame, run_date) -> DataFrame:
    """Versions opened for keys without an open version."""
    return classified.filter(F.col("change_type") == INSERT).select(*_new_side(run_date))


def deletes(classified: DataFrame, run_date) -> DataFrame:
    """Open versions closed on the run date because their key vanished."""
    return classified.filter(F.col("change_type") == DELETE).select(*_old_side(day(run_date)))


def unchanged(classified: DataFrame) -> DataFrame:
    """Open versions carried forward exactly as stored."""
    return classified.filter(F.col("change_type") == UNCHANGED).select(*_old_side(_old(model.VALID_TO)))


def expired(classified: DataFrame, run_date) -> DataFrame:
    """Old versions of changed keys, closed the day before the run date; one that began on it is replaced."""
    return classified.filter((F.col("change_type") == UPDATE) & (_old(model.VALID_FROM) != day(run_date))).select(
        *_old_side(F.date_sub(day(run_date), 1))
    )


def successors(classified: DataFrame, run_date) -> DataFrame:
    """New open versions of changed keys, starting on the run date."""
    return classified.filter(F.col("change_type") == UPDATE).select(*_new_side(run_date))


def change_detection(classified: DataFrame) -> DataFrame:
    """For keys on both sides: which tracked attributes changed; LEVEL is reported apart."""
    both = classified.filter(F.col(_NEW).isNotNull() & F.col(_OLD).isNotNull())
    return both.select(
        F.col(model.KEY),
        name_changed().alias("name_changed"),
        parent_changed().alias("parent_changed"),
        (name_changed() | parent_changed()).alias("changed"),
        (~same(_new(model.LEVEL), _old(model.LEVEL))).alias("level_changed"),
    )


def full_join_view(classified: DataFrame) -> DataFrame:
    """Each key with its snapshot values and its open stored version side by side."""
    return classified.select(
        F.col(model.KEY),
        F.col(_NEW).isNotNull().alias("in_new"),
        F.col(_OLD).isNotNull().alias("in_old"),
        _new(model.NAME).alias("new_name"),
        _new(model.PARENT).alias("new_par_osm_id"),
        _new(model.LEVEL).alias("new_level"),
        _old(model.NAME).alias("old_name"),
        _old(model.PARENT).alias("old_par_osm_id"),
        _old(model.LEVEL).alias("old_level"),
        _old(model.VALID_FROM).alias("old_valid_from"),
    )


def change_report(classified: DataFrame) -> DataFrame:
    """Every key with its change class and its before and after values."""
    return classified.select(
        F.col(model.KEY),
        F.col("change_type"),
        _old(model.NAME).alias("old_name"),
        _new(model.NAME).alias("new_name"),
        _old(model.PARENT).alias("old_par_osm_id"),
        _new(model.PARENT).alias("new_par_osm_id"),
        _old(model.LEVEL).alias("old_level"),
        _new(model.LEVEL).alias("new_level"),
    )


def change_feed(classified: DataFrame, run_date) -> DataFrame:
    """History rows a merge opens or closes, labelled insert, delete, expire or successor."""
    d = day(run_date)
    ct = F.col("change_type")

    def labelled(row: Column, label: str) -> Column:
        return F.struct(row.alias("row"), F.lit(label).alias("label"))

    same_day = _old(model.VALID_FROM) == d
    items = (
        F.when(ct == INSERT, F.array(labelled(_new_row(run_date), "insert")))
        .when(ct == DELETE, F.array(labelled(_old_row(d), "delete")))
        .when((ct == UPDATE) & same_day, F.array(labelled(_new_row(run_date), "successor")))
        .when(
            ct == UPDATE,
            F.array(labelled(_old_row(F.date_sub(d, 1)), "expire"), labelled(_new_row(run_date), "successor")),
        )
    )
    changed = classified.filter(ct.isin(INSERT, DELETE, UPDATE))
    return changed.select(F.inline(items)).select(
        *[F.col(f"row.{c}").alias(c) for c in model.HISTORY_COLUMNS],
        F.col("label").alias("change_type"),
        d.alias("change_date"),
    )


def change_summary(report: DataFrame) -> DataFrame:
    """Keys per change class and level (the old level for deleted keys)."""
    level = F.when(F.col("change_type") == DELETE, F.col("old_level")).otherwise(F.col("new_level"))
    return report.groupBy(F.col("change_type"), level.alias(model.LEVEL)).agg(F.count(F.lit(1)).alias("keys"))
