"""Ancestor chains over time, and totals that follow them.

A unit's chain changes whenever it or any unit above it moves, appears or is closed.  Most units are
nobody's parent, so chains are built in two steps:

1. Units that are some version's parent (few) find their chains by pointer doubling: in each round an
   open chain looks up the chain found so far of its next ancestor, and every lookup cuts the period
   into the parts in which that ancestor's own chain stayed the same.
2. All units take their parent's finished chain in one join, cut the same way.

Neighbouring periods with equal chains are merged.  The rules of a chain are those of
``operators.ancestry``: it ends at a NULL parent, at a parent that is not valid then, or before a unit
that is already on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimhistory import model
from dimhistory.functions import same
from dimhistory.operators.periods import timelines
from dimhistory.session import checkpoint


#: Rows that one task sorts, on average at most.
TASK_ROWS = 250_000


def _spread(periods: DataFrame, rows: int, key: str) -> DataFrame:
    """``periods`` dealt by ``key`` into more partitions than the session's setting once ``rows`` need them.

    Adaptive execution joins small partitions but cuts none that a window reads, so with a fixed number
    of them the memory of a task would grow with the dictionary.
    """
    needed = -(-rows // TASK_ROWS)
    usual = int(periods.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return periods.repartition(needed, key) if needed > usual else periods


def merged_periods(periods: DataFrame, *values: str) -> DataFrame:
    """``periods`` (unit, start, end, values) with neighbours of equal values joined into one.

    Periods of a unit must not share days; NULL equals NULL.
    """
    order = Window.partitionBy("unit").orderBy("start")
    goes_on = F.col("start") == F.date_add(F.lag("end").over(order), 1)
    for value in values:
        goes_on = goes_on & same(F.col(value), F.lag(value).over(order))
    runs = periods.withColumn("_first", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    runs = runs.withColumn("_run", F.sum("_first").over(order))
    return runs.groupBy("unit", "_run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *[F.any_value(v).alias(v) for v in values]
    ).drop("_run")


def _before_repeat(chain: Column, on_chain) -> Column:
    """``chain`` up to the first unit for which ``on_chain`` holds."""
    repeat = F.array_position(F.transform(chain, on_chain), True)
    return F.when(repeat > 0, F.slice(chain, 1, repeat - 1)).otherwise(chain)


def _chains_of_parents(links: DataFrame) -> DataFrame:
    """unit, start, end, path of the units in ``links`` (unit, start, end, parent, present).

    Days without a valid version keep their period, with a NULL path.
    """
    state = checkpoint(links.select(
        "unit", "start", "end", "present", F.array().cast("array<string>").alias("path"), F.col("parent").alias("next")
    ))
    while not state.filter("next IS NOT NULL").isEmpty():
        above = state.select(
            F.col("unit").alias("a_unit"), F.col("start").alias("a_start"), F.col("end").alias("a_end"),
            F.when(F.col("present"), F.concat(F.array("unit"), "path")).alias("a_chain"), F.col("next").alias("a_next"),
        )
        overlap = (F.col("next") == F.col("a_unit")) & (F.col("start") <= F.col("a_end")) & (F.col("a_start") <= F.col("end"))
        looked = state.filter("next IS NOT NULL").join(above, overlap, "left").withColumn(
            "a_new", _before_repeat(F.col("a_chain"), lambda a: (a == F.col("unit")) | F.array_contains("path", a))
        )
        whole = F.size("a_new") == F.size("a_chain")
        stepped = looked.select(
            "unit",
            F.greatest("start", "a_start").alias("start"),
            F.least("end", "a_end").alias("end"),
            "present",
            F.when(F.col("a_new").isNotNull(), F.concat("path", "a_new")).otherwise(F.col("path")).alias("path"),
            F.when(whole, F.col("a_next")).alias("next"),
        )
        state = checkpoint(state.filter("next IS NULL").unionByName(stepped))
    return state.select("unit", "start", "end", F.when(F.col("present"), F.col("path")).alias("path"))


def _placed(history: DataFrame) -> DataFrame:
    """unit, start, end, parent, path: every day of a valid version with its chain, in periods not yet merged."""
    rows = history.count()
    units = timelines(_spread(history, rows, model.KEY)).select(
        F.col(model.KEY).alias("unit"), F.col("period_from").alias("start"), F.col("period_to").alias("end"),
        F.col(f"version.{model.PARENT}").alias("parent"), F.col("version").isNotNull().alias("present"),
    )
    links = checkpoint(merged_periods(units, "parent", "present"))
    parents = links.select(F.col("parent").alias("unit")).filter("unit IS NOT NULL").distinct()
    above = _chains_of_parents(links.join(parents, "unit", "left_semi")).select(
        F.col("unit").alias("a_unit"), F.col("start").alias("a_start"), F.col("end").alias("a_end"), F.col("path").alias("a_path")
    )
    overlap = (F.col("parent") == F.col("a_unit")) & (F.col("start") <= F.col("a_end")) & (F.col("a_start") <= F.col("end"))
    found = _spread(links.filter("present"), rows, "parent").join(above, overlap, "left")
    chain = _before_repeat(F.concat(F.array("parent"), "a_path"), lambda a: a == F.col("unit"))
    placed = found.select(
        "unit",
        F.greatest("start", "a_start").alias("start"),
        F.least("end", "a_end").alias("end"),
        "parent",
        F.coalesce(chain, F.array().cast("array<string>")).alias("path"),
    )
    return _spread(placed, rows, "unit")


def path_periods(history: DataFrame) -> DataFrame:
    """OSM_ID, path_from, path_to, path: the longest periods in which a unit had the same chain of ancestors.

    Periods of a unit share no day and cover exactly the days on which it has a valid version.  Rows
    without a key are left out.  ``path`` starts with the parent and is empty for a root.
    """
    return merged_periods(_placed(history), "path").select(
        F.col("unit").alias(model.KEY), F.col("start").alias("path_from"), F.col("end").alias("path_to"), "path"
    )


def snapshots_as_history(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """Dated snapshots as versions, each valid until the day before the next snapshot, the last one for a day.

    Names and levels are left empty: of rows that share a key, the one with the greatest parent then counts.
    """
    order = Window.orderBy("extract_date")  # one row per delivered day
    days = dates.select("extract_date").distinct().withColumn("following", F.lead("extract_date").over(order))
    return snapshots.join(days, "extract_date").select(
        model.KEY,
        model.PARENT,
        F.lit(None).cast("string").alias(model.NAME),
        F.lit(None).cast("int").alias(model.LEVEL),
        F.col("extract_date").alias(model.VALID_FROM),
        F.coalesce(F.date_sub("following", 1), F.col("extract_date")).alias(model.VALID_TO),
    )


def index_changes(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """What to add to and remove from a table of all (unit, ancestor, distance) pairs on each extract date.

    extract_date, OSM_ID, ancestor_id, distance, action.  A unit whose chain stays the same is one period over
    all its dates and gives no row after its first, so later dates cost only the units that moved.
    """
    days = dates.select("extract_date").distinct()
    order = Window.orderBy("extract_date")  # one row per delivered day
    following = days.select(F.col("extract_date").alias("day"), F.lead("extract_date").over(order).alias("next_day"))
    periods = merged_periods(_placed(snapshots_as_history(snapshots, dates)), "path")
    begun = periods.select("unit", F.col("start").alias("extract_date"), "path", F.lit(1).alias("change"))
    # a period ends the day before the next extract date, or on the last one, after which nothing is removed
    ended = periods.join(following, F.date_add("end", 1) == F.col("next_day")).select(
        "unit", F.col("next_day").alias("extract_date"), "path", F.lit(-1).alias("change")
    )
    entries = begun.unionByName(ended).select("extract_date", "unit", F.posexplode("path").alias("place", "ancestor_id"), "change")
    # an entry that a changed path keeps at its distance cancels out
    net = entries.groupBy("extract_date", "unit", "ancestor_id", "place").agg(F.sum("change").alias("change")).filter("change <> 0")
    return net.select(
        "extract_date", F.col("unit").alias(model.KEY), "ancestor_id", (F.col("place") + 1).alias("distance"),
        F.when(F.col("change") > 0, "add").otherwise("remove").alias("action"),
    )


def lost_ancestors(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Ancestors that a delivered line names but the unit's chain does not reach.

    ``lines`` have extract_date, OSM_ID, PAR_OSM_ID and ``named``, an array of (ancestor_level, ancestor_id).
    Result: extract_date, OSM_ID, ancestor_level, ancestor_id and whether the ancestor is a unit of that date.
    """
    units = lines.filter(F.col(model.KEY).isNotNull())
    named = units.select("extract_date", model.KEY, F.inline("named")).filter(
        F.col("ancestor_id").isNotNull() & (F.col("ancestor_id") != F.col(model.KEY))
    ).distinct()
    paths = path_periods(snapshots_as_history(units, dates)).withColumnRenamed(model.KEY, "unit")
    on_day = (F.col(model.KEY) == F.col("unit")) & (F.col("path_from") <= F.col("extract_date")) & (F.col("extract_date") <= F.col("path_to"))
    missed = named.join(paths, on_day).filter(~F.array_contains("path", F.col("ancestor_id")))
    known = units.select(F.col("extract_date").alias("day"), F.col(model.KEY).alias("known")).distinct()
    return missed.join(known, (F.col("extract_date") == F.col("day")) & (F.col("ancestor_id") == F.col("known")), "left").select(
        "extract_date", model.KEY, "ancestor_level", "ancestor_id", F.col("known").isNotNull().alias("in_snapshot")
    )


def path_changes(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """Units found in two consecutive snapshots under different chains of ancestors.

    from_date, to_date, OSM_ID, old_path, new_path, parent_changed.  All snapshots go through one search
    for chains, as versions of one history; a unit whose chain stays the same is one period throughout.
    """
    order = Window.orderBy("extract_date")
    steps = dates.select("extract_date").distinct().select(
        F.col("extract_date").alias("to_date"), F.lag("extract_date").over(order).alias("from_date")
    )
    periods = merged_periods(_placed(snapshots_as_history(snapshots, dates)), "parent", "path")
    previous = Window.partitionBy("unit").orderBy("start")
    moved = periods.withColumns({f"old_{c}": F.lag(c).over(previous) for c in ("end", "parent", "path")}).filter(
        (F.col("start") == F.date_add("old_end", 1)) & (F.col("path") != F.col("old_path"))
    )
    return moved.join(steps, F.col("start") == F.col("to_date")).select(
        "from_date", "to_date", F.col("unit").alias(model.KEY), "old_path", F.col("path").alias("new_path"),
        (~same(F.col("parent"), F.col("old_parent"))).alias("parent_changed"),
    )


def totals_by_unit(rows: DataFrame, paths: DataFrame, day_column: str, value_column: str) -> DataFrame:
    """Rows and their values added up per unit, each row under the ancestors of its own day.

    ``rows`` have OSM_ID, a day and a value; ``paths`` come from :func:`path_periods`.  Result:
    OSM_ID, own_events, total_events, value_sum (NULL values skipped, NULL when all are).  Rows whose
    unit has no valid version on their day, or no day, count under OSM_ID NULL only.

    Rows are added up per unit and day before they meet the paths, and per unit and path before they
    spread over it, so a unit named by a third of all rows moves as one row a day.
    """
    values = [F.sum("events").alias("events"), F.sum("total").alias("total")]
    daily = rows.groupBy(model.KEY, F.col(day_column).alias("_day")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(value_column).alias("total")
    )
    periods = paths.select(F.col(model.KEY).alias("_unit"), "path_from", "path_to", "path")
    placed = daily.join(
        periods,
        (F.col(model.KEY) == F.col("_unit")) & (F.col("path_from") <= F.col("_day")) & (F.col("_day") <= F.col("path_to")),
        "left",
    )
    per_path = placed.groupBy("_unit", "path").agg(*values)
    spread = per_path.select(
        F.posexplode(F.concat(F.array("_unit"), F.coalesce("path", F.array().cast("array<string>")))).alias("place", model.KEY),
        "events", "total",
    )
    return spread.groupBy(model.KEY).agg(
        F.sum(F.when(F.col("place") == 0, F.col("events")).otherwise(0)).alias("own_events"),
        F.sum("events").alias("total_events"),
        F.sum("total").alias("value_sum"),
    )
