"""Disjoint validity periods of every unit, and lookups of dated rows in them.

Stored versions of a unit can repeat, overlap or leave gaps.  A dated row needs exactly one answer,
so each unit's versions are first turned into a timeline: periods that share no day and together
cover every day, each naming the version that counts then, or none.  Of several versions valid on a
day the one with the latest VALID_FROM counts, then the latest VALID_TO, then the greatest NAME,
PAR_OSM_ID and LEVEL (text by code point, NULL lowest).

Of versions with one start the one that reaches furthest hides all others on every day.  An
aggregation with map-side combining keeps only that one, so a unit's timeline is never longer than
the number of days in the history, however often its rows are repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory import model

#: First day of every timeline.
FIRST_DAY = "0001-01-01"

VALID, NO_VERSION, UNKNOWN = "valid", "no_version", "unknown"


def timelines(history: DataFrame) -> DataFrame:
    """OSM_ID, period_from, period_to and version (NAME, PAR_OSM_ID, LEVEL, VALID_FROM) of every unit.

    Every unit of the history has a period for every day from ``FIRST_DAY`` to the open end, with a
    NULL version where none is valid.  Rows without a key are left out; a version without a readable
    or with an inverted interval is valid on no day, but its unit is known.
    """
    start, end = F.col(model.VALID_FROM), F.col(model.VALID_TO)
    reach = F.max(F.when(start <= end, F.struct(model.VALID_TO, model.NAME, model.PARENT, model.LEVEL)))
    starts = history.filter(F.col(model.KEY).isNotNull()).groupBy(model.KEY, model.VALID_FROM).agg(reach.alias("reach"))
    version = F.when(F.col("reach").isNotNull(), F.struct(model.VALID_FROM, "reach.*"))
    units = starts.groupBy(model.KEY).agg(F.sort_array(F.collect_list(version)).alias("versions"))

    ended = F.filter("versions", lambda v: v[model.VALID_TO] < F.lit(model.OPEN_END))
    cuts = F.array_sort(F.array_distinct(F.concat(
        F.array(F.lit(FIRST_DAY).cast("date")),
        F.transform("versions", lambda v: v[model.VALID_FROM]),
        F.transform(ended, lambda v: F.date_add(v[model.VALID_TO], 1)),
    )))
    units = units.withColumn("cuts", cuts)
    last_cut = F.size("cuts") - 1

    def period(cut, place):
        counts = F.filter("versions", lambda v: (v[model.VALID_FROM] <= cut) & (cut <= v[model.VALID_TO]))
        following = F.when(place < last_cut, F.date_sub(F.get("cuts", place + 1), 1)).otherwise(F.lit(model.OPEN_END))
        return F.struct(cut.alias("period_from"), following.alias("period_to"), F.try_element_at(counts, F.lit(-1)).alias("found"))

    periods = units.select(model.KEY, F.inline(F.transform("cuts", period)))
    value = F.struct(*[F.col(f"found.{c}").alias(c) for c in (model.NAME, model.PARENT, model.LEVEL, model.VALID_FROM)])
    return periods.select(model.KEY, "period_from", "period_to", F.when(F.col("found").isNotNull(), value).alias("version"))


def attach_versions(rows: DataFrame, history: DataFrame, day_column: str) -> DataFrame:
    """``rows`` (OSM_ID and a day, any other columns) with the version of their unit valid on that day.

    Adds NAME, PAR_OSM_ID, LEVEL and VALID_FROM, NULL without such a version, and ``status``:
    'valid', 'no_version' (the unit is in the history, but not on that day or the day is NULL) or
    'unknown'.  There is one row out per row in, whatever the number of versions.

    The join is on the unit, with the day within the period.  A unit that many rows name is split at
    run time by adaptive execution, which can do so only where both sides were shuffled for the join.
    """
    # a computed key is not known to be partitioned already, so the periods are shuffled for the join too
    unit = F.concat(F.col(model.KEY), F.lit(""))
    periods = timelines(history).select(unit.alias("_unit"), "period_from", "period_to", "version")
    when = F.coalesce(F.col(day_column), F.lit(FIRST_DAY).cast("date"))
    found = rows.join(
        periods, (F.col(model.KEY) == F.col("_unit")) & (F.col("period_from") <= when) & (when <= F.col("period_to")), "left"
    )
    valid = F.col("version").isNotNull() & F.col(day_column).isNotNull()
    values = [F.when(valid, F.col(f"version.{c}")).alias(c) for c in (model.NAME, model.PARENT, model.LEVEL, model.VALID_FROM)]
    status = F.when(valid, VALID).when(F.col("_unit").isNotNull(), NO_VERSION).otherwise(UNKNOWN)
    return found.select(*rows.columns, *values, status.alias("status"))
