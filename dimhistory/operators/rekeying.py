"""Match units whose source has renumbered them, by name and place in the hierarchy.

Matching starts at the roots and goes down: children are only compared below parents that are
already matched with each other.  Within such a pair of parents the closest names go first, ties
by the old and then the new key, and no unit is matched twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.operators.profiling import nfc
from dimhistory.session import checkpoint

MAX_EDITS = 2

# Two names at most MAX_EDITS apart share one of MAX_EDITS + 1 segments unchanged.  If the new name is longer by
# `longer` and the segment moved by `moved`, at least |moved| edits lie before it and |longer - moved| after it.
_SEGMENTS = range(MAX_EDITS + 1)
_MOVES = [
    (longer, moved)
    for longer in range(-MAX_EDITS, MAX_EDITS + 1)
    for moved in range(-MAX_EDITS, MAX_EDITS + 1)
    if abs(moved) + abs(longer - moved) <= MAX_EDITS
]
_PLACE = ["place", "LEVEL"]


def one_row_per_key(snapshot: DataFrame) -> DataFrame:
    """The snapshot without NULL keys; of a repeated key, the row with the greatest parent, name and level."""
    row = F.max(F.struct("PAR_OSM_ID", "NAME", "LEVEL")).alias("row")
    return snapshot.where("OSM_ID is not null").groupBy("OSM_ID").agg(row).select("OSM_ID", "row.PAR_OSM_ID", "row.NAME", "row.LEVEL")


def _with_segments(units: DataFrame, moves: list[tuple[int, int]]) -> DataFrame:
    """Each unit once per segment of the old name's length that its own name may hold."""
    options = F.array(*[F.struct(F.lit(k).alias("segment"), F.lit(a).alias("longer"), F.lit(b).alias("moved")) for k in _SEGMENTS for a, b in moves])
    cut = lambda k: F.floor((F.col("segment") + k) * F.col("length") / len(_SEGMENTS)).cast("int")
    return (
        units.select("*", F.inline(options))
        .withColumn("length", F.char_length("name") - F.col("longer"))
        .withColumn("start", cut(0) + F.col("moved"))
        .where("length >= 0 and start >= 0")
        .withColumn("part", F.substring("name", F.col("start") + 1, cut(1) - cut(0)))
        .drop("longer", "moved", "start")
    )


def _close_names(old: DataFrame, new: DataFrame) -> DataFrame:
    """Names of one place that are at most MAX_EDITS apart, and whether each is the other's one closest name."""
    names = lambda units, moves, name: _with_segments(units.select(*_PLACE, "name").distinct(), moves).withColumnRenamed("name", name)
    pairs = (
        names(old, [(0, 0)], "old_name").join(names(new, _MOVES, "new_name"), [*_PLACE, "length", "segment", "part"])
        .select(*_PLACE, "old_name", "new_name", F.levenshtein("old_name", "new_name", MAX_EDITS).alias("edits"))
        .where("edits >= 0")
        .distinct()
    )
    as_close = lambda name: F.count("*").over(Window.partitionBy(*_PLACE, name).orderBy("edits"))  # ties included
    return pairs.withColumn("closest", (as_close("old_name") == 1) & (as_close("new_name") == 1))


def _closest_first(pairs: DataFrame) -> list[DataFrame]:
    """The pairs taken when the closest go first, in parts.

    A pair that is the first choice of both its units is taken whatever the others do, so each
    round takes all such pairs at once.
    """
    taken, pair = [], F.min(F.struct("edits", "old_osm_id", "new_osm_id")).alias("pair")
    while not pairs.isEmpty():
        won = checkpoint(pairs.groupBy("old_osm_id").agg(pair).join(pairs.groupBy("new_osm_id").agg(pair), "pair").select("pair.*"))
        taken.append(won)
        pairs = checkpoint(pairs.join(won, "old_osm_id", "left_anti").join(won, "new_osm_id", "left_anti"))
    return taken


def match_rekeyed(old: DataFrame, new: DataFrame) -> DataFrame:
    """(old_osm_id, new_osm_id, edits) of the units of two snapshots that are the same under new keys.

    Names are compared in Unicode NFC and lower case and may differ by two edits.  Units match only at
    the same level and with both parents absent or matched with each other; unnamed units, units
    without a level and everything below an unmatched unit stay unmatched.  Extra columns are ignored.

    Units of equal names, and then of names that are each other's one closest, are paired by rank
    without comparing them all.  Only what is left over is compared unit by unit.
    """
    named = lambda units: checkpoint(one_row_per_key(units).select("OSM_ID", "PAR_OSM_ID", "LEVEL", F.lower(nfc(F.col("NAME"))).alias("name")))
    old, new = named(old), named(new)
    below = lambda units, parents, key: units.join(parents.select(F.col(key).alias("PAR_OSM_ID"), F.col("old_osm_id").alias("place")), "PAR_OSM_ID")
    roots = lambda units: units.where("PAR_OSM_ID is null").withColumn("place", F.lit(""))
    ranked = lambda units, side: units.withColumn("turn", F.row_number().over(Window.partitionBy(*_PLACE, "name").orderBy("OSM_ID"))).withColumnsRenamed({"OSM_ID": f"{side}_osm_id", "name": f"{side}_name"})
    without = lambda units, pairs, key: units.join(pairs.select(F.col(key).alias("OSM_ID")), "OSM_ID", "left_anti")
    pair = ["edits", "old_osm_id", "new_osm_id"]

    found, here, there = [], roots(old), roots(new)
    while True:
        here, there = (units.where("name is not null and LEVEL is not null").drop("PAR_OSM_ID") for units in (here, there))
        equal = checkpoint(
            ranked(here, "old").withColumn("new_name", F.col("old_name")).join(ranked(there, "new"), [*_PLACE, "new_name", "turn"])
            .select(F.lit(0).alias("edits"), "old_osm_id", "new_osm_id")
        )
        here, there = checkpoint(without(here, equal, "old_osm_id")), checkpoint(without(there, equal, "new_osm_id"))
        names = checkpoint(_close_names(here, there))
        closest = checkpoint(
            names.where("closest").join(ranked(here, "old"), [*_PLACE, "old_name"]).join(ranked(there, "new"), [*_PLACE, "new_name", "turn"]).select(pair)
        )
        rest = (
            names.join(ranked(without(here, closest, "old_osm_id"), "old").drop("turn"), [*_PLACE, "old_name"])
            .join(ranked(without(there, closest, "new_osm_id"), "new").drop("turn"), [*_PLACE, "new_name"])
            .select(pair)
        )
        matched = reduce(DataFrame.unionByName, _closest_first(checkpoint(rest)), equal.unionByName(closest))
        found.append(matched)
        if matched.isEmpty():
            break
        here, there = below(old, matched, "old_osm_id"), below(new, matched, "new_osm_id")
    return reduce(DataFrame.unionByName, found).select("old_osm_id", "new_osm_id", "edits")
