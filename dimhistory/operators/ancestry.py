"""Ancestor chains of a dictionary snapshot, and what follows from them.

The chain of a unit is found by pointer doubling over PAR_OSM_ID: in each
round every open chain looks up the chain found so far of its current
ancestor and appends it, so the rounds needed grow with the logarithm of the
deepest chain (three or four for a dictionary of eight levels).  Each round's
result is checkpointed into the session's checkpoint folder, which cuts the
lineage and makes the loop's "anything left?" test a cheap read.  An ancestor
shared by a large share of the rows (a country) is looked up through
:func:`lookup_join`.

A chain stops at a root (NULL parent), at an orphan (a parent id that is no
key of the snapshot), or at a cycle (a parent already on the chain, the unit
itself included).  A repeated row of the snapshot is one node; a key repeated
with different values makes its chains branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory import model
from dimhistory.operators.joins import lookup_join
from dimhistory.session import checkpoint

ROOT, ORPHAN, CYCLE = "root", "orphan", "cycle"


def chains(snapshot: DataFrame) -> DataFrame:
    """Per unit: OSM_ID, own_name, level, path (ancestor ids, nearest first), names, end.

    ``names`` holds the NAME of each ancestor in ``path``, in the same order.

    Pointer doubling: every unit keeps the part of its chain found so far and
    the next ancestor to look up.  In a round each open chain looks up that
    ancestor's own chain-so-far and appends it whole, up to the first element
    already on the unit's chain (a cycle), so chain lengths double per round
    and a chain of depth d needs about log2(d) + 1 rounds.  Each round's state
    is checkpointed; the ancestor a third of the chains point to (a country)
    goes through the broadcast path of :func:`lookup_join`.
    """
    state = snapshot.select(
        F.col(model.KEY).alias("OSM_ID"),
        F.col(model.NAME).alias("_own_name"),
        F.col(model.LEVEL).alias("_level"),
        F.array().cast("array<string>").alias("_path"),
        F.array().cast("array<string>").alias("_names"),
        F.col(model.PARENT).alias("_cur"),
        F.when(F.col(model.PARENT).isNull(), F.lit(ROOT)).alias("_end"),
    )
    state = checkpoint(state)
    remaining = state.filter(F.col("_end").isNull()).count()
    while remaining:
        lookup = (
            state.filter(F.col("OSM_ID").isNotNull())
            .select(
                F.col("OSM_ID").alias("_xid"),
                F.col("_own_name").alias("_xname"),
                F.col("_path").alias("_xpath"),
                F.col("_names").alias("_xnames"),
                F.col("_cur").alias("_xcur"),
                F.col("_end").alias("_xend"),
            )
            .distinct()
        )
        done = state.filter(F.col("_end").isNotNull())
        active = state.filter(F.col("_end").isNull())
        on_chain = F.coalesce(
            (F.col("_cur") == F.col("OSM_ID")) | F.array_contains(F.col("_path"), F.col("_cur")), F.lit(False)
        )
        cycled = active.filter(on_chain).withColumn("_end", F.lit(CYCLE))
        probe = active.filter(~on_chain)
        looked = lookup_join(probe, lookup, "_cur", "_xid", "left")
        found = F.col("_xid").isNotNull()
        # computed before the projection below: that projection defines a new
        # _path, and a lambda in the same select list would see the new one
        looked = looked.withColumns(
            {
                "_chain_ids": F.concat(F.array(F.col("_xid")), F.col("_xpath")),
                "_chain_names": F.concat(F.array(F.col("_xname")), F.col("_xnames")),
            }
        ).withColumn(
            # 1-based position of the first looked-up element already on this unit's chain, else 0
            "_repeat_at",
            F.array_position(
                F.transform(
                    F.col("_chain_ids"), lambda c: (c == F.col("OSM_ID")) | F.array_contains(F.col("_path"), c)
                ),
                True,
            ),
        )
        repeat_at = F.col("_repeat_at")
        take = F.when(repeat_at > 0, repeat_at - 1).otherwise(F.size("_chain_ids"))
        stepped = looked.select(
            "OSM_ID",
            "_own_name",
            "_level",
            F.when(found, F.concat(F.col("_path"), F.slice("_chain_ids", 1, take))).otherwise(F.col("_path")).alias("_path"),
            F.when(found, F.concat(F.col("_names"), F.slice("_chain_names", 1, take))).otherwise(F.col("_names")).alias("_names"),
            F.when(found, F.col("_xcur")).otherwise(F.col("_cur")).alias("_cur"),
            F.when(~found, F.lit(ORPHAN)).when(repeat_at > 0, F.lit(CYCLE)).otherwise(F.col("_xend")).alias("_end"),
        )
        state = checkpoint(done.unionByName(cycled).unionByName(stepped))
        remaining = state.filter(F.col("_end").isNull()).count()
    return state.select(
        "OSM_ID",
        F.col("_own_name").alias("own_name"),
        F.col("_level").alias("level"),
        F.col("_path").alias("path"),
        F.col("_names").alias("names"),
        F.col("_end").alias("end"),
    )


def ancestry(chain_rows: DataFrame) -> DataFrame:
    """OSM_ID, path, depth, root_id, end; root_id is the farthest ancestor, or the unit itself."""
    return chain_rows.select(
        "OSM_ID",
        "path",
        F.size("path").alias("depth"),
        F.when(F.size("path") > 0, F.element_at("path", -1)).otherwise(F.col("OSM_ID")).alias("root_id"),
        "end",
    )


def full_names(chain_rows: DataFrame, separator: str = " / ") -> DataFrame:
    """Names from the top of each chain down to the unit itself, NULL names skipped."""
    parts = F.filter(
        F.concat(F.reverse(F.col("names")), F.array(F.col("own_name"))), lambda n: n.isNotNull()
    )
    return chain_rows.select(
        "OSM_ID", F.when(F.size(parts) > 0, F.array_join(parts, separator)).alias("full_name")
    )


def subtree_sizes(snapshot: DataFrame, chain_rows: DataFrame) -> DataFrame:
    """Direct children and all descendants of every unit (0 and 0 for a leaf).

    Both counts are map-side-combined aggregates, so a unit with a very large
    subtree does not gather its subtree in one task.
    """
    children = (
        snapshot.filter(F.col(model.PARENT).isNotNull() & ~F.col(model.PARENT).eqNullSafe(F.col(model.KEY)))
        .groupBy(F.col(model.PARENT).alias("_unit"))
        .agg(F.count(F.lit(1)).alias("children"))
    )
    descendants = (
        chain_rows.select(F.explode("path").alias("_unit"))
        .groupBy("_unit")
        .agg(F.count(F.lit(1)).alias("descendants"))
    )
    units = snapshot.select(model.KEY, model.LEVEL)
    out = units.join(children, units[model.KEY] == children["_unit"], "left").drop("_unit")
    out = out.join(descendants, out[model.KEY] == descendants["_unit"], "left").drop("_unit")
    return out.select(
        model.KEY,
        model.LEVEL,
        F.coalesce(F.col("children"), F.lit(0)).cast("bigint").alias("children"),
        F.coalesce(F.col("descendants"), F.lit(0)).cast("bigint").alias("descendants"),
    )


def units_per_root(chain_rows: DataFrame) -> DataFrame:
    """Units per root and level; the root's name comes with each chain, so no join is needed."""
    rooted = chain_rows.select(
        F.when(F.size("path") > 0, F.element_at("path", -1)).otherwise(F.col("OSM_ID")).alias("root_id"),
        F.when(F.size("path") > 0, F.element_at("names", -1)).otherwise(F.col("own_name")).alias("root_name"),
        F.col("level").alias(model.LEVEL),
    )
    return rooted.groupBy("root_id", model.LEVEL).agg(
        F.any_value("root_name").alias("root_name"), F.count(F.lit(1)).alias("units")
    ).select("root_id", "root_name", model.LEVEL, "units")


def orphans(snapshot: DataFrame) -> DataFrame:
    """Rows whose parent is set but is no key of the snapshot."""
    keys = snapshot.select(F.col(model.KEY).alias("_k")).filter(F.col("_k").isNotNull())
    with_parent = snapshot.filter(F.col(model.PARENT).isNotNull())
    return lookup_join(with_parent, keys, model.PARENT, "_k", "left_anti").select(
        model.KEY, model.PARENT, model.LEVEL
    )


def self_parents(snapshot: DataFrame) -> DataFrame:
    """Rows that are their own parent."""
    return snapshot.filter(F.col(model.PARENT) == F.col(model.KEY)).select(model.KEY, model.NAME, model.LEVEL)


def parent_level_violations(snapshot: DataFrame) -> DataFrame:
    """Rows whose parent exists and does not sit at a smaller level number."""
    parents = snapshot.select(F.col(model.KEY).alias("_pk"), F.col(model.LEVEL).alias("parent_level"))
    joined = lookup_join(snapshot.filter(F.col(model.PARENT).isNotNull()), parents, model.PARENT, "_pk", "inner")
    return joined.filter(F.col("parent_level") >= F.col(model.LEVEL)).select(
        model.KEY, model.LEVEL, model.PARENT, "parent_level"
    )


def current_orphans(open_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Open versions pointing to a parent with no open version; tells if that parent was ever closed."""
    open_keys = open_rows.select(F.col(model.KEY).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    with_parent = open_rows.filter(F.col(model.PARENT).isNotNull())
    lost = lookup_join(with_parent, open_keys, model.PARENT, "_k", "left_anti")
    closed_keys = (
        history.filter(~F.col(model.VALID_TO).eqNullSafe(F.lit(model.OPEN_END)))
        .select(F.col(model.KEY).alias("_ck"))
        .filter(F.col("_ck").isNotNull())
        .distinct()
    )
    flagged = lookup_join(lost, closed_keys, model.PARENT, "_ck", "left")
    return flagged.select(
        model.KEY, model.PARENT, model.LEVEL, F.col("_ck").isNotNull().alias("parent_closed")
    )


def changes_by_root(report: DataFrame, ancestry_rows: DataFrame) -> DataFrame:
    """Keys per root and change class; a deleted key counts under its old parent's root.

    A key repeated in the snapshot belongs to the smallest of its roots, so each
    row of the change report is counted once.
    """
    roots = (
        ancestry_rows.filter(F.col("OSM_ID").isNotNull())
        .groupBy(F.col("OSM_ID").alias("_rk"))
        .agg(F.min("root_id").alias("root_id"))
    )
    present = report.filter(F.col("change_type") != "delete")
    present = present.join(roots, present[model.KEY] == roots["_rk"], "left")
    deleted = report.filter(F.col("change_type") == "delete")
    deleted = lookup_join(deleted, roots, "old_par_osm_id", "_rk", "left")
    both = present.select("root_id", "change_type").unionByName(deleted.select("root_id", "change_type"))
    return both.groupBy("root_id", "change_type").agg(F.count(F.lit(1)).alias("keys"))
