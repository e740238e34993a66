"""Differences: between consecutive snapshots, between a file and its re-delivery,
and the checks a finished merge must pass.

Everything is an equi-join on the key (or on the full line) followed by a
classification; nothing is collected per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimhistory import model
from dimhistory.functions import blank_as_null, same
from dimhistory.operators import scd2
from dimhistory.sources.deliveries import Deliveries, rank_deliveries


def _attributes_differ(prefix_a: str, prefix_b: str, columns) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~same(F.col(f"{prefix_a}{c}"), F.col(f"{prefix_b}{c}"))
    return cond


def consecutive_snapshot_diff(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """Added, removed and changed keys between each extract date and the next one.

    ``snapshots`` carries extract_date; ``dates`` lists the extract dates (one
    row per date, so broadcasting it is bounded by the calendar, not the data).
    """
    w = Window.orderBy("extract_date")
    steps = dates.select("extract_date").distinct().select(
        F.col("extract_date").alias("from_date"), F.lead("extract_date").over(w).alias("to_date")
    ).filter(F.col("to_date").isNotNull())
    old = snapshots.join(steps, snapshots["extract_date"] == steps["from_date"]).select(
        "from_date", "to_date", F.col(model.KEY).alias("_ok"),
        *[F.col(c).alias(f"old_{c}") for c in (model.NAME, model.PARENT, model.LEVEL)],
    )
    new = snapshots.join(steps, snapshots["extract_date"] == steps["to_date"]).select(
        F.col("from_date").alias("_nf"), F.col("to_date").alias("_nt"), F.col(model.KEY).alias("_nk"),
        *[F.col(c).alias(f"new_{c}") for c in (model.NAME, model.PARENT, model.LEVEL)],
    )
    joined = old.join(new, (F.col("from_date") == F.col("_nf")) & (F.col("_ok") == F.col("_nk")), "full")
    diff = (
        F.when(F.col("_ok").isNull(), F.lit("added"))
        .when(F.col("_nk").isNull(), F.lit("removed"))
        .when(_attributes_differ("old_", "new_", (model.NAME, model.PARENT, model.LEVEL)), F.lit("changed"))
    )
    return joined.select(
        F.coalesce("from_date", "_nf").alias("from_date"),
        F.coalesce("to_date", "_nt").alias("to_date"),
        F.coalesce("_ok", "_nk").alias(model.KEY),
        diff.alias("diff"),
        F.col(f"old_{model.NAME}").alias("old_name"),
        F.col(f"new_{model.NAME}").alias("new_name"),
        F.col(f"old_{model.PARENT}").alias("old_par_osm_id"),
        F.col(f"new_{model.PARENT}").alias("new_par_osm_id"),
        F.col(f"old_{model.LEVEL}").alias("old_level"),
        F.col(f"new_{model.LEVEL}").alias("new_level"),
    ).filter(F.col("diff").isNotNull())


_LINE_COLUMNS = (model.KEY, model.NAME) + tuple(
    model.ancestor_column(lv) for lv in model.DELIVERED_LEVELS
)


def redelivery_diff(deliveries: Deliveries) -> DataFrame:
    """Keys whose set of lines differs between a superseded file and the file that replaced it.

    Each file is reduced to its distinct lines (empty text as NULL, blank keys
    ignored).  Lines of both files are matched exactly with a NULL-safe
    full outer join; a key with any unmatched line differs.
    """
    ranked = rank_deliveries(deliveries.files)
    chosen = ranked.filter(F.col("delivery_rank") == 1).select(
        "extract_date", "file_level", F.col("delivery_id").alias("new_delivery_id")
    )
    pairs = ranked.filter(F.col("delivery_rank") > 1).select(
        "extract_date", "file_level", F.col("delivery_id").alias("old_delivery_id")
    ).join(chosen, ["extract_date", "file_level"])
    # only files of a pair are read further; the catalog has one row for each of them
    paired = pairs.select(F.explode(F.array("old_delivery_id", "new_delivery_id")).alias("delivery_id"))
    lines = deliveries.lines.join(paired, "delivery_id", "left_semi").select(
        "delivery_id", *[blank_as_null(c).alias(c) for c in _LINE_COLUMNS]
    ).filter(F.col(model.KEY).isNotNull()).distinct()
    old = lines.join(pairs, lines["delivery_id"] == pairs["old_delivery_id"]).select(
        "extract_date", "file_level", "old_delivery_id", "new_delivery_id",
        *[F.col(c).alias(f"o_{c}") for c in _LINE_COLUMNS],
    )
    new = lines.join(pairs, lines["delivery_id"] == pairs["new_delivery_id"]).select(
        F.col("old_delivery_id").alias("_pair"),
        *[F.col(c).alias(f"n_{c}") for c in _LINE_COLUMNS],
    )
    cond = F.col("old_delivery_id") == F.col("_pair")
    for c in _LINE_COLUMNS:
        cond = cond & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    matched = old.join(new, cond, "full")
    keyed = matched.select(
        F.coalesce("old_delivery_id", "_pair").alias("old_delivery_id"),
        F.coalesce(f"o_{model.KEY}", f"n_{model.KEY}").alias("osm_id"),
        F.col(f"o_{model.KEY}").isNotNull().alias("_in_old"),
        F.col(f"n_{model.KEY}").isNotNull().alias("_in_new"),
    )
    per_key = keyed.groupBy("old_delivery_id", "osm_id").agg(
        F.bool_or("_in_old").alias("_has_old"),
        F.bool_or("_in_new").alias("_has_new"),
        F.bool_or(~(F.col("_in_old") & F.col("_in_new"))).alias("_differs"),
    ).filter(F.col("_differs"))
    info = pairs.select("extract_date", "file_level", F.col("old_delivery_id").alias("_od"), "new_delivery_id")
    out = per_key.join(info, per_key["old_delivery_id"] == info["_od"])
    return out.select(
        "extract_date",
        "file_level",
        "old_delivery_id",
        "new_delivery_id",
        "osm_id",
        F.when(~F.col("_has_old"), F.lit("added")).when(~F.col("_has_new"), F.lit("removed"))
        .otherwise(F.lit("changed")).alias("diff"),
    )


def level_drift(classified: DataFrame) -> DataFrame:
    """Unchanged keys whose level differs between the stored version and the snapshot."""
    return classified.filter(
        (F.col("change_type") == scd2.UNCHANGED) & ~same(F.col("new.LEVEL"), F.col("old.LEVEL"))
    ).select(model.KEY, F.col("old.LEVEL").alias("stored_level"), F.col("new.LEVEL").alias("snapshot_level"))


def rekey_candidates(report: DataFrame) -> DataFrame:
    """Deleted and inserted keys that look identical apart from the key (every matching pair)."""
    gone = report.filter((F.col("change_type") == scd2.DELETE) & F.col("old_name").isNotNull()).select(
        F.col(model.KEY).alias("old_osm_id"), F.col("old_name").alias("_gn"),
        F.col("old_par_osm_id").alias("_gp"), F.col("old_level").alias("_gl"),
    )
    came = report.filter((F.col("change_type") == scd2.INSERT) & F.col("new_name").isNotNull()).select(
        F.col(model.KEY).alias("new_osm_id"), F.col("new_name").alias(model.NAME),
        F.col("new_par_osm_id").alias(model.PARENT), F.col("new_level").alias(model.LEVEL),
    )
    cond = (
        (F.col("_gn") == F.col(model.NAME))
        & F.col("_gp").eqNullSafe(F.col(model.PARENT))
        & (F.col("_gl") == F.col(model.LEVEL))
    )
    return gone.join(came, cond).select("old_osm_id", "new_osm_id", model.NAME, model.PARENT, model.LEVEL)


def merge_violations(merged: DataFrame, snapshot: DataFrame, history: DataFrame, classified: DataFrame) -> DataFrame:
    """Rows a correct merge never produces: (problem, OSM_ID); empty when the merge is sound."""
    open_m = merged.filter(F.col(model.VALID_TO) == F.lit(model.OPEN_END))
    s = snapshot.select(F.col(model.KEY).alias("_sk"), F.col(model.NAME).alias("_sn"), F.col(model.PARENT).alias("_sp"))
    equal_open = (
        open_m.join(
            s,
            (open_m[model.KEY] == s["_sk"])
            & same(open_m[model.NAME], s["_sn"])
            & same(open_m[model.PARENT], s["_sp"]),
        )
        .groupBy(F.col("_sk").alias("_ek"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    mismatch = (
        s.join(equal_open, s["_sk"] == equal_open["_ek"], "left")
        .filter(F.coalesce(F.col("_n"), F.lit(0)) != 1)
        .select(F.lit("open_mismatch").alias("problem"), F.col("_sk").alias(model.KEY))
    )
    open_keys = open_m.select(model.KEY).distinct()
    stale = open_keys.join(s, open_keys[model.KEY] == s["_sk"], "left_anti").select(
        F.lit("stale_open").alias("problem"), F.col(model.KEY)
    )
    six = list(model.HISTORY_COLUMNS)
    closed_h = history.filter(~F.col(model.VALID_TO).eqNullSafe(F.lit(model.OPEN_END)))
    h_counts = closed_h.groupBy(*six).agg(F.count(F.lit(1)).alias("_hn"))
    m_counts = merged.groupBy(*six).agg(F.count(F.lit(1)).alias("_mn"))
    cond = reduce(lambda a, b: a & b, [h_counts[c].eqNullSafe(m_counts[c]) for c in six])
    lost = h_counts.join(m_counts, cond, "left").filter(
        F.coalesce(m_counts["_mn"], F.lit(0)) < h_counts["_hn"]
    ).select(F.lit("closed_lost").alias("problem"), h_counts[model.KEY].alias(model.KEY))
    inverted = merged.filter(F.col(model.VALID_TO) < F.col(model.VALID_FROM)).select(
        F.lit("inverted").alias("problem"), F.col(model.KEY)
    )
    tally = reduce(
        DataFrame.unionByName,
        [
            history.select(F.lit(1).alias("_want"), F.lit(0).alias("_have")),
            classified.filter(F.col("change_type").isin(scd2.INSERT, scd2.UPDATE)).select(
                F.lit(1).alias("_want"), F.lit(0).alias("_have")
            ),
            merged.select(F.lit(0).alias("_want"), F.lit(1).alias("_have")),
        ],
    ).agg(F.sum("_want").alias("_want"), F.sum("_have").alias("_have"))
    count_check = tally.filter(F.col("_want") != F.col("_have")).select(
        F.lit("count").alias("problem"), F.lit(None).cast("string").alias(model.KEY)
    )
    return reduce(DataFrame.unionByName, [mismatch, stale, lost, inverted, count_check])
