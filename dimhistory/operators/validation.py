"""Checks that gate a merge: delivered files, snapshots and stored histories.

Each check returns its findings as a DataFrame, so a report can show them and
a job can refuse to write when any exist (:func:`require_none`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimhistory import model
from dimhistory.functions import blank_as_null, day, is_open, parse_stored_date, parse_stored_end
from dimhistory.operators.joins import lookup_join
from dimhistory.sources.deliveries import Deliveries, chosen_files, lines_in_files, rank_deliveries


class ValidationError(RuntimeError):
    """Input that must not be merged or published."""


def require_none(findings: DataFrame, what: str, show: int = 5) -> None:
    """Raise :class:`ValidationError` if ``findings`` has any row; fetches at most ``show`` rows."""
    sample = findings.limit(show).collect()
    if sample:
        lines = "\n".join(str(r.asDict()) for r in sample)
        raise ValidationError(f"{what} failed validation, for example:\n{lines}")


# --- stored histories ----------------------------------------------------------------------

HISTORY_PROBLEMS = ("null_key", "bad_from", "bad_to", "inverted", "after_run_date", "open_twice")


def history_findings(text: DataFrame, run_date, source: str) -> DataFrame:
    """One row per stored row and problem; the stored text is returned unchanged.

    ``text`` has the history's six columns as stored text.  Problems:
    null_key, bad_from, bad_to, inverted, after_run_date, open_twice.
    """
    d = day(run_date)
    cols = list(model.HISTORY_COLUMNS)
    parsed = text.select(
        *cols,
        blank_as_null(model.KEY).alias("_key"),
        parse_stored_date(model.VALID_FROM).alias("_from"),
        parse_stored_end(model.VALID_TO).alias("_to"),
    )
    vf, vt = F.col("_from"), F.col("_to")
    checks = [
        ("null_key", F.col("_key").isNull()),
        ("bad_from", vf.isNull()),
        ("bad_to", vt.isNull()),
        ("inverted", vf.isNotNull() & vt.isNotNull() & (vt < vf)),
        ("after_run_date", (vf > d) | (~is_open(vt) & (vt > d))),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda p: p.isNotNull()
    )
    row_level = parsed.select(*cols, F.explode(problems).alias("problem"))

    open_keyed = parsed.filter(F.col("_key").isNotNull() & is_open(vt))
    twice = (
        open_keyed.groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_open_rows"))
        .filter(F.col("_open_rows") >= 2)
        .select(F.col("_key").alias("_twice_key"))
    )
    open_twice = lookup_join(open_keyed, twice, "_key", "_twice_key", "left_semi").select(
        *cols, F.lit("open_twice").alias("problem")
    )
    out = row_level.unionByName(open_twice)
    return out.select(
        F.lit(source).alias("source"), *[F.col(c).alias(c.lower()) for c in cols], "problem"
    )


def history_refusals(text: DataFrame, run_date) -> DataFrame:
    """What makes a stored history unmergeable, as cheaply as possible: (problem, osm_id).

    The row problems of :func:`history_findings`, plus one row per key open
    twice (not one per open row), so no join back to the rows is needed; an
    empty result means the history may be merged.
    """
    return _refusals(text.select(
        blank_as_null(model.KEY).alias("_key"),
        parse_stored_date(model.VALID_FROM).alias("_from"),
        parse_stored_end(model.VALID_TO).alias("_to"),
        F.col(model.KEY).alias("osm_id"),
    ), run_date)


def version_refusals(history: DataFrame, run_date) -> DataFrame:
    """:func:`history_refusals` of a history that is typed already."""
    key = F.col(model.KEY)
    return _refusals(history.select(key.alias("_key"), F.col(model.VALID_FROM).alias("_from"), F.col(model.VALID_TO).alias("_to"), key.alias("osm_id")), run_date)


def _refusals(parsed: DataFrame, run_date) -> DataFrame:
    d = day(run_date)
    vf, vt = F.col("_from"), F.col("_to")
    problem = (
        F.when(F.col("_key").isNull(), F.lit("null_key"))
        .when(vf.isNull(), F.lit("bad_from"))
        .when(vt.isNull(), F.lit("bad_to"))
        .when(vt < vf, F.lit("inverted"))
        .when((vf > d) | (~is_open(vt) & (vt > d)), F.lit("after_run_date"))
    )
    row_level = parsed.select(problem.alias("problem"), "osm_id").filter(F.col("problem").isNotNull())
    twice = (
        parsed.filter(F.col("_key").isNotNull() & is_open(vt))
        .groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= 2)
        .select(F.lit("open_twice").alias("problem"), F.col("_key").alias("osm_id"))
    )
    return row_level.unionByName(twice)


def history_findings_summary(findings: DataFrame) -> DataFrame:
    """Findings and distinct stored keys per source and problem."""
    return findings.groupBy("source", "problem").agg(
        F.count(F.lit(1)).alias("findings"), F.countDistinct("osm_id").alias("keys")
    )


# --- snapshots -----------------------------------------------------------------------------


def snapshot_findings(snapshot: DataFrame) -> DataFrame:
    """NULL keys and repeated keys of a snapshot: problem, OSM_ID, rows."""
    counted = snapshot.groupBy(model.KEY).agg(F.count(F.lit(1)).alias("rows"))
    return counted.filter(F.col(model.KEY).isNull() | (F.col("rows") > 1)).select(
        F.when(F.col(model.KEY).isNull(), F.lit("null_key")).otherwise(F.lit("repeated_key")).alias("problem"),
        F.col(model.KEY),
        F.col("rows"),
    )


# --- delivered files -----------------------------------------------------------------------


def header_check(files: DataFrame) -> DataFrame:
    """Required, extra and reordered columns of each delivered file's header."""
    required = F.array(*[F.lit(c) for c in model.REQUIRED_EXTRACT_COLUMNS])
    header = F.split(F.col("header"), model.SEPARATOR, -1)
    missing = F.filter(required, lambda c: ~F.array_contains(header, c))
    extra = F.filter(header, lambda c: ~F.array_contains(required, c))
    present_in_header_order = F.filter(header, lambda c: F.array_contains(required, c))
    present_in_canonical_order = F.filter(required, lambda c: F.array_contains(header, c))
    return files.select(
        "delivery_id",
        "file_name",
        missing.alias("missing"),
        extra.alias("extra"),
        (present_in_header_order != present_in_canonical_order).alias("reordered"),
        (F.size(missing) == 0).alias("ok"),
    )


def require_complete_headers(files: DataFrame) -> None:
    """Fail when a delivered file's header lacks a required column."""
    require_none(header_check(files).filter(~F.col("ok")), "extract headers")


def delivery_selection(files: DataFrame) -> DataFrame:
    """The counted file per extract date and level, its superseded files and lateness.

    A chosen file is late when it arrived after the first file of any later
    extract date.  Works on the catalog only (one row per delivered file).
    """
    ranked = rank_deliveries(files)
    per_pair = ranked.groupBy("extract_date", "file_level").agg(
        F.min_by(F.struct("delivery_id", "delivered_at"), F.col("delivery_rank")).alias("chosen"),
        F.sort_array(
            F.collect_list(F.when(F.col("delivery_rank") > 1, F.col("delivery_id")))
        ).alias("superseded"),
    )
    first_by_date = files.groupBy("extract_date").agg(F.min("delivered_at").alias("_first_at"))
    later = Window.orderBy("extract_date").rowsBetween(1, Window.unboundedFollowing)
    next_first = first_by_date.select(
        "extract_date", F.min("_first_at").over(later).alias("_later_first_at")
    )
    out = per_pair.join(next_first, "extract_date", "left")
    return out.select(
        "extract_date",
        "file_level",
        F.col("chosen.delivery_id").alias("delivery_id"),
        F.col("chosen.delivered_at").alias("delivered_at"),
        F.col("superseded"),
        F.coalesce(F.col("chosen.delivered_at") > F.col("_later_first_at"), F.lit(False)).alias("late"),
    )


def line_stats(lines: DataFrame) -> DataFrame:
    """Per delivery: lines, blank-key lines and distinct non-blank keys."""
    key = blank_as_null(model.KEY)
    per_key = lines.groupBy("delivery_id", key.alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("delivery_id").agg(
        F.sum("_n").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("blank_keys"),
        F.count("_key").alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("_key").isNotNull() & (F.col("_n") >= 2), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("repeated_key_lines"),
    )


def level_file_status(deliveries: Deliveries, levels=model.LOADED_LEVELS) -> DataFrame:
    """Per extract date and loaded level with a problem: 'missing' or 'header_only'."""
    wanted = (
        deliveries.files.select("extract_date")
        .distinct()
        .withColumn("file_level", F.explode(F.array(*[F.lit(lv) for lv in levels])))
    )
    chosen = chosen_files(deliveries.files, levels).select("extract_date", "file_level", "delivery_id")
    with_lines = lines_in_files(deliveries.lines, chosen).select("delivery_id").distinct()
    status = wanted.join(chosen, ["extract_date", "file_level"], "left").join(
        with_lines.withColumn("_has_lines", F.lit(True)), "delivery_id", "left"
    )
    return status.select(
        "extract_date",
        "file_level",
        F.when(F.col("delivery_id").isNull(), F.lit("missing"))
        .when(F.col("_has_lines").isNull(), F.lit("header_only"))
        .alias("status"),
    ).filter(F.col("status").isNotNull())


def level_counts(deliveries: Deliveries) -> DataFrame:
    """Lines and distinct non-blank keys of the counted file of every date and level."""
    chosen = chosen_files(deliveries.files).select("extract_date", "file_level", "delivery_id")
    stats = line_stats(lines_in_files(deliveries.lines, chosen))
    out = chosen.join(stats, "delivery_id", "left")
    return out.select(
        "extract_date",
        "file_level",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("distinct_keys"), F.lit(0)).cast("bigint").alias("distinct_keys"),
    )


def extract_findings(deliveries: Deliveries, levels=model.LOADED_LEVELS) -> DataFrame:
    """Blank keys and repeated keys per delivery; keys shared by two files of one snapshot."""
    files = deliveries.files.select("delivery_id", "extract_date")
    key = blank_as_null(model.KEY)
    per_key = deliveries.lines.groupBy("delivery_id", key.alias("osm_id")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    per_key = per_key.join(files, "delivery_id")
    blank = per_key.filter(F.col("osm_id").isNull()).select(
        "extract_date", "delivery_id", F.lit("blank_key").alias("problem"), "osm_id", "lines"
    )
    repeated = per_key.filter(F.col("osm_id").isNotNull() & (F.col("lines") >= 2)).select(
        "extract_date", "delivery_id", F.lit("repeated_key").alias("problem"), "osm_id", "lines"
    )
    chosen_ids = chosen_files(deliveries.files, levels).select("delivery_id")
    in_snapshot = per_key.filter(F.col("osm_id").isNotNull()).join(
        chosen_ids, "delivery_id", "left_semi"
    )
    cross = (
        in_snapshot.groupBy("extract_date", "osm_id")
        .agg(F.count(F.lit(1)).alias("_files"), F.sum("lines").alias("lines"))
        .filter(F.col("_files") >= 2)
        .select(
            "extract_date",
            F.lit(None).cast("bigint").alias("delivery_id"),
            F.lit("cross_level_key").alias("problem"),
            "osm_id",
            F.col("lines").cast("bigint").alias("lines"),
        )
    )
    return reduce(DataFrame.unionByName, [blank, repeated, cross])
