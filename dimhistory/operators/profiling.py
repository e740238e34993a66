"""Profiles of delivered ids and names: numeric collisions, risky text, sketches.

Counting is done with map-side-combined aggregates and mergeable sketches, so
one very large country or level never lands in a single task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType

from dimhistory import model
from dimhistory.functions import blank_as_null

# Text that is an optional minus sign followed by ASCII digits.
_INTEGER_TEXT = r"^-?[0-9]+\z"
# A Unicode white-space character at the start or the end of the text.
_PADDED = r"^\p{IsWhite_Space}|\p{IsWhite_Space}\z"
# Longest name that is not reported as long.
LONG_NAME_CHARS = 255


@F.pandas_udf(BooleanType())
def _is_nfc(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.is_normalized("NFC", s))


@F.pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (NULL stays NULL)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def numeric_key_collisions(keys: DataFrame, key: str = "osm_id") -> DataFrame:
    """Ids that are equal as 64-bit integers but spelled differently.

    ``keys`` holds one id per row (repeats allowed).  Returns int_value, the
    spellings in code-point order and their number, for values with two or
    more spellings.
    """
    spellings = keys.select(F.col(key).alias("spelling")).filter(F.col("spelling").rlike(_INTEGER_TEXT)).distinct()
    valued = spellings.select("spelling", F.col("spelling").try_cast("bigint").alias("int_value")).filter(
        F.col("int_value").isNotNull()
    )
    grouped = valued.groupBy("int_value").agg(F.sort_array(F.collect_list("spelling")).alias("spellings"))
    return grouped.select("int_value", "spellings", F.size("spellings").alias("units")).filter(
        F.col("units") >= 2
    )


def name_issues(name: Column) -> Column:
    """Array of the issue labels of a name (empty for NULL)."""
    checks = [
        ("padded", name.rlike(_PADDED)),
        ("line_break", name.rlike("[\\n\\r]")),
        ("tab", F.instr(name, "\t") > 0),
        ("separator", F.instr(name, model.SEPARATOR) > 0),
        ("quote", F.instr(name, '"') > 0),
        ("long", F.length(name) > LONG_NAME_CHARS),
        ("not_nfc", ~_is_nfc(name)),
    ]
    labels = F.array(*[F.when(name.isNotNull() & cond, F.lit(label)) for label, cond in checks])
    return F.filter(labels, lambda x: x.isNotNull())


def name_anomalies(rows: DataFrame, extra_keys=("extract_date",)) -> DataFrame:
    """One row per dictionary row and issue of its NAME, with the name's length."""
    return rows.select(
        *extra_keys,
        F.col(model.KEY),
        F.explode(name_issues(F.col(model.NAME))).alias("issue"),
        F.length(model.NAME).alias("length"),
    )


def approx_distinct_by(lines: DataFrame, group: str, key: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-blank ``key`` values per non-blank ``group`` value (HyperLogLog++)."""
    g = blank_as_null(group)
    return (
        lines.filter(g.isNotNull())
        .groupBy(g.alias(group))
        .agg(F.approx_count_distinct(blank_as_null(key), rsd=rsd).cast("double").alias("units_estimate"))
    )


def approx_top_values(rows: DataFrame, group: str, value: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Estimated ``k`` most frequent non-NULL ``value`` per ``group``, with count estimates.

    Uses the mergeable frequent-items sketch behind ``approx_top_k``: each task
    keeps at most ``tracked`` counters and partial sketches are merged, so a
    group of any size is summarised without gathering it in one place.
    """
    top = (
        rows.filter(F.col(value).isNotNull())
        .groupBy(group)
        .agg(F.call_function("approx_top_k", F.col(value), F.lit(k), F.lit(tracked)).alias("_top"))
    )
    return top.select(group, F.inline("_top")).select(
        group, F.col("item").alias(value), F.col("count").cast("bigint").alias("count_estimate")
    )


def skew_profile(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Lines, units and versions per country, each with its share of all.

    ``lines`` have OSM_ID, country and ``counts`` (whether the line is a unit of the day looked at).  A version
    belongs to the country of its unit, else to that of its parent, else to none.  Counts are combined before
    they are shuffled, so the hottest country is no larger a group than any other.
    """
    count = lambda *marks: [F.lit(mark).alias(name) for mark, name in zip(marks, ("lines", "units", "versions"))]
    units = lines.filter("counts")
    home = units.filter(F.col(model.KEY).isNotNull()).groupBy(model.KEY).agg(F.max("country").alias("home"))
    own, above = (home.select(F.col(model.KEY).alias(f"{side}_id"), F.col("home").alias(side)) for side in ("own", "above"))
    # versions are counted per unit and parent before they look for a country
    versions = history.groupBy(model.KEY, model.PARENT).agg(F.count(F.lit(1)).alias("versions"))
    placed = versions.join(own, F.col(model.KEY) == F.col("own_id"), "left").join(above, F.col(model.PARENT) == F.col("above_id"), "left")
    found = placed.select(F.coalesce("own", "above").alias("country"), F.lit(0).alias("lines"), F.lit(0).alias("units"), "versions")
    counted = lines.select("country", *count(1, 0, 0)).unionByName(units.select("country", *count(0, 1, 0))).unionByName(found)
    per_country = counted.groupBy("country").agg(*[F.sum(c).cast("long").alias(c) for c in ("lines", "units", "versions")])
    everything = Window.partitionBy()  # one row per country
    share = lambda c: (F.col(c) / F.nullif(F.sum(c).over(everything), F.lit(0))).alias(f"{c[:-1]}_share")
    return per_country.select("country", "lines", share("lines"), "units", share("units"), "versions", share("versions"))
