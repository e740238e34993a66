"""Mixing the sources of a corpus to target weights by weighted sampling without replacement.

A source whose target is larger than itself is taken whole as often as it fits; what remains is
sampled.  Every document draws an exponential key that its quality divides (Efraimidis and
Spirakis), and the documents with the smallest keys are taken until the remainder is used up.  The
order within a source is found without sorting it: sizes are summed per slice of the keys, and
only the slice in which the remainder ends is ranked.  What results is one row per source, with
the last key it takes, by which every document decides for itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from dimhistory.llm.storage import stored
from dimhistory.llm.text_arrays import blocks
from dimhistory.llm.text_statistics import SYMBOLS

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2.0
SLICES = 4096
SEED = 20_011


@F.pandas_udf(StructType([StructField("size", LongType()), StructField("quality", DoubleType())]))
def _measure(texts: pd.Series) -> pd.DataFrame:
    """Words of each text, and a quality between 0.1 and 1: lower, the more symbols it has per word."""
    sizes, quality = [np.zeros(0, np.int64)], [np.zeros(0)]
    for _, block in blocks(pa.array(texts, pa.string(), from_pandas=True)):
        sizes.append(block.n_words())
        quality.append(1 / (1 + 9 * np.minimum(1.0, block.per_text(SYMBOLS[block.data]) / np.maximum(1, block.n_words()))))
    return pd.DataFrame({"size": np.concatenate(sizes), "quality": np.concatenate(quality)})


def with_keys(documents: DataFrame) -> DataFrame:
    """``documents`` with ``mix_size`` and ``mix_key``; the key depends on the doc_id and the text alone."""
    measured = documents.withColumn("mix_measures", _measure("text"))
    uniform = (F.pmod(F.xxhash64(F.lit(SEED), F.col("doc_id")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return measured.withColumn("mix_size", F.col("mix_measures.size")).withColumn("mix_key", -F.log(uniform) / F.col("mix_measures.quality")).drop("mix_measures")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with the target of each source.

    Sources are weighted in code point order, NULL last.  Targets are in proportion to the weights
    and add up to ``share`` of all sizes; none is above ``most`` times its source.  The excess of the
    full sources goes to the others by weight.  Full are those with the least size per weight.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))).withColumn("cap", most * F.col("source_size"))
    fullest = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = fullest.rowsBetween(Window.unboundedPreceding, -1), fullest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    filled = weighed.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("cap"))
    # the first source that is not full sees the level of all that are not
    shared = F.min(F.when(~F.col("full"), F.struct(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(everything)["level"]
    return filled.withColumn("shared", shared).select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(F.col("shared") * F.col("weight")).alias("target"))


def mix_plan(keyed: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """One row per source: its size and target, whole epochs, and the last (key, doc_id) of the part epoch.

    The part epoch ends before the first document that does not fit into what remains.  One more
    document, the one whose size comes nearest to the gap that this leaves, fills it.
    """
    keyed = keyed.select("source", "doc_id", F.col("mix_size").alias("size"), F.col("mix_key").alias("key")).withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * SLICES))
    slices = stored(keyed.groupBy("source", "slice").agg(F.sum("size").alias("size")), "mix-slices")
    plan = source_targets(slices.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    plan = plan.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("int"))
    plan = stored(plan.withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size"))), "mix-plan")

    ordered = Window.partitionBy("source").orderBy("slice")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    sums = slices.withColumn("through", F.sum("size").over(ordered)).withColumn("before", F.col("through") - F.col("size"))
    last = sums.join(plan.select(F.col("source").alias("own"), "rest"), F.col("source").eqNullSafe(F.col("own"))).where("before <= rest and through > rest and size > 0").groupBy("source").agg(F.min_by(F.struct("slice", "before", "rest"), "slice").alias("last"))
    inside = keyed.alias("k").join(last.alias("l"), same(keyed, last) & (keyed["slice"] == F.col("l.last.slice"))).select(keyed["source"], "doc_id", "size", "key", "l.last.before", "l.last.rest", "l.last.slice")
    ranked = inside.withColumn("through", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)))
    fits = F.col("through") <= F.col("rest")
    cut = ranked.groupBy("source").agg(
        F.max(F.when(fits, F.struct("key", "doc_id"))).alias("cut"),
        (F.first("rest") - F.coalesce(F.max(F.when(fits, F.col("through"))), F.first("before"))).alias("gap"),
        F.min("slice").alias("slice"),
    ).withColumnRenamed("source", "own")
    plan = stored(plan.join(cut, F.col("source").eqNullSafe(F.col("own")), "left").select("source", "source_size", "target", "epochs", "slice", "cut", "gap"), "mix-cuts")

    others = keyed.alias("k").join(plan.withColumnRenamed("source", "own").withColumnRenamed("slice", "last"), F.col("source").eqNullSafe(F.col("own")))
    others = others.where("size > 0 and abs(size - gap) < gap").where(~_in_part(F.col("k.slice"), F.col("last"), F.col("key"), F.col("cut")))
    filler = others.groupBy(F.col("source").alias("own")).agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), "doc_id"))["doc_id"].alias("filler"))
    return stored(plan.join(filler, F.col("source").eqNullSafe(F.col("own")), "left").drop("own", "gap"), "mix-plan")


def _in_part(at, last, key, cut):
    """Whether a document in slice ``at`` comes no later than the cut in slice ``last``."""
    return F.when(last.isNull(), False).when(at != last, at < last).otherwise(F.coalesce(F.struct(key.alias("key"), F.col("doc_id")) <= cut, F.lit(False)))


def copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """``keyed`` with its source's size and target, and how often the mix takes each document."""
    plan = plan.withColumnRenamed("source", "mix_source")
    joined = keyed.join(plan, keyed["source"].eqNullSafe(plan["mix_source"]), "left")
    part = _in_part(F.floor((1 - F.exp(-F.col("mix_key"))) * SLICES), F.col("slice"), F.col("mix_key"), F.col("cut"))
    part = part | F.coalesce(F.col("doc_id") == F.col("filler"), F.lit(False))
    part = part & (F.col("mix_size") > 0)
    return joined.withColumn("copies", F.col("epochs") + part.cast("int")).drop("mix_source", "slice", "cut", "epochs", "filler")
