"""A corpus of documents made ready for training, stage by stage.

``run`` applies the stages to the table ``documents``.  Each stage gets what the stage before it kept,
read back from Parquet, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm import forced_boundaries, jaccard_join, quality_rules, secret_ledger, source_mix
from dimhistory.llm.storage import stored
from dimhistory.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, learnt from the labelled ones among them."""
    return quality_rules.keep(docs, quality_rules.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate component: the first with the smallest id; rows without an id come last.

    Every row counts as a document of its own, also where rows share an id or have none.
    """
    keyed = stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
    linked = jaccard_join.link_components(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    groups = linked.select(F.col("doc_id").alias("row_key"), "component_id").join(keyed.select("row_key", "doc_id"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = groups.groupBy("component_id").agg(first.alias("row_key")).select("row_key")
    return keyed.join(kept, "row_key", "left_semi").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with every secret replaced by its kind in brackets."""
    ledger = scratch_path(spark, "secret-ledger")
    secret_ledger.scan_versions(docs, ledger)
    found = secret_ledger.findings(docs, ledger)
    clean = found.withColumn("text", secret_ledger.redacted(F.col("text"), F.col("findings")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    keyed = source_mix.with_keys(docs)
    plan = source_mix.mix_plan(stored(keyed.select("doc_id", "source", "mix_size", "mix_key"), "mix-keys"))
    taken = source_mix.copies(keyed, plan).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every row; NULL and empty texts have none."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = forced_boundaries.with_ids(docs.select("doc_id", "source", "text"), path)
    return encoded.select("doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the documents that come through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
