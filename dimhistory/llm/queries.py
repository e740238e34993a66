"""Training-data reports over a folder of tables, as functions of (spark, folder).

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) and
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).  Vocabulary files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.llm import (
    filter_audit,
    forced_boundaries,
    jaccard_join,
    posting_lists,
    quadratic_quality,
    quality_rules,
    secret_ledger,
    source_mix,
    token_alignment,
    token_counts,
    token_files,
    toxicity,
)
from dimhistory.llm.main_text import main_text
from dimhistory.llm.storage import stored
from dimhistory.session import scratch_path

#: Id that ends each document in token files.
END_ID = 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle set size and near-duplicate component of every document."""
    return jaccard_join.link_components(_table(spark, folder, "documents"))


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """UTF-8 bytes and byte-level BPE tokens of every document, and whether it passes 512 tokens."""
    return token_counts.token_counts(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return forced_boundaries.round_trip(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from binary token files."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), scratch_path(spark, "token-files"), END_ID)
    return token_files.read_token_files(spark, files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    documents = _table(spark, folder, "documents")
    return quality_rules.judge(documents, quality_rules.train(documents, _table(spark, folder, "labels")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a quadratic discriminant over its text statistics."""
    return quadratic_quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by hashed word n-grams."""
    documents = _table(spark, folder, "documents")
    return toxicity.score_toxicity(documents, toxicity.train(documents, _table(spark, folder, "labels")))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, from a ledger that scans each distinct text once."""
    documents, ledger = _table(spark, folder, "documents").select("doc_id", "text"), scratch_path(spark, "secret-ledger")
    secret_ledger.scan_versions(documents, ledger)
    found = secret_ledger.findings(documents, ledger)
    kinds = [r.kind for r in secret_ledger.BASE_RULES]
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("findings", lambda f: f["kind"].isin(kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(secret_ledger.spans(base), 256).alias("base_sha256"), secret_ledger.spans(F.col("findings")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = posting_lists.usable(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return posting_lists.nearest_neighbours(vectors, vectors.where("id % 100 = 0"))


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of the sources takes of every document, with its source's size and target."""
    keyed = stored(source_mix.with_keys(_table(spark, folder, "documents").select("doc_id", "text", "source")).drop("text"), "mix-keys")
    mixed = source_mix.copies(keyed, source_mix.mix_plan(keyed))
    return mixed.select("doc_id", F.col("mix_size").alias("size"), "source_size", "target", (F.col("mix_size") * F.col("copies")).alias("taken"))


def token_alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a sentencepiece model line up in every document."""
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return token_alignment.align_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")).select(*columns)


def filter_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove per language, in every order of applying them."""
    documents = _table(spark, folder, "documents").select("doc_id", F.col("lang").alias("part"), "text")
    return filter_audit.audit(documents, _table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = _table(spark, folder, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
