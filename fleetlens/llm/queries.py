"""Ready-made runs of the operators over the standard corpus tables.

Each function takes the session and the folder that holds ``documents``, ``labels``,
``benchmark`` and ``conversations`` as Parquet, applies one operator with production
settings to the whole table and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    bpe,
    decontamination,
    line_dedup,
    passage_dedup,
    quality_classifier,
    quality_rules,
    ranked_search,
    resampling,
    sharding,
    simhash,
    suffix_dedup,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_path(name: str = "byte_bpe_50k") -> str:
    """A rank file in the folder named by TOKENIZER_DIR."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind each verdict."""
    return quality_rules.judge(_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests of both."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, vocabulary_path()).drop("text")
    return bpe.decode(encoded, vocabulary_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and from which items."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.find_hits(docs, _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        decontamination.n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def line_deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with line runs that an earlier document already has taken out."""
    return line_dedup.remove_repeated_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"))


def _fold(folds: int) -> Column:
    """A fixed fold per document, from its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is of good quality; one fold of three is never learned from."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = quality_classifier.train(docs, _table(spark, sf_dir, "labels").where(_fold(3) != 1))
    return quality_classifier.score(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document placed in one of 24 shards of nearly equal size."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", "source", "lang", "n_chars")
    placed = sharding.shard(docs, 24, ["source", "lang", "n_chars"])
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the long passages it shares, word for word or nearly, with earlier ones."""
    return passage_dedup.repeated_passages(_table(spark, sf_dir, "documents"))


def repeated_strings_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere too."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = suffix_dedup.repeated_ranges(docs).select(
        "key",
        F.octet_length("text").cast("long").alias("n_bytes"),
        suffix_dedup.n_removed().alias("n_removed"),
        F.size("ranges").cast("long").alias("n_spans"),
        F.sha2(suffix_dedup.kept_bytes(), 256).alias("kept_sha256"),
    )
    return suffix_dedup.attach(docs, found)


def benchmark_like_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of all documents of 20 words or more, drawn by how much they read like the benchmark."""
    weighed = resampling.weights(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), seed=2024)
    return resampling.draw(weighed, F.col("n_features") >= 20, percent=10)


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best, by their shared terms."""
    return ranked_search.search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
