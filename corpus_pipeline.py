"""From raw documents to training tokens, in five stages.

Each stage reads what the one before wrote. ``run`` applies them all; ``STAGES`` lets a
scheduler run them one at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import bpe, decontamination, line_dedup, quality_rules, simhash
from fleetlens.llm.queries import vocabulary_path
from fleetlens.session import ensure_checkpoint_dir, new_work_dir


def _apart(docs: DataFrame) -> tuple[DataFrame, str, str]:
    """``docs`` with numbered columns, so that no operator's own columns can clash; the id's and text's names."""
    numbered = docs.toDF(*(f"column_{n}" for n in range(len(docs.columns))))
    return numbered, *(f"column_{docs.columns.index(name)}" for name in ("doc_id", "text"))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows, _, text = _apart(docs)
    return quality_rules.judge(rows, text).where("kept").select(rows.columns).toDF(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Line runs an earlier document has are deleted; documents with nothing left go."""
    rows, doc_id, text = _apart(docs)
    cleaned = line_dedup.remove_repeated_lines(rows, doc_id, text, "removed")
    kept = cleaned.where((F.col("removed") == 0) | (F.btrim(text, F.lit(line_dedup.BLANKS)) != ""))
    kept = kept.select(rows.columns).toDF(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, if any has an id."""
    ensure_checkpoint_dir(spark)
    rows, doc_id, text = _apart(docs)
    # Ids may be missing or repeated, so rows are told apart by number; stored, so that the numbers stay.
    numbered = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    key = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), "row")
    groups = simhash.near_duplicates(numbered.select(key.alias("doc_id"), F.col(text).alias("text")))
    first = groups.where("doc_id.row = component_id.row").select("doc_id.row")
    return numbered.join(first, "row", "left_semi").select(rows.columns).toDF(*docs.columns)


def without_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark items."""
    rows, _, text = _apart(docs)
    found = decontamination.find_hits(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), text)
    return found.where(~decontamination.contaminated()).select(rows.columns).toDF(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids per document, and whether they decode to the same text."""
    encoded = bpe.encode(docs.select("doc_id", "source", "lang", "text"), vocabulary_path())
    return bpe.decode(encoded, vocabulary_path()).select(
        "doc_id",
        "source",
        "lang",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_quality),
    ("line deduplication", without_repeated_lines),
    ("near deduplication", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_copies),
    ("tokenisation", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each result is written to the shared folder and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
