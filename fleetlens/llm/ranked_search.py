"""Ranked lexical search: the best documents for every item of a query collection.

Documents are scored by how often they hold an item's terms, weighing rare terms more and long
documents less. Only terms that some item has can score, so each document is cut down to its
bag: the counts of those terms. Many documents have the same bag and length class, copies and
short texts above all. Equal bags are found by hash, verified, and scored once; the class then
stands for its documents, smallest id first.

Items are searched in blocks of about ``BLOCK_TERMS`` terms, so what a block sends to the tasks
has a bound however many items there are. Each task keeps its best classes per item, so a
popular class or item gathers nowhere. All arithmetic on scores is in whole numbers.

Defined results for odd input: null, empty and wordless texts have no terms; they match nothing
and count as no document. Documents without an id count but are never returned. Equal rows are
one result each. Items without terms find nothing; items of one id are one item. Texts are read
whole. Only the named columns are used.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.decontamination import words
from fleetlens.session import new_work_dir

BLOCK_TERMS = 200_000
# How strongly the length of a document counts, in percent.
LENGTH_PERCENT = 90
# Bags scored together.
CHUNK = 2_000


def _bags(docs: DataFrame, vocabulary: dict[bytes, int], path: str) -> DataFrame:
    """Stored: every document with terms, its number of terms, and its bag (term numbers, then counts)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, bags = [], []
            for value in batch.column("text"):
                terms = words(value.as_py())
                counts = Counter(map(known.get, terms))
                counts.pop(None, None)
                bag = np.array(sorted(counts.items()), np.int32).reshape(-1, 2)
                sizes.append(len(terms))
                bags.append(bag.T.tobytes())
            made = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())]
            yield pa.RecordBatch.from_arrays(made, names=["doc_id", "n", "bag"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    docs.mapInArrow(run, f"doc_id {kind}, n long, bag binary").where("n > 0").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _document_counts(bags: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            held = [np.frombuffer(bag, np.int32)[: len(bag) // 8] for bag in batch.column("bag").to_pylist()]
            total += np.bincount(np.concatenate([*held, np.empty(0, np.int32)]).astype(np.int64), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    out = np.zeros(size, np.int64)
    for term, n in bags.select("bag").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def _classes(bags: DataFrame, all_terms: int, documents: int, k: int) -> DataFrame:
    """Documents that any query scores alike: ``(bag, m, members)`` with the ``k`` smallest ids, in order."""
    m = F.expr(f"{100 - LENGTH_PERCENT} + ({LENGTH_PERCENT} * n * {documents}L) div {all_terms}L")
    alike = Window.partitionBy("hash", "bag", "m").orderBy("doc_id")
    return (
        bags.where("bag != x'' AND doc_id IS NOT NULL")
        .select("doc_id", F.xxhash64("bag").alias("hash"), "bag", m.alias("m"))
        .withColumn("nth", F.row_number().over(alike))
        .where(F.col("nth") <= k)
        .groupBy("hash", "bag", "m")
        .agg(F.sort_array(F.collect_list("doc_id")).alias("members"))
    )


def _best(classes: DataFrame, weight: np.ndarray, items: list[np.ndarray], k: int) -> DataFrame:
    """The best classes of each task for every item: ``(item, score, members)``."""
    terms = np.concatenate(items)
    order = np.argsort(terms, kind="stable")
    holders = np.repeat(np.arange(len(items)), [len(own) for own in items])[order]
    starts = np.searchsorted(terms[order], np.arange(len(weight) + 1))
    shared = classes.sparkSession.sparkContext.broadcast((weight, holders, starts, len(items)))
    members = classes.schema["members"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, holders, starts, size = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, CHUNK):
                batch = whole.slice(at, CHUNK)
                bags = [np.frombuffer(bag, np.int32).reshape(2, -1) for bag in batch.column("bag").to_pylist()]
                lengths = [bag.shape[1] for bag in bags]
                term, tf = np.concatenate(bags, axis=1).astype(np.int64)
                m = np.repeat(batch.column("m").to_numpy(), lengths)
                part = weight[term] * ((1_000_000_000 * tf) // (1000 * tf + 8 * m))
                fan = starts[term + 1] - starts[term]
                place = np.arange(fan.sum()) - np.repeat(np.cumsum(fan) - fan, fan) + np.repeat(starts[term], fan)
                row = np.repeat(np.repeat(np.arange(len(bags)), lengths), fan)
                score = np.zeros((size, len(bags)), np.int64)
                np.add.at(score, (holders[place], row), np.repeat(part, fan))
                first = pa.compute.list_element(batch.column("members"), 0).to_numpy(zero_copy_only=False)
                by_id = np.argsort(first, kind="stable")
                top = by_id[np.argsort(-score[:, by_id], axis=1, kind="stable")[:, :k]]
                item, found = np.repeat(np.arange(size), top.shape[1]), top.ravel()
                points = score[item, found]
                keep = points > 0
                made = [pa.array(item[keep]), pa.array(points[keep]), batch.column("members").take(pa.array(found[keep]))]
                yield pa.RecordBatch.from_arrays(made, names=["item", "score", "members"])

    return classes.select("bag", "m", "members").mapInArrow(run, f"item long, score long, members {members}")


def _search_block(docs: DataFrame, items: list[tuple[object, list[bytes]]], k: int, kind: str) -> DataFrame:
    """The best documents for the items of one block."""
    spark = docs.sparkSession
    vocabulary = {term: n for n, term in enumerate(sorted({term for _, terms in items for term in terms}))}
    bags = _bags(docs, vocabulary, new_work_dir(spark, "bags"))
    documents, all_terms = bags.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = _document_counts(bags, len(vocabulary))
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    numbered = [np.array(sorted({vocabulary[term] for term in terms}), np.int64) for _, terms in items]
    best = _best(_classes(bags, max(all_terms, 1), documents, k), weight, numbered, k)
    first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = (
        best.select("item", "score", F.explode("members").alias("doc_id"))
        .withColumn("rank", F.row_number().over(first))
        .where(F.col("rank") <= k)
    )
    names = spark.createDataFrame([(n, item) for n, (item, _) in enumerate(items)], f"item long, item_id {kind}")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each item that score above 0: ``(item_id, rank, doc_id, score)``."""
    docs = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    queries = queries.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text"))
    size = queries.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    count = 1 + size // (4 * BLOCK_TERMS)
    kind = queries.schema["item_id"].dataType.simpleString()
    found = []
    for number in range(count):
        block: dict[object, list[bytes]] = {}
        for item, value in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == number).collect():
            block.setdefault(item, []).extend(words(value))
        if any(block.values()):
            found.append(_search_block(docs, list(block.items()), k, kind))
    empty = docs.sparkSession.createDataFrame(
        [], f"item_id {kind}, rank int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"
    )
    return reduce(DataFrame.unionByName, found, empty)
