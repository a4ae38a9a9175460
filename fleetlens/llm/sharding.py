"""Shards of nearly equal size by a k-d tree over document metadata.

Each metadata column becomes a number line. Starting from one node with all documents, a
node is split at a weighted median (bytes are the weights) along the dimension in which its
documents spread widest, until every leaf holds its target share. The tree is small: it is
compiled into one column expression that assigns any document to its shard.

Medians are found for all nodes of a level at once from distributed histograms that are
refined until a bucket holds a single document. Every position on a number line carries a
hash of the document id in its low bits, so documents with equal metadata, such as one
source with a third of all rows, can still be split anywhere. Only histograms of fixed size
reach the driver.

Defined results for odd input: null texts have no bytes but still count ``ROW_BYTES``; null
metadata is a value of its own; repeated rows land in the same shard; an empty table gives
an empty result. Only the named columns are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import ensure_checkpoint_dir

ROW_BYTES = 8
VALUE_BITS, TIE_BITS = 24, 36
BUCKET_BITS = 12
ROWS_PER_BLOCK = 100_000


@dataclass
class Node:
    """A set of documents that is to become ``shards`` shards, numbered from ``first``."""

    first: int
    shards: int
    dimension: str | None = None
    border: int = 0  # positions below go left
    left: Node | None = None
    right: Node | None = None

    def leaf(self) -> Column:
        """The node a document is in, as a column: ``first`` of the leaf."""
        if self.dimension is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.border, self.left.leaf()).otherwise(self.right.leaf())


def _positions(df: DataFrame, dimensions: list[str], doc_id: str) -> dict[str, Column]:
    """Number lines: text by hash, numbers by size on a logarithmic scale, ties by document id."""
    tie = F.xxhash64(F.col(doc_id)).bitwiseAND((1 << TIE_BITS) - 1)
    kinds = dict(df.dtypes)
    lines = {}
    for name in dimensions:
        if kinds[name] in ("tinyint", "smallint", "int", "bigint", "float", "double"):
            value = F.log2(F.abs(F.coalesce(F.col(name), F.lit(0))).cast("double") + 1) / 64 * (1 << VALUE_BITS)
            value = F.least(value, F.lit((1 << VALUE_BITS) - 1)).cast("long")
        else:
            value = F.xxhash64(F.col(name).cast("string"), F.lit(name)).bitwiseAND((1 << VALUE_BITS) - 1)
        lines[name] = F.shiftleft(value, TIE_BITS).bitwiseOR(tie)
    return lines


def build_tree(points: DataFrame, lines: list[str], shards: int) -> Node:
    """The tree over ``points(size, *lines)``."""
    root = Node(0, shards)
    level = [root] if shards > 1 else []
    while level:
        leaves = points.withColumn("node", root.leaf()).where(F.col("node").isin([n.first for n in level]))
        stats = leaves.groupBy("node").agg(
            F.sum("size").alias("size"),
            *(F.stddev(F.shiftright(line, TIE_BITS)).alias(line) for line in lines),
        )
        known = {row["node"]: row for row in stats.collect()}
        for node in level:
            row = known.get(node.first)
            node.dimension = max(lines, key=lambda line: (row and row[line]) or 0.0)
        _set_borders(leaves, {n.first: n for n in level}, {k: int(r["size"]) for k, r in known.items()})
        for node in level:
            half = node.shards // 2
            node.left, node.right = Node(node.first, half), Node(node.first + half, node.shards - half)
        level = [child for node in level for child in (node.left, node.right) if child.shards > 1]
    return root


def _set_borders(leaves: DataFrame, nodes: dict[int, Node], sizes: dict[int, int]) -> None:
    """Find every node's weighted median, ``BUCKET_BITS`` bits of it per pass."""
    line = F.lit(None).cast("long")
    for key, node in nodes.items():
        line = F.when(F.col("node") == key, F.col(node.dimension)).otherwise(line)
    placed = leaves.select("node", "size", line.alias("at"))
    low = dict.fromkeys(nodes, 0)
    below = dict.fromkeys(nodes, 0)  # bytes left of ``low``
    open_nodes, shift = set(sizes), VALUE_BITS + TIE_BITS
    while open_nodes and shift > 0:
        shift -= BUCKET_BITS
        inside, above = F.lit(False), shift + BUCKET_BITS
        for key in open_nodes:
            inside = inside | ((F.col("node") == key) & (F.shiftright("at", above) == low[key] >> above))
        histogram = (
            placed.where(inside)
            .groupBy("node", F.shiftright("at", shift).alias("bucket"))
            .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        )
        buckets: dict[int, list] = {}
        for row in sorted(histogram.collect(), key=lambda row: (row["node"], row["bucket"])):
            buckets.setdefault(row["node"], []).append(row)
        for key in list(open_nodes):
            node = nodes[key]
            target = sizes[key] * (node.shards // 2) / node.shards
            for row in buckets[key]:
                low[key] = row["bucket"] << shift
                if below[key] + row["size"] > target:
                    break
                below[key] += row["size"]
            if row["n"] == 1 or shift == 0:  # one document: it goes where it fits better
                if target - below[key] > row["size"] / 2:
                    low[key] += 1 << shift
                open_nodes.discard(key)
    for key, node in nodes.items():
        node.border = low[key]


def shard(
    df: DataFrame, shards: int, dimensions: list[str], doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every document; slots are gapless from 0 in each shard."""
    ensure_checkpoint_dir(df.sparkSession)
    lines = _positions(df, dimensions, doc_id)
    names = {name: f"line_{n}" for n, name in enumerate(dimensions)}
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    points = df.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(data) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        *(line.alias(names[name]) for name, line in lines.items()),
    ).checkpoint()
    tree = build_tree(points, list(names.values()), shards)
    placed = points.select("doc_id", "size", "text_crc32", tree.leaf().alias("shard"))
    return _slots(placed, points.count())


def _slots(placed: DataFrame, rows: int) -> DataFrame:
    """Number the documents of each shard. Blocks are numbered apart and shifted by the blocks before them."""
    blocks = math.ceil(rows / ROWS_PER_BLOCK) * 16
    cut = placed.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    counts = cut.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    return (
        cut.withColumn("place", F.row_number().over(within))
        .join(offsets, ["shard", "block"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))
    )
