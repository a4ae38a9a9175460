"""Importance resampling: draw documents that look like a target collection.

Every document gets a weight: how much likelier its words are in the target than in the
documents at large, judged by hashed n-gram counts. Adding random noise of the right shape
(Gumbel) to the weights and taking the highest sums draws without replacement in proportion
to likelihood.

Texts repeat each other line by line, so counting works on lines. Newlines cut the texts; each
different line's features are found once, stored, and counted as often as the line occurs.
N-grams that run across a newline are found per text and added as one more segment. The
weight of a text is then a sum over its segments.

A common line is counted in each task before it crosses the network. Only the counts per bucket,
whose number is a parameter, reach the driver.

Defined results for odd input: null, empty and wordless texts have no features and weight 0;
equal texts have equal weights, but each row draws its own noise from its id; rows without an
id draw the noise of the empty id. Ties go to the smaller id, missing ids last. Texts are read whole. Only the named
columns are used.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.decontamination import words
from fleetlens.session import ensure_checkpoint_dir, new_work_dir

BUCKETS = 10_000
SCALE = 1000


def buckets(sequence: list[bytes], longest: int, count: int) -> np.ndarray:
    """The hash buckets of all runs of 1 to ``longest`` words."""
    grams = sequence if longest == 1 else [
        b" ".join(sequence[at : at + size]) for size in range(1, longest + 1) for at in range(len(sequence) - size + 1)
    ]
    return (np.fromiter(map(zlib.crc32, grams), np.uint32, len(grams)) % np.uint32(count)).astype(np.int32)


def crossing(text: str, longest: int, count: int) -> np.ndarray:
    """The hash buckets of the runs of words that go across a newline."""
    lines = [words(line) for line in text.split("\n")]
    sequence = [word for line in lines for word in line]
    number = [n for n, line in enumerate(lines) for _ in line]
    grams = [
        b" ".join(sequence[at : at + size])
        for size in range(2, longest + 1)
        for at in range(len(sequence) - size + 1)
        if number[at] != number[at + size - 1]
    ]
    return (np.fromiter(map(zlib.crc32, grams), np.uint32, len(grams)) % np.uint32(count)).astype(np.int32)


def _lines(text: str) -> Column:
    return F.split(F.col(text), "\n")


def _crossing_key(text: str) -> Column:
    """The key of a text's own segment; never that of a line, which is hashed without a newline."""
    return F.xxhash64(F.lit("\n"), text)


def segments(df: DataFrame, text: str, longest: int, count: int) -> DataFrame:
    """Every different segment with how often it occurs and its features: ``(segment, times, features)``."""
    rows = df.select(F.col(f"`{text}`").alias("text")).where("text IS NOT NULL")
    lines = rows.select(F.explode(_lines("text")).alias("line")).where("line != ''").groupBy("line")
    found = lines.agg(F.count("*").alias("times")).select(F.xxhash64("line").alias("segment"), "times", "line")

    def run(whole: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(2).to_pylist()
                own = [crossing(t, longest, count) if whole else buckets(words(t), longest, count) for t in texts]
                ends = np.cumsum([0, *map(len, own)], dtype=np.int32)
                features = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*own, np.empty(0, np.int32)])))
                made = pa.RecordBatch.from_arrays([*batch.columns[:2], features], names=["segment", "times", "features"])
                yield made.filter(pa.array(np.diff(ends) > 0))

        return run

    schema = "segment long, times long, features array<int>"
    out = found.mapInArrow(run(False), schema)
    if longest > 1:
        texts = rows.groupBy("text").agg(F.count("*").alias("times")).select(_crossing_key("text"), "times", "text")
        out = out.unionByName(texts.mapInArrow(run(True), schema))
    return out


def _totals(found: DataFrame, count: int) -> np.ndarray:
    """Occurrences per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(count, np.int64)
        for batch in batches:
            features = batch.column("features")
            sizes = np.diff(features.offsets.to_numpy())
            times = np.repeat(batch.column("times").to_numpy(), sizes)
            np.add.at(total, features.flatten().to_numpy(), times)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["bucket", "n"])

    sums = found.select("times", "features").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n"))
    out = np.zeros(count, np.int64)
    for bucket, n in sums.collect():
        out[bucket] = n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a feature's smoothed shares in target and source, by bucket, rounded down."""
    size, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array(
        [
            math.floor(SCALE * math.log(float(t + 1) * (all_source + size) / (float(s + 1) * (all_target + size))))
            for s, t in zip(source.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def noise(doc_id: str, seed: int) -> Column:
    """A document's Gumbel noise in thousandths, fixed by its id and the seed."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{doc_id}`").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-SCALE * F.log(-F.log((draw + 0.5) / 4294967296.0))).cast("long")


def weigh(df: DataFrame, target: DataFrame, text: str, longest: int, count: int) -> DataFrame:
    """Per different text that has features: ``(key, n_features, weight)``."""
    spark = df.sparkSession
    path = new_work_dir(spark, "segments")
    segments(df, text, longest, count).write.parquet(path)
    found = spark.read.parquet(path)
    gain = gains(_totals(found, count), _totals(segments(target, text, longest, count), count))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = batch.column("features")
            ends = features.offsets.to_numpy()
            sums = np.concatenate([[0], np.cumsum(gain[features.flatten().to_numpy()])])
            ends = ends - ends[0]
            made = [batch.column("segment"), pa.array(np.diff(ends).astype(np.int64)), pa.array(np.diff(sums[ends]))]
            yield pa.RecordBatch.from_arrays(made, names=["segment", "n", "gain"])

    weighed = found.select("segment", "features").mapInArrow(run, "segment long, n long, gain long")
    parts = F.transform(_lines("text"), lambda line: F.xxhash64(line))
    if longest > 1:
        parts = F.concat(parts, F.array(_crossing_key("text")))
    rows = df.select(F.col(f"`{text}`").alias("text")).where("text IS NOT NULL")
    keyed = rows.select(F.xxhash64("text").alias("key"), parts.alias("parts"))
    # Sums cover all copies of a text, so they are divided by how many there are.
    copies = keyed.groupBy("key").agg(F.count("*").alias("copies"))
    used = keyed.select("key", F.explode("parts").alias("segment")).groupBy("key", "segment").agg(F.count("*").alias("times"))
    sums = (
        used.join(weighed, "segment")
        .groupBy("key")
        .agg(F.sum(F.expr("n * times")).alias("n"), F.sum(F.expr("gain * times")).alias("gain"))
    )
    mean = F.expr("(gain - pmod(gain, n)) div n")
    return sums.join(copies, "key").select("key", F.expr("n div copies").alias("n_features"), mean.alias("weight"))


def weights(
    df: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", longest: int = 1, count: int = BUCKETS, seed: int = 0
) -> DataFrame:
    """Per row: ``doc_id``, ``n_features``, ``weight`` and ``score``, the weight with noise.

    ``longest`` is the most words an n-gram has, ``count`` the number of hash buckets.
    """
    rows = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(f"`{text}`").alias("key"))
    found = rows.join(weigh(df, target, text, longest, count), "key", "left")
    zero = F.lit(0).cast("long")
    return found.select(
        "doc_id", F.coalesce("n_features", zero).alias("n_features"), F.coalesce("weight", zero).alias("weight")
    ).withColumn("score", F.col("weight") + noise("doc_id", seed))


def draw(weighed: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``weighed`` with ``rank``: 1, 2, 3... for the highest scores, ``percent`` of all eligible rows; null for others.

    Rows are sorted across the cluster; only the size of each part reaches the driver.
    """
    ensure_checkpoint_dir(weighed.sparkSession)
    order = [F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")]
    parts = (
        weighed.withColumn("eligible", F.coalesce(eligible, F.lit(False)))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("place", F.monotonically_increasing_id())
        .checkpoint()
    )
    # A place is the part's number, shifted by 33 bits, plus the row's number within the part.
    part = F.shiftright("place", 33).cast("int")
    sizes = parts.groupBy(part.alias("part")).agg(F.count("*"), F.count_if("eligible")).collect()
    rows = {number: size for number, size, _ in sizes}
    before = [0, *np.cumsum([rows.get(number, 0) for number in range(max(rows, default=0) + 1)]).tolist()]
    drawn = percent * sum(fit for _, _, fit in sizes) // 100
    first = F.lit(before)[part].cast("long")
    rank = first + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return parts.withColumn("rank", F.when(rank <= drawn, rank)).select(*weighed.columns, "rank")
