"""Removal of long repeated byte strings with a suffix array grown by prefix doubling.

Every position of every text is ranked by the string that starts there. Ranks grow by
doubling: the rank for ``2k`` bytes names the pair of ranks for ``k`` bytes at a position and
``k`` further on. Positions that share their rank with no other leave; the rest go on until
the rank covers ``length`` bytes. A byte is removed when a string of ``length`` bytes that
covers it starts anywhere else too, in the same text or another.

Two sorts go across the cluster:

1. At half the length, positions are sampled by content: of all positions in a string, the one
   with the smallest rank speaks for it, so equal strings are spoken for by equal ranks.
   Neighbouring strings with the same speaker form a run. Runs whose speaker is unique leave.
   Runs that occur twice as a whole are repeated throughout.
2. At the full length, the single positions of the runs that agree with others only in part,
   one copy of each different run.

Equal texts are looked at once. Runs and positions that already meet their like within one
batch are settled there and send on one of them only, so a string that a third of all texts
share reaches no task in bulk. Texts cross the network once, in one exchange that three stages
read. Ranks are 64-bit names, which tell positions apart like the sorted numbers that they stand
for; at the full length 16 bits of a second name are compared too.

Defined results for odd input: null counts as empty; texts shorter than ``length`` bytes only
keep their bytes; equal rows are copies of each other like any equal texts. Texts are read
whole, long ones a stretch at a time. Only the named text column is used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LENGTH = 200

# Texts are ranked in stretches of this many bytes; positions within one fit in 20 bits.
STRETCH = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)
# Open runs whose strings are named together.
STRINGS = 5_000


def text_key(text: str) -> Column:
    """What equal texts have in common."""
    return F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit("")))


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One name for each pair of names."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def ranks(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, the names of all strings of so many bytes in ``data``, by where they start."""
    size, name, out = 1, _pair(data.astype(np.uint64), np.uint64(len(lengths))), {}
    while True:
        for length in lengths:
            if size <= length < 2 * size:
                ends = len(data) - length + 1
                out[length] = _pair(name[:ends], name[length - size : length - size + ends])
        if len(out) == len(lengths):
            return [out[length] for length in lengths]
        name = _pair(name[:-size], name[size:])
        size *= 2


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size, low = 1, values
    while 2 * size <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    ends = len(values) - width + 1
    return np.minimum(low[:ends], low[width - size : width - size + ends])


def text_runs(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of strings with one speaker: ``(speaker's rank, name of the run, first start, number of starts)``."""
    half = length // 2
    for at in range(0, len(data) - length + 1, STRETCH):
        part = data[at : at + STRETCH + length - 1]
        short, full = ranks(part, (half, length))
        place = np.arange(len(short), dtype=np.uint64)
        speaker = _smallest(short & ~_PLACE | place, length - half + 1) & _PLACE
        first = np.flatnonzero(np.concatenate([[True], speaker[1:] != speaker[:-1]]))
        count = np.diff(np.append(first, len(speaker)))
        name = _pair(_pair(full[first], full[first + count - 1]), count.astype(np.uint64))
        yield short[speaker[first]], name, first + at, count


def _settle(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which names occur more than once here, and which of them have come before."""
    _, first, inverse, counts = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(names), bool)
    later[first] = False
    return counts[inverse] > 1, later


def _batch(names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=names)


def _bytes(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer() or b"", np.uint8)


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """The runs of all texts: speaker's rank, name, text, place, and whether known to repeat.

    The place is the first start, times ``length``, plus the number of starts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [
                (*found, np.full(len(found[0]), key, np.int64))
                for key, value in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True)
                for found in text_runs(_bytes(value), length)
            ]
            if not parts:
                continue
            speaker, name, start, count, key = (np.concatenate(column) for column in zip(*parts, strict=True))
            known, later = _settle(name)
            speaker = np.where(later, _pair(key.view(np.uint64), start.astype(np.uint64)), speaker)
            # Few different bytes a row: these rows are most of what crosses the network beside the texts.
            columns = [speaker.view(np.int64), (name >> np.uint64(16)).view(np.int64), key, start * length + count, known]
            yield _batch(["speaker", "name", "key", "place", "known"], columns)

    return texts.mapInArrow(run, "speaker long, name long, key long, place long, known boolean")


def _compared(runs: DataFrame, length: int) -> DataFrame:
    """Per text, the runs that are repeated as a whole and those whose single strings need sorting."""
    start, count = F.expr(f"place div {length}").alias("start"), F.expr(f"place % {length}").alias("count")
    same, spoken = Window.partitionBy("speaker", "name"), Window.partitionBy("speaker")
    return (
        runs.withColumns({"least": F.min("name").over(spoken), "most": F.max("name").over(spoken)})
        .withColumns({"n": F.count("*").over(same), "nth": F.row_number().over(same.orderBy("key", "place"))})
        .withColumn("whole", F.col("known") | (F.col("n") > 1))
        .withColumn("open", (F.col("least") < F.col("most")) & (F.col("nth") == 1))
        .where("whole OR open")
        .groupBy("key")
        .agg(F.collect_list(F.struct(start, count, "whole", "open")).alias("runs"))
    )


def _strings(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Repeated ranges (``known``), and the single strings of open runs to be compared by ``name`` and ``check``.

    Strings with ``helps`` only settle others; they are covered by their own run.
    """
    names = ["name", "check", "key", "start", "size", "known", "helps"]

    def settled(keys: list[int], runs: pa.Array) -> pa.RecordBatch:
        """The ranges of whole runs, joined within each text, under names that no string shares."""
        found = []
        for key, own in zip(keys, runs, strict=True):
            start, count, whole = (own.values.field(name).to_numpy(zero_copy_only=False) for name in ("start", "count", "whole"))
            found += [(key, a, b) for a, b in join_ranges(start[whole], start[whole] + count[whole] + (length - 1))]
        key, start, end = np.array(found, np.int64).reshape(-1, 3).T
        name = _pair(key.view(np.uint64), end.astype(np.uint64)).view(np.int64)
        same = np.zeros(len(key), bool)
        return _batch(names, [name, np.full(len(key), -1), key, start, end - start, ~same, same])

    def compared(some: list[tuple[np.ndarray, int, int, int, bool]]) -> pa.RecordBatch:
        data, key, start, count, whole = zip(*some, strict=True)
        count = np.array(count)
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place = np.repeat(np.cumsum(count + length - 1) - count - length + 1, count) + step
        name, check = (found[place] for found in ranks(np.concatenate(data), (length, length - 1)))
        key, start, whole = (np.repeat(np.array(column), count) for column in (key, start, whole))
        start += step
        known, later = _settle(name)
        name = np.where(later, _pair(key.view(np.uint64), start.astype(np.uint64)), name)
        keep = ~(later & whole)
        check = (check >> np.uint64(48)).astype(np.int64)
        size = np.full(len(name), length)
        columns = [name.view(np.int64), check, key, start, size, known & ~whole, whole]
        return _batch(names, [column[keep] for column in columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_pylist()
            yield settled(keys, batch.column("runs"))
            some = []
            for key, value, runs in zip(keys, batch.column("text"), batch.column("runs"), strict=True):
                data = _bytes(value)
                for found in runs.as_py():
                    if found["open"]:
                        start, count = found["start"], found["count"]
                        some.append((data[start : start + count + length - 1], key, start, count, found["whole"]))
                    if len(some) == STRINGS:
                        yield compared(some)
                        some = []
            if some:
                yield compared(some)

    schema = "name long, check long, key long, start long, size long, known boolean, helps boolean"
    return texts.join(runs, "key").mapInArrow(run, schema)


def distinct_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """Every different text once: ``(key, text, copies)``."""
    rows = df.select(text_key(text).alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    return rows.groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))


def repeated_ranges(df: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """Every different text with its repeated byte ranges: ``(key, text, ranges)``, end exclusive, in order."""
    texts = distinct_texts(df, text)
    strings = _strings(texts, _compared(_runs(texts, length), length), length)
    again = F.count("*").over(Window.partitionBy("name", "check")) > 1
    found = (
        strings.withColumn("known", F.col("known") | (again & ~F.col("helps")))
        .where("known")
        .groupBy("key")
        .agg(F.collect_list(F.struct("start", (F.col("start") + F.col("size")).alias("end"))).alias("found"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            merged = []
            for value, copies, found in zip(*(batch.column(name) for name in ("text", "copies", "found")), strict=True):
                size = len(_bytes(value))
                if copies.as_py() > 1 and size >= length:
                    merged.append([(0, size)])
                elif found.is_valid:
                    merged.append(join_ranges(*(found.values.field(name).to_numpy() for name in ("start", "end"))))
                else:
                    merged.append([])
            ranges = pa.array([[{"start": a, "end": b} for a, b in own] for own in merged], kind)
            columns = [batch.column("key"), batch.column("text"), ranges]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "text", "ranges"])

    schema = "key long, text string, ranges array<struct<start:long,end:long>>"
    return texts.join(found, "key", "left").mapInArrow(run, schema)


def join_ranges(start: np.ndarray, end: np.ndarray) -> list[tuple[int, int]]:
    """Ranges in order, joined where they overlap or touch."""
    if not len(start):
        return []
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    first = np.concatenate([[True], start[1:] > reach[:-1]])
    last = np.append(np.flatnonzero(first)[1:] - 1, len(start) - 1)
    return list(zip(start[first].tolist(), reach[last].tolist(), strict=True))


def n_removed() -> Column:
    """Bytes in the repeated ranges."""
    return F.aggregate("ranges", F.lit(0).cast("long"), lambda total, found: total + found.end - found.start)


def kept_bytes() -> Column:
    """A text's bytes outside its repeated ranges. Cuts may fall inside a character, so these are bytes."""
    data = F.col("text").cast("binary")
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform("ranges", lambda found: found.end))
    ends = F.concat(F.transform("ranges", lambda found: found.start), F.array(F.length(data).cast("long")))
    kept = F.zip_with(begins, ends, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")))
    return F.aggregate(kept, F.lit(b""), lambda all_kept, part: F.concat(all_kept, part))


def attach(df: DataFrame, results: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without its text, and per row the results for its text (``key`` and further columns)."""
    rows = df.withColumn("__key", text_key(text)).drop(text)
    return rows.join(results.withColumnRenamed("key", "__key"), "__key").drop("__key")


def remove_repeats(df: DataFrame, text: str = "text", length: int = LENGTH) -> DataFrame:
    """``df`` with the bytes left of each text in ``text`` (binary) and the ranges cut from it in ``ranges``."""
    cleaned = repeated_ranges(df, text, length).select("key", kept_bytes().alias(text), "ranges")
    return attach(df.drop("ranges"), cleaned, text)
