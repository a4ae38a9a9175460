"""Removal of repeated line runs with a suffix array over line sequences.

Documents are read as sequences of line ids. A distributed suffix array is grown by prefix
doubling: suffixes that agree in their first ``k`` lines share a rank, and pairs of ranks
``k`` lines apart give the ranks for ``2k``. Ranks are positions in sorted order, so suffixes
with a common prefix are neighbours and form an interval. In every interval the earliest
suffix (smallest document id, then position) is the first copy; the lines at all others
repeat it. Overlapping repeats make up a maximal run. Runs of at least ``min_words`` words
are deleted from the later documents.

Suffixes that no longer share their prefix with another leave the next round, so the work
shrinks with each doubling and the rounds number the logarithm of the longest repeated run.
A common line is one row per occurrence and its interval is pre-aggregated; no task ever
gathers an interval.

Defined results for odd input: null, empty and blank texts are returned as they are; blank
lines are skipped when lines are compared and deleted only inside a deleted run; equal rows
(same id and text) are one document and all keep the same result. Texts are read whole. All
other columns pass through, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.session import ensure_checkpoint_dir

BLANKS = " \t\n\x0b\f\r"
MIN_WORDS = 8


def repeats(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Line ranges that occur earlier in the corpus: ``(d, h, at, length)``.

    ``d`` and ``h`` are the document's id and text hash, ``at`` counts its lines that are
    not blank, and ``length`` is the longest power of two for which the range is a repeat.
    """
    ensure_checkpoint_dir(df.sparkSession)
    lines = F.filter(F.split(F.col(text), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    suffixes = df.select(
        F.col(doc_id).alias("d"), F.xxhash64(text).alias("h"), F.posexplode(lines).alias("at", "line")
    ).select("d", "h", "at", F.xxhash64("line").alias("rank"), F.hash("line").cast("long").alias("next"))
    length, found = 1, None
    while True:
        suffixes = _shared(suffixes).checkpoint()
        level = suffixes.where("repeats").select("d", "h", "at", F.lit(length).alias("length"))
        found = level if found is None else found.union(level)
        if suffixes.isEmpty():
            return found.groupBy("d", "h", "at").agg(F.max("length").alias("length"))
        ahead = Window.partitionBy("d", "h").orderBy("at").rangeBetween(length, length)
        suffixes = suffixes.select("d", "h", "at", "rank", F.min("rank").over(ahead).alias("next")).where(
            "next IS NOT NULL"
        )
        length *= 2


def _shared(suffixes: DataFrame) -> DataFrame:
    """The suffixes whose ``(rank, next)`` others share, with their new rank and whether they repeat one."""
    intervals = (
        suffixes.groupBy("rank", "next")
        .agg(F.count("*").alias("n"), F.min(F.struct("d", "h", "at")).alias("first"))
        .where("n > 1")
    )
    return suffixes.join(_positions(intervals), ["rank", "next"]).select(
        "d", "h", "at", F.col("position").alias("rank"), (F.struct("d", "h", "at") != F.col("first")).alias("repeats")
    )


def _positions(intervals: DataFrame) -> DataFrame:
    """Where each interval starts in the sorted order of all suffixes that still share a prefix."""
    ordered = (
        intervals.repartitionByRange("rank", "next")
        .sortWithinPartitions("rank", "next")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    starts, total = {}, 0
    for part, size in sorted(ordered.groupBy("part").agg(F.sum("n")).collect()):
        starts[part], total = total, total + size
    schema = StructType([*ordered.schema.fields, *StructType.fromDDL("position long").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = batch.column("n").to_numpy()
            ends = sizes.cumsum() + done
            position = ends - sizes + starts[batch.column("part")[0].as_py()]
            done = int(ends[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(position)], names=[*batch.schema.names, "position"])

    return ordered.mapInArrow(run, schema)


def runs(windows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs ``(start, end)`` from repeated ranges ``(at, length)``: overlapping ones are joined."""
    out: list[tuple[int, int]] = []
    for at, length in sorted(windows):
        if out and at < out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], at + length))
        else:
            out.append((at, at + length))
    return out


def delete_runs(text: str, windows: list[tuple[int, int]], min_words: int) -> tuple[str, int]:
    """``text`` without its repeated runs, and how many lines that took away."""
    lines = text.split("\n")
    filled = [n for n, line in enumerate(lines) if line.strip(BLANKS)]
    drop: set[int] = set()
    for start, end in runs(windows):
        first, last = filled[start], filled[end - 1]
        if sum(len(line.encode().split()) for line in lines[first : last + 1]) >= min_words:
            drop.update(range(first, last + 1))
    return "\n".join(line for n, line in enumerate(lines) if n not in drop), len(drop)


def remove_repeated_lines(
    df: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    removed: str = "removed_lines",
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """``df`` with repeated runs deleted from ``text`` and the number of deleted lines in ``removed``."""
    windows = repeats(df, doc_id, text).groupBy("d", "h").agg(
        F.collect_list(F.struct("at", "length")).alias("__windows")
    )
    df = df.drop(removed)
    schema = StructType([*df.schema.fields, *StructType.fromDDL(f"`{removed}` long").fields])
    rows = df.select(F.struct(*(F.col(f"`{name}`") for name in df.columns)).alias("row"))
    marked = rows.join(
        windows, F.col(f"row.`{doc_id}`").eqNullSafe(F.col("d")) & (F.xxhash64(f"row.`{text}`") == F.col("h")), "left"
    ).select("row.*", "__windows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = schema.names.index(text)
        for batch in batches:
            texts, counts = [], []
            for value, found in zip(batch.column(text), batch.column("__windows"), strict=True):
                value, found = value.as_py(), found.as_py()
                count = 0
                if found:
                    value, count = delete_runs(value, [(w["at"], w["length"]) for w in found], min_words)
                texts.append(value)
                counts.append(count)
            columns = [*batch.columns[:-1], pa.array(counts, pa.int64())]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return marked.mapInArrow(run, schema)
