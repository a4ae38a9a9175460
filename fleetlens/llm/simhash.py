"""Near-duplicate documents by SimHash, found through deletion variants of the fingerprint.

A document's fingerprint has a bit set where more than half of its shingle hashes have it
set; similar documents differ in few bits. To find all pairs within ``distance`` bits
(3 at most), the 64 bits are cut into two halves: one half then differs in one bit at most. Each
distinct fingerprint is filed under 64 variants, one per bit, in which that bit of its half
is masked. Fingerprints that agree in a variant meet in one bucket, where their full
distance is checked. A bucket yields links that connect it, not all of its pairs.

Equal fingerprints are merged before the search, so a group of copies of any size costs one
fingerprint. Buckets arrive sorted and are read one at a time.

Defined results for odd input: null, empty and blank texts have fingerprint zero and form
one group with each other; texts with fewer words than a shingle are one shingle. Texts are
read whole. Only the two named columns are used. Repeated rows each get their own result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.session import ensure_checkpoint_dir

SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats counted."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxh64_intdigest(joined, SEED)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate(([0], ends[:-shingle])).tolist()
    ends = (ends[shingle - 1 :] - 1).tolist()
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        spans = zip(starts[at : at + HASHES_AT_ONCE], ends[at : at + HASHES_AT_ONCE], strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``(doc_id, bits)``: each document's fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(value.as_py(), shingle) for value in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    rows = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long")


def links(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints in ``distinct(bits)`` within ``distance`` bits."""
    if not 0 <= distance <= 3:
        raise ValueError("two halves with one masked bit cover distances up to 3")
    half = "IF(p < 32, shiftrightunsigned(bits, 32), bits & 4294967295L)"
    filed = distinct.select("bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("p")).select(
        F.expr(f"shiftleft(CAST(p AS BIGINT), 32) | ({half} & ~shiftleft(1L, p % 32))").alias("bucket"), "bits"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _buckets(batches):
            a, b = connect(members, distance)
            if len(a):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"]
                )

    return filed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "a long, b long").distinct()


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The fingerprints of each bucket with two or more, from rows sorted by bucket."""
    held_bucket, held = None, []
    for batch in batches:
        bucket = batch.column(0).to_numpy(zero_copy_only=False)
        bits = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
        cuts = np.flatnonzero(bucket[1:] != bucket[:-1]) + 1
        first = cuts[0] if len(cuts) else len(bucket)
        if held and bucket[0] != held_bucket:
            yield from _several(held)
            held = []
        held.append(bits[:first])
        held_bucket = bucket[0]
        if not len(cuts):
            continue
        yield from _several(held)
        ends = np.append(cuts[1:], len(bucket))
        for start, end in zip(cuts[:-1], ends[:-1], strict=True):
            if end - start > 1:
                yield bits[start:end]
        held, held_bucket = [bits[cuts[-1] :]], bucket[-1]
    yield from _several(held)


def _several(parts: list[np.ndarray]) -> Iterator[np.ndarray]:
    if sum(map(len, parts)) > 1:
        yield np.concatenate(parts)


def connect(members: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the graph that links members within ``distance`` bits.

    Members are visited breadth first; each visit compares one member with those not
    reached yet, so memory stays in proportion to the bucket.
    """
    left, a, b = np.unique(members), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            member = queue.pop()
            near = np.bitwise_count(left ^ member) <= distance
            if near.any():
                found = left[near]
                a.append(np.full(len(found), member))
                b.append(found)
                queue.extend(found)
                left = left[~near]
    empty = np.empty(0, np.uint64)
    return (np.concatenate(a), np.concatenate(b)) if a else (empty, empty)


def near_duplicates(
    df: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row.

    ``component_id`` is the smallest id among the documents that can be reached over links
    of at most ``distance`` differing bits, the document itself included.
    """
    ensure_checkpoint_dir(df.sparkSession)
    docs = fingerprints(df, doc_id, text, shingle).checkpoint()
    distinct = docs.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(distinct.select("bits"), distance))
    grouped = distinct.join(roots, distinct.bits == roots.node, "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = grouped.join(smallest, "root").select("bits", "component_id")
    return docs.join(members, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
