"""Fuzzy repeated passages, found by chaining shared word k-mers.

Copies of a whole text are found by its hash: the document with the smallest id stands for them,
and only that one takes part in what follows.

1. Seeds. All word k-mers of a text are seeds. A passage of ``MIN_WORDS`` words with
   ``MIN_SIMILARITY`` equal ones shares at least seven with its copy. Most seeds occur in one
   document only and are left out of what follows. Wherever two of the others stand ``SPREAD``
   words apart, the pair is a seed as well.
2. Matches. Each seed is matched with the first document that has it, and a pair also with the
   one before in order of ids, so a passage that thousands of documents share gives a few matches
   per occurrence. Pairs lead to documents that have a passage whole where others have its parts.
3. Chains. Matches with the same earlier document are joined to chains that rise in both
   texts. Distance costs; the best predecessor comes from a Fenwick tree of maxima.
4. Alignment. Words between and around the matches of a chain are aligned. Every stretch of at
   least ``MIN_WORDS`` words with ``MIN_SIMILARITY`` equal words is a repeat of its own,
   whatever stands between two of them. Repeats are deleted from the later document.

Defined results for odd input: null, empty and short texts have no passages and are returned
as they are; a passage repeated within one document only is left alone; equal document ids
count as one document; documents without an id are returned as they are and no passage is
traced to them. Texts are read whole. Only the named columns are used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.batches import smaller
from fleetlens.session import ensure_checkpoint_dir

K = 4
SPREAD = 30
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
SEED_GAIN = 5.0
GAP_COST = 0.04  # per word skipped in either text
REACH = 60  # words around a chain that alignment may add
DRIFT = 16  # words that may be added or left out between two matches that support each other
MIN_MATCHES = 7  # the shortest passages share as many seeds, wherever their words are changed
CHARS_PER_BIN = 16_000_000  # in small bins a text has few seeds each, and its id is stored anew in every one
BINS_OF_MATCHES = 4  # for each bin of seeds; matches take more memory
TEXTS_SEEDED, TEXTS_ALIGNED = 2_000, 500  # texts handled at a time
FACTOR = np.uint64(0x9E3779B97F4A7C15)
WORD = re.compile(rb"[^ \t-\r]+")


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def _pack(text: bytes | pa.Buffer) -> bytes:
    return pa.compress(text, codec="zstd", asbytes=True)


def _unpacked(packed: bytes | None) -> bytes | None:
    return None if packed is None else pa.input_stream(pa.py_buffer(packed), compression="zstd").read()


def _packed(docs: DataFrame) -> DataFrame:
    """Documents with compressed texts, which are shuffled and read several times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches, TEXTS_ALIGNED):
            packed = [_pack(value.as_buffer()) if value.is_valid else None for value in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], names=["doc_id", "text"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text binary")


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def seeds(hashes: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``K`` words in a sequence of word hashes, in order."""
    grams = np.zeros(max(0, len(hashes) - K + 1), np.uint64)
    for n in range(K):
        grams = grams * FACTOR + hashes[n : n + len(grams)]
    return _mixed(grams)


def halves(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit places as low and high 16 bits. The high ones are nearly all 0 or -1, so they compress well."""
    return places.astype(np.int16), (places >> 16).astype(np.int16)


def joined(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return high.astype(np.int32) << 16 | low.view(np.uint16)


def chains(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Chains of ``(position, earlier position)`` that rise in both, best first; each match is in one."""
    matches = sorted(matches)
    ranks = {b: n + 1 for n, b in enumerate(sorted({b for _, b in matches}))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ranks) + 1)
    scores, before, waiting = [], [], []
    for i, (a, b) in enumerate(matches):
        while waiting and matches[waiting[0]][0] < a:  # equal positions don't follow each other
            j = waiting.pop(0)
            entry, at = (scores[j] + GAP_COST * sum(matches[j]), j), ranks[matches[j][1]]
            while at < len(tree):
                tree[at] = max(tree[at], entry)
                at += at & -at
        best, at = (0.0, -1), ranks[b] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (a + b)
        joined = best[1] >= 0 and gain > 0
        scores.append(SEED_GAIN + (gain if joined else 0.0))
        before.append(best[1] if joined else -1)
        waiting.append(i)
    out, used = [], set()
    for i in sorted(range(len(matches)), key=lambda n: -scores[n]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(matches[i])
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def common_words(left: list[bytes], right: list[bytes]) -> list[int]:
    """Places in ``left`` of a longest common subsequence; the table's rows are kept as bits."""
    places: dict[bytes, int] = {}
    for n, word in enumerate(right):
        places[word] = places.get(word, 0) | 1 << n
    full = (1 << len(right)) - 1
    rows, bits = [], full
    for word in left:
        if same := bits & places.get(word, 0):
            bits = ((bits + same) | (bits - same)) & full
        rows.append(bits)
    out, a, b = [], len(left), len(right)
    while a and b:
        if rows[a - 1] >> (b - 1) & 1:
            b -= 1
        else:
            a -= 1
            if not a or rows[a - 1] >> (b - 1) & 1:
                out.append(a)
                b -= 1
    return out[::-1]


def stretches(equal: np.ndarray) -> list[tuple[int, int, float]]:
    """Start, end and similarity of the long stretches in which enough words are equal, longest first."""
    out, left = [], [(0, len(equal))]
    while left:
        low, high = left.pop()
        if high - low < MIN_WORDS:
            continue
        part = equal[low:high]
        # The sum over a stretch is not negative if it is similar enough.
        sums = np.concatenate(([0], np.cumsum(np.where(part, 1 - MIN_SIMILARITY, -MIN_SIMILARITY)))) + 0.0
        highest = np.maximum.accumulate(sums[::-1])  # of what follows, from the end
        ends = len(part) - np.searchsorted(highest, sums - 1e-6)
        start = int(np.argmax(ends - np.arange(len(ends))))
        end = int(ends[start])
        if end - start < MIN_WORDS:
            continue
        # Ends in which most words differ don't belong to the passage.
        sums = np.concatenate(([0], np.cumsum(np.where(part, 1, -1))))
        end = start + MIN_WORDS + int(np.argmax(sums[start + MIN_WORDS : end + 1]))
        starts = sums[start : end - MIN_WORDS + 1]
        start += len(starts) - 1 - int(np.argmin(starts[::-1]))
        out.append((low + start, low + end, float(part[start:end].mean())))
        left += [(low, low + start), (low + end, high)]
    return out


def align(text: list[bytes], source: list[bytes], chain: list[tuple[int, int]]) -> list[tuple[int, int, float]]:
    """Start, end and similarity of the passages a chain stands for."""
    first = end = max(0, chain[0][0] - REACH)
    source_end = max(0, chain[0][1] - REACH)
    last = min(len(text), chain[-1][0] + K + REACH)
    # Where too few words occur in the source at all, in any order, no alignment is needed.
    known = set(source[source_end : chain[-1][1] + K + REACH])
    if not stretches(np.fromiter((word in known for word in text[first:last]), bool, last - first)):
        return []
    equal = np.zeros(last - first, bool)

    def fill(a: int, b: int) -> None:
        if a > end and b > source_end:
            equal[[end - first + n for n in common_words(text[end:a], source[source_end:b])]] = True

    for a, b in chain:
        if a >= end and b >= source_end:
            fill(a, b)
        elif a - end != b - source_end:  # overlaps the match before in one text only
            continue
        equal[max(a, end) - first : a + K - first] = True
        end, source_end = a + K, b + K
    fill(last, min(len(source), chain[-1][1] + K + REACH))
    return [(first + a, first + b, similarity) for a, b, similarity in stretches(equal)]


def _copies(docs: DataFrame) -> DataFrame:
    """``(copy, copy_of)``: documents with the text of an earlier one, and the first that has it."""
    rows = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("key")).distinct()
    first = rows.groupBy("key").agg(F.min("doc_id").alias("copy_of"))
    copies = rows.join(first, "key").where("doc_id != copy_of")
    return copies.groupBy(F.col("doc_id").alias("copy")).agg(F.min("copy_of").alias("copy_of"))


def fresh(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    out = np.zeros(len(columns[0]), bool)
    out[:1] = True
    for column in columns:
        out[1:] |= column[1:] != column[:-1]
    return out


def _codes(ids: pa.Array) -> np.ndarray:
    """Hashes of document ids of any type."""
    if pa.types.is_integer(ids.type):
        return _mixed(ids.to_numpy().astype(np.uint64))
    from xxhash import xxh64_intdigest

    return np.fromiter((xxh64_intdigest(str(value)) for value in ids.to_pylist()), np.uint64, len(ids))


def _dealt(target: np.ndarray, bins: int, columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    """A row for each bin, with the values dealt to it as lists."""
    order = np.argsort(target.astype(np.min_scalar_type(bins)), kind="stable")
    ends = pa.array(np.searchsorted(target[order], np.arange(bins + 1, dtype=target.dtype)).astype(np.int32))
    values = (column if isinstance(column, pa.Array) else pa.array(column) for column in columns.values())
    lists = [pa.ListArray.from_arrays(ends, column.take(pa.array(order))) for column in values]
    return pa.RecordBatch.from_arrays([pa.array(np.arange(bins, dtype=np.int32)), *lists], names=["bin", *columns])


def _seeds_dealt(ids: pa.Array, owners: np.ndarray, keys: np.ndarray, places: np.ndarray, bins: int) -> pa.RecordBatch:
    low, high = halves(places)
    seed = (keys >> np.uint64(2)).astype(np.uint32).view(np.int32)
    columns = {"doc_id": ids.take(pa.array(owners)), "seed": seed, "low": low, "high": high}
    return _dealt((keys >> np.uint64(34)) % np.uint64(bins), bins, columns)


def _lists(table: pa.Table, names: str) -> list[pa.Array]:
    return [table.column(name).combine_chunks().flatten() for name in names.split()]


def _matched(seeded: DataFrame, bins: int, pairs: bool) -> DataFrame:
    """Occurrences of the seeds that several documents have, each with a place in an earlier document.

    Seeds come in bins by hash; matches leave in ``bins`` by document, many to a row. Single seeds are
    also given for the first document that has them, as matches with itself.
    """
    kind = seeded.schema["doc_id"].dataType.elementType.simpleString()

    def match(table: pa.Table) -> pa.Table:
        ids, keys, low, high = _lists(table, "doc_id seed low high")
        keys, at = keys.to_numpy().view(np.uint32), joined(low.to_numpy(), high.to_numpy())
        # Most seeds occur once; they are left out before the costly sort.
        numbered = np.sort(keys.astype(np.uint64) << np.uint64(32) | np.arange(len(keys), dtype=np.uint64))
        new = fresh(numbered >> np.uint64(32))
        repeated = (numbered[~(new & np.append(new[1:], True))] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        coded, keys, at = ids.take(pa.array(repeated)).dictionary_encode(), keys[repeated], at[repeated]
        by_id = pc.sort_indices(coded.dictionary).to_numpy()
        rank = np.empty(len(by_id), np.int32)
        rank[by_id] = np.arange(len(by_id), dtype=np.int32)
        owner = rank[coded.indices.to_numpy()]
        order = np.lexsort((at, owner, keys))
        owner, keys, at = owner[order], keys[order], at[order]
        new, index = fresh(keys), np.arange(len(keys), dtype=np.int32)
        first = np.maximum.accumulate(np.where(new, index, np.int32(0)))
        starts = index[fresh(keys, owner)]
        counts = np.diff(starts, append=np.int32(len(keys)))  # occurrences in one document
        own, count = np.repeat(starts, counts), np.repeat(counts, counts)
        later = own > first
        if pairs:
            before = own[np.maximum(own - 1, 0)]
            again = later & (before > first)
            here, there = np.concatenate((index[later], index[again])), np.concatenate((first[later], before[again]))
        else:
            shared = np.logical_or.reduceat(later, index[new]) if len(later) else later
            here = index[shared[np.cumsum(new, dtype=np.int32) - 1]]
            there = first[here]
        # Where one word fills a stretch, its seed's occurrences also match one after the other.
        nth = (here - own[here]) % count[there]
        here, there = np.concatenate((here, here[nth > 0])), np.concatenate((there, (there + nth)[nth > 0]))
        names = coded.dictionary.take(pa.array(by_id))
        columns = {"doc_id": names.take(pa.array(owner[here])), "source": names.take(pa.array(owner[there]))}
        columns |= zip(("low", "high", "source_low", "source_high"), (*halves(at[here]), *halves(at[there])), strict=True)
        return pa.Table.from_batches([_dealt((_codes(names) % np.uint64(bins))[owner[here]], bins, columns)])

    places = ", ".join(f"{name} array<short>" for name in ("low", "high", "source_low", "source_high"))
    return seeded.groupBy("bin").applyInArrow(match, f"bin int, doc_id array<{kind}>, source array<{kind}>, {places}")


def _places(table: pa.Table) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """Documents, sources and the places in both, of matches in a bin."""
    ids, sources, *parts = _lists(table, "doc_id source low high source_low source_high")
    low, high, source_low, source_high = (part.to_numpy() for part in parts)
    return ids, sources, joined(low, high), joined(source_low, source_high)


def _chained(marked: DataFrame, bins: int) -> DataFrame:
    """``(doc_id, source, at, source_at)`` for every chain of at least ``MIN_MATCHES`` matches."""
    kind = marked.schema["doc_id"].dataType.simpleString()
    seeded = f"bin int, doc_id array<{kind}>, seed array<int>, low array<short>, high array<short>"

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in smaller(batches, TEXTS_SEEDED):
            # Left out here, not by a filter, so that all stages read the same exchange of texts.
            batch = batch.filter(pc.is_null(batch.column("copy_of")))
            if not batch.num_rows:
                continue
            found = []
            for value in batch.column("text"):
                sequence = words(_unpacked(value.as_py()))
                found.append(seeds(np.fromiter(map(xxh64_intdigest, sequence), np.uint64, len(sequence))))
            places = np.concatenate([np.arange(len(keys), dtype=np.int32) for keys in found])
            owners = np.repeat(np.arange(len(found)), [len(keys) for keys in found])
            yield _seeds_dealt(batch.column("doc_id"), owners, np.concatenate(found), places, bins)

    def pair(table: pa.Table) -> pa.Table:
        ids, sources, at, source_at = _places(table)
        # The first place of a seed stands for it.
        keys = _mixed(_codes(sources) * FACTOR + source_at.astype(np.uint64))
        coded = ids.dictionary_encode()
        spots = coded.indices.to_numpy().astype(np.int64) << 32 | at
        order = np.lexsort((source_at, spots))
        order = order[fresh(spots[order])]
        spots, keys = spots[order], keys[order]
        ahead = np.searchsorted(spots, spots + SPREAD)
        left = np.flatnonzero(np.append(spots, -1)[ahead] == spots + SPREAD)
        both = _mixed(keys[left] * FACTOR + keys[ahead[left]])
        return pa.Table.from_batches([_seeds_dealt(coded.dictionary, spots[left] >> 32, both, at[order[left]], bins)])

    def chain(single: pa.Table, paired: pa.Table) -> pa.Table:
        ids, sources, a, b = _places(single)
        more_ids, more_sources, more_a, more_b = _places(paired)
        ids, sources = (pa.concat_arrays([x, y, y]) for x, y in ((ids, more_ids), (sources, more_sources)))
        a, b = (np.concatenate((x, y, y + SPREAD)).astype(np.int64) for x, y in ((a, more_a), (b, more_b)))
        coded = pa.concat_arrays([ids, sources]).dictionary_encode()
        owner, source = np.split(coded.indices.to_numpy(), 2)
        order = np.lexsort((a, b - a, source, owner))
        order = order[fresh(owner[order], source[order], a[order], b[order]) & (owner != source)[order]]
        # Matches that no other one supports are left out before the costly part.
        near = ~fresh(owner[order], source[order])
        near[1:] &= np.diff((b - a)[order]) <= DRIFT
        order = order[near | np.append(near[1:], False)]
        # Of matches at successive words, these cover the same words as all.
        index = np.arange(len(order))
        new = fresh(owner[order], source[order], (b - a)[order], a[order] - index)
        run = index - np.maximum.accumulate(np.where(new, index, 0))
        order = order[(run < MIN_MATCHES) | (run % K == 0) | np.append(new[1:], True)]
        # Too few matches with one document make no chain.
        sizes = np.diff(np.flatnonzero(fresh(owner[order], source[order])), append=len(order))
        order = order[np.repeat(sizes >= MIN_MATCHES, sizes)]
        owners, sources, found = [], [], ([], [])
        for group in np.split(order, np.flatnonzero(fresh(owner[order], source[order]))[1:]) if len(order) else []:
            for matches in chains(list(zip(a[group].tolist(), b[group].tolist(), strict=True))):
                if len(matches) >= MIN_MATCHES:
                    owners.append(owner[group[0]])
                    sources.append(source[group[0]])
                    for places, side in zip(found, zip(*matches, strict=True), strict=True):
                        places.append(side)
        names = (coded.dictionary.take(pa.array(codes, pa.int64())) for codes in (owners, sources))
        places = (pa.array(side, pa.list_(pa.int32())) for side in found)
        return pa.table([*names, *places], names=["doc_id", "source", "at", "source_at"])

    single = _matched(marked.mapInArrow(seed, seeded), BINS_OF_MATCHES * bins, pairs=False)
    paired = _matched(single.groupBy("bin").applyInArrow(pair, seeded), BINS_OF_MATCHES * bins, pairs=True)
    result = f"doc_id {kind}, source {kind}, at array<int>, source_at array<int>"
    return single.groupBy("bin").cogroup(paired.groupBy("bin")).applyInArrow(chain, result)


def _with_sources(chained: DataFrame, docs: DataFrame) -> DataFrame:
    """Each document's chains, with the part of the source text that alignment may need.

    The texts are joined by the same column as in ``repeated_passages``, so Spark shuffles them
    once for both joins.
    """
    joined = (
        chained.withColumnRenamed("doc_id", "later")
        .join(docs, F.col("source") == F.col("doc_id"))
        .select(F.col("later").alias("doc_id"), "source", "at", "source_at", F.col("text").alias("source_text"))
    )

    names = ["doc_id", "source", "at", "source_at"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches, TEXTS_ALIGNED):
            parts, offsets = [], []
            for value, places in zip(batch.column("source_text"), batch.column("source_at").to_pylist(), strict=True):
                offset = max(0, places[0] - REACH)
                part = words(_unpacked(value.as_py()))[offset : places[-1] + K + REACH]
                parts.append(_pack(b" ".join(part)))
                offsets.append(offset)
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(parts, pa.binary()), pa.array(offsets, pa.int32())],
                names=[*names, "part", "offset"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = joined.mapInArrow(
        run, f"doc_id {kind}, source {kind}, at array<int>, source_at array<int>, part binary, offset int"
    )
    return parts.groupBy("doc_id").agg(F.collect_list(F.struct("source", "at", "source_at", "part", "offset")).alias("found"))


def repeated_passages(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, passages, text)`` for every document.

    ``passages`` holds word ranges (end exclusive), the earlier document each repeats and
    their similarity; ``text`` is what is left without them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    docs = df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Bins have about the same size for any corpus.
    bins = 16 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // CHARS_PER_BIN
    # All that follows is keyed by ``doc_id``, so no part of it is shuffled again for the last join.
    named, nameless = docs.where("doc_id IS NOT NULL"), docs.where("doc_id IS NULL")
    # Stated again for the packed texts, so that all three joins ask for the same exchange of them.
    packed = _packed(named).where("doc_id IS NOT NULL")
    marked = packed.join(_copies(named), F.col("doc_id") == F.col("copy"), "left").select("doc_id", "text", "copy_of")
    chained = _with_sources(_chained(marked, bins), packed)
    names = ["start", "end", "source", "similarity"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches, TEXTS_ALIGNED):
            spans_type = pa.list_(
                pa.struct(list(zip(names, (pa.int32(), pa.int32(), batch.column("doc_id").type, pa.float64()), strict=True)))
            )
            counts, passages, left = [], [], []
            for value, copied, found in zip(*(batch.column(name) for name in ("text", "copy_of", "found")), strict=True):
                value, copied, found = _unpacked(value.as_py()), copied.as_py(), found.as_py() or []
                sequence = words(value)
                spans = [(0, len(sequence), copied, 1.0)] if copied is not None and len(sequence) >= MIN_WORDS else []
                for entry in found:
                    chain = [(a, b - entry["offset"]) for a, b in zip(entry["at"], entry["source_at"], strict=True)]
                    for start, end, similarity in align(sequence, _unpacked(entry["part"]).split(), chain):
                        spans.append((start, end, entry["source"], similarity))
                spans = outermost(spans)
                counts.append(len(sequence))
                passages.append([dict(zip(names, span, strict=True)) for span in spans])
                left.append(without(value, [span[:2] for span in spans]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(passages, spans_type), pa.array(left, pa.string())],
                names=["doc_id", "n_words", "passages", "text"],
            )

    span = f"struct<start:int,end:int,source:{kind},similarity:double>"
    chained = chained.withColumnRenamed("doc_id", "later")
    result = f"doc_id {kind}, n_words long, passages array<{span}>, text string"
    searched = marked.join(chained, F.col("doc_id") == F.col("later"), "left").mapInArrow(run, result)
    absent = {name: F.lit(None).cast(table.schema[name].dataType) for name, table in (("copy_of", marked), ("found", chained))}
    unsearched = _packed(nameless).withColumns(absent)
    return searched.union(unsearched.mapInArrow(run, result))


def outermost(spans: list[tuple]) -> list[tuple]:
    """The spans that lie in no other one, in order; of equal ones that with the smallest source."""
    out = []
    for span in sorted(spans, key=lambda span: (span[0], -span[1], span[2])):
        if not out or span[1] > out[-1][1]:
            out.append(span)
    return out


def without(text: bytes | None, spans: list[tuple[int, int]]) -> bytes | None:
    """``text`` without the words in ``spans`` (sorted) and the white space after them."""
    if not text or not spans:
        return text
    starts = [match.start() for match in WORD.finditer(text)] + [len(text)]
    kept, done = [], 0
    for start, end in spans:
        kept.append(text[done : max(done, starts[start])])
        done = max(done, starts[end])
    return b"".join([*kept, text[done:]])
