"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton accepts every run of words that occurs in any item. A document's words are
streamed through it while the length of the longest run ending at each word is tracked. A
word is hit when it lies in a run that covers a whole window: ``window`` consecutive words
of an item, or all words of a shorter item. Documents whose hit words exceed the coverage
limit are contaminated; ``remove_spans`` cuts the hit stretches out of texts.

Benchmarks larger than ``BLOCK_WORDS`` words are split into blocks of whole items. The documents
are run against one block after the other and stored in between, so neither the driver nor a
task holds more than one block at a time.

Defined results for odd input: null, empty and wordless texts have no words and are clean;
items without words match nothing; repeated items count once per item id. Texts and items
are read whole. Only the named columns are used. Repeated rows each get their own result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.session import ensure_checkpoint_dir

WINDOW = 13
MIN_COVERAGE_PERCENT = 5
BLOCK_WORDS = 500_000

# Words are runs of ASCII letters, digits and any non-ASCII bytes, with A-Z lower-cased.
_NORMAL = bytes(
    code + 32 if 0x41 <= code <= 0x5A else code if code >= 0x80 or 0x30 <= code <= 0x39 or 0x61 <= code <= 0x7A else 32
    for code in range(256)
)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


class ItemAutomaton:
    """Suffix automaton over the words of many items, with the windows that end in each state."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.ids = sorted({item for item, _ in items}, key=str)
        numbers = {item: n for n, item in enumerate(self.ids)}
        for _, sequence in items:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self._mark(items, numbers)

    def _state(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.next.append(moves)
        self.link.append(link)
        return len(self.length) - 1

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            fits = self.length[known] == self.length[last] + 1
            self.link[new] = known if fits else self._split(last, word, known)
        return new

    def _split(self, last: int, word: bytes, known: int) -> int:
        """A state for the shorter runs of ``known``, which from here on behave differently."""
        short = self._state(self.length[last] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = short
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def _mark(self, items, numbers) -> None:
        """Note for each state which windows are suffixes of its runs: {window length: item numbers}."""
        own: list[dict[int, set[int]] | None] = [None] * len(self.length)
        for item, sequence in items:
            size = min(self.window, len(sequence))
            for _, state, matched in self._walk(sequence):
                if not size or matched < size:
                    continue
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                own[state] = own[state] or {}
                own[state].setdefault(size, set()).add(numbers[item])
        self.windows: list[list[tuple[int, frozenset[int]]]] = [[] for _ in own]
        for state in sorted(range(1, len(own)), key=self.length.__getitem__):
            marks = [(size, frozenset(found)) for size, found in (own[state] or {}).items()]
            self.windows[state] = self.windows[self.link[state]] + sorted(marks, key=lambda mark: mark[0])

    def _walk(self, sequence: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(position, state, matched length) wherever a word continues or starts a run."""
        state, matched, moves, root = 0, 0, self.next, self.next[0]
        for at, word in enumerate(sequence):
            target = moves[state].get(word)
            if target is None:
                if not state:
                    continue
                if word not in root:
                    state, matched = 0, 0
                    continue
                while target is None:
                    state = self.link[state]
                    target = moves[state].get(word)
                matched = self.length[state]
            state, matched = target, matched + 1
            yield at, state, matched

    def hits(self, sequence: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Hit stretches ``(start, end)`` in order, merged where they touch, and the items they come from."""
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        windows = self.windows
        for at, state, matched in self._walk(sequence):
            if not windows[state]:
                continue
            longest = 0
            for size, items in windows[state]:
                if size <= matched:
                    longest = size
                    found |= items
            if longest:
                start = at + 1 - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at + 1))
        return spans, found


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Items in blocks of at most ``BLOCK_WORDS`` words (or one item), read a partition at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col(item_id), F.col(text)).toLocalIterator():
        sequence = words(row[1])
        if block and size + len(sequence) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row[0], sequence))
        size += len(sequence)
    yield block


def find_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (word ranges, end exclusive) and ``items`` (ids as text, sorted)."""
    blocks = _blocks(benchmark, item_id, item_text)
    found = _find_block(docs.drop("n_words", "hits", "items"), next(blocks), text, window)
    for block in blocks:
        ensure_checkpoint_dir(docs.sparkSession)
        found = _find_block(found.checkpoint(), block, text, window, again=True)
    return found


def _find_block(docs: DataFrame, block: list, text: str, window: int, again: bool = False) -> DataFrame:
    """``find_hits`` for one block of items; ``again`` adds to what blocks before it have found."""
    shared = docs.sparkSession.sparkContext.broadcast(block)
    names = docs.columns[:-3] if again else docs.columns
    added = "n_words long, hits array<struct<start:int,end:int>>, items array<string>"
    schema = StructType([*docs.schema.fields[: len(names)], *StructType.fromDDL(added).fields])
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ItemAutomaton(shared.value, window)
        for batch in batches:
            counts, hits, items = [], [], []
            for row, value in enumerate(batch.column(text)):
                sequence = words(value.as_py())
                spans, numbers = automaton.hits(sequence)
                found = {str(automaton.ids[n]) for n in numbers}
                if again:
                    spans += [(hit["start"], hit["end"]) for hit in batch.column("hits")[row].as_py()]
                    found.update(batch.column("items")[row].as_py())
                counts.append(len(sequence))
                hits.append([{"start": a, "end": b} for a, b in merge(spans)])
                items.append(sorted(found))
            columns = [pa.array(counts, pa.int64()), pa.array(hits, spans_type), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], *columns], names=[*names, "n_words", "hits", "items"])

    return docs.mapInArrow(run, schema)


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges, joined where they overlap or touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def n_hit() -> Column:
    """Hit words of a document, from its ``hits``."""
    return F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + (hit.end - hit.start))


def contaminated() -> Column:
    """Whether hit words make up the coverage limit or more."""
    return (n_hit() > 0) & (100 * n_hit() >= MIN_COVERAGE_PERCENT * F.col("n_words"))


def remove_spans(found: DataFrame, text: str = "text") -> DataFrame:
    """The result of ``find_hits`` with the hit stretches of contaminated documents cut from their texts."""
    schema = found.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = found.columns.index(text)
        for batch in batches:
            cut = [
                cut_words(value.as_py(), [(hit["start"], hit["end"]) for hit in hits.as_py()])
                for value, hits in zip(batch.column(text), batch.column("hits"), strict=True)
            ]
            yield batch.set_column(at, text, pa.array(cut, pa.string()))

    dirty = found.where(contaminated()).mapInArrow(run, schema)
    return found.where(~contaminated()).unionByName(dirty)


def cut_words(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` without the words in ``spans`` and what stands between them."""
    if not text or not spans:
        return text
    data = text.encode()
    normal, ends, starts, at = data.translate(_NORMAL), [], [], 0
    for word in normal.split():
        at = normal.index(word, at)
        starts.append(at)
        at += len(word)
        ends.append(at)
    kept, done = [], 0
    for start, end in spans:
        kept.append(data[done : starts[start]])
        done = ends[end - 1]
    return b"".join([*kept, data[done:]]).decode()
