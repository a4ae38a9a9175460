"""Byte-level BPE as a pair of lazily built finite-state transducers.

Encoding. Merge rules decide which tokens may stand side by side: two tokens may, if no
merge across their border would have come first. ``MergeTransducer`` compiles the rules into
a transducer whose states are tokens, with an arc to every token that may follow. Exactly
one path spells a given piece of text. Arcs are worked out when a text needs them, from what
each token is known to have at its edges. Among several arcs the longest token is taken first and held back until the
bytes after it fit too; that lookahead is bounded by the longest token, and then the token
is final.

Decoding. Tokens may end inside a character, so ids are decoded as a stream: an incremental
UTF-8 state machine keeps the unfinished sequence (three bytes at most) between tokens.

Defined results for odd input: a null or empty text has no tokens and decodes to the empty
text; special-token strings are ordinary text; bytes that are not valid UTF-8 decode to
U+FFFD. Texts of any length are encoded whole. Other columns pass through ``encode`` and
``decode`` unless they carry the name of the output column, which is replaced.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fleetlens.llm.batches import smaller

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bounds on what a Python worker keeps. A full table loses its older half, or all arcs, and is
# filled again as needed; results do not change.
MAX_KNOWN = 200_000
MAX_ARCS = 300_000

# Rows handled at a time within an Arrow batch.
ROWS = 500


def load_ranks(lines: list[str]) -> dict[bytes, int]:
    """Token bytes to id, from the lines of a ``.tiktoken`` file (base64 token, blank, rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeTransducer:
    """Encodes one pre-split piece of text at a time."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # The lowest rank of a longer token that starts, or ends, with these bytes.
        self.starts: dict[bytes, int] = {}
        self.ends: dict[bytes, int] = {}
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            for cut in range(1, len(token)):
                self.starts.setdefault(token[:cut], rank)
                self.ends.setdefault(token[cut:], rank)
        self.edges: tuple[dict, dict] = ({}, {})
        # Arcs worked out so far, by state and next token.
        self.arcs: dict[int, bool] = {}
        self.size = len(ranks)

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge made ``token`` (None for a single byte)."""
        parts, own = [token[i : i + 1] for i in range(len(token))], self.ranks[token]
        while len(parts) > 2:
            _, at = min((self.ranks.get(parts[i] + parts[i + 1], own), i) for i in range(len(parts) - 1))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def _edge(self, token: int, right: bool) -> list[tuple[bytes, float]]:
        """What stood at one edge of a token while it was merged: bytes and the rank that used them up.

        Bytes that no token could have taken across the border in time are left out.
        """
        found, part, used = [], self.tokens[token], float("inf")
        while part is not None:
            if (self.starts if right else self.ends).get(part, float("inf")) <= used:
                found.append((part, used))
            halves = self._halves(part)
            part, used = halves and halves[right], self.ranks[part]
        self.edges[right][token] = found
        return found

    def _arc(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``. Merges happen by rank, equal ones from the left."""
        before, after = self.edges[1].get(left), self.edges[0].get(right)
        before = self._edge(left, True) if before is None else before
        after = self._edge(right, False) if after is None else after
        ranks = self.ranks
        fits = not any(ranks.get(a + b, used_a) < used_a and ranks[a + b] <= used_b for a, used_a in before for b, used_b in after)
        if len(self.arcs) >= MAX_ARCS:
            self.arcs.clear()
        self.arcs[left * self.size + right] = fits
        return fits

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of ``piece``. A piece that is itself a token stays whole."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        ranks, starts, arcs, states = self.ranks, self.starts, self.arcs, self.size
        path: list[int] = []
        borders = [0]
        dead: set[int] = set()  # borders from which no path leads to the end
        start, end = 0, 0
        size = len(piece)
        while start < size:
            if not end:  # the longest token from here
                end = start + 1
                while end < size and piece[start : end + 1] in starts:
                    end += 1
                end = min(end + 1, size)
            state = path[-1] * states if path else -1
            while end > start:
                token = ranks.get(piece[start:end])
                if token is not None and end not in dead:
                    if state < 0:
                        break
                    fits = arcs.get(state + token)
                    if fits or fits is None and self._arc(path[-1], token):
                        break
                end -= 1
            if end > start:
                path.append(token)
                borders.append(end)
                start, end = end, 0
            else:  # nothing fits after the last token: try a shorter one in its place
                dead.add(start)
                path.pop()
                borders.pop()
                end = start - 1
                start = borders[-1]
        return path


class Encoder:
    """Texts to token ids, with the results of recent words remembered.

    Between two visible characters a single blank always starts a new piece, so texts are
    cut there first and whole words with their punctuation are looked up. ``words`` and
    ``pieces`` hold ids as packed 32-bit integers, which join into columns without copies.
    """

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.transducer = MergeTransducer(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _pieces(self, text: str) -> bytes:
        """Ids of a text cut by the split pattern."""
        out = []
        for piece in self.split(text):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = array("i", self.transducer.encode(piece.encode())).tobytes()
                _remember(self.pieces, piece, ids)
            out.append(ids)
        return b"".join(out)

    def _word(self, word: str) -> bytes:
        """Ids of a blank and a word. Letters alone are one piece, and so is a mark after them."""
        ids = self.words.get(word)
        if ids is None:
            if word.isalpha():
                ids = array("i", self.transducer.encode(b" " + word.encode())).tobytes()
            elif word[-1] in ".,;:!?" and word[:-1].isalpha():
                ids = self._word(word[:-1]) + self._pieces(word[-1])
            else:
                ids = self._pieces(" " + word)
            _remember(self.words, word, ids)
        return ids

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        # Longer or other white space may join across a blank.
        if not words or not first or first[-1].isspace():
            return self._pieces(text)
        known = list(map(self.words.get, words))
        if None in known:
            for n, word in enumerate(words):
                if known[n] is None:
                    if not word or word[0].isspace() or word[-1].isspace():
                        return self._pieces(text)
                    known[n] = self._word(word)
        return self._pieces(first) + b"".join(known)


def _remember(table: dict[str, bytes], text: str, ids: bytes) -> None:
    if len(text) < 40:
        if len(table) >= MAX_KNOWN:
            for old in list(islice(table, MAX_KNOWN // 2)):
                del table[old]
        table[text] = ids


def decode_stream(tokens: list[bytes], chunks: Iterable[Iterable[int]]) -> Iterator[str]:
    """The text of each chunk of ids as far as its characters are complete, then the rest."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for ids in chunks:
        yield machine.decode(b"".join(map(tokens.__getitem__, ids)))
    yield machine.decode(b"", True)


class Vocabulary:
    """What the tasks share: the ranks, and per Python worker one encoder."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.ranks)

    @cached_property
    def tokens(self) -> list[bytes]:
        return sorted(self.ranks, key=self.ranks.__getitem__)


def _vocabulary(df: DataFrame, path: str):
    """The vocabulary, read by Spark and broadcast; its size is that of the file (about 1 MB)."""
    lines = [row.value for row in df.sparkSession.read.text(path).collect()]
    return df.sparkSession.sparkContext.broadcast(Vocabulary(load_ranks(lines)))


def encode(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the array column ``ids``: the tokens of ``text``.

    ``vocabulary`` is the path of a ``.tiktoken`` rank file that Spark can read.
    """
    shared = _vocabulary(df, vocabulary)
    df = df.drop(ids)
    schema = StructType([*df.schema.fields, *StructType.fromDDL(f"`{ids}` array<int>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder
        for batch in smaller(batches, ROWS):
            packed = [encoder.encode(value.as_py() or "") for value in batch.column(text)]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            flat = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
            column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, ids])

    return df.mapInArrow(run, schema)


def decode(df: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``df`` with the column ``text``: what the tokens in ``ids`` spell (null ids: the empty text)."""
    shared = _vocabulary(df, vocabulary)
    df = df.drop(text)
    schema = StructType([*df.schema.fields, *StructType.fromDDL(f"`{text}` string").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value.tokens
        for batch in smaller(batches, ROWS):
            column = batch.column(ids)
            flat, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist()
            found = ["".join(decode_stream(tokens, [flat[a:b].tolist()])) for a, b in pairwise(ends)]
            texts = pa.array(found, pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=[*batch.schema.names, text])

    return df.mapInArrow(run, schema)
