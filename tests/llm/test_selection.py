"""Repeated strings, importance resampling and ranked search against brute force. All texts are made up."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import ranked_search, resampling, suffix_dedup
from fleetlens.llm.decontamination import words

LETTERS = "abcdefgh é漢\n"
ODD = [(90, None), (91, ""), (92, " \n\t "), (93, "w1"), (93, "w1"), (None, "w1 w2 w3")]


def noise(seed: int, size: int) -> str:
    return "".join(random.Random(seed).choices(LETTERS, k=size))


def prose(seed: int, size: int) -> str:
    chosen = random.Random(seed)
    return "".join(f"{chosen.choice('WwVv')}{int(chosen.expovariate(0.1))}" + chosen.choice("    \n") for _ in range(size))


def table(spark, rows):
    """With columns whose names the operators use themselves."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({name: F.lit("mine") for name in ("key", "n", "ranges", "score")})


def test_strings_that_start_elsewhere_are_removed(spark):
    passage = noise(1, 150)
    texts = [
        noise(2, 300),
        noise(3, 40) + passage + noise(4, 90),
        noise(5, 10) + passage + passage[:70] + noise(6, 5),
        passage[20:] + noise(7, 60) + passage[:90],
        "a" * 700,
        "ab" * 60 + noise(8, 30),
        *[noise(9, 120)] * 3,
        noise(9, 120)[:60] + "!" + noise(9, 120)[61:],
        *[noise(10, 15)] * 2,
    ]
    rows = [(n, text) for n, text in enumerate(texts)] + ODD
    for length in (50, 51):
        starts = Counter()
        for _, text in rows:
            data = (text or "").encode()
            starts.update(data[at : at + length] for at in range(len(data) - length + 1))
        got = suffix_dedup.remove_repeats(table(spark, rows), length=length).collect()
        left = sorted((-1 if row.doc_id is None else row.doc_id, bytes(row.text)) for row in got)
        expected = []
        for doc_id, text in rows:
            data = (text or "").encode()
            gone = {
                at + k
                for at in range(len(data) - length + 1)
                if starts[data[at : at + length]] > 1
                for k in range(length)
            }
            expected.append((-1 if doc_id is None else doc_id, bytes(b for at, b in enumerate(data) if at not in gone)))
        assert left == sorted(expected)
    assert {row.key for row in got} == {"mine"}


def test_long_texts_are_ranked_in_stretches(spark, monkeypatch):
    text = noise(11, 900)
    whole = [run[2][0] for run in suffix_dedup.text_runs(suffix_dedup.np.frombuffer(text.encode(), "uint8"), 50)]
    monkeypatch.setattr(suffix_dedup, "STRETCH", 64)
    parts = list(suffix_dedup.text_runs(suffix_dedup.np.frombuffer(text.encode(), "uint8"), 50))
    covered = [start + k for _, _, starts, counts in parts for start, count in zip(starts, counts) for k in range(count)]
    assert whole == [0]
    assert covered == list(range(len(text.encode()) - 49))


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_brute_force(spark, longest):
    rows = [(n, prose(n % 25, 5 + n % 40)) for n in range(80)] + ODD
    target = [(1, prose(3, 30)), (2, None), (3, "w1\nw2 w1")]
    size = 50

    def features(text):
        own = words(text)
        grams = [b" ".join(own[at : at + n]) for n in range(1, longest + 1) for at in range(len(own) - n + 1)]
        return Counter(zlib.crc32(gram) % size for gram in grams)

    source, wanted = Counter(), Counter()
    for _, text in rows:
        source.update(features(text))
    for _, text in target:
        wanted.update(features(text))
    all_source, all_wanted = source.total(), wanted.total()
    gain = [
        math.floor(1000 * math.log((wanted[b] + 1) * (all_source + size) / ((source[b] + 1) * (all_wanted + size))))
        for b in range(size)
    ]
    expected = []
    for doc_id, text in rows:
        own = features(text)
        weight = sum(gain[b] * n for b, n in own.items()) // own.total() if own else 0
        draw = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        expected.append((doc_id, own.total(), weight, score))
    fit = sorted((row for row in expected if row[1] >= 10), key=lambda row: (-row[3], row[0]))
    ranks = {row: n for n, row in enumerate(fit[: 30 * len(fit) // 100], 1)}
    frame = spark.createDataFrame(target, "item_id long, text string")
    weighed = resampling.weights(table(spark, rows), frame, longest=longest, count=size, seed=7)
    got = resampling.draw(weighed, F.col("n_features") >= 10, 30).collect()
    assert Counter(tuple(row) for row in got) == Counter((*row, ranks.get(row)) for row in expected)


def test_search_equals_brute_force(spark, monkeypatch):
    rows = [(n, prose(n % 40, 3 + n % 30)) for n in range(120)] + ODD
    items = [(1, "w1 W2 w2"), (2, prose(5, 20)), (3, None), (4, "nowhere"), (2, "w7")]
    own = [(doc_id, words(text)) for doc_id, text in rows if words(text)]
    documents, terms = len(own), sum(len(sequence) for _, sequence in own)
    held = Counter(term for _, sequence in own for term in set(sequence))
    expected = set()
    for item in {item for item, _ in items}:
        asked = {term for other, text in items if other == item for term in words(text)}
        scores = []
        for doc_id, sequence in own:
            m, counts = 10 + 90 * len(sequence) * documents // terms, Counter(sequence)
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * held[term] + 1)))
                * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
                for term in asked
                if counts[term]
            )
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        expected |= {(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:5], 1)}
    frame = spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(row) for row in ranked_search.search(table(spark, rows), frame, k=5).collect()} == expected
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 5)
    monkeypatch.setattr(ranked_search, "CHUNK", 7)
    assert {tuple(row) for row in ranked_search.search(table(spark, rows), frame, k=5).collect()} == expected


def test_empty_tables(spark):
    none = table(spark, [])
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert suffix_dedup.remove_repeats(none).collect() == []
    assert resampling.draw(resampling.weights(none, items), F.lit(True), 10).collect() == []
    assert ranked_search.search(none, items).collect() == []
    assert ranked_search.search(table(spark, ODD), items.where("false")).collect() == []
