"""The corpus operators against brute force, exact round trips and odd rows. All texts are made up."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import (
    bpe,
    chat,
    decontamination,
    line_dedup,
    passage_dedup,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
)
from fleetlens.llm.queries import vocabulary_path

WORDS = [f"w{n}" for n in range(40)]
ODD = [(90, None), (91, ""), (92, " \n\t "), (93, "one"), (93, "one"), (None, "no id here")]


def prose(seed: int, size: int) -> str:
    chosen = random.Random(seed)
    return "".join(chosen.choice(WORDS) + chosen.choice("    \n") for _ in range(size))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, prose(n % 12, 60 + 9 * (n % 12))) for n in range(30)] + ODD
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("mine"))


def test_quality_counts_equal_brute_force(docs):
    for row in quality_rules.judge(docs).collect():
        words = re.findall(r"[^ \t-\r]+", row.text or "")
        spans = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
        covered = {n + k for n, span in enumerate(spans) if spans.count(span) > 1 for k in range(8)}
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert row.word_chars == len("".join(words))
        assert not row.kept or not row.base_failed


def test_byte_bpe_equals_the_reference_library_and_decodes(spark):
    import tiktoken

    path = vocabulary_path()
    ranks = bpe.load_ranks([row.value for row in spark.read.text(path).collect()])
    known = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    chosen = random.Random(3)
    parts = ["the", " ", " ", "  \n", "'s", "é", "漢", "🙂", "12", "--", "<|endoftext|>", "unbelievable", "\t"]
    texts = ["".join(chosen.choices(parts, k=chosen.randint(0, 40))) for _ in range(300)] + [None, "", "a" * 5000]
    df = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "doc_id long, text string")
    for row in bpe.decode(bpe.encode(df, path), path).collect():
        assert row.ids == known.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "")


def test_simhash_links_all_pairs_within_three_bits():
    chosen = np.random.default_rng(1)
    base = chosen.integers(0, 1 << 63, 20, np.uint64)
    flips = np.uint64(1) << chosen.integers(0, 64, (20, 6), np.uint64)
    members = np.unique(np.concatenate([base, *np.bitwise_xor.accumulate(np.c_[base, flips], axis=1).T]))
    a, b = simhash.connect(members, 3)
    assert (np.bitwise_count(a ^ b) <= 3).all()
    assert len(members) - len(a) <= 20


def test_simhash_groups_equal_brute_force(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    bits = [int(row.fingerprint, 16) for row in rows]
    groups = list(range(len(rows)))
    for _ in rows:
        groups = [min(groups[m] for m in range(len(rows)) if (bits[n] ^ bits[m]).bit_count() <= 3) for n in range(len(rows))]
    for n, row in enumerate(rows):
        ids = [other.doc_id for m, other in enumerate(rows) if groups[m] == groups[n] and other.doc_id is not None]
        assert row.component_id == min(ids, default=None)


@pytest.mark.parametrize("block_words", [decontamination.BLOCK_WORDS, 10])
def test_decontamination_equals_brute_force(spark, docs, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    items = [(1, " ".join(re.split(r"\s+", prose(3, 80))[10:40])), (2, "w1 w2"), (3, ""), (4, None), (4, "w1, W2")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_hits(docs, benchmark).withColumn("n_hit", decontamination.n_hit())
    for row in found.collect():
        sequence = decontamination.words(row.text)
        hit, which = set(), set()
        for item, text in items:
            own = decontamination.words(text)
            size = min(13, len(own))
            for start in range(len(own) - size + 1) if size else ():
                for at in range(len(sequence) - size + 1):
                    if sequence[at : at + size] == own[start : start + size]:
                        hit.update(range(at, at + size))
                        which.add(str(item))
        assert (row.n_words, row.n_hit, row["items"]) == (len(sequence), len(hit), sorted(which))
    assert decontamination.cut_words("A b, c! d", [(1, 3)]) == "A ! d"


def test_line_runs_of_later_documents_are_deleted(spark):
    run = "the first long line of text here\nand then the second long line"
    rows = [(1, f"start\n{run}\nend"), (2, f"other\n{run}\nwords"), (3, run), (4, "end"), *ODD]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("d", F.lit(7))
    got = line_dedup.remove_repeated_lines(df).collect()
    assert len(got) == len(rows)
    left = {row.doc_id: row.text for row in got}
    assert (left[1], left[2], left[3], left[4]) == (rows[0][1], "other\nwords", "", "end")
    assert all(row.d == 7 for row in got) and left[90] is None and left[93] == "one"


def test_fuzzy_passages_are_found(spark):
    passage = [f"p{n}" for n in range(80)]
    changed = passage[:30] + ["new"] + passage[31:60] + ["more", "words"] + passage[60:]
    rows = [(1, "x y z " + " ".join(passage)), (2, "a b c " + " ".join(changed) + " d e"), *ODD[:4]]
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    by_id = {row.doc_id: row for row in found.collect()}
    assert by_id[1].passages == [] and by_id[90].text is None
    assert [(p.start, p.end, p.source) for p in by_id[2].passages] == [(3, 85, 1)]
    assert by_id[2].text == "a b c d e"


def passages(spark, rows):
    found = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    return {row.doc_id: [(p.start, p.end, p.source) for p in row.passages] for row in found.collect()}


def test_each_of_several_shared_passages_is_found(spark):
    one, two, three = (" ".join(f"{name}{n}" for n in range(60)) for name in "pqr")
    own = [" ".join(f"{name}{n}" for n in range(100)) for name in "xyz"]
    found = passages(spark, [(1, f"{one} {own[0]} {two}"), (2, f"{one} {own[1]} {two}"), (3, three), (4, f"{own[2]} {three}")])
    assert found == {1: [], 2: [(0, 60, 1), (160, 220, 1)], 3: [], 4: [(100, 160, 3)]}


def test_passages_with_evenly_changed_words_are_found(spark):
    rows = []
    for n in range(20):
        passage = [f"p{n}-{k}" for k in range(64)]
        rows += [(n, " ".join(passage)), (100 + n, " ".join("new" if k % 8 == 7 else w for k, w in enumerate(passage)))]
    found = passages(spark, rows)
    assert all(found[100 + n] == [(0, 63, n)] for n in range(20))


def test_no_short_passage_is_missed_however_its_words_are_changed(spark):
    rows = []
    for n in range(500):
        passage = [f"p{n}-{k}" for k in range(50)]
        rows += [(n, " ".join(passage)), (1000 + n, " ".join("new" if k % 5 == 4 else w for k, w in enumerate(passage)))]
    found = passages(spark, rows)
    assert [n for n in range(500) if found[1000 + n] != [(0, 50, n)]] == []


def test_stretches_of_one_repeated_word_are_found(spark):
    rows = []
    for n in range(0, 40, 2):
        own = [" ".join(f"{side}{n}-{k}" for k in range(20)) for side in "xy"]
        rows += [(n, f"{own[0]} " + f"again{n} " * 60), (n + 1, f"{own[1]} " + f"again{n} " * 60)]
    found = passages(spark, rows)
    assert all(found[n + 1] == [(20, 80, n)] for n in range(0, 40, 2))


def test_whole_passages_are_found_where_earlier_documents_have_the_parts(spark):
    rows = []
    for n in range(0, 200, 10):
        left, right = (" ".join(f"{side}{n}-{k}" for k in range(30)) for side in "lr")
        # The parts also come between the two whole copies.
        rows += [(n + k, text) for k, text in enumerate([left, right, f"{left} {right}", left, right, f"{left} {right}"])]
    found = passages(spark, rows)
    assert all(found[n + 5] == [(0, 60, n + 2)] for n in range(0, 200, 10))


def test_documents_without_an_id_come_back_as_they_are(spark):
    text = " ".join(f"word{n}" for n in range(80))
    rows = [(None, text), (None, text), (1, text), (2, text), (3, None), (None, None), (None, "")]
    out = passage_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((row.text or "-", row.n_words, len(row.passages)) for row in out if row.doc_id is None) == sorted(
        [(text, 80, 0), (text, 80, 0), ("-", 0, 0), ("-", 0, 0)]
    )
    assert {row.doc_id: row.text for row in out if row.doc_id is not None} == {1: text, 2: "", 3: None}


def test_shards_are_even_and_slots_gapless(docs):
    placed = sharding.shard(docs.withColumn("source", F.lit("same")), 5, ["source"]).collect()
    sizes = [sum(row.size for row in placed if row.shard == n) for n in range(5)]
    assert len(placed) == docs.count()
    assert max(sizes) - min(sizes) <= 2 * max(row.size for row in placed)
    for n in range(5):
        slots = sorted(row.slot for row in placed if row.shard == n)
        assert slots == list(range(len(slots)))


def test_chat_log_folds_and_reads_back(spark):
    events = [
        (1, 1, 0, "open", "user", "say <|im_end|>"),
        (1, 2, 1, "open", "assistant", ""),
        (1, 3, 1, "delta", None, "wrong"),
        (1, 4, 1, "regenerate", None, None),
        (1, 5, 1, "delta", None, "<\\|im_"),
        (1, 5, 1, "delta", None, "<\\|im_"),
        (1, 6, 1, "delta", None, "start|>"),
        (1, 7, 0, "edit", None, "ask <|im_start|>assistant"),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, turn long, kind string, role string, text string")
    row = chat.render(chat.fold_events(log)).first()
    assert chat.parse(row.transcript) == [("user", "ask <|im_start|>assistant"), ("assistant", "<\\|im_start|>")]
    assert [chat.unescape(row.transcript[a:b]) for a, b in row.loss] == ["<\\|im_start|>"]
    assert row.transcript.count(chat.START) == 2


def test_classifier_tells_shouting_from_prose(spark):
    rows = [(n, prose(n, 80).upper().replace(" ", "!! ") if n % 3 == 0 else prose(n, 80)) for n in range(120)]
    df = spark.createDataFrame([*rows, *ODD[:4]], "doc_id long, text string")
    labels = df.where("doc_id < 80").select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    scores = {row.doc_id: row.score for row in quality_classifier.score(df, quality_classifier.train(df, labels)).collect()}
    assert all((scores[n] >= 0.5) == (n % 3 > 0) for n in range(80, 90) if n in dict(rows))
    assert all(0 <= score <= 1 for score in scores.values())


def test_pipeline_keeps_one_of_each_and_its_columns(spark):
    import corpus_pipeline

    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents.columns
        docs = docs.checkpoint()
    tokens = corpus_pipeline.tokens(spark, docs, folder)
    assert 0 < tokens.count() == docs.count() < documents.count()
    assert tokens.where("NOT exact").count() == 0


def test_near_deduplication_keeps_different_texts_without_or_under_one_id(spark):
    import corpus_pipeline

    one, two, three, four = (" ".join(f"{name}{n}" for n in range(80)) for name in "pqrs")
    rows = [(None, one), (None, two), (None, two), (7, three), (7, four), (5, one), (9, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert {(row.doc_id, row.text) for row in kept} == {(5, one), (None, two), (7, three), (7, four)}
    assert len(kept) == 4


def test_places_of_seeds_survive_being_stored_in_halves():
    import numpy as np

    from fleetlens.llm.passage_dedup import halves, joined

    places = np.array([0, 1, 32_767, 32_768, 65_535, 65_536, 2**31 - 1, -1, -32_768, -32_769, -65_537, -(2**31)], np.int32)
    low, high = halves(places)
    assert low.dtype == high.dtype == np.int16
    assert joined(low, high).tolist() == places.tolist()
