"""Training transcripts from event logs of chats.

A chat service logs what happens, not final messages: a turn is opened, its text arrives in
streamed deltas, a user edits it, an answer is regenerated. ``fold_events`` replays the log
of each turn in sequence and keeps the text that was last in force; ``render`` writes a conversation
as one transcript with marked turns and tells which stretches an assistant wrote, so that
loss is taken on these alone. ``parse`` is the exact inverse of ``render``.

Events ``(conv_id, seq, turn, kind, role, text)`` have one of these kinds:

* ``open``: a turn begins, with its role; it replaces what an earlier ``open`` of the turn gave.
* ``delta``: text is appended.
* ``edit``: the text is replaced.
* ``regenerate``: the text is thrown away; deltas of a new answer follow.

Texts are cut into turns before anything is gathered, and a transcript is built from its
turns alone, so the memory a task needs is that of one conversation's final text.

Defined results for odd input: null texts are empty; a null role is the empty role; unknown
kinds are ignored; turns sort by number with nulls first, and turns that were never opened
are left out. Delivering an event twice has no effect, as equal sequence numbers count once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ANSWERS = "assistant"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``(conv_id, turn, role, text)`` from the event log."""
    once = events.dropDuplicates(["conv_id", "seq"])
    turn = Window.partitionBy("conv_id", "turn")
    # Nothing before the last event that sets the text anew matters.
    resets = F.when(F.col("kind").isin("open", "edit", "regenerate"), F.col("seq"))
    since = once.withColumn("reset", F.max(resets).over(turn))
    since = since.withColumn("opened", F.max(F.when(F.col("kind") == "open", F.col("seq"))).over(turn))
    parts = since.where("opened IS NOT NULL AND (seq >= reset OR seq = opened)")
    text = F.when(
        (F.col("seq") >= F.col("reset")) & F.col("kind").isin("open", "edit", "delta"), F.coalesce("text", F.lit(""))
    )
    return (
        parts.groupBy("conv_id", "turn")
        .agg(
            F.max(F.when(F.col("seq") == F.col("opened"), F.coalesce("role", F.lit("")))).alias("role"),
            F.sort_array(F.collect_list(F.when(text.isNotNull(), F.struct("seq", text.alias("text"))))).alias("parts"),
        )
        .select("conv_id", "turn", "role", F.array_join("parts.text", "").alias("text"))
    )


def escape(text: str) -> str:
    """No ``<|`` is left: a backslash is put between the two, one more if some are there already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """A transcript and the character ranges of the answers in it."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head = f"{START}{escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n"
        body = escape(text)
        if role == ANSWERS:
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), loss


def parse(transcript: str) -> list[tuple[str, str]]:
    """The turns of a transcript: the inverse of ``format_turns``."""
    turns = []
    for block in transcript.split(START)[1:]:
        role, text = block[: -len(END) - 1].split("\n", 1)
        turns.append((unescape(role).replace("%0A", "\n").replace("%25", "%"), unescape(text)))
    return turns


def render(messages: DataFrame) -> DataFrame:
    """``(conv_id, transcript, loss)`` from ``(conv_id, turn, role, text)``; ``loss`` holds character ranges."""
    turns = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    gathered = messages.groupBy("conv_id").agg(turns.alias("turns"))
    ranges = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [format_turns([(t["role"], t["text"]) for t in turns.as_py()]) for turns in batch.column("turns")]
            loss = [[{"start": a, "end": b} for a, b in found] for _, found in done]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([text for text, _ in done], pa.string()), pa.array(loss, ranges)],
                names=["conv_id", "transcript", "loss"],
            )

    kind = messages.schema["conv_id"].dataType.simpleString()
    return gathered.mapInArrow(run, f"conv_id {kind}, transcript string, loss array<struct<start:int,end:int>>")


def digests(transcripts: DataFrame) -> DataFrame:
    """Transcripts read back: turn count and digests of all turns and of the text under the loss ranges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, loss in zip(batch.column("transcript").to_pylist(), batch.column("loss").to_pylist(), strict=True):
                turns = parse(text)
                answers = "".join(unescape(text[span["start"] : span["end"]]) for span in loss)
                rows.append(
                    {
                        "n_turns": len(turns),
                        "turns_sha256": _sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
                        "loss_chars": len(answers),
                        "loss_sha256": _sha256(answers),
                        "formatted_chars": len(text),
                    }
                )
            table = pa.RecordBatch.from_pylist(rows, DIGESTS)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *table.columns], names=["conv_id", *DIGESTS.names])

    kind = transcripts.schema["conv_id"].dataType.simpleString()
    return transcripts.mapInArrow(
        run,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


DIGESTS = pa.schema(
    [
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
