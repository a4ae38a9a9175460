"""Rule-based quality filter: a threshold table compiled into one Spark projection.

``measures`` turns a text into plain counts (words, characters, symbols, repeated lines,
words in repeated passages, stop words). ``THRESHOLDS`` states, per ratio of two counts,
the range a good text lies in. ``verdict`` compiles the table into a single boolean
column, so the whole filter is one narrow stage without user functions or shuffles.

Defined results for odd input: a null, empty or blank text has no words, gets zero for
every count and is rejected. Texts of any length are read whole. Repeated rows each get
their own result. Columns other than the text are passed through untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8  # a power of two
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish. Running prose contains
# them; tables, code, key-value dumps and shouted text do not.
STOP_WORDS = (
    "the of and to in that it is was for on with as he be at by this from or an are have not "
    "de la le les et un une des que qui en est pour pas par au "
    "der die das und den von zu mit sich ist nicht ein eine dem im auf "
    "el los las y del se por una con no su al lo"
).split()


@dataclass(frozen=True)
class Threshold:
    """A text passes when ``low <= count / per <= high``; a zero ``per`` never passes."""

    count: str
    per: str
    low: float = 0.0
    high: float = float("inf")


THRESHOLDS = (
    Threshold("word_chars", "n_words", 2.0, 12.0),
    Threshold("n_symbols", "n_words", high=0.1),
    Threshold("n_stop_words", "n_words", low=0.02),
    Threshold("n_dup_lines", "n_lines", high=0.5),
)


def _words(text: Column) -> Column:
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t\n\x0B\f\r]+"))


def measures(df: DataFrame, text: str = "text") -> DataFrame:
    """All columns of ``df`` plus the counts the thresholds refer to.

    The intermediate arrays live in one struct column that is dropped again, so the input
    may use any column names except the counts' own, which are replaced.
    """
    work = "__quality_work"
    stage = df.withColumn(
        work,
        F.struct(
            _words(F.col(text)).alias("words"),
            F.filter(
                F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""
            ).alias("lines"),
        ),
    )
    stage = stage.withColumn(f"{work}_windows", F.expr(_window_hashes(f"{work}.words")))
    repeated = _words_in_repeated_windows(f"{work}_windows")
    symbols = F.length(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), f"[^{SYMBOLS}]+", ""))
    counts = {
        "n_words": F.size(f"{work}.words"),
        "word_chars": F.length(F.array_join(f"{work}.words", "")),
        "n_symbols": symbols,
        "n_lines": F.size(f"{work}.lines"),
        "n_dup_lines": F.size(f"{work}.lines") - F.size(F.array_distinct(f"{work}.lines")),
        "n_repeat_words": repeated,
        "n_stop_words": F.size(F.filter(f"{work}.words", lambda w: w.isin(STOP_WORDS))),
    }
    return stage.withColumns({name: count.cast("long") for name, count in counts.items()}).drop(
        work, f"{work}_windows"
    )


def _window_hashes(words: str) -> str:
    """SQL for one hash per window of ``WINDOW`` consecutive words, built by doubling.

    Hashes of neighbouring stretches are combined into hashes of stretches twice as long,
    so the cost per word does not depend on the window or the length of the text.
    """
    hashes, length = f"transform({words}, w -> xxhash64(w))", 1
    while length < WINDOW:
        hashes = (
            f"transform(array({hashes}), h -> zip_with(h, slice(h, {length + 1}, size(h)), "
            "(a, b) -> xxhash64(a, b)))[0]"
        )
        length *= 2
    return (
        f"CASE WHEN size({words}) >= {WINDOW} THEN slice({hashes}, 1, size({words}) - {WINDOW - 1}) "
        "ELSE array() END"
    )


def _words_in_repeated_windows(windows: str) -> Column:
    """Words covered by windows that occur at least twice in the text, first copies included.

    Window hashes are sorted with their positions so that equal ones are neighbours; the
    positions of windows with an equal neighbour are then merged from left to right. Texts
    whose windows are all distinct skip that work.
    """
    return F.expr(
        f"""CASE WHEN size(array_distinct({windows})) = size({windows}) THEN 0 ELSE aggregate(
            sort_array(flatten(transform(
                array(sort_array(transform({windows}, (h, i) -> struct(h AS h, i AS i)))),
                s -> transform(
                    filter(sequence(0, size(s) - 1), k ->
                        (k > 0 AND s[greatest(k - 1, 0)].h = s[k].h)
                        OR (k < size(s) - 1 AND s[least(k + 1, size(s) - 1)].h = s[k].h)),
                    k -> s[k].i)))),
            struct(0 AS total, -{WINDOW} AS last),
            (a, p) -> struct(a.total + least({WINDOW}, p - a.last) AS total, p AS last),
            a -> a.total) END"""
    )


def verdict(thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """The threshold table as one boolean column over the counts."""
    passed = F.lit(True)
    for rule in thresholds:
        ratio = F.col(rule.count) / F.nullif(F.col(rule.per), F.lit(0))
        passed = passed & F.coalesce((ratio >= rule.low) & (ratio <= rule.high), F.lit(False))
    return passed


def base_failed() -> Column:
    """Too short to judge, or over 30 percent of the words lie in repeated passages."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def judge(df: DataFrame, text: str = "text", thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """``df`` with its counts, ``base_failed`` and ``kept``."""
    counted = measures(df, text).withColumn("base_failed", base_failed())
    return counted.withColumn("kept", ~F.col("base_failed") & verdict(thresholds))
