"""Line-first cleaning: judge each line, remove those that fail, then drop documents that lose too much.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeflow.llm.tables import WHITE_SPACE, computed_once, set_aside

#: Marks that prose hardly uses.
SYMBOLS = r"[#*$%&|<>]"
#: Words of lines that a site puts on each of its pages.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)|"
    r"enable javascript|sign up for our newsletter|click here to|skip to (main )?content|share on (facebook|twitter))\b"
)
WINDOW = 5
#: Words of a line among which distinct ones are counted: in longer stretches, prose repeats more.
STRETCH = 100


def line_fails(line: Column, max_symbols: float = 0.03, max_marks: float = 0.1, min_distinct: float = 0.2, entry_words: int = 8, phrase_words: int = 20) -> Column:
    """Whether a line is something other than prose. A line can be a whole text, so each
    rule is relative to its length.

    Punctuation: over ``max_symbols`` of its characters are symbols, or over
    ``max_marks`` are exclamation or question marks. Navigation: three or more bars or
    arrows, one for every ``entry_words`` words. Boilerplate: a phrase of
    :data:`BOILERPLATE` for every ``phrase_words`` words, or, in a line of 20 words or
    more, less than ``min_distinct`` of the words in stretches of :data:`STRETCH` are distinct.
    """
    size = F.length(line)

    def fails_by_words(words: Column) -> Column:
        n = F.size(words)
        bars = F.regexp_count(line, F.lit(r" [|»›·•] "))
        # The last stretch ends with the line and may overlap the one before.
        starts = F.transform(F.sequence(F.lit(0), n - 1, F.lit(STRETCH)), lambda i: F.greatest(F.least(i, n - STRETCH), F.lit(0)) + 1)
        distinct = F.aggregate(starts, F.lit(0), lambda total, i: total + F.size(F.array_distinct(F.slice(words, i, STRETCH))))
        return (
            ((bars >= 3) & (bars * entry_words >= n))
            | (F.regexp_count(line, F.lit(BOILERPLATE)) * phrase_words >= F.greatest(n, F.lit(1)))
            | ((n >= 20) & (distinct < min_distinct * F.least(n, F.lit(STRETCH)) * F.ceil(n / STRETCH)))
        )

    return (
        (F.regexp_count(line, F.lit(SYMBOLS)) > max_symbols * size)
        | (F.regexp_count(line, F.lit("[!?]")) > max_marks * size)
        # An array of one, so that the line is split once.
        | F.exists(F.array(F.split(line, WHITE_SPACE + "+")), fails_by_words)
    )


def text_statistics(frame: DataFrame) -> DataFrame:
    """``frame`` with the lines of its column ``text``, which goes, and counts over the whole text.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``; ``n_dup_lines``,
    lines with a word that equal an earlier line; ``n_repeat_words``, words inside
    runs of five words that the text holds twice or more. An empty text
    has no words, and all its counts are 0.
    """
    frame = computed_once(
        frame,
        words=F.array_remove(F.split("text", WHITE_SPACE + "+"), ""),
        lines=F.split("text", "\n"),
        n_symbols=F.regexp_count("text", F.lit(SYMBOLS)).cast("long"),
    ).drop("text")
    last = F.size("words") - WINDOW
    run = lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])
    full = F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    frame = computed_once(
        frame,
        runs=F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), run)).otherwise(F.array().cast("array<long>")),
        full_lines=full,
        n_words=F.size("words").cast("long"),
        word_chars=F.length(F.array_join("words", "")).cast("long"),
    ).drop("words")
    # Equal runs stand side by side once sorted; only texts that have some are sorted.
    places = F.transform("runs", lambda x, i: F.struct(x.alias("run"), i.alias("at")))
    frame = computed_once(
        frame,
        ordered=F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(places)),
        n_dup_lines=(F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("long"),
    ).drop("runs", "full_lines")
    same = lambda x, i: F.coalesce(x["run"] == F.get("ordered", i)["run"], F.lit(False))
    twice = F.filter("ordered", lambda x, i: same(x, i - 1) | same(x, i + 1))
    frame = computed_once(frame, starts=F.sort_array(F.transform(twice, lambda x: x["at"]))).drop("ordered")
    covered = F.transform("starts", lambda x, i: F.coalesce(F.least(F.get("starts", i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return frame.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("starts")


def judge_quality(docs: DataFrame, text_column: str = "text", max_lost: float = 0.3) -> DataFrame:
    """Each row of ``docs`` (as struct ``doc``) with its counts, cleaned text and verdict.

    ``base_failed``: under 10 words, or over a fifth of the words repeat in runs.
    ``clean_text`` holds the lines that pass :func:`line_fails`. ``kept`` is false if
    the base rules fail or over ``max_lost`` of the characters were in failed lines.
    A null text counts as empty.
    """
    frame, doc = set_aside(docs, text=F.coalesce(F.col(text_column), F.lit("")))
    frame = computed_once(text_statistics(frame), clean_lines=F.filter("lines", lambda x: ~line_fails(x)))
    frame = computed_once(
        frame,
        clean_text=F.array_join("clean_lines", "\n"),
        size=F.length(F.array_join("lines", "")),
        base_failed=(F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
    )
    lost = F.col("size") - F.length(F.array_join("clean_lines", ""))
    kept = ~F.col("base_failed") & (lost <= max_lost * F.col("size"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "base_failed"]
    return frame.select(doc, *counts, kept.alias("kept"))


def clean_documents(docs: DataFrame, text_column: str = "text", size_column: str = "n_chars") -> DataFrame:
    """The documents that stay, with the columns of ``docs``: failed lines are gone from the
    text, and ``size_column``, if there is one, counts what is left."""
    judged = judge_quality(docs, text_column).where("kept")
    new = {text_column: F.col("clean_text"), size_column: F.length("clean_text")}
    return judged.select(*[(new[c].cast(t) if c in new else F.col(f"doc.`{c}`")).alias(c) for c, t in docs.dtypes])
