"""Line-first cleaning of texts: drop bad lines, then reject texts that lost too much.

Everything here is Spark SQL expressions on one row at a time, so a text is
never shuffled and no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Separators of words, and the characters counted as symbols, as regular expressions.
SPACES = "[ \\t\\n\\x0B\\f\\r]+"
WORD_START = "[^ \\t\\n\\x0B\\f\\r]"
SYMBOLS = "[#*$%&|<>]"
#: Characters that prose does without; only lines with one need the tests for symbols and menus.
MARKS = "[#*$%&|<>»›•·]"
MENU = "(?:[|»›•·][^|»›•·]*+){3}"
#: Words in a window whose repetition counts as a repeated passage.
WINDOW = 8
#: Lines of at most this many characters that hold one of the phrases are boilerplate.
BOILERPLATE_LENGTH = 200
BOILERPLATE = (r"(?i)\b(?:all rights reserved|cookie (?:policy|settings)|uses? cookies|privacy policy|terms of (?:use|service)"
               r"|enable javascript|sign (?:in|up)|log ?in|subscribe|share this|read more|click here|back to top)\b")


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def line_is_good(line: Column) -> Column:
    """Whether a line reads as prose: few symbols, no menu, not shouted, no boilerplate phrase.

    A line without a word is good; it only keeps paragraphs apart. Each rule
    starts with its cheapest test, which settles most lines.
    """
    marked = line.rlike(MARKS) & ((_count(line, SYMBOLS) * 4 > F.size(F.split(line, SPACES))) | line.rlike(MENU))
    quiet = line.rlike("[a-z]") | (F.upper(line) != line) | (F.lower(line) == line) | (F.size(F.split(line, SPACES)) < 3)
    boilerplate = (F.length(line) <= BOILERPLATE_LENGTH) & line.rlike(BOILERPLATE)
    return ~marked & quiet & ~boilerplate


def clean_lines(docs: DataFrame, min_words: int = 20, max_repeated: float = 0.3, max_lost: float = 0.5,
                max_stutter: float = 0.3, text: str = "text") -> DataFrame:
    """``docs`` with a cleaned text, the figures behind the verdict, and the verdict.

    New columns: ``clean_text`` (the good lines), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under
    ``min_words`` words, or over ``max_repeated`` of them in repeated passages)
    and ``kept``: not failed, at most ``max_lost`` of the text was in removed
    lines, and at most ``max_stutter`` of the words equal the next word. A null
    text counts as one without words and stays null.
    Columns of ``docs`` named like a new one are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    # Each array is used several times in the step after it, which keeps Spark from computing it anew per element.
    step = docs.withColumns({
        "_words": F.array_remove(F.split(whole, SPACES), ""),
        "_lines": F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD_START)),
        "clean_text": F.when(F.col(text).isNotNull(), F.array_join(F.filter(F.split(whole, "\n"), line_is_good), "\n")),
        "n_symbols": _count(whole, SYMBOLS).cast("long"),
    })
    n = F.size("_words")
    step = step.withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.transform("_words", lambda word: F.xxhash64(word)),
    }).drop("_words", "_lines")
    step = step.withColumn("_stutter", F.size(F.filter("_windows", lambda h, i: h == F.get("_windows", i + 1))))
    # Doubling: the hash of two neighbouring runs of 1, 2 and 4 words makes that of 2, 4 and 8.
    for run in (1, 2, 4):
        step = step.withColumn("_windows", F.zip_with(
            "_windows", F.slice("_windows", F.lit(run + 1), F.size("_windows")), lambda a, b: F.xxhash64(a, b)))
    step = step.withColumn("_windows", F.when(F.col("n_words") >= WINDOW, F.slice(
        "_windows", F.lit(1), F.size("_windows") - (WINDOW - 1))))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    step = step.withColumn("_sorted", F.when(repeated, F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    # Equal windows are neighbours now; those with an equal one before or behind them are repeated.
    none = F.lit(None).cast("struct<h:bigint,i:int>")
    pairs = F.arrays_zip(F.col("_sorted").alias("now"),
                         F.concat(F.array(none), F.col("_sorted")).alias("before"),
                         F.slice("_sorted", F.lit(2), F.size("_sorted")).alias("behind"))
    places = F.transform(F.filter(pairs, lambda p: (p["now"]["h"] == p["before"]["h"]) | (p["now"]["h"] == p["behind"]["h"])),
                         lambda p: p["now"]["i"])
    step = step.withColumn("_places", F.when(F.col("_sorted").isNotNull(), F.sort_array(places)))
    covered = F.aggregate("_places", F.struct(F.lit(0).alias("sum"), F.lit(-WINDOW).alias("last")), lambda acc, i: F.struct(
        (acc["sum"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("sum"), i.alias("last")))["sum"]
    step = step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    step = step.withColumn("base_failed", (F.col("n_words") < min_words)
                           | (F.col("n_repeat_words") * 100 > F.col("n_words") * round(100 * max_repeated)))
    left = F.length(F.coalesce("clean_text", F.lit("")))
    kept = ~F.col("base_failed") & (left >= F.length(text) * (1 - max_lost)) & (F.col("_stutter") <= F.col("n_words") * max_stutter)
    step = step.withColumn("kept", F.coalesce(kept, F.lit(False)))
    figures = ["clean_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    # Inlined from an array of one, so that a later filter on a figure does not repeat the work above for each of its terms.
    return step.select(*[c for c in docs.columns if c not in figures], F.inline(F.array(F.struct(*figures))))
