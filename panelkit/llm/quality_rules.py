"""Rule-based quality filter: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.tables import read_table

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "it", "with", "der", "die", "das", "und", "den", "von", "zu", "mit",
    "le", "la", "les", "de", "des", "et", "en", "un", "une", "que", "dans", "el", "los", "las", "y", "con", "para",
]


@dataclass(frozen=True)
class Rule:
    """A text fails if ``measure`` lies outside [low, high]; texts under ``from_words`` words are exempt."""

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


RULES = [
    Rule("mean_word_length", 1.5, 20.0),
    Rule("symbols_per_word", high=0.3),
    Rule("exclamations_per_word", high=0.3),
    Rule("dup_line_share", high=0.5),
    Rule("repeat_word_share", high=0.2),
    Rule("distinct_stop_words", low=1, from_words=50),
]


def _repeated_window_words(words: Column) -> Column:
    """Words inside a window of WINDOW words that occurs twice or more in the text.

    Windows are compared by 64-bit hashes. Sorting brings equal ones together; only texts in which
    two neighbours are equal go on to place the repeated windows and add up the words they cover.
    """
    windows = F.transform(
        F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - WINDOW + 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(F.xxhash64(*[F.element_at(words, i + k) for k in range(WINDOW)]).alias("h"), i.alias("i")))
    return F.sort_array(windows)


def _covered(windows: Column) -> Column:
    def same(i: Column, step: int) -> Column:
        return F.coalesce(F.get(windows, i + step)["h"] == F.get(windows, i)["h"], F.lit(False))

    places = F.sort_array(F.transform(F.filter(windows, lambda w, i: ((i > 0) & same(i, -1)) | same(i, 1)), lambda w: w["i"]))
    return F.aggregate(
        places, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n"), i.alias("last")))["n"]


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the measures of each whole text to ``docs`` (which has ``text``); null counts as empty.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that equal
    an earlier line), n_repeat_words and the ratios that the rules use.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumns({
        "_words": F.filter(F.split(text, WORD_GAP), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: F.regexp_replace(line, WORD_GAP, "") != ""),
    })
    split = split.withColumn("_windows", _repeated_window_words(F.col("_words")))
    measures = {
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_exclamations": (F.char_length(text) - F.char_length(F.translate(text, "!", ""))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.when(F.size(F.array_distinct("_windows.h")) == F.size("_windows"), F.lit(0))
        .otherwise(_covered(F.col("_windows"))).cast("long"),
        "distinct_stop_words": F.size(F.array_intersect(F.transform("_words", F.lower), F.array(*map(F.lit, STOP_WORDS)))),
    }
    # as a generated row the measures are computed once; a later filter can't copy their expressions
    counted = split.select(*[F.col(f"`{c}`") for c in docs.columns if c not in measures],
                           F.inline(F.array(F.struct(*[m.alias(c) for c, m in measures.items()]))))
    per_word = F.greatest("n_words", F.lit(1))
    return counted.withColumns({
        "mean_word_length": F.col("word_chars") / per_word,
        "symbols_per_word": F.col("n_symbols") / per_word,
        "exclamations_per_word": F.col("n_exclamations") / per_word,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_word_share": F.col("n_repeat_words") / per_word,
    })


def compile_rules(rules: list[Rule]) -> Column:
    """One boolean expression that is true for texts that pass every rule."""
    passed = F.lit(True)
    for r in rules:
        value, holds = F.col(r.measure), F.lit(True)
        if r.low is not None:
            holds = holds & (value >= r.low)
        if r.high is not None:
            holds = holds & (value <= r.high)
        passed = passed & (holds | (F.col("n_words") < r.from_words))
    return passed


def judge_quality(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to ``docs``; one row for each row.

    A text fails at the outset with under ten words or with over a fifth of its words in repeated
    windows; else the rules decide. Empty and null texts have no words and fail. Rows with equal
    texts get equal verdicts, and other columns pass through.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (measure_texts(docs).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & compile_rules(rules)))


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return judge_quality(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
