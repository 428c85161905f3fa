"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

A rule names a measure of the text and the range in which a good text lies. The measures
and the rules are Spark expressions only, so a document is judged while it is read and
nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Very common words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "as", "was", "with", "by", "on", "are", "this", "be", "from", "or", "a", "an",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "des", "im", "dem", "nicht", "ein", "eine", "auf", "für",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "dans", "que", "qui", "est", "pour", "par", "sur", "au",
    "el", "los", "las", "del", "y", "en", "que", "se", "por", "con", "para", "no", "su", "al", "lo",
]
WINDOW = 5


class Rule(NamedTuple):
    """A good text's ``measure`` lies between ``least`` and ``most``, both included; None leaves a side open."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: Texts in capitals or with a mark after each word show in the share of stop words.
RULES = [
    Rule("length", "n_words", least=10),
    Rule("mean_word_length", "mean_word_length", least=2, most=15),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("stop_words", "stop_word_share", least=0.01),
    Rule("repeated_lines", "dup_line_share", most=0.5),
    Rule("repeated_words", "repeat_word_share", most=0.2),
]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Words inside a window of five that occurs twice or more in the text, first occurrences included."""
    def of_windows(windows: Column) -> Column:
        keyed = F.array_sort(F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(_let(keyed, of_sorted))

    def of_sorted(rows: Column) -> Column:
        # Equal windows lie side by side; get() gives NULL beyond either end.
        twice = F.filter(rows, lambda x, i: F.coalesce(F.get(rows, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(rows, i + 1)["h"] == x["h"], F.lit(False)))
        return covered(F.array_sort(F.transform(twice, lambda x: x["k"])))

    def covered(starts: Column) -> Column:
        none = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(starts, none, lambda a, k: F.struct((a["n"] + F.least(F.lit(WINDOW), k - a["last"])).alias("n"), k.alias("last")), lambda a: a["n"])

    def window(all: Column, k: Column) -> Column:
        return F.xxhash64(*[F.get(all, k + i) for i in range(WINDOW)])

    hashed = _let(F.transform(words, lambda w: F.xxhash64(w)), lambda all: F.transform(F.sequence(F.lit(0), F.size(all) - WINDOW), lambda k: window(all, k)))
    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(_let(hashed, of_windows))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds the measures of each text; NULL counts as a text without words.

    Columns of the same names are replaced.
    """
    body = F.coalesce(docs[text], F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(WORD))
    words = F.filter(F.split(body, SPACES), lambda w: w != "")
    hidden = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name, so new
    word_list, line_list, line_count = (hidden + c for c in ("words", "lines", "n_lines"))
    first = docs.withColumns({
        word_list: words, line_list: lines,
        "word_chars": F.length(F.regexp_replace(body, SPACES, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long"),
    })
    ratio = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    counted = first.withColumns({
        "n_words": F.size(word_list).cast("long"),
        line_count: F.size(line_list),
        "n_dup_lines": (F.size(line_list) - F.size(F.array_distinct(line_list))).cast("long"),
        "n_repeat_words": repeated_words(F.col(word_list)).cast("long"),
        "n_stop_words": F.size(F.filter(word_list, lambda w: w.isin(sorted(set(STOP_WORDS))))).cast("long"),
    })
    return counted.withColumns({
        "mean_word_length": ratio("word_chars", "n_words"), "symbols_per_word": ratio("n_symbols", "n_words"),
        "stop_word_share": ratio("n_stop_words", "n_words"), "dup_line_share": ratio("n_dup_lines", line_count),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
    }).drop(word_list, line_list, line_count)


def failed(rules: list[Rule]) -> Column:
    """The names of the rules that a measured row breaks, in the table's order."""
    def broken(rule: Rule) -> Column:
        value = F.col(rule.measure)
        out = F.lit(False)
        if rule.least is not None:
            out |= value < rule.least
        if rule.most is not None:
            out |= value > rule.most
        return F.when(out, F.lit(rule.name))
    return F.array_compact(F.array(*map(broken, rules)))


def judge_quality(docs: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """The documents with their measures and ``failed_rules``; a good text has none."""
    return measured(docs, text).withColumn("failed_rules", failed(rules))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the measures, whether a basic rule fails, and the verdict of all rules."""
    judged = judge_quality(read_table(spark, root, "documents").select("doc_id", "text"))
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"),
                         (~base & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules")
