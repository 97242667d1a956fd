"""Quality rules: a table of thresholds compiled into one projection over text measures.

Every measure is a built-in expression, so the whole check runs inside the scan stage without a
shuffle and without user functions.

Defined results for odd input: a null text counts as empty; an empty text has no words, so its
ratios are null and it fails the word-count rule.  Repeated rows are judged alike; texts of any length are
read whole; an empty table gives no rows.  Columns of the input that share a name with a measure are
replaced by it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphload.llm.common import WORD, fresh, pack, unpack

SYMBOLS = r"[#*$%&|<>]"
#: A letter that is not Latin.
OTHER_SCRIPTS = r"[\p{L}&&[^\p{IsLatin}]]"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on are with by be this from or at as",
    "de": "der die das und in zu den von mit ist im sich nicht ein eine auf für als auch an",
    "fr": "le la les de des et un une du en que qui dans pour est sur au par pas avec",
    "es": "el la los las de que y en un una por con no para es se del al su como",
}


class Rule(NamedTuple):
    """Bounds for one measure; a text outside them, or without a value, is rejected.  `only` names a measure
    that must be true for the rule to apply."""

    measure: str
    least: float | None = None
    most: float | None = None
    only: str | None = None


#: The words and repeated-word rules reject near-empty and looping texts; the others reject texts
#: made of symbols, table debris, shouting or copied lines.  Stop words are listed for languages in Latin
#: letters only, so other scripts are not judged by them.
RULES = (
    Rule("n_words", least=50),
    Rule("repeat_word_ratio", most=0.5),
    Rule("mean_word_chars", least=2, most=15),
    Rule("symbol_ratio", most=0.2),
    Rule("stop_word_ratio", least=0.03, only="is_latin"),
    Rule("dup_line_ratio", most=0.5),
)


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with its text measures.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with a word), n_dup_lines
    (such lines equal to an earlier one), n_repeat_words (words inside a three-word window that the
    text holds more than once), n_stop_words, is_latin (no more than half of the characters in words are
    letters of other scripts), and the ratios the rules test.
    """
    words, lines, windows, repeats = fresh(docs, "_words", "_lines", "_windows", "_repeats")
    whole = F.coalesce(F.col(text), F.lit(""))
    stop = sorted({w for listed in STOP_WORDS.values() for w in listed.split()})
    out = docs.withColumns({
        words: F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)),
        lines: F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD)),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("bigint"),
    })
    w = F.col(words)
    # Equal windows are neighbours once sorted by their hash; 64 bits keep the windows of one text apart.
    out = out.withColumn(windows, F.when(F.size(w) > 3, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i")),
    ))))
    s = F.col(windows)
    same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
    out = out.withColumn(repeats, F.filter(s, lambda x, j: same(x, j - 1) | same(x, j + 1)))
    covered = F.array_distinct(F.flatten(F.transform(
        F.col(repeats), lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    count = lambda column: column.cast("bigint")
    out = out.withColumns({
        "n_words": count(F.size(w)),
        "word_chars": count(F.char_length(F.array_join(w, ""))),
        "n_lines": count(F.size(lines)),
        "n_dup_lines": count(F.size(lines) - F.size(F.array_distinct(lines))),
        "n_repeat_words": count(F.coalesce(F.when(F.size(repeats) > 0, F.size(covered)), F.lit(0))),
        "is_latin": 2 * F.regexp_count(whole, F.lit(OTHER_SCRIPTS)) <= F.char_length(F.array_join(w, "")),
        "n_stop_words": count(F.size(F.filter(w, lambda x: F.lower(x).isin(stop)))),
    }).drop(words, lines, windows, repeats)
    ratio = lambda part, of: F.try_divide(F.col(part), F.col(of))
    return out.withColumns({
        "mean_word_chars": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "n_words"),
        "stop_word_ratio": ratio("n_stop_words", "n_words"),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
    })


def passes(rules: tuple[Rule, ...]) -> Column:
    """True where every rule's measure lies within its bounds."""
    ok = F.lit(True)
    for rule in rules:
        measure, exempt = F.col(rule.measure), ~F.col(rule.only) if rule.only else F.lit(False)
        if rule.least is not None:
            ok = ok & (exempt | F.coalesce(measure >= rule.least, F.lit(False)))
        if rule.most is not None:
            ok = ok & (exempt | F.coalesce(measure <= rule.most, F.lit(False)))
    return ok


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """`docs` with its measures and `kept`, the verdict of all rules."""
    # The row number, always true, keeps Spark from moving a filter on the verdict below the measures,
    # which would then be worked out again for every word.
    return with_measures(docs, text).withColumn("kept", passes(rules) & (F.monotonically_increasing_id() >= 0))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows of `docs` that pass every rule, with their columns unchanged."""
    return unpack(judge(pack(docs, text), rules, text).where("kept"), docs, text)
