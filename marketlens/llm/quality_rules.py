"""Quality rules as a table of thresholds, compiled into one chain of Spark expressions.

Each rule names a ratio of the document and the range it must lie in.  All
counts come from built-in functions over the document's words and lines; there
is no user function and no shuffle.

Nulls and odd input: a null or empty text has no words and fails; a rule whose
ratio has no value (no lines, no words) does not fail a document; null and
repeated ids are kept; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
_BLANK = r"[\x20\x09-\x0D]+"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are as with be at by this from or have an not "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an "
    "le la les de des et en un une du que est pour qui dans a par sur au plus ne pas ce il "
    "el los las y que del se por con para una su al lo como más o pero"
).split()


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie in [least, most] for documents of at least ``words`` words."""

    measure: str
    least: float | None = None
    most: float | None = None
    words: int = 0


RULES = (
    Rule("mean_word_length", least=2, most=15),
    Rule("symbols_per_word", most=0.1),
    Rule("exclamations_per_word", most=0.3, words=20),
    Rule("stop_word_share", least=0.02, words=50),
    Rule("repeated_line_share", most=0.5, words=50),
)


#: Each measure is a count per another count.
MEASURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
}


def measure(name: str) -> Column:
    return F.try_divide(*MEASURES[name])


def compile_rules(rules: Sequence[Rule]) -> Column:
    """True if no rule fails."""
    passed = F.lit(True)
    for rule in rules:
        ratio = measure(rule.measure)
        inside = F.lit(True)
        if rule.least is not None:
            inside &= ratio >= rule.least
        if rule.most is not None:
            inside &= ratio <= rule.most
        passed &= F.coalesce(inside, F.lit(True)) | (F.col("n_words") < rule.words)
    return passed


def _repeated_words(window: int) -> Column:
    """Words inside windows of ``window`` words that occur twice or more.

    ``_ordered`` holds the windows' hashes with their places, equal ones side by side.
    """
    same = lambda x, i: F.coalesce(
        (x["hash"] == F.get("_ordered", i - 1)["hash"]) | (x["hash"] == F.get("_ordered", i + 1)["hash"]),
        x["hash"] == F.get("_ordered", i - 1)["hash"], x["hash"] == F.get("_ordered", i + 1)["hash"], F.lit(False))
    covered = F.transform(F.filter("_ordered", same), lambda x: F.sequence(x["place"], x["place"] + (window - 1)))
    return F.coalesce(F.size(F.array_distinct(F.flatten(covered))), F.lit(0)).cast("long")


def measure_documents(docs: DataFrame, window: int = 5) -> DataFrame:
    """``docs`` (doc_id, text) with the counts that the rules use."""
    lines = F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    hashes = F.transform("_words", lambda w: F.xxhash64(w))
    # Windows start at every word that has enough words after it.
    places = F.sequence(F.lit(0), F.size("_hashes") - window)
    windows = F.transform(places, lambda i: F.xxhash64(*(F.get("_hashes", i + k) for k in range(window))))
    placed = F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
        .withColumn("_words", F.filter(F.split("_text", _BLANK), lambda w: w != ""))
        .withColumn("_lines", lines)
        .select(
            "doc_id", F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.regexp_count("_text", F.lit("!")).cast("long").alias("n_exclamations"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            hashes.alias("_hashes"))
        .withColumn("_windows", F.when(F.size("_hashes") >= window, windows))
        # Most documents repeat no window; only the others are sorted.
        .withColumn("_ordered", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(placed)))
        .withColumn("n_repeat_words", _repeated_words(window))
        .drop("_hashes", "_windows", "_ordered")
    )


def judge_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per document: its counts, ``base_failed`` (too few or too many repeated words) and ``kept``."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measure_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & compile_rules(rules)).alias("kept"),
        *(measure(r.measure).alias(r.measure) for r in rules))
