"""Quality rules for texts: fixed base checks and a decision list learned from labels.

All measurements are column expressions, so they run where the texts are read.  The decision
list is learned by sequential covering: a rule grows by the threshold condition that best
separates labelled bad texts from good ones, loses conditions that do not pay on texts set
aside for pruning, and then the texts it covers leave the search for the next rule.  Every step
is one aggregation over a small table of measurements.  The rules become one ordered Spark
``CASE WHEN`` expression that anyone can read and change.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import load
from shoplens.session import ensure_checkpoint_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_RULES = 6
MAX_CONDITIONS = 3
MIN_COVERED = 5
#: Share of bad texts that a rule must reach among the labelled texts it covers.
MIN_PRECISION = 0.97

_SPACE = "[\\x20\\x09-\\x0D]"

#: Measurements that rules may use, with the thresholds they are compared with.
THRESHOLDS: dict[str, list[float]] = {
    "symbols_per_word": [0.02, 0.05, 0.1, 0.2, 0.4, 0.8],
    "marks_per_word": [0.3, 0.5, 0.8, 1.2],
    "capitals_share": [0.1, 0.2, 0.4, 0.6],
    "repeat_words_share": [0.1, 0.2, 0.3, 0.5, 0.7],
    "echo_words_share": [0.05, 0.1, 0.2, 0.4],
    "dup_lines_share": [0.1, 0.2, 0.3, 0.5],
    "word_length": [2.5, 3.5, 7.0, 9.0, 12.0],
    "words": [10, 20, 50, 100],
}


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_window_words(hashes: Column) -> Column:
    """Words inside three-word windows that occur twice or more, from the words' hashes.

    Each window becomes one integer: its hash, with its place in the low bits.  Sorted, equal
    windows are neighbours, and their places tell which words they cover.
    """

    def sorted_windows(w: Column, low: Column) -> Column:
        def window(x: Column, i: Column) -> Column:
            name = F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))
            return name.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("bigint"))

        return F.sort_array(F.slice(F.transform(w, window), 1, F.size(w) - 2))

    def covered(windows: Column, low: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a.bitwiseXOR(b).between(F.lit(0), low), F.lit(False))

        def is_repeated(k: Column, i: Column) -> Column:
            return same(k, F.get(windows, i - 1)) | same(k, F.get(windows, i + 1))

        def add(state: Column, place: Column) -> Column:
            return F.struct(
                (state["total"] + F.least(F.lit(3).cast("bigint"), place - state["last"])).alias("total"),
                place.alias("last"),
            )

        places = F.sort_array(F.transform(F.filter(windows, is_repeated), lambda k: k.bitwiseAND(low)))
        start = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(-3).cast("bigint").alias("last"))
        return F.aggregate(places, start, add, lambda state: state["total"])

    def count(w: Column) -> Column:
        low = F.pow(F.lit(2), F.length(F.bin(F.size(w).cast("bigint")))).cast("bigint") - 1
        return _with(low, lambda low: _with(sorted_windows(w, low), lambda windows: covered(windows, low)))

    return F.when(F.size(hashes) >= 3, count(hashes)).otherwise(F.lit(0).cast("bigint"))


def _lines_seen_before(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    return _with(F.transform(lines, lambda line: F.xxhash64(line)), lambda h: F.size(h) - F.size(F.array_distinct(h)))


def measure_texts(documents: DataFrame) -> DataFrame:
    """(doc_id, counts...) of every row; a null text measures like an empty one.

    Words are runs of characters other than space, tab and line-break characters.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def of_words(words: Column) -> Column:
        def of_hashes(hashes: Column) -> Column:
            return F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
                F.size(F.filter(hashes, lambda h, i: h == F.get(hashes, i - 1))).cast("bigint").alias("n_echo_words"),
                _repeated_window_words(hashes).alias("n_repeat_words"),
            )

        return _with(F.transform(words, lambda w: F.xxhash64(w)), of_hashes)

    words = F.filter(F.split(text, _SPACE + "+", -1), lambda w: w != "")
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        _with(words, of_words).alias("of_words"),
        F.char_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.char_length(F.regexp_replace(text, "[^!?|*#%&$]+", "")).cast("bigint").alias("n_marks"),
        F.char_length(F.regexp_replace(text, "[^A-Z]+", "")).cast("bigint").alias("n_capitals"),
        F.size(F.split(text, "\n", -1)).cast("bigint").alias("n_lines"),
        _lines_seen_before(text).cast("bigint").alias("n_dup_lines"),
    ).select("doc_id", "of_words.*", "n_symbols", "n_marks", "n_capitals", "n_lines", "n_dup_lines")


def _shares() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "capitals_share": F.col("n_capitals") / chars,
        "repeat_words_share": F.col("n_repeat_words") / words,
        "echo_words_share": F.col("n_echo_words") / words,
        "dup_lines_share": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "word_length": F.col("word_chars") / words,
        "words": F.col("n_words").cast("double"),
    }


@dataclass(frozen=True)
class Condition:
    """A measurement above (or not above) a threshold."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = _shares()[self.measure]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def rule_column(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def _counts(rows: DataFrame, tests: list[Column]) -> list[tuple[int, int]]:
    """(bad, good) texts that pass each test, in one aggregation."""
    sums = []
    for i, test in enumerate(tests):
        sums.append(F.count_if(test & (F.col("label") == 0)).alias(f"bad_{i}"))
        sums.append(F.count_if(test & (F.col("label") == 1)).alias(f"good_{i}"))
    row = rows.agg(*sums).first()
    return [(row[2 * i], row[2 * i + 1]) for i in range(len(tests))]


def _gain(before: tuple[int, int], after: tuple[int, int]) -> float:
    """Bad texts kept times the information won about them."""
    if not after[0]:
        return float("-inf")
    return after[0] * (math.log2(after[0] / sum(after)) - math.log2(before[0] / sum(before)))


def _grow(rows: DataFrame) -> Rule:
    """Add the best condition until the rule covers no good text."""
    literals = [Condition(m, above, t) for m, steps in THRESHOLDS.items() for t in steps for above in (True, False)]
    rule: Rule = ()
    tests = [F.lit(True)] + [c.column() for c in literals]
    covered = None
    while len(rule) < MAX_CONDITIONS:
        counts = _counts(rows.where(rule_column(rule)), tests)
        covered = counts[0]
        if not covered[0] or (rule and not covered[1]):
            break
        gains = [_gain(covered, c) for c in counts[1:]]
        best = max(range(len(literals)), key=gains.__getitem__)
        if gains[best] <= 0:
            break
        rule += (literals[best],)
    return rule


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """An ordered list of rules for bad texts, from measurements with a ``label`` of 0 or 1.

    A third of the rows, by a hash of the id, is set aside for pruning.  Without labelled
    rows of both kinds the list is empty.
    """
    rows = labelled.withColumn("prune", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).checkpoint()
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        rule = _grow(rows.where("not prune"))
        if not rule:
            break
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        pruned = _counts(rows.where("prune"), [rule_column(r) for r in shorter])
        worth = [(bad - good) / (bad + good) if bad + good else -1.0 for bad, good in pruned]
        rule = shorter[worth.index(max(worth))]
        bad, good = _counts(rows, [rule_column(rule)])[0]
        if bad < MIN_COVERED or bad < MIN_PRECISION * (bad + good):
            break
        rules.append(rule)
        rows = rows.where(~rule_column(rule))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The rules as one ordered conditional expression: the reason to drop a text, or null."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(rule_column(rule), F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def judge_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, base verdict and learned verdict of every document row.

    ``base_failed`` marks texts with fewer than 50 words or with more than half of their words in
    repeated three-word windows.  ``reason`` names the learned rule that a text meets, and
    ``kept`` is true when neither speaks against it.  Labels are (doc_id, quality); rows with a
    null are skipped, and so are documents whose labels contradict each other.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    measured = measure_texts(documents).checkpoint()
    marks = (
        labels.where("quality in (0, 1)")
        .groupBy(F.col("doc_id").cast("bigint").alias("doc_id"))
        .agg(F.min("quality").alias("label"), F.max("quality").alias("other"))
        .where("label = other")
        .select("doc_id", "label")
    )
    rules = learn_rules(measured.join(marks, "doc_id"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        F.lit(100) * F.col("n_repeat_words") > F.lit(MAX_REPEAT_PERCENT) * F.col("n_words")
    )
    return (
        measured.withColumn("base_failed", base_failed)
        .withColumn("reason", verdict(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("reason").isNull())
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' measurements and verdict for every document."""
    judged = judge_texts(load(spark, folder, "documents"), load(spark, folder, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "reason")
