"""Rules of text quality: a table of thresholds on ratios, compiled into one projection of built-in expressions.

Words are runs of characters other than the ASCII blanks. Null and empty texts have no words and fail
the rule on length. Stop words are counted as they stand in the text, in any of the languages below.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
STOP_WORDS = (
    "the of and to in is that it for was on are as with be by this have from or had not but what all were when an "
    "der die das und ist nicht ein eine zu den von mit auf für im dem "
    "le la les de des et un une est que dans pour sur qui pas en au du "
    "el los las y que se por con para una del al es no lo su"
).split()


@dataclass(frozen=True)
class Rule:
    """Texts whose ``ratio`` lies below ``least`` or above ``most`` break the rule."""

    name: str
    ratio: str
    least: float | None = None
    most: float | None = None

    def broken(self) -> Column:
        value = F.expr(self.ratio)
        outside = F.lit(False)
        if self.least is not None:
            outside |= value < self.least
        if self.most is not None:
            outside |= value > self.most
        return F.coalesce(outside, F.lit(False))


#: Rules that every kept text meets: enough words, and not mostly repeated three-word passages.
BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_words", "100 * n_repeat_words / nullif(n_words, 0)", most=50),
)
RULES = (
    Rule("word_length", "word_chars / nullif(n_words, 0)", least=2, most=12),
    Rule("symbols", "n_symbols / nullif(n_words, 0)", most=0.1),
    Rule("stop_words", "n_stop_words / nullif(n_words, 0)", least=0.05),
    Rule("repeated_lines", "n_dup_lines / nullif(n_lines, 0)", most=0.4),
)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules are stated in.

    ``n_words``; ``word_chars``, their characters; ``n_symbols``; ``n_stop_words``; ``n_lines``, lines
    with a word; ``n_dup_lines``, those equal to an earlier one; ``n_repeat_words``, words in windows of
    three words that occur twice or more in the text. They replace columns of the same names.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")
    blank = "[\\x20\\x09-\\x0D]+"
    whole = F.coalesce(F.col(text), F.lit(""))
    return (
        docs.withColumn("_words", F.filter(F.split(whole, blank), lambda w: w != ""))
        .withColumn("_lines", F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""))
        .withColumn("_windows", F.expr(
            "transform(sequence(0L, greatest(size(_words) - 3L, 0L)), i -> xxhash64(get(_words, int(i)), get(_words, int(i + 1)), get(_words, int(i + 2))))"))
        # Only texts in which two windows' hashes agree are searched for the windows' places.
        .withColumn("_order", F.expr("""
            CASE WHEN size(_words) > 3 AND size(array_distinct(_windows)) < size(_windows) THEN
              sort_array(transform(_windows, (h, i) -> pmod(h, 4611686018427387904 div size(_windows)) * size(_windows) + i)) END"""))
        .withColumn("_again", F.expr("""
            filter(sequence(1, greatest(size(_order) - 1, 1)), k ->
              get(_order, k) div size(_order) = get(_order, k - 1) div size(_order)
              AND slice(_words, int(get(_order, k) % size(_order)) + 1, 3) = slice(_words, int(get(_order, k - 1) % size(_order)) + 1, 3))"""))
        .withColumn("_found", F.expr(
            "array_distinct(flatten(transform(_again, k -> array(int(get(_order, k) % size(_order)), int(get(_order, k - 1) % size(_order))))))"))
        # A filter on the counts is applied to them, not moved below and worked out again from the text.
        .select(*[name for name in docs.columns if name not in names], F.inline(F.array(F.struct(
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.translate(whole, BLANKS, "")).cast("long").alias("word_chars"),
            (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.expr("CASE WHEN _order IS NULL THEN 0L ELSE "
                   "bigint(size(array_distinct(flatten(transform(_found, i -> array(i, i + 1, i + 2)))))) END").alias("n_repeat_words"),
        ))))
    )


def apply_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the measured counts, ``base_failed``, ``kept`` and ``broken``, the names of the rules broken.

    These replace columns of the same names; all others stay.
    """
    every = (*BASE_RULES, *rules)
    broken = F.filter(F.array(*[F.when(rule.broken(), F.lit(rule.name)) for rule in every]), lambda name: name.isNotNull())
    base = F.lit(False)
    for rule in BASE_RULES:
        base |= rule.broken()
    return measure(docs, text).withColumns({"base_failed": base, "broken": broken}).withColumn("kept", F.size("broken") == 0)
