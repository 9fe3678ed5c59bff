"""Quality rules for texts, kept as a ledger of measurements and failure bits.

Every rule is evaluated once per text. Policies are sets of rules: applying
another policy, or asking what a rule contributes to it, only reads the bits.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A named rule with its bit in the ledger; ``fails`` gets the measurements by name."""

    name: str
    bit: int
    fails: Callable[[Callable[[str], Column]], Column]


#: Bits are never reused: a changed threshold is a new rule.
RULES = (
    Rule("few_words", 0, lambda m: m("n_words") < 50),
    Rule("repeated_words", 1, lambda m: 100 * m("n_repeat_words") > 50 * m("n_words")),
    Rule("many_symbols", 2, lambda m: 10 * m("n_symbols") > m("n_words")),
    Rule("repeated_lines", 3, lambda m: 10 * m("n_dup_lines") > 3 * m("n_lines")),
    Rule("short_words", 4, lambda m: m("word_chars") < 2 * m("n_words")),
    Rule("long_words", 5, lambda m: m("word_chars") > 15 * m("n_words")),
)

#: Versions of the policy: the rules that a kept text must not fail.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "many_symbols", "repeated_lines", "short_words", "long_words"),
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where it is used inside of lambdas."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more in ``words``."""
    def covered(at: Column) -> Column:
        # each window covers three words, or those up to the next window's start
        gaps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("int"), lambda a, g: a + g)

    def repeated(windows: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(windows, i)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(windows, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3),
                         lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    placed = lambda h: F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
    count = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(
        _let(placed(h), lambda s: _let(F.sort_array(repeated(s)), covered))))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(count)


def measure(text: Column) -> Column:
    """A struct of whole counts for each text; all are 0 for a null, empty or blank one.

    Words are runs of characters other than ASCII white space. ``n_lines``
    counts the lines that hold a word and ``n_dup_lines`` those of them that
    equal an earlier line. Three-word windows are compared by 64-bit hashes.
    """
    text = F.coalesce(text, F.lit(""))
    bare = F.translate(text, WHITE, "")
    words = F.filter(F.split(text, "[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(F.translate(x, WHITE, " ")) != "")
    long = lambda c: c.cast("long")
    return F.struct(
        _let(words, lambda w: F.struct(long(F.size(w)).alias("n"), long(_repeat_words(w)).alias("r"))).alias("w"),
        long(F.length(bare)).alias("word_chars"),
        long(F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        _let(lines, lambda x: F.struct(long(F.size(x)).alias("n"),
                                       long(F.size(x) - F.size(F.array_distinct(x))).alias("d"))).alias("l"))


def ledger(docs: DataFrame, text: str = "text", measures: str = "measures", failed: str = "failed_rules") -> DataFrame:
    """``docs`` with a struct of measurements and a bigint of failure bits, one bit for each of ``RULES``.

    Existing columns of these two names are replaced; all rows stay.
    """
    m = F.col(measures)
    found = docs.withColumn(measures, measure(F.col(text)))
    found = found.withColumn(measures, F.struct(
        m["w"]["n"].alias("n_words"), m["word_chars"], m["n_symbols"], m["l"]["d"].alias("n_dup_lines"),
        m["l"]["n"].alias("n_lines"), m["w"]["r"].alias("n_repeat_words")))
    bits = F.lit(0).cast("long")
    for rule in RULES:
        bits = bits.bitwiseOR(F.when(rule.fails(lambda name: m[name]), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long"))
    return found.withColumn(failed, bits)


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << rule.bit for rule in RULES if rule.name in POLICIES[policy])


def passes(failed: Column, policy: str) -> Column:
    """Whether a text fails none of the policy's rules."""
    return failed.bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def ablations(entries: DataFrame, policy: str, failed: str = "failed_rules") -> DataFrame:
    """Per rule of the policy: texts that fail it, and texts that only it rejects.

    The ledger is first counted by distinct bit patterns, so it is read once
    and hardly anything is shuffled. An empty ledger gives zero counts.
    """
    bits = F.col(failed).bitwiseAND(F.lit(mask(policy)).cast("long"))
    patterns = entries.groupBy(bits.alias("bits")).agg(F.count("*").alias("n"))
    chosen = [r for r in RULES if r.name in POLICIES[policy]]
    total = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    counts = patterns.agg(F.array(*[
        F.struct(F.lit(r.name).alias("rule"),
                 total(F.col("bits").bitwiseAND(F.lit(1 << r.bit).cast("long")) != 0).alias("n_failed"),
                 total(F.col("bits") == (1 << r.bit)).alias("n_only_this")) for r in chosen]).alias("rules"))
    return counts.select(F.inline("rules"))
