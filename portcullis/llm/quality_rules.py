"""Rule-based quality filtering with a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one integer whose bits name the failed rules.  Policies are named sets of
rules, so a new policy version, or the question what a policy would do without
one of its rules, needs only bit operations on the ledger and never the texts.

All expressions are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[\\x20\\x09-\\x0D]+"
WINDOW = 3

#: Rules in the order of their bits; each is true for a document that fails.
#: New rules go to the end, so that ledgers already written keep their meaning.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "many_capitals": "10 * n_capitals > 3 * word_chars",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "long_words": "word_chars > 100 * n_words",
}
#: Rules that each policy version applies.
POLICIES = {1: ("few_words", "repeated_words"), 2: tuple(RULES)}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


def mask(policy: int) -> int:
    """The bits of the rules that a policy version applies."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_window_words(words: Column) -> Column:
    """Words that stand in a run of three words found twice or more in the text.

    The runs are sorted by their hashes, which brings equal runs together; the
    places of those are sorted again and the words they cover are counted.
    """
    runs = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
                       lambda word, at: F.struct(F.xxhash64(word, *(F.get(words, at + k) for k in range(1, WINDOW))).alias("run"), at.alias("at")))

    def covered(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda x, i: F.coalesce(x.run == F.get(ordered, i - 1).run, F.lit(False))
                         | F.coalesce(x.run == F.get(ordered, i + 1).run, F.lit(False)))
        return F.aggregate(F.sort_array(F.transform(twice, lambda x: x["at"])),
                           F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
                           lambda sum_, at: F.struct((sum_.words + F.least(F.lit(WINDOW), at - sum_["last"])).alias("words"), at.alias("last")),
                           lambda sum_: sum_.words.cast("long"))

    return _let(F.sort_array(runs), covered)


def _measures(text: Column) -> Column:
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\u000b\f\r"))) > 0)

    def of(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_window_words(words).alias("n_repeat_words"))

    def count(letters: str) -> Column:
        return (F.length(text) - F.length(F.regexp_replace(text, letters, ""))).cast("long")

    return F.array(F.struct(
        _let(words, of).alias("words"),
        count("[#*$%&|<>]+").alias("n_symbols"), count("\\p{Lu}+").alias("n_capitals"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))).alias("lines")))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements and ``failures``, whose bits name the failed ``RULES``.

    A null text counts as an empty one, which fails ``few_words`` only.  All
    rows and columns stay; a column that is named like one added here is
    replaced.  Repeated rows are judged alike.
    """
    docs = docs.drop(*(c for c in (*MEASURES, "failures") if c != text))
    measured = docs.select("*", F.explode(_measures(F.coalesce(F.col(text).cast("string"), F.lit("")))).alias("_measured"))
    found = {"n_symbols": "n_symbols", "n_capitals": "n_capitals", "n_lines": "lines.n_lines", "n_dup_lines": "lines.n_dup_lines"}
    measured = measured.select(*docs.columns, *(F.col(f"_measured.{found.get(name, f'words.{name}')}").alias(name) for name in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def fails(policy: int) -> Column:
    """Whether a ledger row fails any rule of a policy version."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) != 0


def apply_policy(docs: DataFrame, policy: int = max(POLICIES), text: str = "text") -> DataFrame:
    """The documents that fail no rule of the policy, with their own columns only."""
    kept = docs.columns
    renamed = docs.toDF(*(f"_{i}" for i in range(len(kept))))
    passed = ledger(renamed, f"_{kept.index(text)}").where(~fails(policy))
    return passed.select(*(F.col(f"_{i}").alias(name) for i, name in enumerate(kept)))


def ablation(rows: DataFrame, policy: int = max(POLICIES)) -> DataFrame:
    """What each rule of a policy does, from a ledger.

    Per rule: documents that fail it, those that fail it alone, and those
    that the policy would keep without it.  Rows are first counted per
    combination of bits, of which there are few.
    """
    bits = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                     for bit, name in enumerate(RULES) if name in POLICIES[policy]))
    combined = rows.groupBy(F.col("failures").bitwiseAND(F.lit(mask(policy)).cast("long")).alias("failures")).count()
    fails_rule = F.col("failures").bitwiseAND(F.col("bit")) != 0
    others = F.col("failures").bitwiseAND(F.bitwise_not("bit"))
    return (combined.select("failures", "count", F.inline(bits))
            .groupBy("rule").agg(F.sum(F.when(fails_rule, F.col("count")).otherwise(0)).alias("failed"),
                                 F.sum(F.when(F.col("failures") == F.col("bit"), F.col("count")).otherwise(0)).alias("failed_alone"),
                                 F.sum(F.when(others == 0, F.col("count")).otherwise(0)).alias("kept_without")))
