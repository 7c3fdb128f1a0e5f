"""Allow and block web addresses by pattern rules, found through their rarest word.

A rule is written like an address without its scheme: ``example.net/en/`` fits
that host, its subdomains, and every path that starts with ``/en/``.  Without a
slash a rule is about the host alone.  ``*`` stands for any characters, and ``^`` for
one character other than a letter or digit, or for an end of the host or address; before
the first slash both stay within the host.  Hosts are written in small letters.

Every rule is filed under one literal word that all matching addresses
contain, the one that occurs in the fewest addresses.  An address looks up its own words
and runs the regular expressions of the rules found there, and no others.
Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portcullis.operators.iterate import materialize

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words that mark a host as unwanted in training text, by kind.
UNWANTED_HOST_WORDS = {
    "gambling": "bet bets betting bingo blackjack casino casinos gambling jackpot lottery poker roulette slots",
    "adult": "adult escort escorts erotic hentai nsfw nude nudes porn porno sex webcams xxx",
    "medicine sales": "cialis pharma pharmacy pills viagra",
    "advertising": "ad adclick ads adserver adservice banner banners clickbait doubleclick popads tracker tracking",
    "spam": "clickfarm linkfarm replica spam spammer warez",
}

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def small_letters(text: Column) -> Column:
    """A-Z lower-cased, everything else as it is."""
    return F.translate(text, CAPITALS, SMALL)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty where it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return small_letters(host), path


def host_word_rules(spark: SparkSession, words: dict[str, str] | None = None) -> DataFrame:
    """Blocking rules, as ``judge_urls`` takes them, for hosts that contain one of these words."""
    rows = [(f"*^{word}^*", "block", 0) for line in (words or UNWANTED_HOST_WORDS).values() for word in line.split()]
    return spark.createDataFrame(rows, "rule string, verdict string, priority int")


def _whole(rule: Column) -> Column:
    """The rule with a closing slash where it is about a host alone."""
    return F.when(F.contains(rule, F.lit("/")), rule).otherwise(F.concat(rule, F.lit("/")))


def rule_pattern(rule: Column) -> Column:
    """The regular expression that finds a rule in host and path put together."""
    literal = F.regexp_replace(rule, r"([\\.\[\]{}()+?|$])", r"\\$1")
    slash = F.instr(literal, "/")
    host = F.when(slash > 0, F.substring(literal, F.lit(1), slash - 1)).otherwise(literal)
    path = F.when(slash > 0, F.substring(literal, slash, F.length(literal))).otherwise(F.lit(r"(?=/|\z)"))

    def fill(part: Column, gap: str, run: str) -> Column:
        return F.replace(F.replace(part, F.lit("^"), F.lit(gap)), F.lit("*"), F.lit(run))

    return F.concat(F.lit(r"(?s)\A(?:[^/]*\.)?"), fill(host, rf"(?:(?!/){_GAP}|\A|(?=/|\z))", "[^/]*"),
                    F.when(slash > 0, fill(path, rf"(?:{_GAP}|\z)", ".*")).otherwise(path))


def rule_words(rule: Column) -> Column:
    """Words that each address found by the rule contains as wholes."""
    return F.regexp_extract_all(small_letters(_whole(rule)), F.lit(rf"(?<!{_WORD}|\*){_WORD}++(?!\*|\z)"), F.lit(0))


def url_words(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(small_letters(address), F.lit(f"{_WORD}+"), F.lit(0)))


def file_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Each rule's regular expression under its rarest word among ``addresses``.

    Rules without a whole literal word are filed under the empty word, which
    every address looks up.  The result is written, so that Spark knows its size
    when it chooses how to join it.
    """
    known = rules.where("rule is not null").select("rule", "verdict", "priority").distinct()
    words = known.select("rule", F.explode_outer(F.array_distinct(rule_words(F.col("rule")))).alias("word"))
    wanted = words.select("word").where("word is not null").distinct()
    counts = (addresses.select(F.explode(url_words(F.col("address"))).alias("word"))
              .join(wanted, "word", "left_semi").groupBy("word").agg(F.count("*").alias("seen")))
    rarest = (words.join(counts, "word", "left").groupBy("rule")
              .agg(F.min(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "word")).alias("least")))
    filed = known.join(rarest, "rule").select(F.coalesce("least.word", F.lit("")).alias("word"), "rule", "verdict", "priority",
                                              rule_pattern(F.col("rule")).alias("pattern"))
    return materialize(filed, "url_rules")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path`` and the struct ``found``: rule, verdict and priority of the best rule.

    ``rules`` has the columns ``rule``, ``verdict`` and ``priority``.  Of the rules that fit an
    address the one with the highest priority wins, then the longest, then
    the first in code-point order; ``found`` is null where none fits.  Each row
    of ``pages`` stays, also repeated ones and those without a URL, whose host and
    path are empty.  Columns of ``pages`` named host, path or found are replaced.
    Each distinct address is judged once.
    """
    host, path = split_url(F.col(url))
    kept = [name for name in pages.columns if name.lower() not in ("host", "path", "found", "_address")]
    located = pages.withColumns({"_host": host, "_path": path}).select(*kept, F.col("_host").alias("host"), F.col("_path").alias("path"))
    addresses = located.select(F.concat("host", "path").alias("address")).distinct()
    words = F.array_append(url_words(F.col("address")), F.lit(""))
    fits = (addresses.select("address", F.explode(words).alias("word")).join(file_rules(addresses, rules), "word")
            .where(F.expr("address rlike pattern")))
    best = F.min(F.struct((-F.col("priority")).alias("after"), (-F.length("rule")).alias("shorter"), "rule", "verdict", "priority"))
    found = fits.groupBy(F.col("address").alias("_address")).agg(best.alias("best")).select(
        "_address", F.struct("best.rule", "best.verdict", "best.priority").alias("found"))
    return located.join(found, F.concat("host", "path") == F.col("_address"), "left").drop("_address")
