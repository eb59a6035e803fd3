"""URL filtering: a list of host and path rules, and rules mined from labelled URLs for what the list leaves open."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

# (verdict, host, path): a rule holds for the host with its subdomains and for paths that begin like its own.
LISTED_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
MIN_SUPPORT = 0.01      # share of the labelled URLs that a mined rule must hold for
MIN_CONFIDENCE = 0.6    # share of the URLs with its tokens that must carry its verdict
DEFAULT_VERDICT = "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (lower case) and ``path`` (without query and fragment); both empty for null and relative URLs."""
    absolute = F.coalesce(F.instr(url, "://") > 0, F.lit(False))
    rest = F.when(absolute, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return pages.withColumn("host", F.translate(host, UPPER, LOWER)).withColumn(
        "path", F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0))


def listed_rule(rules: Sequence[tuple[str, str, str]] = LISTED_RULES) -> Column:
    """The longest rule of a short list that fits ``host`` and ``path``, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens() -> Column:
    """The distinct parts of ``host`` and ``path`` that a rule may name: host labels and path words, not numbers."""
    labels = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.regexp_extract_all("path", F.lit(r"[A-Za-z_-]+"), F.lit(0)),
                        lambda x: F.concat(F.lit("path:"), F.lower(x)))
    return F.array_sort(F.array_distinct(F.concat(F.filter(labels, lambda x: x != "host:"), words)))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that imply a verdict: ``(antecedent, mined_verdict, confidence, support)``.

    ``labelled`` has ``tokens`` and ``verdict``.  FP-growth finds the frequent combinations; each frequent
    set needs ``min_support`` of the rows, so their number has a bound that does not grow with the input.
    """
    items = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    return model.associationRules.filter(F.col("consequent")[0].startswith("verdict:")).select(
        "antecedent", F.substr(F.col("consequent")[0], F.lit(len("verdict:") + 1)).alias("mined_verdict"),
        "confidence", "support")


def match_rules(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """The best mined rule of every distinct ``tokens`` array that one fits: ``(tokens, mined_verdict)``.

    An inverted index from token to rule finds the rules that share a token; those with all their tokens
    present fit.  The most confident wins, then the one with more tokens, more support, and first by name.
    """
    index = rules.select("*", F.explode("antecedent").alias("token"))
    hits = tokens.distinct().select("tokens", F.explode("tokens").alias("token")).join(index, "token").groupBy(
        "tokens", "antecedent", "mined_verdict", "confidence", "support").agg(F.count(F.lit(1)).alias("present")).filter(
        F.col("present") == F.size("antecedent"))
    best = F.struct(F.col("confidence"), F.size("antecedent").alias("n"), F.col("support"), F.col("antecedent"),
                    F.col("mined_verdict"))
    return hits.groupBy("tokens").agg(F.max(best)["mined_verdict"].alias("mined_verdict"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = LISTED_RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every page.

    URLs that a listed rule fits get its verdict.  They are also the labels from which rules for all other
    URLs are mined; URLs that no rule fits, null ones among them, are allowed.
    """
    found = with_host_and_path(pages.select("page_id", "url")).select(
        "page_id", "host", "path", url_tokens().alias("tokens"), listed_rule(rules).alias("listed"))
    mined = mine_rules(found.filter("listed is not null").select("tokens", "listed.verdict"))
    matched = match_rules(found.filter("listed is null").select("tokens"), mined)
    return found.join(matched, "tokens", "left").select(
        "page_id", "host", "path", "listed.rule",
        F.coalesce("listed.verdict", "mined_verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``judge_urls`` of all pages."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
