"""Allow and block lists for URLs, matched by hashed expressions.

Every URL is expanded into expressions: each suffix of its host joined with
each leading part of its path that ends in a slash. They meet the rules in an
equi-join on the first bytes of a digest; the full digest and the rule's whole
path then confirm a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from safetrace.llm.tables import LOWER, UPPER, whole
from safetrace.sources.tables import read_table

PREFIX_HEX = 8
BROADCAST_RULES = 200_000
SPLITS = 16

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def host_of(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(whole(url), r"(?s)://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(whole(url), r"(?s)://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.encode(F.concat(host, folder), "UTF-8"), 256)


def _folder(path: Column) -> Column:
    """A rule's path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def hashed_rules(rules: DataFrame) -> DataFrame:
    """Rules (action, host, path) with the digest of their host and folder. Rules with a null field are left out."""
    digest = _digest(F.col("host"), _folder(F.col("path")))
    return (rules.dropna(subset=["action", "host", "path"]).select("action", "host", "path")
            .withColumn("host", F.translate("host", UPPER, LOWER)).distinct()
            .withColumn("digest", digest).withColumn("prefix", F.substring("digest", 1, PREFIX_HEX)))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow",
               broadcast_rules: int = BROADCAST_RULES) -> DataFrame:
    """Give each page the verdict of the longest rule that fits its URL.

    A rule fits its host and all subdomains where the URL's path starts with
    the rule's. Of rules of one length that with the longer host wins, then
    ``block``. Pages that no rule fits get ``default``. Repeated pages keep
    their rows. A null URL has an empty host and path. Up to
    ``broadcast_rules`` rules are broadcast; more are joined by a shuffle in
    which each rule is repeated for the splits of a frequent expression.
    """
    hashed = hashed_rules(rules)
    # Rules with more labels or folders than any other decide how far URLs need expanding.
    most = hashed.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(F.split("host", r"\."))).alias("labels"),
                      F.max(F.size(F.split("path", "/"))).alias("folders")).first()
    pages = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url")).groupBy("page_id", "url").agg(F.count(F.lit(1)).alias("copies"))
    pages = pages.withColumn("host", host_of("url")).withColumn("path", path_of("url"))
    labels, parts = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most.labels or 1))),
                        lambda i: F.array_join(F.slice(labels, -i, i), "."))
    folders = F.transform(F.sequence(F.lit(0), F.least(F.size(parts), F.lit(most.folders or 1)) - 1),
                          lambda i: F.when(i == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))
    spelled = pages.withColumn("suffix", F.explode(hosts)).withColumn("folder", F.explode(folders))
    spelled = spelled.withColumn("full", _digest(F.col("suffix"), F.col("folder"))).withColumn("prefix", F.substring("full", 1, PREFIX_HEX))
    hashed = hashed.select("prefix", "digest", "action", F.col("host").alias("rule_host"), F.col("path").alias("rule_path"))
    if most.n <= broadcast_rules:
        met = spelled.join(F.broadcast(hashed), "prefix", "left")
    else:
        split = F.pmod(F.xxhash64("page_id", "url"), F.lit(SPLITS)).cast("int")
        met = spelled.withColumn("split", split).join(
            hashed.withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1)))), ["prefix", "split"], "left")
    fits = (F.col("digest") == F.col("full")) & (F.col("rule_host") == F.col("suffix")) & F.startswith("path", "rule_path")
    rule = F.when(fits, F.struct((F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
                                 F.col("action"), F.concat("rule_host", "rule_path").alias("rule")))
    best = met.groupBy("page_id", "url").agg(F.first("host").alias("host"), F.first("path").alias("path"), F.first("copies").alias("copies"),
                                             F.max(rule).alias("best"))
    return (best.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the library's example rules."""
    rules = spark.createDataFrame(RULES, "action string, host string, path string")
    return judge_urls(read_table(spark, tables_dir, "pages", ["page_id", "url"]), rules)
