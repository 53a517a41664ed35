"""Allow and block rules for URLs, matched by a sorted sweep.

A host is keyed by its labels in reverse ("net.example.www."), so a rule's host and all its
subdomains are one interval of keys, and the intervals of different rules nest or are apart.
Rules' bounds and hosts are sorted together; at each bound the stack of rules that hold from there
on is known, and each host takes the stack of the last bound before it.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: (verdict, host, path)
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
DEFAULT_VERDICT = "allow"
#: Hosts looked at to choose where the ranges of the sort begin; it affects no result.
RANGE_SAMPLE = 2048


def url_host(url: Column | str) -> Column:
    """Between the first "://" and the next "/", "?" or "#", with A-Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """What follows the host up to "?" or "#"; empty without "://"."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column | str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _bounds(rules: DataFrame) -> DataFrame:
    """(key, stack) where the set of rules in force changes."""
    keyed = rules.withColumn("key", host_key("host"))
    labels = F.split(F.expr("substring(key, 1, length(key) - 1)"), r"\.")
    outer = (keyed.select("key").distinct().withColumn("labels", labels)
             .select("key", F.explode(F.transform(F.sequence(F.lit(1), F.size("labels")), lambda n: F.concat(
                 F.array_join(F.slice("labels", F.lit(1), n), "."), F.lit(".")))).alias("over")))
    rule = F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"), "path",
                    F.concat("host", "path").alias("rule"), "verdict")
    stacks = (outer.join(keyed.select(F.col("key").alias("over"), rule.alias("rule")), "over").groupBy("key")
              .agg(F.collect_list("rule").alias("inside"), F.collect_list(F.when(F.col("over") != F.col("key"), F.col("rule"))).alias("outside")))
    after = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))  # "/" follows "."
    return stacks.select("key", F.col("inside").alias("stack")).unionByName(stacks.select(after.alias("key"), F.col("outside").alias("stack")))


def rules_in_force(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``stack``, the rules whose host is the row's host or a domain above it, to distinct hosts."""
    keyed = hosts.select("host", host_key("host").alias("key"))
    sample = sorted(r["key"] for r in keyed.orderBy(F.xxhash64("key")).limit(RANGE_SAMPLE).select("key").collect())
    begins = F.array(*[F.lit(k) for k in sample[8::8]]).cast("array<string>")
    ranges = len(sample[8::8]) + 1

    def ranged(df: DataFrame) -> DataFrame:
        return df.withColumn("range", F.size(F.filter(begins, lambda k: k <= F.col("key"))))

    bounds = ranged(_bounds(rules))
    # The stack in force where a range begins: that of the last bound in the ranges before it.
    last = bounds.groupBy("range").agg(F.max_by("stack", "key").alias("last"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    spine = hosts.sparkSession.range(ranges).select(F.col("id").cast("int").alias("range"))
    carried = spine.join(last, "range", "left").select("range", F.last("last", ignorenulls=True).over(before).alias("stack"))
    host = F.lit(None).cast("string").alias("host")
    events = (bounds.select("range", "key", F.lit(1).alias("kind"), "stack", host)
              .unionByName(carried.select("range", F.lit("").alias("key"), F.lit(0).alias("kind"), "stack", host)))
    swept = ranged(keyed).select("range", "key", F.lit(2).alias("kind"), F.lit(None).cast(events.schema["stack"].dataType).alias("stack"), "host")
    sweep = Window.partitionBy("range").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return (events.unionByName(swept).withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
            .where(F.col("kind") == 2).select("host", "stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, columns: Sequence[str], default: str = DEFAULT_VERDICT) -> DataFrame:
    """The given columns with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``rules`` has verdict, host and path.  A rule fits its host and all subdomains if the URL's
    path starts with the rule's path.  The longest fitting rule wins; of equal ones that with
    the longer host.  Null URLs and those without "://" have an empty host and path, which no rule
    fits.  Columns named like the added ones are replaced.
    """
    kept = [c for c in columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(F.struct(*kept).alias("row"), url_host("url").alias("host"), url_path("url").alias("path"))
    stacks = rules_in_force(split.select("host").distinct(), rules)
    fitting = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    return (split.join(stacks, "host", "left").withColumn("best", F.array_max(fitting))
            .select("row.*", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of the standing rules on every URL of ``pages``."""
    rules = spark.createDataFrame(list(RULES), "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"), rules, ["page_id"])
