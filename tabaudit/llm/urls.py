"""URL filter rules applied by a sorted sweep.

A host is written with its labels reversed and each followed by a dot, so a rule for a host and
its subdomains covers one interval of keys: ``net.`` up to, but not including, ``net/``.
Such intervals are nested or apart.  In a sweep over the sorted keys the rules that are open at a
URL are therefore those on the stack of the last interval that began before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
DEFAULT = "allow"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Per host with rules its key and ``stack``: its own rules and those of the hosts above it."""
    own = rules.select(
        host_key(F.col("host")).alias("key"),
        F.struct(F.length(F.concat("host", "path")).alias("size"), F.length("host").alias("host_size"), F.concat("host", "path").alias("rule"),
                 "path", "action", F.regexp_replace(host_key(F.col("host")), r"\.$", "/").alias("until")).alias("entry"))
    labels = F.split(F.expr("substring(key, 1, length(key) - 1)"), r"\.")
    above = own.select("key").distinct().withColumn("depth", F.explode(F.sequence(F.lit(1), F.size(labels)))).select(
        "key", F.concat(F.array_join(F.slice(labels, F.lit(1), F.col("depth")), "."), F.lit(".")).alias("outer"))
    return above.join(own.withColumnRenamed("key", "outer"), "outer").groupBy("key").agg(F.sort_array(F.collect_set("entry"), asc=False).alias("stack"))


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = DEFAULT, url: str = "url", sweeps: int | None = None) -> DataFrame:
    """``urls`` with a column ``judged``: host, path, rule and verdict.

    ``rules`` has columns host, path and action.  A rule fits its host and all subdomains if the
    URL's path starts with the rule's; the longest one wins, then the one with the longer host, and
    without any the verdict is ``default``.  A null URL, or one without ``://``, has an empty host and path.
    Repeated rows stay; a column named ``judged`` is replaced.

    URLs are dealt at random over ``sweeps`` sorted runs (by default as many as there are shuffle
    partitions), and the rules join each of them, so neither a common host nor a common URL is a hot key.
    """
    runs = sweeps or int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row = F.struct(*(F.col(f"`{name}`") for name in urls.columns))
    pages = urls.select(
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(runs)).cast("int").alias("run"), host_of(F.col(url)).alias("host"),
        path_of(F.col(url)).alias("path"), row.alias("row")).withColumn("key", host_key(F.col("host")))
    stacks = rule_stacks(rules).withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))))
    events = pages.unionByName(stacks, allowMissingColumns=True)
    # A rule sorts before the URLs with its own key: its row is null.
    sweep = Window.partitionBy("run").orderBy("key", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = events.withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).where(F.col("row").isNotNull())
    winner = F.get(F.filter("open", lambda x: (F.col("key") < x["until"]) & F.startswith(F.col("path"), x["path"])), F.lit(0))
    judged = F.struct("host", "path", winner["rule"].alias("rule"), F.coalesce(winner["action"], F.lit(default)).alias("verdict"))
    kept = [F.col("row")[name].alias(name) for name in urls.columns if name != "judged"]
    return swept.select(*kept, judged.alias("judged"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page's URL."""
    rules = spark.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(host).alias("host"), F.lit(path).alias("path"), F.lit(action).alias("action")) for host, path, action in RULES))))
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "judged.*")
