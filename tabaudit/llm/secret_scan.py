"""Secret scans over every historical version of a text, with a ledger of what was scanned before.

Texts are addressed by their SHA-256 digest.  The ledger lists, for every digest, the rule versions it
was scanned with and the findings; a scan only reads digests and rule versions that are not
in it yet, and findings are joined back to every path whose versions have that content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabaudit.session import run_dir


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first, count if ``group`` has ``least`` characters or more."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


#: A run too short for ``least`` holds no longer match, so the last two patterns may ask for the length themselves.
RULES = [
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, "AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, "[0-9a-f]{24,}", 0, 24),
]
LEDGER = "blob string, scanned array<string>, findings array<struct<start: int, rule: string, end: int>>"


def findings_of(text: Column, rule: Rule) -> Column:
    """An array of (start, rule, end) in code points; empty for a text without matches."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    parts = F.arrays_zip(between.alias("gap"), F.transform(matches, F.length).alias("size"), F.transform(values, F.length).alias("value"))
    none = F.array().cast("array<struct<start: int, rule: string, end: int>>")
    walked = F.aggregate(
        parts, F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda acc, part: F.struct(
            (acc["at"] + part["gap"] + F.coalesce(part["size"], F.lit(0))).alias("at"),
            F.when(part["value"] >= rule.least, F.concat(acc["found"], F.array(F.struct(
                (acc["at"] + part["gap"]).alias("start"), F.lit(rule.name).alias("rule"),
                (acc["at"] + part["gap"] + part["size"]).alias("end"))))).otherwise(acc["found"]).alias("found")))["found"]
    return F.when(text.rlike(rule.pattern), walked).otherwise(none)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """One row per digest with all that is known of it; an absent ledger is empty."""
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(
        F.flatten(F.collect_set("scanned")).alias("scanned"), F.array_distinct(F.flatten(F.collect_set("findings"))).alias("findings"))


def scan_versions(versions: DataFrame, ledger: str, rules: list[Rule] = RULES, text: str = "text") -> DataFrame:
    """``versions`` with a column ``findings``: (start, rule, end) of every secret, in order.

    Each distinct text is scanned once per rule version, also across calls with the same
    ``ledger`` folder.  A null text is empty and has no findings.  Repeated rows stay, and any
    other columns are kept; one named ``findings`` is replaced.
    """
    spark = versions.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    blobs = versions.select(F.sha2(content.cast("binary"), 256).alias("blob"), content.alias("content")).dropDuplicates(["blob"])
    known = read_ledger(spark, ledger).select("blob", "scanned")
    pending = blobs.join(known, "blob", "left").withColumn("scanned", F.coalesce("scanned", F.array().cast("array<string>")))
    due = {rule: ~F.array_contains("scanned", rule.name) for rule in rules}
    none = F.array().cast("array<struct<start: int, rule: string, end: int>>")
    fresh = pending.select(
        "blob", F.array_except(F.array(*(F.lit(rule.name) for rule in rules)), "scanned").alias("scanned"),
        F.concat(*(F.when(due[rule], findings_of(F.col("content"), rule)).otherwise(none) for rule in rules)).alias("findings"))
    fresh.where(F.size("scanned") > 0).write.mode("append").parquet(ledger)

    order = F.array(*(F.lit(rule.name) for rule in rules))
    current = F.filter("findings", lambda x: F.array_contains(order, x["rule"]))
    ranked = F.array_sort(F.transform(current, lambda x: F.struct(
        x["start"].alias("start"), F.array_position(order, x["rule"]).alias("rank"), x["end"].alias("end"), x["rule"].alias("rule"))))
    found = read_ledger(spark, ledger).where(F.size("findings") > 0).select(
        F.col("blob").alias("_blob"), F.transform(ranked, lambda x: F.struct(x["start"], x["rule"], x["end"])).alias("_findings"))
    return versions.withColumn("_blob", F.sha2(content.cast("binary"), 256)).join(found, "_blob", "left").withColumn(
        "findings", F.coalesce("_findings", none)).drop("_blob", "_findings")


def redact_secrets(docs: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """``docs`` with every found secret replaced by ``[secret]``; all rows and all other text stay."""
    last = F.struct(F.lit(1).alias("at"), F.lit("").alias("kept"))
    kept = F.aggregate("findings", last, lambda acc, x: F.when(x["end"] < acc["at"], acc).otherwise(F.struct(
        (x["end"] + 1).alias("at"),
        F.concat(acc["kept"], F.substr(F.col(text), acc["at"], F.greatest(x["start"] + 1 - acc["at"], F.lit(0))), F.lit("[secret]")).alias("kept"))))
    clean = F.concat(kept["kept"], F.substr(F.col(text), kept["at"]))
    found = scan_versions(docs, ledger, text=text)
    return found.withColumn(text, F.when(F.size("findings") > 0, clean).otherwise(F.col(text))).select(docs.columns)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of secrets of each kind and where they are, over a ledger of its own."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = scan_versions(docs, f"{run_dir(spark, 'secrets')}/ledger").select("doc_id", "findings")
    kind = lambda x: F.split_part(x["rule"], F.lit(":"), F.lit(1))
    count = lambda name: F.size(F.filter("findings", lambda x: kind(x) == name)).cast("long")
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", kind(x), x["start"], x["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))
