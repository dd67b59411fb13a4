"""Allow and block rules for web addresses, applied by a sort-merge range join.

A host's labels are reversed ("www.example.com" becomes "com.example.www."), so that a host and all
its subdomains are neighbours in sorted order and a rule covers an interval. Rules and addresses are
sorted together and swept once. Every rule carries the stack of rules that enclose it, so at each
address the last rule passed tells all that may still be open, and the innermost that covers the
address applies. The sweep runs on ranges of the sorted rows; the stack open at the end of one range
is handed to the next. Rules for a path are swept per path prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.session import reliable_checkpoint

#: Longer wins: ``example.com/en/`` covers the paths under /en/ of example.com and its subdomains.
RULES = """
    SELECT * FROM VALUES ('com/', 'allow'), ('example.com/en/', 'block'), ('www.example.com/en/', 'allow'),
    ('net/es/', 'block'), ('net/fr/', 'block') AS rules(rule, verdict)
"""
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _reversed(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _stacked(rules: DataFrame) -> DataFrame:
    """Rules ``(prefix, key, rule, verdict)`` with the stack of those around each, outermost first, itself last."""
    labels = F.split("key", r"\.")
    outer = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    inner = rules.select("prefix", "key", F.explode(outer).alias("around"))
    around = rules.select(F.col("prefix").alias("p"), F.col("key").alias("k"), F.struct(F.length("key").alias("depth"), "prefix", "key", "rule", "verdict").alias("entry"))
    found = inner.join(around, (F.col("prefix") == F.col("p")) & (F.col("around") == F.col("k")))
    return found.groupBy("prefix", "key").agg(F.sort_array(F.collect_list("entry")).alias("stack"))


def _sweep(points: DataFrame, rules: DataFrame) -> DataFrame:
    """For ``points(prefix, key, host, path)`` the innermost rule of the same prefix whose key begins theirs, or null."""
    starts = _stacked(rules).select("prefix", "key", F.lit("").alias("host"), F.lit("").alias("path"), "stack")
    events = starts.unionByName(points, allowMissingColumns=True)
    order = ["prefix", "key", F.col("stack").isNull(), "path"]
    events = reliable_checkpoint(events.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    passed = F.last("stack", ignorenulls=True).over(Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    # one row for each range
    ends = events.groupBy("range").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.struct("prefix", "key"))).alias("end"))
    handed = ends.select(F.col("range").alias("r"), F.last("end", ignorenulls=True).over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)).alias("handed"))
    swept = events.withColumn("passed", passed).where("stack is null").join(F.broadcast(handed), F.col("range") == F.col("r"))
    open_ = F.filter(F.coalesce("passed", "handed"), lambda e: (e["prefix"] == F.col("prefix")) & F.col("key").startswith(e["key"]))
    return swept.select("host", "path", F.try_element_at(open_, F.lit(-1)).alias("best"))


def judge_addresses(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """The rows of ``pages(url, ...)`` with ``host``, ``path``, the ``rule`` that applies (or null) and its ``verdict``.

    ``rules(rule, verdict)`` are written ``host/path``; a rule covers its host and all subdomains
    where the address's path begins with the rule's. The longest applies, of equally long ones the
    longer host. Where a rule is listed twice, ``block`` holds; null rules are left out. An address
    that is null or has no ``://`` has an empty host and path. Columns of ``pages`` named like the new
    ones are replaced.
    """
    rules = rules.where("rule is not null").select(
        F.regexp_extract("rule", "^[^/]*/.*$", 0).alias("rule"), _lower(F.substring_index("rule", "/", 1)).alias("host"), F.coalesce("verdict", F.lit(otherwise)).alias("verdict")
    )
    rules = rules.where("rule <> ''").withColumn("prefix", F.expr("substring(rule, length(host) + 1)")).withColumn("key", _reversed(F.col("host")))
    rules = rules.groupBy("prefix", "key").agg(F.min("rule").alias("rule"), F.max("verdict").alias("verdict"))

    url = F.coalesce("url", F.lit(""))
    pages = pages.withColumns({"host": _lower(F.regexp_extract(url, _ADDRESS, 1)), "path": F.regexp_extract(url, _ADDRESS, 2)})
    addresses = pages.select("host", "path").distinct().withColumn("key", _reversed(F.col("host")))
    lengths = [row[0] for row in rules.select(F.length("prefix")).distinct().collect()]  # no more than the longest rule has characters
    prefixes = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    points = addresses.withColumn("prefix", F.explode(prefixes)).join(rules.select("prefix").distinct(), "prefix", "left_semi")
    found = _sweep(points.select("prefix", "key", "host", "path"), rules).where("best is not null")
    longest = F.max_by("best", F.struct(F.length("best.rule"), "best.depth"))
    found = found.groupBy(F.col("host").alias("_host"), F.col("path").alias("_path")).agg(longest.alias("_best"))
    judged = pages.join(found, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
    return judged.withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(otherwise))}).drop("_host", "_path", "_best")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every page's address."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judge_addresses(pages, spark.sql(RULES)).select("page_id", "host", "path", "rule", "verdict")
