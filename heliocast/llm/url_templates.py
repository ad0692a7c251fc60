"""URL filter: a tree of path templates for each host, judged by labelled examples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliocast.session import materialize

ALLOW, BLOCK = "allow", "block"

# Places whose pages are decided: host (with its subdomains) and start of the path.
RULES = [
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ANY = "*"


def url_host(url: Column) -> Column:
    """The part after the first ``://``, up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none does."""
    found = F.lit(None)
    for domain, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _template(path: Column, levels: int) -> Column:
    """The path's segments with ``*`` for numbers; what lies below the last level is one segment."""
    return F.regexp_replace(F.array_join(F.slice(F.split(path, "/", levels + 1), 2, levels), "/"), "[0-9]+", ANY)


def template_shares(examples: DataFrame, levels: int = 4, few: int = 20, prior: float = 4.0,
                    deviation: float = 2.0) -> DataFrame:
    """How likely the pages of each host and path template are blocked, from labelled examples.

    ``examples`` holds ``host``, ``template`` and ``blocked`` (0, 1, or NULL without a label).
    A tree of path segments is grown for each host, level by level:

    * segments with fewer than ``few`` pages below their parent are variable and share one branch;
    * branches whose share of blocked examples lies within ``deviation`` standard errors of their
      parent's are merged, and so are those above it and those below it;
    * a branch's share is smoothed towards its parent's, which weighs as much as ``prior``
      examples, and a host's towards that of all hosts.

    Returns ``host``, ``template``, ``n`` (pages) and ``share``. Repeated rows count each.
    """
    evidence = [F.sum(c).alias(c) for c in ("n", "labelled", "blocked")]
    tree = materialize(examples.groupBy("host", "template").agg(
        F.count(F.lit(1)).alias("n"), F.count("blocked").alias("labelled"),
        F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked")), "templates")
    labelled, blocked = tree.agg(F.sum("labelled"), F.sum("blocked")).first()
    overall = ((blocked or 0) + 1) / ((labelled or 0) + 2)

    smoothed = (F.col("blocked") + prior * F.col("parent")) / (F.col("labelled") + prior)
    hosts = tree.groupBy("host").agg(*evidence).withColumn("parent", F.lit(overall)).select(
        "host", smoothed.alias("share"))
    tree = tree.join(hosts, "host").withColumn("branch", F.lit(""))
    for level in range(levels):
        segment = F.coalesce(F.get(F.split("template", "/", levels), F.lit(level)), F.lit(""))
        tree = tree.withColumnRenamed("share", "parent").withColumn("segment", segment)
        found = tree.groupBy("host", "branch", "parent", "segment").agg(*evidence).withColumn(
            "name", F.when(F.col("n") < few, ANY).otherwise(F.col("segment")))
        siblings = Window.partitionBy("host", "branch", "name")
        of_name = {c: F.sum(c).over(siblings) for c in ("labelled", "blocked")}
        error = F.sqrt(F.col("parent") * (1 - F.col("parent")) * of_name["labelled"])
        beyond = of_name["blocked"] - F.col("parent") * of_name["labelled"]
        side = F.when(beyond > deviation * error, "+").when(-beyond > deviation * error, "-").otherwise("=")
        found = found.withColumn("side", side)
        merged = found.groupBy("host", "branch", "parent", "side").agg(*evidence).select(
            "host", "branch", "side", smoothed.alias("share"))
        grown = found.select("host", "branch", "segment", "side").join(merged, ["host", "branch", "side"])
        tree = materialize(
            tree.drop("parent").join(grown, ["host", "branch", "segment"])
            .withColumn("branch", F.concat("branch", "side")).drop("segment", "side"), "templates")
    return tree.select("host", "template", "n", "share")


def _with_shares(pages: DataFrame, shares: DataFrame) -> DataFrame:
    """``pages`` with the share of their host and template.

    At most a thousand templates hold a thousandth of all pages each. These are sent to every
    task, so no crowded template meets in one; the others are joined by key.
    """
    keys = ["host", "template"]
    total = shares.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(shares.where(F.col("n") * 1000 >= total).select(*keys, "share"))
    return pages.join(common, keys).unionByName(
        pages.join(common, keys, "left_anti").join(shares.select(*keys, "share"), keys))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, id_col: str = "page_id",
               url_col: str = "url", reject: float = 0.7, levels: int = 4) -> DataFrame:
    """Allow or block every URL, by rule or else by what the rules say about similar paths.

    ``rules`` are (host, start of the path, verdict); they hold for subdomains too, and the
    longest that fits decides. URLs that a rule decides serve as labelled examples for
    :func:`template_shares`; the others are blocked if the share of blocked ones in their
    template is ``reject`` or more.

    Returns the id, ``host``, ``path``, ``rule`` (NULL if none fits), ``verdict``, and, where the
    template decides, ``template`` and ``blocked_share``. NULL URLs and those without ``://``
    have an empty host and path and are judged like any other. Repeated rows and ids give a row
    each. Further columns are ignored. An empty table gives no rows.
    """
    urls = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    urls = urls.select("*", matching_rule(F.col("host"), F.col("path"), rules).alias("found"),
                       _template(F.col("path"), levels).alias("template"))
    shares = template_shares(urls.select(
        "host", "template", (F.col("found.verdict") == BLOCK).cast("int").alias("blocked")), levels)
    decided = urls.where("found IS NOT NULL").select(
        id_col, "host", "path", "found.rule", "found.verdict", F.lit(None).cast("string").alias("template"),
        F.lit(None).cast("double").alias("blocked_share"))
    others = _with_shares(urls.where("found IS NULL").drop("found"), shares).select(
        id_col, "host", "path", F.lit(None).cast("string").alias("rule"),
        F.when(F.col("share") >= reject, BLOCK).otherwise(ALLOW).alias("verdict"), "template",
        F.col("share").alias("blocked_share"))
    return decided.unionByName(others)


def page_url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """:func:`judge_urls` over the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
