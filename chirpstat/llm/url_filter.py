"""Block or allow URLs by host and path rules, matched as hashed expressions.

A rule names a host and a path, like ``example.net/en/``. It fits URLs of that
host and its subdomains whose path starts with the rule's path; the longest
fitting rule decides. Every URL is expanded into the expressions that could equal
a rule: each suffix of its host with each directory prefix of its path. They are
joined with the rules on a short hash, and the full digest confirms a match, so
millions of rules cost one equi-join.

A null URL, or one without ``://``, has an empty host and path. No rule fits it, and
it gets the default verdict. Rows with equal URLs are judged once and all answered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstat.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT_HEX = 8  # characters of the digest that the join compares first

# The rules applied to crawled pages: verdict, host and path.
PAGE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def host_of(url: Column) -> Column:
    """Host after the first ``://``, with A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path from the end of the host to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _rest(url: Column) -> Column:
    at = F.instr(url, F.lit("://"))
    return F.when(at > 0, F.substr(url, at + 3))


def _directory(path: Column) -> Column:
    """A path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^.*/", 0)


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules`` has ``verdict``, ``host`` and ``path``. Equal lengths are decided by the
    longer host, then ``allow`` before ``block``. Columns of these names in the input
    are replaced.
    """
    rules = rules.select(
        F.col("verdict").alias("_verdict"), F.translate("host", UPPER, LOWER).alias("_host"), F.col("path").alias("_path"),
        F.sha2(F.concat(F.translate("host", UPPER, LOWER), _directory(F.col("path"))), 256).alias("_digest"))
    # Longer expressions than any rule has cannot match and are not made.
    most = rules.agg(F.coalesce(F.max(F.size(F.split("_host", r"\."))), F.lit(0)).alias("_labels"),
                     F.coalesce(F.max(F.size(F.split("_path", "/"))), F.lit(0)).alias("_depth"))
    judged = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    labels, steps = F.split("host", r"\."), F.slice(F.split("path", "/"), 1, F.col("_depth"))
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.col("_labels"), F.size("labels"))),
                           lambda n: F.array_join(F.slice("labels", F.size("labels") - n + 1, n), "."))
    prefixes = F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size("steps")), lambda n: F.concat(F.array_join(F.slice("steps", 1, n), "/"), F.lit("/"))))
    sites = (judged.where(F.col("host") != "").select("host", "path").distinct().join(F.broadcast(most))
             .where(F.col("_labels") > 0).select("host", "path", "_labels", labels.alias("labels"), steps.alias("steps")))
    tried = (sites.select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
             .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
             .where(F.expr("startswith(path, prefix)"))
             .select("host", "path", F.sha2(F.concat("suffix", "prefix"), 256).alias("digest")))
    same_start = F.substring("digest", 1, SHORT_HEX) == F.substring("_digest", 1, SHORT_HEX)
    fits = (tried.join(rules, same_start).where(F.col("digest") == F.col("_digest"))
            .where(F.expr("startswith(path, _path)")))
    best = fits.groupBy("host", "path").agg(F.max(F.struct(
        (F.length("_host") + F.length("_path")).alias("size"), F.length("_host").alias("host_size"),
        (F.col("_verdict") == "allow").alias("allows"), F.concat("_host", "_path").alias("rule"),
        F.col("_verdict").alias("verdict"))).alias("_best"))
    return (judged.drop("rule", "verdict").join(best, ["host", "path"], "left")
            .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop("_best"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on the URL of every crawled page."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


PAGE_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (VALUES
    ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
parts AS (
    SELECT page_id, url, CASE WHEN contains(url, '://') THEN substr(url, instr(url, '://') + 3) ELSE '' END AS rest FROM pages),
split AS (
    SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path, row_number() OVER () AS n FROM parts),
fits AS (
    SELECT s.n, arg_max(r.host || r.path, length(r.host || r.path)) AS rule, arg_max(r.verdict, length(r.host || r.path)) AS verdict
    FROM split s JOIN rules r ON (s.host = r.host OR ends_with(s.host, '.' || r.host)) AND starts_with(s.path, r.path)
    GROUP BY s.n)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM split LEFT JOIN fits USING (n)
"""
