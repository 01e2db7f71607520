"""URL filter: pattern rules indexed by their rarest literal token.

A rule can only fit a URL that has all of the rule's literal tokens, so each rule is filed
under the one that fewest URLs have. The tokens of a URL fetch candidate rules by a join,
and only those run their regular expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = "[A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path together; every fitting URL has all ``tokens`` as whole tokens.

    Site rules win over text rules, then the longest rule wins.
    """

    action: str
    rule: str
    pattern: str
    tokens: tuple[str, ...]
    site: bool


def site_rule(action: str, host: str, path: str) -> UrlRule:
    """Fits a host and its subdomains where the URL's path starts with ``path``."""
    closed = path[: len(path) - len(re.search(r"[A-Za-z0-9]*$", path)[0])]  # the last token may go on in the URL
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}"
    return UrlRule(action, host + path, pattern, tuple(re.findall(TOKEN, f"{host}/{closed}")), True)


def text_rule(action: str, text: str) -> UrlRule:
    """Fits where the text stands between characters that are neither ASCII letters nor digits."""
    pattern = rf"(?:^|[^A-Za-z0-9]){re.escape(text)}(?![A-Za-z0-9])"
    return UrlRule(action, text, pattern, tuple(re.findall(TOKEN, text)), False)


#: Allowed and blocked parts of sites, then words that junk sites carry in their addresses.
SITE_RULES = (
    site_rule("allow", "org", "/"),
    site_rule("block", "example.org", "/es/"),
    site_rule("block", "example.org", "/en/1"),
    site_rule("allow", "com", "/fr/"),
    site_rule("block", "com", "/de/"),
)
JUNK_RULES = tuple(
    text_rule("block", text)
    for text in ("cheap-pills", "spam-farm", "online-casino", "viagra", "porn", "xxx", "payday-loan", "free-download")
)


def host_and_path(url: str) -> tuple:
    """Columns: the host after ``://`` with A-Z in lower case, and the path up to ``?`` or ``#``; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule, site_rule and verdict to rows with a ``url`` column.

    ``rule`` is the winning rule's text, null where none fits (then ``otherwise`` is the verdict),
    and ``site_rule`` tells which kind it is. Null URLs have an empty host and path. Each distinct
    address is judged once, so repeated ones cost one row; columns of the same names are replaced.
    """
    spark = pages.sparkSession
    added = ("host", "path", "rule", "site_rule", "verdict")
    host, path = host_and_path("url")
    rows = pages.drop(*added).withColumns({"host": host, "path": path})
    sites = rows.select("host", "path").distinct()
    address = F.concat("host", "path")
    tokens = sites.select(
        "host", "path", F.explode(F.array_distinct(F.regexp_extract_all(address, F.lit(f"({TOKEN})")))).alias("token")
    )

    table = spark.createDataFrame(
        [(r.rule, r.action, r.pattern, list(r.tokens), r.site) for r in rules],
        "rule string, action string, pattern string, tokens array<string>, site_rule boolean",
    )
    filed = table.withColumn("token", F.explode_outer("tokens"))
    used = tokens.join(F.broadcast(filed.select("token").distinct()), "token", "left_semi").groupBy("token").count()
    filed = filed.join(used, "token", "left").withColumn("urls", F.coalesce("count", F.lit(0)))
    index = filed.groupBy("rule", "action", "pattern", "site_rule").agg(F.min(F.struct("urls", "token")).alias("rarest"))
    index = index.select("rule", "action", "pattern", "site_rule", F.col("rarest.token").alias("token"))

    everywhere = index.where("token is null").drop("token")  # rules without a literal token
    candidates = tokens.join(index, "token").drop("token").unionByName(sites.join(everywhere))
    best = F.max(F.struct("site_rule", F.length("rule").alias("size"), "rule", "action"))
    fitting = candidates.where(F.rlike(address, F.col("pattern"))).groupBy("host", "path").agg(best.alias("_best"))
    return rows.join(fitting, ["host", "path"], "left").select(
        *[c for c in pages.columns if c not in added],
        "host",
        "path",
        F.col("_best.rule").alias("rule"),
        F.col("_best.site_rule").alias("site_rule"),
        F.coalesce("_best.action", F.lit(otherwise)).alias("verdict"),
    )
