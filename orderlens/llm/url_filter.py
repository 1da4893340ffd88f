"""URL filtering by host and path rules that also reaches other addresses of a page.

Redirects and canonical links say that two addresses stand for one page. Their connected
components carry block decisions to every alias of a blocked address, unless an address of
the component is explicitly allowed. An address that a rule fits keeps that rule's verdict.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# The target of a canonical link, and of a redirect that a page itself asks for.
LINK_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
LINK_TARGET = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_TARGET = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path begins with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """A struct (rule, verdict) of the longest rule that fits; NULL if none does. For short, curated lists."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r.host, r.path))
    found = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in longest_first
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def resolve(target: Column, host: Column, path: Column) -> Column:
    """The absolute address of a link on the page at ``host`` and ``path``; NULL for a link to the page itself."""
    site, folder = F.concat(F.lit("http://"), host), F.regexp_replace(path, r"[^/]*$", "")
    address = (
        F.when((target == "") | target.startswith("#"), None)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path, target))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
    )
    parts = F.split(F.regexp_replace(path_of(address), r"/(\.\.?)$", "/$1/"), "/")
    kept = F.aggregate(
        parts,
        F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(part == ".", done)
        .otherwise(F.concat(done, F.array(part))),
    )
    straight = F.concat(F.lit("http://"), host_of(address), F.array_join(kept, "/"), F.regexp_extract(address, r"(?s)://[^?#]*(.*)$", 1))
    return F.when(path_of(address).contains("/."), straight).otherwise(address)


def page_links(pages: DataFrame) -> DataFrame:
    """(source, target) addresses that stand for the same page.

    Taken from canonical links and refresh redirects in the page's html; relative targets
    are resolved against the page's url.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    named = pages.filter(host != "").select(
        "url",
        host.alias("host"),
        path.alias("path"),
        F.regexp_extract(F.regexp_extract("html", LINK_TAG, 0), LINK_TARGET, 1).alias("canonical"),
        F.regexp_extract(F.regexp_extract("html", REFRESH_TAG, 0), REFRESH_TARGET, 1).alias("refresh"),
    )
    links = named.select("url", "host", "path", F.explode(F.array("canonical", "refresh")).alias("target"))
    decoded = F.regexp_replace("target", r"(?i)&(amp|#38|#x26);", "&")
    links = links.filter(F.col("target") != "").select(F.col("url").alias("source"), resolve(decoded, F.col("host"), F.col("path")).alias("target"))
    return links.filter(host_of(F.col("target")) != "").distinct()


def _node(url: Column) -> Column:
    """Addresses that differ only in scheme, fragment or a leading ``www.`` are one node."""
    return F.xxhash64(F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """page_id, host, path, rule and verdict for every row of ``pages`` (page_id, url, html).

    An address that no rule fits is blocked if an alias is blocked by rule and none is
    allowed by rule; otherwise it is allowed. A NULL url, or one without ``://``, has an
    empty host and path and no aliases.
    """
    links = page_links(pages)
    components = connected_components(links.select(_node(F.col("source")).alias("a"), _node(F.col("target")).alias("b")))
    addresses = pages.select("url").union(links.select("target")).filter(host_of(F.col("url")) != "")
    verdict = matching_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"]
    ruled = addresses.select(_node(F.col("url")).alias("node"), verdict.alias("verdict")).filter("verdict IS NOT NULL")
    decided = ruled.distinct().join(components, "node", "left").groupBy(F.coalesce("component", "node").alias("component"))
    blocked = decided.agg(F.min("verdict").alias("inherited")).filter(F.col("inherited") == BLOCK)

    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), _node(F.col("url")).alias("node"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return judged.join(blocked, "component", "left").select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", "inherited", F.lit(ALLOW)).alias("verdict")
    )
