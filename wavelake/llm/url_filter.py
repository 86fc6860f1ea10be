"""Allow and block rules for web addresses, carried over to their aliases.

A rule names a host and the start of a path, and fits the host's subdomains too; the longest
rule decides. Many addresses lead to the same page: by redirects, by canonical links in the
markup, or as spellings that differ in scheme, tracking parameters and the like. Connected
components over these links give each page's aliases. An address that no rule fits is blocked
if an alias is blocked by a rule, unless another alias is explicitly allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.graph import connected_components

Rules = Sequence[tuple[str, str, str]]
#: Verdict, host, start of the path.
RULES: Rules = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def plain_address(url: Column) -> Column:
    """The address that common redirects lead to: https, without ``www.`` or ``m.``, fragment,
    tracking parameters, ``.html`` and a closing slash. Null without ``://``."""
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(?:/|\.html?|/index\.html?)$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"\?([^#]*)", 1), r"(?:^|&)(?:utm_[^=&]*|ref|fbclid|gclid)=[^&]*", "")
    query = F.regexp_replace(query, "^&", "")
    return F.when(host_of(url) != "", F.concat(F.lit("https://"), host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def alias_links(pages: DataFrame) -> DataFrame:
    """``url`` and ``alias``: plain addresses, and what canonical links and refresh tags in ``html``
    lead to. A target without a scheme is taken from the root of the page's host."""
    canonical = F.regexp_extract("html", r"""(?is)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract("html", r"""(?is)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)""", 1)
    root = F.concat(F.regexp_extract("url", r"(?s)^(.*?://)", 1), host_of(F.col("url")))
    target = lambda x: F.when(x.contains("://"), x).when(x != "", F.concat(root, F.when(x.startswith("/"), "").otherwise("/"), x))
    targets = F.array(plain_address(F.col("url")), target(canonical), target(refresh))
    links = pages.where("url IS NOT NULL").select("url", F.explode(targets).alias("alias"))
    return links.where("alias IS NOT NULL").unionByName(links.where("alias IS NOT NULL").select(F.col("alias").alias("url"), plain_address(F.col("alias")).alias("alias")).where("alias IS NOT NULL")).distinct()


def judge_by_rules(addresses: DataFrame, rules: Rules = RULES) -> DataFrame:
    """``url`` of each row with its longest fitting ``rule`` and ``ruling``, null without one."""
    stated = addresses.sparkSession.createDataFrame([(host, path, host + path, verdict) for verdict, host, path in rules], "rule_host string, rule_path string, rule string, ruling string")
    labels = F.split(host_of(F.col("url")), r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))
    hosts = addresses.select("url", path_of(F.col("url")).alias("path"), labels.alias("labels")).select("url", "path", F.explode(ends).alias("rule_host"))
    fits = hosts.join(stated, "rule_host").where(F.expr("startswith(path, rule_path)"))
    return fits.groupBy("url").agg(F.max_by(F.struct("rule", "ruling"), F.struct(F.length("rule"), "rule")).alias("best")).select("url", "best.*")


def filter_urls(pages: DataFrame, redirects: DataFrame | None = None, rules: Rules = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``redirects`` may add known redirects as ``url`` and ``alias``. Of rules of one length, the
    alphabetically last decides. A null address, or one without ``://``, has an empty host and
    path, no rule and no alias, and is allowed. Rows are judged one by one, repeated or not.
    """
    links = alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "alias"))
    component = connected_components(links, "url", "alias").withColumnsRenamed({"node": "url"})
    judged = judge_by_rules(component.select("url").unionByName(pages.where("url IS NOT NULL").select("url")).distinct(), rules)
    shared = component.join(judged, "url").groupBy("component").agg(F.bool_or(F.col("ruling") == "allow").alias("allowed"))
    inherited = component.join(shared, "component").select("url", F.when(F.col("allowed"), "allow").otherwise("block").alias("inherited"))
    url = F.col("url")
    rows = pages.select("page_id", "url").join(judged, "url", "left").join(inherited, "url", "left")
    return rows.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), "rule", F.coalesce("ruling", "inherited", F.lit("allow")).alias("verdict"))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by the address rules."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"))
