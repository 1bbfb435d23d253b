"""Judging web addresses by host and path rules, with decisions that follow redirects and canonical links.

A page that redirects to a blocked address, or names one as its canonical address, shows the same content under
another name. Such links are edges of a graph; every address in a connected component of it is an alias of the
others, and one blocked alias blocks all that no rule allows by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colliderml.llm.components import connected_components
from colliderml.sources.storage import work_dir

ABSOLUTE = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def _lower(text: Column) -> Column:
    """A-Z in lower case; other letters as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_key(url: Column) -> Column:
    """Tells addresses apart by host, path and query; the scheme and the fragment do not count."""
    return F.unhex(F.md5(F.concat(host_of(url), F.lit("\n"), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)).cast("binary")))


def _suffixes(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add host, path, rule and rule_verdict to rows with a ``url``; the last two are null where no rule fits.

    ``rules`` has host, path and verdict ('allow' or 'block'). A rule fits its host and all subdomains where the path
    starts with the rule's. The longest fitting rule decides; of equally long ones, allow comes first, then the one
    that sorts first. Hosts are matched once each, however many addresses they have.
    """
    parts = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    text = F.concat("host", "path")
    listed = rules.where("host is not null and path is not null and verdict is not null").select(
        _lower(F.col("host")).alias("domain"),
        F.struct((-F.length(text)).alias("order"), "verdict", text.alias("rule"), "path").alias("one"),
    )
    hosts = parts.select("host").where("host != ''").distinct().withColumn("domain", F.explode(_suffixes(F.col("host"))))
    fitting = hosts.join(listed, "domain").groupBy("host").agg(F.array_sort(F.collect_set("one")).alias("host_rules"))
    best = F.filter("host_rules", lambda one: F.col("path").startswith(one["path"]))
    judged = parts.join(fitting, "host", "left").withColumn("best", F.get(best, 0))
    return judged.select(*urls.columns, "host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("rule_verdict"))


def _attribute(tag: Column, name: str) -> Column:
    """An attribute's value in a tag; empty where it is missing."""
    value = F.regexp_extract(tag, rf"""(?is)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)""", 1)
    return F.trim(F.replace(F.regexp_replace(value, r"""^["']|["']$""", ""), F.lit("&amp;"), F.lit("&")))


def page_links(pages: DataFrame) -> DataFrame:
    """The addresses that pages (url, html) name as their canonical address or refresh to: url and target."""
    tags = F.regexp_extract_all("html", F.lit(r"(?is)(<(?:link|meta)\s[^>]*>)"), 1)
    found = pages.where(F.col("html").rlike("(?i)canonical|refresh")).select("url", F.explode(tags).alias("tag"))
    canonical = F.when(_lower(_attribute(F.col("tag"), "rel")) == "canonical", _attribute(F.col("tag"), "href"))
    refresh = F.when(
        _lower(_attribute(F.col("tag"), "http-equiv")) == "refresh",
        F.regexp_extract(_attribute(F.col("tag"), "content"), r"""(?is)url\s*=\s*["']?([^"']*)""", 1),
    )
    links = found.select("url", F.coalesce(canonical, refresh).alias("href")).where("href != ''")
    site = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*(?:[^?#]*/)?", 0)
    target = (
        F.when(F.col("href").rlike(ABSOLUTE), F.col("href"))
        .when(F.col("href").startswith("//"), F.concat(F.regexp_extract("url", ABSOLUTE, 0), "href"))
        .when(F.col("href").startswith("/"), F.concat(site, "href"))
        .otherwise(F.concat(folder, F.when(~folder.endswith("/") | (folder == F.regexp_extract("url", r"^.*?://", 0)), "/").otherwise(""), "href"))
    )
    return links.select("url", target.alias("target"))


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Judge every page: page_id, host, path, rule and verdict ('allow' or 'block').

    A page's own rule decides, so an explicit allow always holds. A page without one is blocked where an alias is
    blocked by rule: an address reached over ``redirects`` (url, target) and the canonical and refresh links in
    ``pages`` (page_id, url, html), in either direction and over any number of steps. All others are allowed.
    A null url, or one without ``://``, has an empty host and path, fits no rule and has no aliases. Repeated rows
    are judged alike, each for itself; further columns are left out.
    """
    folder = work_dir(pages.sparkSession, "url-filters")
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = links.where((host_of(F.col("url")) != "") & (host_of(F.col("target")) != ""))
    links.write.parquet(f"{folder}/links")
    links = pages.sparkSession.read.schema(links.schema).parquet(f"{folder}/links")
    edges = links.select(address_key(F.col("url")).alias("a"), address_key(F.col("target")).alias("b")).where("a != b").distinct()
    components = connected_components(edges, folder)
    ends = links.select(F.explode(F.array("url", "target")).alias("url")).distinct()
    blocked = apply_rules(ends, rules).where("rule_verdict = 'block'").select(address_key(F.col("url")).alias("node")).distinct()
    guilty = components.join(blocked, "node", "left_semi").select("component").distinct()
    aliases = components.join(guilty, "component", "left_semi").select(F.col("node").alias("key"), F.lit("block").alias("alias_verdict"))
    judged = apply_rules(pages.select("page_id", "url"), rules).withColumn("key", address_key(F.col("url")))
    verdict = F.coalesce("rule_verdict", "alias_verdict", F.lit("allow"))
    return judged.join(aliases, "key", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))
