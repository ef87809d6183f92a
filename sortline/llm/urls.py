"""Filtering pages by URL rules, with decisions that follow redirects.

A rule names a host and the start of a path, and blocks or allows what lies below. A
blocked page is often reachable under other addresses, so URLs that redirect to each
other or name each other as canonical form one group, and a block of one member holds
for all. A rule that allows a URL itself comes first.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortline.llm.components import connected_components
from sortline.llm.rows import ROW, pack
from sortline.session import materialize

# The address in <link rel=canonical href=...> and <meta http-equiv=refresh content="0; url=...">.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    """What follows the first ``://``, A to Z in lower case; empty without one."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(found, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One name for a URL with either scheme, any fragment, and a slash at the end or not.

    Null for what is no URL.
    """
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    return F.when(host(url) != "", F.concat(host(url), F.regexp_replace(path(url), "/+$", ""), query))


def resolved(link: Column, page: Column) -> Column:
    """The URL that a link on a page leads to."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    root = F.concat(F.lit("http://"), host(page))
    folder = F.regexp_extract(path(page), "(?s)^(.*/)", 1)
    return (
        F.when(F.contains(link, F.lit("://")), link)
        .when(F.startswith(link, F.lit("//")), F.concat(F.lit("http:"), link))
        .when(F.startswith(link, F.lit("/")), F.concat(root, link))
        .when(link != "", F.concat(root, F.when(folder == "", "/").otherwise(folder), link))
    )


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``from_url`` and ``to_url`` of canonical links and immediate redirects in the pages."""
    html, url = F.col(html_col), F.col(url_col)
    found = F.array(F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1))
    links = pages.select(url.alias("from_url"), F.explode(found).alias("link")).where("link != ''")
    return links.select("from_url", resolved(F.col("link"), F.col("from_url")).alias("to_url"))


def apply_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct ``host`` and ``path``, if there is one.

    ``rules`` has ``rule`` (host and path in one, like ``example.com/de/``) and
    ``action`` (``block`` or ``allow``). A rule fits its host and the hosts below it.
    Hosts are looked up by each of their endings, so the list may be long. Of rules
    that repeat a text, allow wins.
    """
    listed = rules.where("rule IS NOT NULL").select(
        "rule",
        F.col("action").alias("rule_action"),
        F.regexp_extract("rule", "(?s)^([^/]*)", 1).alias("ending"),
        F.regexp_extract("rule", "(?s)^[^/]*(.*)$", 1).alias("below"),
    )
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (
        places.select("host", "path").distinct().select("host", "path", F.explode(endings).alias("ending"))
        .join(listed, "ending")
        .where(F.startswith(F.col("path"), F.col("below")))
    )
    order = F.struct(F.length("rule").alias("length"), "rule", (F.col("rule_action") == "allow").alias("allow"))
    best = fitting.groupBy("host", "path").agg(F.max(order).alias("best"))
    return best.select("host", "path", "best.rule", F.when(F.col("best.allow"), "allow").otherwise("block").alias("action"))


def judge_pages(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Each page, packed, with ``host``, ``path``, ``rule`` (or null) and ``verdict``.

    The verdict is that of the page's own rule. Without one, a page is blocked if a
    URL of its group is, and else allowed. Groups come from the canonical links and
    redirects in the pages, and from ``redirects`` (``from_url``, ``to_url``), such as
    a crawler logs them. Pages with a null or malformed URL have empty ``host`` and
    ``path``, belong to no group and are allowed.
    """
    links = page_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.unionByName(redirects.select("from_url", "to_url"))
    links = materialize(links.where("from_url IS NOT NULL AND to_url IS NOT NULL").distinct(), "url-links")
    groups = connected_components(
        links.select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b")).dropna()
    )
    groups = materialize(groups, "url-groups")

    ends = links.select(F.explode(F.array("from_url", "to_url")).alias("url")).distinct()
    rows = pack(pages, url=F.col(url_col)).select(ROW, address(F.col("url")).alias("address"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ends = ends.select(address(F.col("url")).alias("id"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    ruled = materialize(apply_rules(rows.select("host", "path").unionByName(ends.select("host", "path")), rules), "url-rules")

    blocked = ends.join(ruled.where("action = 'block'"), ["host", "path"]).join(groups, "id").select("component").distinct()
    aliases = materialize(groups.join(blocked, "component").select(F.col("id").alias("address"), F.lit(True).alias("alias_blocked")), "blocked-aliases")
    by_method = F.when(F.col("alias_blocked"), "block").otherwise("allow")
    return (
        rows.join(ruled, ["host", "path"], "left")
        .join(aliases, "address", "left")
        .select(ROW, "host", "path", "rule", F.coalesce("action", by_method).alias("verdict"))
    )
