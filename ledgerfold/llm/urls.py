"""URL filtering in pure Spark SQL, with blocks propagated across redirects and canonical links.

A blocked page is still reachable through any URL that redirects to it or declares it canonical.
Equivalent URLs are therefore grouped using the connected components of the link graph.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerfold.llm.frames import checkpoint_and_release_shuffles, unwrap_row, wrap_row
from ledgerfold.llm.graph import connected_components, relabel
from ledgerfold.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_CANONICAL_TAG = r"""(?i)<link(?=\s)[^<>]*?\srel\s*=\s*["']?canonical\b[^<>]*>"""
_REFRESH_TAG = r"""(?i)<meta(?=\s)[^<>]*?\shttp-equiv\s*=\s*["']?refresh\b[^<>]*>"""
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^\s"'>]+)"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?([^\s"'>]+)"""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS, group_index), F.lit(""))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``. Host and path are empty for null or no ``://``."""
    return _part(url, 2)


def _normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment, since neither identifies a different page."""
    return F.concat(F.lit("://"), url_host(url), url_path(url), _part(url, 3))


def _remove_dot_segments(path: Column) -> Column:
    cleaned_path = F.regexp_replace(path, r"(?<=/)\.(?:/|\z)", "")
    parent_segments = F.regexp_extract_all(
        cleaned_path, F.lit(r"(?<=/)\.\.(?:/|\z)"), 0
    )
    first_parent_pattern = r"(?s)\A(.*?)(?:/[^/]*)??/\.\.(?:/|\z)"
    return F.aggregate(
        parent_segments,
        cleaned_path,
        lambda acc, _: F.regexp_replace(acc, first_parent_pattern, "$1/"),
    )


def resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to an absolute URL."""
    scheme = F.regexp_extract(base_url, r"\A([^/]*:)//", 1)
    link_path = F.regexp_extract(link, r"\A[^?#]*", 0)
    base_dir = F.regexp_extract(url_path(base_url), r"(?s)\A/(.*/)", 1)
    path = (
        F.when(link_path == "", url_path(base_url))
        .when(link_path.startswith("/"), link_path)
        .otherwise(F.concat(F.lit("/"), base_dir, link_path))
    )
    query = F.when(link.startswith("#"), _part(base_url, 3)).otherwise("")
    url_suffix = F.concat(
        _remove_dot_segments(path), query, F.regexp_replace(link, r"\A[^?#]+", "")
    )
    return (
        F.when(link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(scheme, link))
        .otherwise(F.concat(scheme, F.lit("//"), _part(base_url, 1), url_suffix))
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract canonical and meta refresh links from ``html`` as ``url``, ``target`` rows."""
    uncommented_pages = pages.select(
        "url", F.regexp_replace("html", _COMMENT, "").alias("html")
    )
    links = F.array(
        F.regexp_extract(F.regexp_extract("html", _CANONICAL_TAG, 0), _HREF, 1),
        F.regexp_extract(F.regexp_extract("html", _REFRESH_TAG, 0), _REFRESH_TARGET, 1),
    )
    extracted_links = uncommented_pages.select(
        "url", F.explode(links).alias("link")
    ).filter("link != ''")
    link = F.replace("link", F.lit("&amp;"), F.lit("&"))
    return extracted_links.select(
        "url", resolve_url(F.col("url"), link).alias("target")
    )


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the filter's rules DataFrame from a short list of (verdict, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def _expand_path_prefixes(domains: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each ``path`` into one prefix per distinct rule prefix length in its ``domain``.

    This lets rules be matched with an equi-join instead of a per-host cross join of URLs and rules.
    """
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    valid_lengths = F.filter("lengths", lambda length: length <= F.length("path"))
    prefix = F.explode(
        F.transform(valid_lengths, lambda length: F.left(F.col("path"), length))
    )
    return lookup(domains, prefix_lengths, "domain").select(
        "address", "domain", prefix.alias("prefix")
    )


def _match_direct_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``allows`` flag for each matched ``address``."""
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        (F.col("verdict") == ALLOW).alias("allows"),
    )
    max_labels = (
        rules.agg(F.max(F.array_size(F.split("domain", r"\.")))).first()[0] or 1
    )
    address = F.col("address")
    url_parts = addresses.withColumns(
        {"host": url_host(address), "path": url_path(address)}
    )
    suffixes = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    domains = url_parts.select(
        "address", "path", F.explode(F.array_distinct(suffixes)).alias("domain")
    )
    matches = lookup(
        _expand_path_prefixes(domains, rules), rules.distinct(), ["domain", "prefix"]
    )
    rule = F.concat("domain", "prefix")
    best_match = F.max(F.struct(F.length(rule), "allows", rule.alias("rule"))).alias(
        "best"
    )
    return (
        matches.groupBy("address")
        .agg(best_match)
        .select("address", "best.rule", "best.allows")
    )


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``alias`` to every row of ``pages``.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path`` columns. A rule matches URLs
    on its host or any subdomain by path prefix. The longest rule takes precedence, and allow wins
    ties. ``links`` has ``url`` and ``target`` columns, from :func:`extract_page_links` or a
    crawler's redirect log; neither endpoint has to appear in ``pages``.

    A URL that matches a rule gets that rule's verdict. An unmatched URL is blocked if a rule blocks
    one of its aliases and no rule allows any; ``alias`` then holds the blocked address. Null URLs
    and URLs without a host have no aliases. Duplicate rows get the same verdict, rules with a null
    host or an unknown verdict are ignored, and existing columns with the same names are
    overwritten. URLs are never truncated. With no rules every URL is allowed, and empty ``pages``
    gives an empty result.
    """
    endpoints = [F.col("url"), F.col("target")]
    edges = links.select(
        *(F.when(url_host(url) != "", _normalize_url(url)) for url in endpoints)
    )
    components = checkpoint_and_release_shuffles(connected_components(edges))

    rows = wrap_row(pages, address=_normalize_url(F.col("url")))
    addresses = rows.select("address").union(components.select("node")).distinct()
    direct_matches = checkpoint_and_release_shuffles(
        _match_direct_rules(addresses, rules)
    )
    by_component = direct_matches.join(
        components.toDF("address", "class"), "address"
    ).groupBy("class")
    verdicts = by_component.agg(
        F.bool_or("allows").alias("allowed"), F.min("address").alias("alias")
    )
    blocked_components = verdicts.filter("NOT allowed").select("class", "alias")

    rows = relabel(rows.withColumn("class", F.col("address")), "class", components)
    rows = lookup(
        lookup(rows, direct_matches, "address", "left"),
        blocked_components,
        "class",
        "left",
    )
    is_allowed = F.coalesce("allows", F.isnull("alias"))
    return unwrap_row(
        rows,
        host=url_host(F.col("address")),
        path=url_path(F.col("address")),
        rule=F.col("rule"),
        verdict=F.when(is_allowed, ALLOW).otherwise(BLOCK),
        alias=F.when(F.isnull("rule"), F.regexp_replace("alias", r"\A://", "")),
    )
