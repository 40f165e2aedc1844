"""URL allow and block rules, with blocks propagated to aliases through redirects.

URLs linked by a redirect or a canonical link are treated as the same page. Aliases are computed as
connected components, so chains and cycles of any length are followed, in either direction.
"""

import html
import re
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from reelrank.llm.tables import stored
from reelrank.operators.graph import connected_components
from reelrank.operators.skew import lookup
from reelrank.session import local_table

ALLOW, BLOCK = "allow", "block"

_RULE_ENTRY_SCHEMA = (
    "STRUCT<size INT, allows BOOLEAN, host STRING, path STRING, verdict STRING>"
)
_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only so that their contents are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_LINK_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s]+)"""


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @classmethod
    def parse(cls, line: str) -> "Rule":
        """A rule from text such as ``block example.com/en/``."""
        verdict, _, pattern = line.strip().partition(" ")
        host, slash, path = pattern.strip().partition("/")
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(f"{line!r} is not 'allow HOST/PATH' or 'block HOST/PATH'")
        return cls(verdict, host.lower(), slash + path)


def filter_pages(
    pages: DataFrame, rules: Sequence[Rule], redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, blocked_alias)`` from ``url`` and ``html``.

    A page that matches a rule gets that rule's verdict, so an explicit allow overrides any alias.
    Any other page is blocked if a rule blocks one of its aliases, crawled or not; ``blocked_alias``
    is then the smallest such URL. ``redirects`` adds ``(url, target)`` pairs, e.g. from a crawl log.
    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed.
    """
    links = extract_aliases(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    blocked_aliases = _find_blocked_aliases(links, rules)
    evaluated = apply_rules(pages.select("page_id", "url"), rules)
    evaluated = lookup(
        evaluated.withColumn("address", _normalize_url("url")),
        (blocked_aliases, "address"),
        how="left",
    )
    alias = when(col("rule").isNull(), col("blocked_alias"))
    verdict = coalesce("verdict", when(alias.isNull(), ALLOW).otherwise(BLOCK))
    return evaluated.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        alias.alias("blocked_alias"),
    )


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the longest matching ``rule`` and its ``verdict``.

    Ties on length go to the allow rule. Rules are joined on host suffix, so the cost per row does
    not grow with the number of rules.
    """
    host, path, _ = _parse_url("url")
    rules_by_depth = defaultdict(list)
    for rule in rules:
        rules_by_depth[rule.host.count(".") + 1].append(rule)
    result = df.select(struct("*").alias("row"), host.alias("host"), path.alias("path"))
    entry_sql = "struct(length(host || path) AS size, verdict = 'allow' AS allows, host, path, verdict)"
    schema = "verdict STRING, host STRING, path STRING"
    best_match = lit(None).cast(_RULE_ENTRY_SCHEMA)
    for depth, depth_rules in rules_by_depth.items():
        rule_table = local_table(df.sparkSession, depth_rules, schema).groupBy(
            col("host").alias("ending")
        )
        rule_table = rule_table.agg(expr(f"collect_list({entry_sql}) AS rules_{depth}"))
        result = result.withColumn("ending", substring_index("host", ".", -depth))
        result = lookup(result, (rule_table, "ending"), how="left")
        matching_rules = F.filter(
            f"rules_{depth}", lambda rule: col("path").startswith(rule["path"])
        )
        best_match = greatest(best_match, array_max(matching_rules))
    result = result.withColumn("best", best_match)
    rule_name_sql = "best.host || best.path AS rule"
    return result.selectExpr("row.*", "host", "path", rule_name_sql, "best.verdict")


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return ``(url, target)`` for each canonical link and meta refresh in ``html``, unresolved."""

    def extract_target(tag: Column) -> Column:
        return concat(
            regexp_extract(tag, _CANONICAL_LINK_PATTERN, 1),
            regexp_extract(tag, _META_REFRESH_PATTERN, 1),
        )

    targets = transform(
        regexp_extract_all("html", lit(_HTML_TAG_PATTERN), 1), extract_target
    )
    return pages.select("url", explode(targets).alias("target")).filter("target != ''")


def _find_blocked_aliases(links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``(address, blocked_alias)`` for every normalized URL connected to a blocked URL."""

    @arrow_udf("string")
    def resolve_targets(urls: pa.Array, targets: pa.Array) -> pa.Array:
        return pa.array(
            map(_resolve_url, urls.to_pylist(), targets.to_pylist()), pa.string()
        )

    target = resolve_targets(make_valid_utf8("url"), make_valid_utf8("target")).alias(
        "target"
    )
    links = stored(links.dropna().select("url", target))
    links = links.filter(col("url").contains("://") & col("target").contains("://"))
    endpoints = apply_rules(
        links.select(explode(array("url", "target")).alias("url")), rules
    )
    min_blocked_url = F.min(when(col("verdict") == BLOCK, col("url"))).alias("blocked")
    nodes = endpoints.groupBy(_normalize_url("url").alias("address")).agg(
        min_blocked_url
    )
    nodes = stored(nodes.withColumn("node", monotonically_increasing_id()))

    edges = lookup(
        links.select(
            _normalize_url("url").alias("from_address"),
            _normalize_url("target").alias("to_address"),
        ),
        (nodes.selectExpr("address AS from_address", "node AS source"), "from_address"),
        (nodes.selectExpr("address AS to_address", "node AS target"), "to_address"),
    )
    members = stored(nodes.join(connected_components(edges), "node"))
    blocked_components = (
        members.groupBy("component")
        .agg(F.min("blocked").alias("blocked_alias"))
        .dropna()
    )
    blocked_members = lookup(members, (stored(blocked_components), "component"))
    return stored(blocked_members.select("address", "blocked_alias"))


def _parse_url(url_col: str) -> tuple[Column, Column, Column]:
    """Return the ASCII-lowercased host, the path and the query string."""
    host, path, query = (
        regexp_extract(coalesce(url_col, lit("")), _URL_PARTS_PATTERN, n)
        for n in (1, 2, 3)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path, query


def _normalize_url(url_col: str) -> Column:
    """Normalize a URL by dropping the scheme and fragment and lowercasing the host."""
    host, path, query = _parse_url(url_col)
    return when(host != "", concat(host, when(path == "", "/").otherwise(path), query))


def _resolve_url(base: str, target: str) -> str | None:
    # In an attribute, only unescape entities ending in a semicolon: ``&copy=1`` is a query parameter.
    target = re.sub(r"&#?\w+;", lambda match: html.unescape(match[0]), target)
    try:
        return urljoin(base, target)
    except ValueError:
        return None
