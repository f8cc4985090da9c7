"""URL allow/block rules, with blocks propagated to the aliases of a blocked URL.

Redirects and canonical links mark two URLs as the same page. The connected components of this
link graph form alias classes, so a blocked page cannot bypass the filter under another URL.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from contextlib import suppress
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.text import ROW_OVERHEAD_BYTES
from shelfcast.operators.frames import MAX_BROADCAST_BYTES
from shelfcast.operators.skew import skew_left_join
from shelfcast.runtime import materialize

_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_HEAD_TAG_PATTERN = r"(?i)<(?:link|meta|base)\s[^<>]*>"
_META_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


def url_host(url: str | Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, lowercasing A-Z. Empty if missing."""
    return F.translate(
        _url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: str | Column) -> Column:
    """Extract the path, from the host up to `?` or `#`. Empty if the URL is null or has no `://`."""
    return _url_part(url, 2)


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    *,
    allow_aliases: bool = False,
) -> DataFrame:
    """Assign a verdict to `pages` (`page_id`, `url`, `html`) using `rules` (`host`, `path`, `verdict`).

    A page that matches a rule gets that rule's verdict, so an explicit allow overrides any inherited
    block. An unmatched page is blocked if a rule blocks one of its aliases, crawled or not, and is
    allowed otherwise. With `allow_aliases`, an explicit allow also applies to unmatched aliases. Aliases
    come from canonical links and meta refresh tags in the HTML, and from `redirects` (`url`, `target`).

    Returns `page_id`, `url`, `host`, `path`, `rule`, `verdict`, `alias_class`, and `blocked_by` (the rule
    that caused an inherited block). A URL without a host has no rule or alias and is allowed.
    Null HTML yields no links. Rows are deduplicated by id and URL; other columns are ignored.
    """
    links = extract_alias_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = materialize(links)
    components = connected_components(
        links.select(
            _normalize_url("url").alias("a"), _normalize_url("target").alias("b")
        )
    )

    crawled_urls = pages.selectExpr("page_id", "url", "true AS crawled")
    linked_urls = links.selectExpr(
        "explode(array(url, target)) AS url", "false AS crawled"
    )
    with_rules = match_rules(
        crawled_urls.unionByName(linked_urls, allowMissingColumns=True), rules
    )
    with_classes = skew_left_join(
        materialize(with_rules.withColumn("node", _normalize_url("url"))),
        components,
        "node",
    )
    with_classes = materialize(
        with_classes.withColumn("alias_class", F.coalesce("component", "node")).drop(
            "node"
        )
    )

    class_blocks = (
        with_classes.where("rule IS NOT NULL")
        .groupBy("alias_class")
        .agg(
            F.expr("min(rule) FILTER (WHERE verdict = 'block') AS block"),
            F.expr("bool_or(verdict = 'allow') AS has_allow"),
        )
    )
    class_blocks = class_blocks.where(
        F.col("block").isNotNull() & ~(F.col("has_allow") & F.lit(allow_aliases))
    )
    return skew_left_join(
        with_classes.where("crawled"), class_blocks, "alias_class"
    ).selectExpr(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        "coalesce(verdict, if(block IS NULL, 'allow', 'block')) AS verdict",
        "alias_class",
        "if(rule IS NULL, block, NULL) AS blocked_by",
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `host`, `path`, and the matching `rule` and `verdict` (null if unmatched) to each distinct row.

    A rule matches `url` on its host or any subdomain by path prefix; a null rule path matches all paths.
    The longest rule takes precedence, with ties going to allow. Rules without a host, or with a verdict
    other than allow or block, are ignored. Rules are broadcast unless they exceed the size limit.
    """
    rules = rules.where("host <> '' AND verdict IN ('allow', 'block')").selectExpr(
        "lower(host) AS rule_host",
        "coalesce(path, '') AS rule_path",
        "verdict AS rule_verdict",
    )
    max_host_labels, estimated_bytes = rules.selectExpr(
        "max(size(split(rule_host, '[.]')))",
        f"sum(octet_length(rule_host || rule_path) + {ROW_OVERHEAD_BYTES})",
    ).first()
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        rules = F.broadcast(rules)

    parsed_urls = urls.drop("rule", "verdict").withColumns(
        {"host": url_host("url"), "path": url_path("url")}
    )
    host_suffixes = f"transform(sequence(1, {max_host_labels or 1}), n -> substring_index(host, '.', -n))"
    candidates = parsed_urls.withColumn(
        "ending", F.explode(F.array_distinct(F.expr(host_suffixes)))
    ).join(rules, F.expr("ending = rule_host AND startswith(path, rule_path)"), "left")
    rule = F.concat("rule_host", "rule_path")
    precedence = F.struct(
        F.length(rule),
        F.col("rule_verdict") == "allow",
        rule.alias("rule"),
        F.col("rule_verdict").alias("verdict"),
    )
    best_matches = candidates.groupBy(*parsed_urls.columns).agg(
        F.max(precedence).alias("best")
    )
    return best_matches.select(*parsed_urls.columns, "best.rule", "best.verdict")


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return one row (`url`, `target`) per canonical link or meta refresh outside comments and scripts.

    Spark extracts the relevant tags first, so the Python UDF never has to parse a whole page.
    """

    @F.arrow_udf("array<string>")
    def resolve_targets(urls: pa.Array, tags: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_resolve_alias_targets, urls.to_pylist(), tags.to_pylist())),
            pa.list_(pa.string()),
        )

    candidate_pages = pages.where(
        F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|refresh")
    )
    tags = F.regexp_extract_all(
        F.regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, ""),
        F.lit(_HEAD_TAG_PATTERN),
        0,
    )
    return candidate_pages.select(
        "url",
        F.explode(resolve_targets(F.make_valid_utf8("url"), tags)).alias("target"),
    )


def _url_part(url: str | Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY_PATTERN, group)


def _normalize_url(url: str) -> Column:
    """Normalize a URL by stripping its scheme, default port and fragment. Null if it has no host."""
    host = F.nullif(F.regexp_replace(url_host(url), r":(80|443)\z", ""), F.lit(""))
    return F.concat(
        host, F.lit("/"), F.substr(url_path(url), F.lit(2)), _url_part(url, 3)
    )


class _AliasTagParser(HTMLParser):
    """Collects the base URL and the alias targets without resolving them."""

    def __init__(self) -> None:
        super().__init__()
        self.base = ""
        self.targets: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: (value or "").strip() for name, value in reversed(attrs)}
        if tag == "base":
            self.base = self.base or attributes.get("href", "")
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            self.targets.append(attributes.get("href", ""))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            if refresh_match := _META_REFRESH_PATTERN.match(
                attributes.get("content", "")
            ):
                self.targets.append(refresh_match[1].strip())


def _resolve_alias_targets(url: str, tags: Sequence[str]) -> list[str]:
    """Resolve the alias targets in `tags` to absolute URLs, skipping any that cannot be parsed."""
    parser = _AliasTagParser()
    for tag in tags:
        parser.reset()
        parser.feed(tag)
    resolved = []
    for target in filter(None, parser.targets):
        with suppress(ValueError):
            resolved.append(urljoin(urljoin(url, parser.base), target))
    return resolved
