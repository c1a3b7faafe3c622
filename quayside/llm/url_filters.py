"""Alias-aware URL allow/block filtering, using only DataFrame operations.

Redirects and canonical links form edges between URLs of the same page, so each connected component
represents one page. A block on any URL propagates to the rest of its component, except for URLs
that are explicitly allowed by a rule.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    inline,
    left,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from quayside.functions.columns import evaluate_once
from quayside.functions.text import lower_ascii
from quayside.llm.components import connected_components
from quayside.llm.urls import (
    normalize_url,
    declared_links,
    extract_host,
    extract_path,
    resolve,
)
from quayside.operators.joins import skew_safe_join
from quayside.operators.partitioning import repartition_for_parallelism
from quayside.session import materialize

RULES_SCHEMA = "action string, host string, path string"
# Subdomains that conventionally serve the same pages as their parent domain.
MIRROR_SUBDOMAINS = ("www", "m", "amp")


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    mirrors: Sequence[str] = MIRROR_SUBDOMAINS,
) -> DataFrame:
    """Assign a ``verdict`` of ``allow`` or ``block`` to each ``(page_id, url, html)`` row.

    A rule (see ``RULES_SCHEMA``) matches its host and all subdomains by path prefix. The longest
    ``rule`` (host plus path) takes precedence, with ties going to ``allow``. A page with no
    matching rule is allowed unless an alias is blocked, which is then reported in
    ``blocked_alias``. Allow rules do not propagate, so a page cannot bypass a block by linking to
    an allowed URL.

    Aliases come from the pages' canonical links and ``refresh`` tags, the crawler's ``redirects``
    (two URL columns) and the ``mirrors`` subdomains. They need not have been crawled, and cycles
    are safe. ``alias_group`` is the lexicographically smallest address among a page's aliases.

    All rows are returned, including duplicates and rows with a null id. A URL that is null or lacks
    ``://`` has an empty ``host`` and ``path`` and no aliases. Null HTML yields no links.
    """
    url = col("url").cast("string")
    parsed_df = materialize(
        repartition_for_parallelism(pages.select("page_id", "url", "html")).select(
            "page_id",
            normalize_url(url).alias("address"),
            declared_links(col("html").cast("string")).alias("links"),
        ),
        "page-links",
    )
    address = col("address")
    components_df = connected_components(
        _build_alias_edges(parsed_df, redirects, mirrors)
    ).toDF("address", "group")
    addresses_df = (
        components_df.union(components_df.select("group", "group"))
        .union(parsed_df.select(address, address))
        .groupBy("address")
        .agg(F.min("group").alias("group"))
        .withColumns({"host": extract_host(address), "path": extract_path(address)})
    )
    matches_df = materialize(match_rules(addresses_df, rules), "url-rulings")
    blocked_groups_df = (
        matches_df.filter("action = 'block'")
        .groupBy("group")
        .agg(F.min(address).alias("cause"))
    )
    url_status_df = skew_safe_join(matches_df, blocked_groups_df, ["group"], "left")
    blocked_alias = when(col("action").isNull(), col("cause"))
    alias_verdict = when(blocked_alias.isNull(), "allow").otherwise("block")
    host_start = lit(len("://") + 1)
    return skew_safe_join(parsed_df, url_status_df, ["address"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("action", alias_verdict).alias("verdict"),
        substr("group", host_start).alias("alias_group"),
        substr(blocked_alias, host_start).alias("blocked_alias"),
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return distinct ``urls`` with the ``rule`` and ``action`` for their ``host`` and ``path``.

    Uses two equi-joins: the first looks up rule path lengths by domain suffix, and the second looks
    up rules by the path prefixes of those lengths. This scales to millions of rules and avoids a
    cross join of a site's pages and rules. A rule with a null path matches every path, and one with
    a null host matches nothing. Actions other than ``allow`` or ``block`` raise ``ValueError``.
    """
    rules = rules.select(
        lower_ascii("host").alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "action",
    ).distinct()
    is_valid = coalesce(col("action").isin("allow", "block"), lit(False))
    max_labels, n_invalid = rules.agg(
        F.max(array_size(split("domain", r"\."))), count_if(~is_valid)
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} rules neither allow nor block")

    domains = [
        substring_index("host", ".", -n_labels)
        for n_labels in range(1, (max_labels or 1) + 1)
    ]
    prefix_lengths_df = rules.select(
        "domain", length("prefix").alias("prefix_length")
    ).distinct()
    url_domains_df = urls.withColumn("domain", explode(array_distinct(array(*domains))))
    prefixes_df = skew_safe_join(
        url_domains_df, prefix_lengths_df, ["domain"], "left"
    ).withColumn("prefix", left("path", "prefix_length"))
    rule = concat("domain", "prefix").alias("rule")
    precedence = struct(
        length(rule), col("action") == "allow", length("domain"), rule, "action"
    )
    return (
        skew_safe_join(prefixes_df, rules, ["domain", "prefix"], "left")
        .groupBy(urls.columns)
        .agg(F.max(when(col("action").isNotNull(), precedence)).alias("best"))
        .select(*urls.columns, "best.rule", "best.action")
    )


def _build_alias_edges(
    parsed_df: DataFrame, redirects: DataFrame | None, mirrors: Sequence[str]
) -> DataFrame:
    """Return edges between normalized URLs that refer to the same page."""
    src, dst = col("one"), col("other")
    links_df = parsed_df.select(
        col("address").alias("one"), explode("links").alias("link")
    )
    edges_df = links_df.select(
        src, evaluate_once(resolve(src, col("link"))).alias("other")
    )
    if redirects is not None:
        edges_df = edges_df.union(redirects)
    normalized_edge = struct(
        normalize_url(src).alias("one"), normalize_url(dst).alias("other")
    )
    edges_df = edges_df.select(inline(array(normalized_edge)))
    edges_df = edges_df.filter((extract_host(src) != "") & (extract_host(dst) != ""))
    if not mirrors:
        return edges_df
    mirror_pattern = rf"\A://(?:{'|'.join(map(re.escape, mirrors))})\.(?=[^/?.]++\.)"
    addresses_df = parsed_df.select("address").union(
        edges_df.select(explode(array(src, dst)))
    )
    return edges_df.union(
        addresses_df.select("address", regexp_replace("address", mirror_pattern, "://"))
    )
