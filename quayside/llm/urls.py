"""Column expressions for parsing URLs and extracting canonical and redirect links from HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from quayside.functions.text import lower_ascii, trim_ascii

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(?:utm_\w+|gclid|fbclid|msclkid)(?:=|$)"
# Also match comments and scripts, so that tags inside them are skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host (first ``://`` to a ``/``, ``?`` or ``#``), or ``""``."""
    return lower_ascii(_extract_or_empty(url, r"://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Return the path up to ``?`` or ``#``, or ``""`` if the URL is null or lacks ``://``."""
    return _extract_or_empty(url, r"://[^/?#]*+([^?#]*)")


def normalize_url(url: Column) -> Column:
    """Normalize to ``://host/path?query``, dropping scheme, fragment and tracking parameters."""
    params = split(_extract_or_empty(url, r"(?s)\A(?>.*?://)[^?#]*+\?([^#]*)"), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = nullif(array_join(filtered_params, "&"), lit(""))
    return concat_ws(
        "?", concat(lit("://"), extract_host(url), extract_path(url)), query
    )


def declared_links(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta ``refresh`` redirects."""

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(?:^|\s)canonical(?:\s|$)"
        )
        is_redirect = lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_url_pattern = r"""(?i)^[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""
        raw_target = when(
            tag.ilike("link%") & is_canonical, _extract_attribute(tag, "href")
        ).when(
            tag.ilike("meta%") & is_redirect,
            _extract_or_empty(_extract_attribute(tag, "content"), refresh_url_pattern),
        )
        return replace(raw_target, lit("&amp;"), lit("&"))

    targets = transform(
        regexp_extract_all(html, lit(_HTML_TAG_PATTERN), 1), extract_target
    )
    return F.filter(targets, lambda link: link != "")


def resolve(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url``. Returns null for opaque URIs such as ``mailto:``."""
    path, suffix = _extract_or_empty(link, r"\A([^?#]*)"), _extract_or_empty(
        link, r"(?s)([?#].*)"
    )
    base_dir = regexp_replace(extract_path(base_url), r"/[^/]*+\z", "")
    absolute_path = when(path.startswith("/"), path).otherwise(
        concat(base_dir, lit("/"), path)
    )
    host_prefix = concat(lit("://"), extract_host(base_url))
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*+://"), link)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*+:"), lit(None))
        .when(link.startswith("//"), concat(lit(":"), link))
        .when(link.startswith("#"), base_url)
        .when(path == "", concat(host_prefix, extract_path(base_url), suffix))
        .otherwise(concat(host_prefix, _remove_dot_segments(absolute_path), suffix))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_replace(acc, r"/[^/]*+\z", ""))
            .otherwise(concat(acc, lit("/"), segment))
        )

    terminated_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = _extract_or_empty(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)"""
    )
    return trim_ascii(regexp_replace(value, r"""\A["']|["']\z""", ""))


def _extract_or_empty(text: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(text, pattern, 1), lit(""))
