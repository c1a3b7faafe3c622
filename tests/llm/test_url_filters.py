from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import lit

from quayside.llm import queries, recipe
from quayside.llm.url_filters import RULES_SCHEMA, filter_urls
from quayside.llm.urls import declared_links, resolve
from quayside.sources.tables import literal_table
from tests.llm import plain
from tests.support import assert_rows, evaluate, load, table

PAGES_SCHEMA = "page_id long, url string, html string"


def assert_matches_reference_verdicts(result, pages):
    expected = [
        (page_id, *plain.match_url_rule(url, recipe.URL_RULES))
        for page_id, url in pages
    ]
    expected = [(*row, action or "allow") for *row, action in expected]
    assert_rows(result.select("page_id", "host", "path", "rule", "verdict"), expected)


def canonical_link(href):
    return f'<link rel="canonical" href="{href}">'


def test_url_filter_matches_brute_force(spark, corpus_dir):
    pages = [(row["page_id"], row["url"]) for row in load(corpus_dir, "pages")]
    assert_matches_reference_verdicts(queries.url_filter(spark, corpus_dir), pages)


def test_block_rules_propagate_to_aliases_unless_allowlisted(spark):
    rules = literal_table(
        spark, [("block", "bad.test", None), ("allow", "GOOD.test", "/")], RULES_SCHEMA
    )
    pages = [
        (1, "http://a.test/x/1", '<meta http-equiv="refresh" content="0; url=../2">'),
        (2, "https://a.test/2?utm_source=mail#top", canonical_link("//b.test/")),
        (3, "http://m.a.test/2", None),
        (4, "http://good.test/", canonical_link("http://a.test/2")),
        (5, "http://a.test/2?page=2", canonical_link("mailto:someone@bad.test")),
        (6, "http://loop.test/a", canonical_link("b")),
        (7, "http://loop.test/b", canonical_link("a")),
        (8, None, canonical_link("http://bad.test/")),
    ]
    hops = [
        ("http://b.test/", "http://c.test/"),
        ("http://c.test/", "http://x.bad.test/"),
    ]
    redirects = table(spark, [*hops, (None, "")], "a string, b string")
    result = filter_urls(table(spark, pages, PAGES_SCHEMA), rules, redirects)
    expected = [
        (i, "block", "x.bad.test/") if i <= 3 else (i, "allow", None)
        for i in range(1, 9)
    ]
    assert_rows(result.select("page_id", "verdict", "blocked_alias"), expected)
    assert result.select("alias_group").distinct().count() == 4


def test_extracts_links_only_from_canonical_and_refresh_tags(spark):
    html = """<!-- <link rel=canonical href=/comment> -->
        <script>"<link rel=canonical href=/js>"</script>
        <LINK href='/a?x=1&amp;y=2' REL='Canonical'/><link rel="stylesheet" href="/style">
        <meta content="5;URL='/b'" http-equiv=Refresh><meta http-equiv="refresh" content="30">"""
    assert evaluate(spark, declared_links, [html, "<link " * 50_000]) == [
        ["/a?x=1&y=2", "/b"],
        [],
    ]


def test_relative_link_resolution_matches_urljoin(spark):
    base_url = "http://a.test/b/c/d?q"
    links = "g ./g/ /g //g.test/x ?y g?y#s . .. ../g ../../../g g/../h".split()
    resolved = evaluate(spark, lambda link: resolve(lit(base_url), link), links)
    assert resolved == [urljoin(base_url, link).removeprefix("http") for link in links]


def test_allow_rule_wins_ties_and_invalid_action_raises(spark):
    pages = table(spark, [(1, "http://a.test/x", None)], PAGES_SCHEMA)
    tied_rules = literal_table(
        spark, [("block", "a.test", ""), ("allow", "test", "/x")], RULES_SCHEMA
    )
    assert_rows(
        filter_urls(pages, tied_rules).select("rule", "verdict"), [("test/x", "allow")]
    )
    with pytest.raises(ValueError):
        filter_urls(pages, literal_table(spark, [("deny", "test", "/")], RULES_SCHEMA))


def test_handles_edge_cases_and_empty_input(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "http://EXAMPLE.com/en/x?u=http://a.net/es/",
        "http://a.www.example.com/en/#x",
        "http://notexample.com/en/",
        "http://example.com",
        "http://example.com:80/en/",
        "x?y=://Ä.NET/es/\n",
        "file:///en/",
        "http://" + "a." * 20_000 + "net/fr/" + "x" * 50_000,
    ]
    rows = [*enumerate(urls), (3, urls[3]), (None, urls[4])]
    pages = table(spark, [(*row, None) for row in rows], PAGES_SCHEMA)
    pages = pages.withColumns(
        {name: lit(1) for name in ("host", "path", "rule", "address")}
    )
    rules = literal_table(spark, recipe.URL_RULES, RULES_SCHEMA)
    assert_matches_reference_verdicts(filter_urls(pages, rules), rows)
    assert filter_urls(pages, rules.limit(0)).filter(
        "verdict = 'allow'"
    ).count() == len(rows)
    assert filter_urls(pages.limit(0), rules).isEmpty()
