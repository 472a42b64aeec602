"""Tests for URL filter rules and alias resolution on synthetic URLs."""

from urllib.parse import urljoin, urlsplit

from pyspark.sql.functions import col

from revmatch.llm import queries
from revmatch.llm.url_filter import RULES_SCHEMA, apply_url_rules
from revmatch.llm.urls import extract_alias_links, resolve_url
from revmatch.sources.tables import small_table
from tests.llm.support import read_rows, with_conflicting_columns
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def canonical_link_tag(url):
    return f'<link rel="canonical" href="{url}">'


def run_url_filter(spark, pages, rules=queries.URL_RULES, redirects=None):
    pages_df = small_table(
        spark, [(n, *page) for n, page in enumerate(pages)], PAGES_SCHEMA
    )
    return apply_url_rules(pages_df, small_table(spark, rules, RULES_SCHEMA), redirects)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/en/12?x#y": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
        "x://É.com/de/\n": ("É.com", "/de/\n", "com/de/", "block"),
        "http://a.net/tie": ("a.net", "/tie", "net/ti", "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    tie_rules = [
        ("a.net", "/", "block"),
        ("NET", "/ti", "allow"),
        (None, None, "block"),
    ]
    actual = collect_sorted_rows(
        run_url_filter(
            spark, [(url, None) for url in expected], [*queries.URL_RULES, *tie_rules]
        )
    )
    assert [row[1:5] for row in actual] == list(expected.values())


def test_extracts_alias_links_ignoring_comments_and_scripts(spark):
    html = (
        f"<!-- {canonical_link_tag('no')} --><script>'{canonical_link_tag('no')}'</script><link rel=icon href=no>"
        "<LINK HREF='/a?b&amp;c' REL=Canonical><link rel=canonical href=/d><link rel=canonical>"
        "<meta content=\"0; URL='e'\" http-equiv=refresh><meta http-equiv=refresh content=30>"
    )
    html_df = small_table(spark, [("x" * 10**6 + html,)], "html string")
    assert html_df.select(extract_alias_links("html")).first()[0] == [
        "/a?b&c",
        "/d",
        "e",
    ]


def test_resolve_url_matches_urljoin(spark):
    links = ["http://b.net/x", "//b.net", "/x/../y", "x?q=/../", "../../../x"]
    links += ["./", "..", "?z", "/"]
    rows = [
        (base, link)
        for base in ("https://a.net/b/c/d?q", "https://a.net")
        for link in links
    ]
    links_df = small_table(spark, rows, "base string, link string")
    for base, link, actual in links_df.select(
        "*", resolve_url(col("base"), col("link"))
    ).collect():
        assert actual == urljoin(base, link)


def test_block_propagates_through_aliases_and_stops_at_allowlisted_pages(spark):
    pages = [
        ("http://a.net/0", canonical_link_tag("https://example.org/es/uncrawled")),
        ("http://a.net/1", '<meta http-equiv="refresh" content="0;url=0">'),
        ("https://A.net:443/1?utm_source=x#top", None),
        ("http://short.net", None),
        ("http://good.org/", canonical_link_tag("http://a.net/0")),
        ("http://a.net/behind", canonical_link_tag("http://good.org/")),
        ("http://b.com/de/", canonical_link_tag("http://a.net/named")),
        ("http://a.net/named", canonical_link_tag("named")),
        ("http://a.net/1?page=2", None),
    ]
    hops = [
        "http://short.net/",
        *(f"http://hop.net/{n}" for n in range(20)),
        "http://a.net/1",
    ]
    redirects_df = small_table(
        spark, [*zip(hops, hops[1:]), (None, "x")], "url string, target string"
    )
    blocked_df = run_url_filter(spark, pages, redirects=redirects_df).filter(
        "verdict = 'block'"
    )
    assert collect_sorted_rows(blocked_df, "page_id", "blocked_alias") == [
        *[(n, "example.org/es/uncrawled") for n in range(4)],
        (6, None),
        (7, "b.com/de/"),
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_tables(spark):
    rows = [(None, "http://a.com/de/", "")] * 2 + [
        (1, None, canonical_link_tag("http://a.com/de/"))
    ]
    pages_df = with_conflicting_columns(
        small_table(spark, rows, PAGES_SCHEMA), "host", "verdict", "links"
    )
    rules_df = small_table(spark, queries.URL_RULES, RULES_SCHEMA)
    assert collect_sorted_rows(apply_url_rules(pages_df, rules_df), "verdict") == [
        ("allow",),
        ("block",),
        ("block",),
    ]
    assert (
        collect_sorted_rows(apply_url_rules(pages_df, rules_df.limit(0)), "verdict")
        == [("allow",)] * 3
    )
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []


def test_url_verdicts_match_brute_force_reference(spark, corpus):
    expected = []
    for page in read_rows(corpus, "pages"):
        _, host, path, _, _ = urlsplit(page["url"])
        matching_rules = [
            (len(domain + prefix), domain + prefix, verdict)
            for domain, prefix, verdict in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, rule, verdict = max(matching_rules, default=(0, None, "allow"))
        expected.append((page["page_id"], host, path, rule, verdict))
    assert [
        row[:5] for row in collect_sorted_rows(queries.url_verdicts(spark, corpus))
    ] == sorted(expected)
