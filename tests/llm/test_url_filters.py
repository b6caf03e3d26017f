"""Tests for URL rules and alias propagation on hand-written cases. All URLs are synthetic."""

import re
from urllib.parse import urljoin

from pyspark.sql.functions import col, lit

from kerbwatch.llm import queries, urls
from kerbwatch.llm.queries import URL_RULES
from kerbwatch.llm.url_filters import RULE_SCHEMA, apply_url_rules
from kerbwatch.session import create_small_dataframe
from tests.llm.support import with_conflicting_columns
from tests.support import column, data_folder, collect_by_key, read_rows, collect_rows


def run_url_filters(spark, pages, rules=URL_RULES, redirects=None):
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, pages, "page_id long, url string, html string")
    )
    return collect_rows(
        apply_url_rules(
            pages_df, create_small_dataframe(spark, rules, RULE_SCHEMA), redirects
        ).orderBy("page_id")
    )


def canonical_link_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://Blog.EXAMPLE.com/en/a?x=1#y": (
            "blog.example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "https://www.example.com/en/a": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "https://example.com/en/a": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "https://myexample.com/en/a": ("myexample.com", "/en/a", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?next=://a.net/es/": ("example.com", "", None, "allow"),
        "x://net/fr/"
        + "a" * 100_000: ("net", "/fr/" + "a" * 100_000, "net/fr/", "block"),
        "http://É.org/t/\n": ("É.org", "/t/\n", "org/t/", "allow"),
        "example.net/es/": ("", "", None, "allow"),
        "file:///es/": ("", "/es/", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *URL_RULES,
        URL_RULES[0],
        ("block", "org", "/t/"),
        ("allow", "ORG", "/t/"),
        ("block", None, "/"),
    ]
    pages = [(n, url, None) for n, url in enumerate(cases)]
    actual = run_url_filters(spark, [*pages, pages[-1]], rules)
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in actual
    ] == [*cases.values(), cases[None]]


def test_blocks_propagate_to_aliases_unless_one_is_explicitly_allowed(
    spark, as_if_large
):
    blocked_url = "https://bad.example.net/es/1"
    cases = [
        ("http://a.test/1", canonical_link_html("/2#part"), "block"),
        (
            "https://a.test/2",
            "<META CONTENT='0; URL=//b.test/x/3' HTTP-EQUIV=Refresh>",
            "block",
        ),
        (
            "https://b.test/x/3",
            "x" * 1_000_000 + canonical_link_html(blocked_url),
            "block",
        ),
        ("https://www.b.test/x/3/?utm_source=feed", "", "block"),
        ("https://c.test/moved", None, "block"),
        (
            "https://d.test/",
            f"<!-- {canonical_link_html(blocked_url)} --><script>{canonical_link_html(blocked_url)}</script>",
            "allow",
        ),
        ("https://e.test/", f'<link rel="stylesheet" href="{blocked_url}">', "allow"),
        (
            "https://bad.example.net/fr/2",
            canonical_link_html("https://f.test/"),
            "block",
        ),
        ("https://good.example.com/", canonical_link_html("https://f.test/"), "allow"),
        ("https://f.test/", canonical_link_html("https://f.test/"), "allow"),
        (None, canonical_link_html(blocked_url), "allow"),
    ]
    redirects = create_small_dataframe(
        spark,
        [(blocked_url, "https://c.test/moved"), (None, None)],
        "url string, target string",
    )
    actual = run_url_filters(
        spark,
        [(n, url, html) for n, (url, html, _) in enumerate(cases)],
        redirects=redirects,
    )
    assert [row["verdict"] for row in actual] == [verdict for *_, verdict in cases]
    assert {row["alias_class"] for row in actual[:5]} == {"a.test/1"}


def test_resolve_url_matches_urljoin(spark):
    base_url = "https://a.test/b/c/d?q"
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g.test/x",
        "?y",
        "g?y",
        "..",
        "../g",
        "../../../g",
        "http://z.test",
    ]
    df = create_small_dataframe(spark, zip(references), "reference string")
    actual = column(
        df.select(urls.resolve_url(lit(base_url), col("reference")).alias("url")), "url"
    )
    assert actual == [urljoin(base_url, reference) for reference in references]


def test_empty_tables(spark):
    assert run_url_filters(spark, []) == []
    assert [
        row["verdict"]
        for row in run_url_filters(spark, [(1, "https://a.net/es/", "")], rules=[])
    ] == ["allow"]


def test_query_applies_rules_to_every_page(spark):
    folder = data_folder("sf0.1")
    actual = collect_by_key(queries.url_filters(spark, folder), "page_id")
    pages = read_rows(folder, "pages")
    assert len(actual) == len(pages)
    for page in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (h + p, v)
            for v, h, p in URL_RULES
            if f".{host.lower()}".endswith(f".{h}") and path.startswith(p)
        ]
        expected = (
            host.lower(),
            path,
            *max(
                matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
            ),
        )
        assert (
            tuple(map(actual[page["page_id"]].get, ("host", "path", "rule", "verdict")))
            == expected
        )
