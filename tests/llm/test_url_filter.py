"""Tests for URL rule matching against a reference implementation, and block propagation to aliases."""

import random
import re

from reelrank.llm import jobs
from reelrank.llm.url_filter import Rule, filter_pages
from reelrank.session import local_table
from tests.llm.corpus import (
    find_connected_components,
    read_table_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

RULES = list(map(Rule.parse, jobs.URL_RULES))


def pages(spark, rows):
    return add_conflicting_columns(
        local_table(spark, rows, "page_id BIGINT, url STRING, html STRING")
    )


def classify_url(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        r
        for r in RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    best_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule.verdict if best_rule else "allow",
    )


def test_job_matches_reference_implementation(spark, datasets):
    rows = read_table_rows(datasets["sf0.01"], "pages", "page_id", "url")
    result_df = jobs.filter_urls(spark, datasets["sf0.01"]).drop("blocked_alias")
    assert_same_rows(
        result_df, [(page_id, *classify_url(url)) for page_id, url in rows]
    )


def test_edge_case_urls(spark):
    urls = [
        *[
            None,
            "",
            "example.com/en/",
            "://",
            "http://com",
            "http://com/",
            "x://a.net?/es/",
        ],
        *[
            "HTTP://WWW.Example.COM/en/1",
            "http://m.www.example.com/en/#x",
            "http://É.net/es/É",
        ],
        *[
            "http://notexample.com/en/",
            "http://example.com/EN/",
            "http://example.com:80/en/",
        ],
        *["http://a.org/?to=http://b.net/es/", "http://a\n.net/fr/\n"],
        f"http://{'a.' * 50_000}net/fr/",
    ]
    rows = [(n or None, url, None) for n, url in enumerate(urls)] * 2
    result_df = filter_pages(pages(spark, rows), RULES).drop("blocked_alias")
    assert_same_rows(
        result_df, [(page_id, *classify_url(url)) for page_id, url, _ in rows]
    )
    assert filter_pages(pages(spark, []), []).collect() == []


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    blocked_url = "http://bad.net/es/1"
    rows = [
        (1, "http://a.org/", f'<link href="{blocked_url}" rel="canonical">'),
        (
            2,
            "http://b.org/x/1",
            "<META http-equiv=Refresh content='0; URL=https://A.org#top'>",
        ),
        (3, "http://b.org/x/2?a=1&copy=2", "<link\nrel='canonical' href='1'/>"),
        (4, "http://c.org/", '<link rel=canonical href="//b.org/x/2?a=1&amp;copy=2">'),
        (5, "http://good.com/", f'<link rel="canonical" href="{blocked_url}">'),
        (
            6,
            "http://d.org/",
            f'<!-- <link rel="canonical" href="{blocked_url}"> --><a href="{blocked_url}">',
        ),
        (
            7,
            "http://e.org/",
            f"<script>'<link rel=canonical href={blocked_url}>'</script>",
        ),
        (
            8,
            "http://f.org/",
            f'<link rel="icon" href="{blocked_url}"><link rel=canonical href="http://[">',
        ),
        (9, None, f'<link rel="canonical" href="{blocked_url}">'),
    ]
    result_df = filter_pages(pages(spark, rows), RULES).select(
        "page_id", "verdict", "blocked_alias"
    )
    expected = [
        (n, "block", blocked_url) if n < 5 else (n, "allow", None) for n, *_ in rows
    ]
    assert_same_rows(result_df, expected)


def test_redirect_chains_cycles_and_hub_without_broadcasts(spark, no_broadcasts):
    rng = random.Random(0)
    suffixes = rng.choices(["org/", "com/", "net/fr/"], [90, 9, 1], k=900)
    urls = [f"http://h{n}.{suffix}" for n, suffix in enumerate(suffixes)]
    edges = [
        *zip(urls[:300], urls[1:300] + urls[:1]),
        *((url, urls[300]) for url in urls[300:600]),
    ]
    edges += [tuple(rng.sample(urls[600:], 2)) for _ in range(130)]
    components = find_connected_components(urls, edges)
    blocked_components = {
        components[url] for url in urls if classify_url(url)[3] == "block"
    }
    expected = [
        (
            n,
            (
                "block"
                if components[url] in blocked_components and not classify_url(url)[2]
                else classify_url(url)[3]
            ),
        )
        for n, url in enumerate(urls)
    ]
    redirects_df = local_table(
        spark, [*edges, (None, urls[0])], "url STRING, target STRING"
    )
    pages_df = pages(spark, [(n, url, "") for n, url in enumerate(urls)])
    assert_same_rows(
        filter_pages(pages_df, RULES, redirects_df).select("page_id", "verdict"),
        expected,
    )
