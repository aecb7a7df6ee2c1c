"""Tests for URL rules and path templates. All hosts and pages are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from cellcast.llm.queries import URL_RULES
from cellcast.llm.url_filter import TemplateTree, is_noisy_page, classify_urls
from cellcast.storage import literal_table
from tests.llm.builders import with_conflicting_columns
from tests.support import physical_plan, values


def make_pages_df(spark, rows):
    df = literal_table(spark, rows, "page_id bigint, url string, is_spam boolean")
    return with_conflicting_columns(df.coalesce(3))


def test_parses_urls_and_applies_longest_matching_rule(spark):
    deep_path = "/en/" + "a/" * 5000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?next=ftp://a.net/fr/": ("example.com", "", None, "allow"),
        "http://Example.COM/en/1#top?x": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://É.net/fr/\nx": ("É.net", "/fr/\nx", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://net/es": ("net", "/es", None, "allow"),
        f"http://example.com{deep_path}": (
            "example.com",
            deep_path,
            "example.com/en/",
            "block",
        ),
    }
    rows = [(i or None, url, None) for i, url in enumerate(cases)] * 2
    classified_df = classify_urls(
        make_pages_df(spark, rows), URL_RULES, tree=TemplateTree(max_depth=1)
    )
    actual = values(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert Counter(actual) == Counter(
        (page_id, *cases[url]) for page_id, url, _ in rows
    )
    assert set(values(classified_df, "template")) == {"/", "/*", "/*/**"}
    assert not any(
        marker in physical_plan(classified_df)
        for marker in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.usefixtures("as_if_large")
def test_templates_generalize_merge_and_classify_unlabelled_pages(spark):
    rows = []
    for n in range(30):
        username = "user" + "abcdefghijklmnopqrstuvwxyz_-+~"[n]
        rows += [
            (f"http://shop.example/news/{n}", n == 0),
            (f"http://shop.example/blog/{n}.html", False),
            (f"http://shop.example/ads/{n}", n > 0),
            (f"http://forum.example/{username}/posts", False),
            (f"http://forum.example/{username}/links", True),
        ]
    rows += [("http://tiny.example/ads/1", True)]
    rows += [(f"http://shop.example/help/{n}", None) for n in range(9)]
    expected = {
        "http://shop.example/ads/77": ("/ads/*", "block"),
        "http://shop.example/help/77": ("/help/*", "allow"),
        "http://shop.example/news/77": ("/~/*", "allow"),
        "http://shop.example/blog/77": ("/~/*", "allow"),
        "http://forum.example/newcomer/links": ("/*/links", "block"),
        "http://forum.example/newcomer/posts": ("/*/posts", "allow"),
        "http://tiny.example/ads/77": ("/*/*", "allow"),
    }
    pages = [(0, *row) for row in rows] + [(1, url, None) for url in expected]
    classified_df = classify_urls(
        make_pages_df(spark, pages), is_bad=col("is_spam")
    ).where("page_id = 1")
    rows_by_url = {
        f"http://{row.host}{row.path}": row for row in classified_df.collect()
    }
    assert {
        url: (row.template, row.verdict) for url, row in rows_by_url.items()
    } == expected
    assert rows_by_url["http://shop.example/ads/77"].purity == pytest.approx(
        (29 + 1) / (30 + 2)
    )


@pytest.mark.parametrize("depth", [8, 5000])
def test_templates_distinguish_branches_at_any_depth(spark, depth):
    prefix = "/a" * depth
    pages = [
        (f"{prefix}/{name}/{n}", name == "ads")
        for name in ("ads", "news")
        for n in range(30)
    ]
    pages += [(f"{prefix}/rare/and/longer/path", None), ("/a/a/a", None)]
    rows = [(0, f"http://deep.example{path}", is_spam) for path, is_spam in pages]
    classified_df = classify_urls(make_pages_df(spark, rows), is_bad=col("is_spam"))
    assert Counter(values(classified_df, "template", "verdict")) == {
        (f"{prefix}/ads/*", "block"): 30,
        (f"{prefix}/news/*", "allow"): 30,
        (f"{prefix}/*/*/*/*", "allow"): 1,
        ("/a/a/a", "allow"): 1,
    }


def test_empty_input_returns_no_verdicts(spark):
    assert classify_urls(make_pages_df(spark, []), URL_RULES).collect() == []


def test_noise_detection_counts_only_visible_symbols(spark):
    cases = {
        "<p>win$$$ now!!! &amp; more</p>": True,
        "<script>a||b&&c!!</script><p title='$$$'>Plain &amp; simple</p>": False,
        "<" * 50_000: False,
        "<br>": None,
        None: None,
    }
    df = literal_table(spark, [(html,) for html in cases], "html string")
    assert values(df, is_noisy_page()) == list(cases.values())
