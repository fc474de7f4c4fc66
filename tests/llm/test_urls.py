"""Test URL parsing, rule precedence and the template tree on synthetic URLs."""

import pytest

from cohortline.llm.jobs import URL_RULES
from cohortline.llm.urls import TemplateTree, classify_urls
from tests.comparison import collect_sorted_rows
from tests.llm import made_up

PAGES_SCHEMA = "page_id bigint, url string, spam boolean"


def test_parses_urls_and_applies_longest_matching_rule(choppy):
    cases = [
        (
            "http://a.example.com/en/1?x=/#y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "x://M.WWW.Example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("x://net/fr/a\nb#http://com/", "net", "/fr/a\nb", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("http://a.org" + "/x" * 50_000, "a.org", "/x" * 50_000, None, "allow"),
        *((url, "", "", None, "allow") for url in ("example.com/en/", "", None, "://")),
    ]
    keyed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = made_up.table(
        choppy, [(key, case[0], None) for key, case in keyed_cases], PAGES_SCHEMA
    )
    actual = classify_urls(pages, URL_RULES, tree=TemplateTree(depth=0))
    expected = made_up.sort_rows((key, *case[1:]) for key, case in keyed_cases)
    assert (
        collect_sorted_rows(actual, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_templates_generalise_merge_and_reject(choppy):
    names = [first + last for first in "ghijk" for last in "stuv"]
    labelled = [
        *((f"forum.test/{name}/offers", True) for name in names),
        *((f"forum.test/{name}/posts", False) for name in names),
        *(
            (f"shop.test/{category}/{n}", True)
            for category in ("pills", "bets")
            for n in range(3)
        ),
        *((f"news.test/ads/{n}", True) for n in range(12)),
        *((f"news.test/world/{n}", n == 0) for n in range(12)),
        ("blog.test/once/1", True),
    ]
    expected = {
        "forum.test/stranger/offers": (
            "/{any}/offers",
            pytest.approx(21 / 22),
            "block",
        ),
        "forum.test/stranger/posts": ("/{any}/posts", pytest.approx(1 / 22), "allow"),
        "shop.test/bets/77/": ("/{merged}/{n}", 7 / 8, "block"),
        "shop.test/books/1": ("/books/{n}", None, "allow"),
        "news.test/ads/99": ("/ads/{n}", pytest.approx(13 / 14), "block"),
        "news.test/world/99": ("/world/{n}", pytest.approx(2 / 14), "allow"),
        "blog.test/once/2": ("/once/{n}", pytest.approx(2 / 3), "allow"),
        "other.test/ads/0123456789abcdef": ("/ads/{id}", None, "allow"),
    }
    urls = [*labelled, *((url, None) for url in expected)]
    pages = [(key, f"https://{url}", spam) for key, (url, spam) in enumerate(urls)]
    tree = TemplateTree(min_purity=0.85)
    actual = classify_urls(
        made_up.table(choppy, pages, PAGES_SCHEMA), label="spam", tree=tree
    ).collect()
    by_url = {
        row.host + row.path: (row.template, row.purity, row.verdict) for row in actual
    }
    assert len(actual) == len(pages)
    assert {url: by_url[url] for url in expected} == expected


def test_empty_input_returns_no_rows(choppy):
    assert (
        classify_urls(made_up.table(choppy, [], PAGES_SCHEMA), URL_RULES).collect()
        == []
    )
