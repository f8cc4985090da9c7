"""Tests for URL rule matching and alias handling on synthetic pages."""

import pytest

from shelfcast.llm import urls
from shelfcast.llm.jobs import URL_RULES
from tests.builders import frame, rows_to_dict
from tests.llm.corpus import with_conflicting_columns


def make_url_rules(spark, *extra_rules):
    return frame(
        spark, "host string, path string, verdict string", [*URL_RULES, *extra_rules]
    )


def canonical(target):
    return f'<LINK href="{target}" rel=Canonical>'


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_longest_matching_rule_takes_precedence(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(urls, "MAX_BROADCAST_BYTES", broadcast_limit)
    expected = {
        "http://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://Étnet/?u=http://a.net/": ("Étnet", "/", None, None),
        "http://a.net?x": ("a.net", "", None, None),
        "ftp://tie.io/a": ("tie.io", "/a", "tie.io", "allow"),
        "a.net/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rules_df = make_url_rules(
        spark, ("tie.io", None, "block"), ("tie.io", "", "allow"), (None, "/", "block")
    )
    matched_df = urls.match_rules(
        frame(spark, "url string", [(url,) for url in expected] * 2), rules_df
    )
    assert rows_to_dict(matched_df, "url", "host path rule verdict") == expected


@pytest.mark.parametrize("allow_aliases", [False, True])
def test_blocks_propagate_to_aliases_except_allowlisted_pages(spark, allow_aliases):
    blocked_link = canonical("http://uncrawled.net/")
    rows = [
        (1, "http://a.io/1", " " * 1_000_000 + blocked_link),
        (
            2,
            "https://a.io/deep/2",
            "<meta http-equiv='Refresh' content=\"0; URL='../1#top'\">",
        ),
        (3, "http://b.io/3", '<base href="//A.io:80/deep/">' + canonical("2")),
        (4, "http://short.io/4", None),
        (
            5,
            "http://c.io/5",
            f"<!-- {blocked_link} --><script>'{blocked_link}'</script>{canonical('http://[')}",
        ),
        (6, None, blocked_link),
        (7, "http://example.net/en/7", canonical("/de/7")),
        (8, "http://d.io/8", canonical("http://example.net/en/7")),
        (None, "http://a.io/1?other", ""),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, "page_id long, url string, html string", rows + rows[:2]),
        ["rule", "target"],
    )
    redirects_df = frame(
        spark,
        "url string, target string",
        [("http://short.io/4", "http://b.io/3"), (None, None)],
    )
    verdicts_df = urls.filter_urls(
        pages_df, make_url_rules(spark), redirects_df, allow_aliases=allow_aliases
    )
    blocked_ids = [1, 2, 3, 4] if allow_aliases else [1, 2, 3, 4, 8]
    assert rows_to_dict(verdicts_df, "page_id", "verdict blocked_by") == {
        page_id: ("block", "net/") if page_id in blocked_ids else ("allow", None)
        for page_id, *_ in rows
    }
