"""Tests for URL rule matching and propagation to aliases. All URLs and pages are synthetic."""

import re

import pytest

from tests.llm.corpus import run_corpus_sql, table, with_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan
from tillhouse.errors import InvalidArgument
from tillhouse.llm import duckdb_sql, url_filter
from tillhouse.llm.queries import URL_RULES, url_verdicts
from tillhouse.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

PAGE_SCHEMA = "page_id bigint, url string, html string"


def canonical_link_html(target: str) -> str:
    return f'<html><head><link href="{target}" REL="canonical"></head></html>'


def meta_refresh_html(target: str) -> str:
    return f"<meta http-equiv='Refresh' content='0; URL={target}'>"


def test_url_verdicts_match_duckdb_without_python_udfs(spark, medium_dir):
    verdicts_df = url_verdicts(spark, medium_dir).drop("alias_group")
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )
    assert_same_rows(
        verdicts_df, run_corpus_sql(medium_dir, duckdb_sql.URL_RULE_VERDICTS_SQL)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, url_filter.MAX_BROADCAST_BYTES])
def test_parses_and_classifies_edge_case_urls(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_BYTES", broadcast_bytes)
    cases = [
        (None, "", "", None, ALLOW),
        ("example.net/de/", "", "", None, ALLOW),
        (
            "HTTP://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?to=a://b/c", "example.net", "", None, ALLOW),
        ("http://example.net:80/", "example.net:80", "/", None, ALLOW),
        ("://net/a\nb", "net", "/a\nb", "net/", BLOCK),
        ("http://É.planet/", "É.planet", "/", None, ALLOW),
        ("http://tie.example/", "tie.example", "/", "tie.example/", ALLOW),
        (
            "http://x.org/fr/" + "a" * 10**5,
            "x.org",
            "/fr/" + "a" * 10**5,
            "org/fr/",
            ALLOW,
        ),
    ]
    rows = [
        (n or None, url, "<p>" * 10**5 if n else None)
        for n, (url, *_) in enumerate(cases)
    ]
    pages_df = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, rows * 2), "host", "rule", "verdict", "address", "id"
    )
    rules = [*URL_RULES, Rule(BLOCK, "tie.example"), Rule(ALLOW, "TIE.example")]
    actual = (
        classify_urls(pages_df, rules)
        .orderBy("page_id")
        .drop("page_id", "alias_group")
        .collect()
    )
    assert actual[::2] == actual[1::2] == [case[1:] for case in cases]


def test_blocks_propagate_through_redirects_and_canonical_links_unless_allowlisted(
    spark,
):
    redirect_chain = [
        (f"http://c.example/{n}", meta_refresh_html(f"{n + 1}"), BLOCK)
        for n in range(9)
    ]
    cases = [
        *redirect_chain,
        ("http://c.example/9#end", canonical_link_html("//BAD.example/gone"), BLOCK),
        ("https://c.example/deep/er/page", canonical_link_html("../../3"), BLOCK),
        ("https://c.example/deep/root", canonical_link_html("/4"), BLOCK),
        (
            "http://bad.example/own",
            canonical_link_html("https://mirror.example/?a=1&amp;b=2"),
            BLOCK,
        ),
        ("http://mirror.example/?a=1&b=2", None, BLOCK),
        ("http://mirror.example/?a=1", canonical_link_html("?a=1"), ALLOW),
        ("http://short.example/x", "", BLOCK),
        ("http://good.example/", canonical_link_html("http://bad.example/copy"), ALLOW),
        ("http://bad.example/copy", None, BLOCK),
        ("http://friend.example/", meta_refresh_html("http://good.example/"), ALLOW),
        (
            "http://quoted.example/",
            f"<!-- {canonical_link_html('http://bad.example/gone')} -->",
            ALLOW,
        ),
        ("http://linking.example/", '<a href="http://bad.example/gone">', ALLOW),
        (None, canonical_link_html("http://bad.example/gone"), ALLOW),
    ]
    pages_df = table(
        spark, PAGE_SCHEMA, [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    redirect_rows = [
        ("http://short.example/x", "http://c.example/0"),
        (None, "http://good.example/"),
    ]
    verdicts_df = classify_urls(
        pages_df,
        [Rule(BLOCK, "bad.example"), Rule(ALLOW, "good.example")],
        redirects=table(spark, "source string, target string", redirect_rows),
    )
    actual = verdicts_df.orderBy("page_id").collect()
    assert [row.verdict for row in actual] == [verdict for *_, verdict in cases]
    assert {row.alias_group for row in actual[:12]} == {"bad.example/gone"}


def test_accepts_empty_inputs_and_rejects_invalid_rule(spark):
    assert classify_urls(table(spark, PAGE_SCHEMA, []), []).isEmpty()
    with pytest.raises(InvalidArgument, match="allow or block"):
        classify_urls(table(spark, PAGE_SCHEMA, []), [Rule("maybe", "example")])
