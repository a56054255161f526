"""Tests for URL rules against equivalent regular expressions. All URLs are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.query_sql import URL_VERDICTS_SQL
from shoptrail.llm.urls import GlobSet, Rule, apply_url_rules, build_site_rules
from tests.llm.corpus import (
    assert_matches_sql,
    with_conflicting_columns,
    get_physical_plan,
    sample,
    table,
)
from tests.support import assert_rows

GLOB_TO_REGEX = {"a": "a", "b": "b", "é": "é", "/": "/", "?": "[^/]", "[a-é]": "[a-é]"}
GLOB_TO_REGEX |= {
    "[!a/]": "[^a/]",
    r"\*": r"\*",
    "a*": "a[^/]*",
    "/**": "/.*",
    ".": r"\.",
}
GLOB_PREFIX_TO_REGEX = {"": "", "*": "[^/]*", "**": ".*"}
GLOBS = st.tuples(
    st.sampled_from(list(GLOB_PREFIX_TO_REGEX)),
    st.lists(st.sampled_from(list(GLOB_TO_REGEX))),
)
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net/",
    "http://example.net",
    "http://example.net?x=/en/",
    "HTTP://WWW.Example.NET/en/A#x?y",
    "http://example.net/EN/",
    "http://notexample.net/en/",
    "http://internet/",
    "http://example.net:80/en/",
    "http://É.example.com/de/\n",
    "http://a.com/x.net/",
    "http://a.com/?next=http://b.net/",
    "http://.org/fr/a.exe",
    "http://a.com/a/b.exe",
    "http://" + "a." * 20_000 + "example.com/de/",
]


@settings(deadline=None)
@given(
    st.lists(GLOBS, max_size=40), st.lists(st.text("abé/*.😀", max_size=8), max_size=20)
)
def test_finds_first_matching_glob(globs, texts):
    patterns = [
        GLOB_PREFIX_TO_REGEX[prefix] + "".join(map(GLOB_TO_REGEX.get, parts))
        for prefix, parts in globs
    ]
    expected = [
        [*(bool(re.fullmatch(p, t)) for p in patterns), True].index(True) for t in texts
    ]
    automaton = GlobSet([prefix + "".join(parts) for prefix, parts in globs])
    assert automaton.first_matches(texts).tolist() == expected


def test_matches_large_rule_set_without_backtracking():
    hosts = [f"host{index}.example" for index in range(2_000)]
    automaton = GlobSet([f"*{host}/**" for host in hosts] + ["**a" * 100 + "b"])
    texts = [f"www.{host}/" for host in hosts[::97]] + ["a" * 5_000, "a" * 5_000 + "b"]
    assert automaton.first_matches(texts).tolist() == [
        *range(0, 2_000, 97),
        2_001,
        2_000,
    ]


def test_rejects_rules_exceeding_mask_size_limit(monkeypatch):
    monkeypatch.setattr("shoptrail.llm.urls.MAX_MASK_BYTES", 100)
    with pytest.raises(ValueError, match="exceed"):
        GlobSet(["example.com/**"])


def test_query_matches_reference_sql_without_shuffle(spark, tmp_path):
    edge_cases_df = table(
        spark, "page_id long, url string", enumerate(EDGE_CASE_URLS, 10_000)
    )
    pages_df = with_conflicting_columns(
        sample(spark, "pages").select("page_id", "url").union(edge_cases_df),
        "host",
        "rule",
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    assert_matches_sql(
        verdicts_df, URL_VERDICTS_SQL, pages=pages_df.select("page_id", "url")
    )
    assert (
        "Exchange" not in get_physical_plan(verdicts_df)
        and get_physical_plan(verdicts_df).count("pythonUDF1") == 0
    )


def test_site_rules_respect_host_boundary_and_escape_wildcards(spark):
    rules = build_site_rules([("allow", "A.com", ""), ("allow", "b.com", "/*")]) + [
        Rule("?.org", "ask")
    ]
    urls = [
        "x://a.com",
        "x://a.com",
        "x://a.com.evil/",
        "x://b.com/*1",
        "x://b.com/1",
        "x://c.org",
    ]
    verdicts_df = apply_url_rules(
        table(spark, "url string", zip(urls)), rules, default="block"
    )
    expected = ["allow", "allow", "block", "allow", "block", "ask"]
    assert_rows(verdicts_df.select("url", "verdict"), zip(urls, expected))


def test_handles_empty_rules_and_empty_input(spark):
    assert (
        apply_url_rules(table(spark, "url string", [("x://a",)]), []).first().verdict
        == "allow"
    )
    assert apply_url_rules(
        table(spark, "url string"), build_site_rules(queries.SITE_RULES)
    ).isEmpty()
