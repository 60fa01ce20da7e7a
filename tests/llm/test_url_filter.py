"""Site rules and the URL vocabulary. All addresses are made up for the tests."""

import pytest

from claimloom.llm import queries
from claimloom.llm.url_filter import SiteRule, classify_urls
from tests.llm.corpus import with_conflicting_columns


def run_url_filter(spark, urls, *args):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    return classify_urls(
        with_conflicting_columns(pages_df, "host", "VERDICT", "soft_terms"), *args
    ).collect()


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?a=/en/": ("example.net", "", None, "allow"),
        "http://magnet/": ("magnet", "/", None, "allow"),
        "x://porn.org/fr/": ("porn.org", "/fr/", "org/fr/", "allow"),
        "://É.org/a\nb://c": ("É.org", "/a\nb://c", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = run_url_filter(spark, expected, queries.SITE_RULES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == expected


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    blocked = [
        "http://a.test/PORN/1",
        "http://a.test/%70orn",
        "http://a.test/?q=xxx69",
        "http://casino-win.test/",
        "http://freecasinobonus.test/",
        "http://a.test/" + "b/" * 50_000 + "cheap_pills",
    ]
    allowed = [
        "http://essex.test/specialist/alphabets",
        "http://casino.test/casino/casino",
        "http://a.test/adult-education",
        "http://a.test/buy-cheap",
        "http://window.test/roads/freedom",
    ]
    actual = run_url_filter(spark, blocked + allowed + allowed)
    assert [row.verdict for row in actual] == ["block"] * 6 + ["allow"] * 10
    assert (actual[4].soft_terms, actual[4].soft_weight) == (
        ["bonus", "casino", "free"],
        1.3,
    )


def test_block_rule_wins_ties_and_empty_vocabulary_is_accepted(spark):
    rules = [SiteRule("allow", "a.test"), SiteRule("block", "a.test")]
    actual = run_url_filter(
        spark, ["http://a.test/", "http://porn.test/"], rules, (), {}
    )
    assert [row.verdict for row in actual] == ["block", "allow"]


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    assert run_url_filter(spark, []) == []
    with pytest.raises(ValueError, match="soft term"):
        run_url_filter(spark, [], (), (), {"heavy": 1})
    with pytest.raises(ValueError, match="verdict"):
        SiteRule("deny", "a.test")


def test_vocabulary_blocks_only_suspicious_sample_hosts(spark, large_dir):
    unmatched_rows = (
        queries.url_verdicts(spark, large_dir).filter("rule IS NULL").collect()
    )
    assert all((row.verdict == "block") == ("-" in row.host) for row in unmatched_rows)
