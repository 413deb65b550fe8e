"""Tests for URL parsing, rule precedence and classifying unseen hosts. All URLs are synthetic."""

import pytest

from offblock.llm.url_filter import UrlRule, classify_urls, train_url_model
from tests.llm import support

EXAMPLES_SCHEMA = "url string, blocked boolean"
RULES = (
    UrlRule("allow", "test", "/"),
    UrlRule("block", "site.test", "/en/"),
    UrlRule("allow", "www.site.test", "/en/"),
    UrlRule("allow", "a.tie", "/"),
    UrlRule("block", "tie", "/b/"),
)
URL_PARSE_CASES = {
    "https://WWW.Site.TEST/en/A?b#c": ("www.site.test", "/en/A", "www.site.test/en/"),
    "http://m.site.test/en/": ("m.site.test", "/en/", "site.test/en/"),
    "http://site.test/EN/": ("site.test", "/EN/", "test/"),
    "http://website.test/en/": ("website.test", "/en/", "test/"),
    "http://site.test?next=/en/": ("site.test", "", None),
    "http://me@site.test:80/en/": ("me@site.test:80", "/en/", None),
    "x://É.test/a\nb://c#/d": ("É.test", "/a\nb://c", "test/"),
    "http://a.tie/b/": ("a.tie", "/b/", "tie/b/"),
    "http://contest/" + "x" * 200_000: ("contest", "/" + "x" * 200_000, None),
    "site.test/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def make_labelled_urls(names: str) -> list[tuple[str, bool]]:
    blocked_by_topic = {
        "casino": True,
        "pills": True,
        "garden": False,
        "library": False,
        "news": False,
    }
    return [
        (url, blocked)
        for name in names.split()
        for topic, blocked in blocked_by_topic.items()
        for url in (
            f"http://{name}-{topic}.invalid/",
            f"https://{name}.invalid/{topic}/1",
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    examples = make_labelled_urls(support.make_text(30, "seen")) + [
        (None, False),
        ("http://a/", None),
    ]
    return train_url_model(spark.createDataFrame(examples, EXAMPLES_SCHEMA))


def test_longest_matching_rule_takes_precedence(spark, model):
    urls_df = spark.createDataFrame(
        [(url,) for url in URL_PARSE_CASES] * 2, "url string"
    )
    rows = classify_urls(
        support.with_colliding_columns(urls_df), RULES, model
    ).collect()
    assert len(rows) == 2 * len(URL_PARSE_CASES)
    verdicts = {rule.name: rule.verdict for rule in RULES}
    for row in rows:
        assert (row.host, row.path, row.rule) == URL_PARSE_CASES[row.url]
        assert row.verdict == verdicts.get(
            row.rule, "block" if row.block_score >= 0.5 else "allow"
        )
    support.assert_colliding_columns_unchanged(rows)


def test_model_classifies_unseen_hosts(spark, model):
    unseen_df = spark.createDataFrame(
        make_labelled_urls("north west-end x9 wholly.new"), EXAMPLES_SCHEMA
    )
    rows = classify_urls(unseen_df, [], model).collect()
    assert [row.verdict == "block" for row in rows] == [row.blocked for row in rows]


@pytest.mark.parametrize(
    ("examples", "verdict"), [([], "allow"), ([("x://a", True)], "block")]
)
def test_insufficient_training_data_yields_constant_model(spark, examples, verdict):
    constant_model = train_url_model(spark.createDataFrame(examples, EXAMPLES_SCHEMA))
    assert (
        classify_urls(spark.sql("SELECT 'x://b' AS url"), [], constant_model)
        .first()
        .verdict
        == verdict
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        classify_urls(spark.createDataFrame([], "url string"), RULES, model).collect()
        == []
    )
