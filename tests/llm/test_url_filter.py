"""Tests for rule-based and model-based URL classification. All URLs are synthetic."""

from __future__ import annotations

import pytest

from luxfield.llm.url_filter import classify_urls, train_url_model
from tests.llm.corpora import table

URLS = "page_id long, url string"
LABELLED = "url string, verdict string"
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "a.org/bc": "allow",
    "x.a.org/": "block",
}


@pytest.fixture(scope="module")
def model(spark):
    topics = "garden museum recipes weather library school travel science".split()
    rows = [
        (f"https://{topic}.example/{path}", "allow")
        for topic in topics
        for path in topics
    ]
    rows += [
        (f"https://{topic}-{keyword}.example/{topic}", "block")
        for topic in topics
        for keyword in ("casino", "pills")
    ]
    rows += [
        (f"https://{topic}.example/jackpot/{i}", "block")
        for topic in topics
        for i in range(2)
    ]
    return train_url_model(
        table(
            spark,
            [*rows, rows[0], (None, "block"), ("x", None), ("x", "maybe")],
            LABELLED,
        )
    )


def judged(spark, model, urls, *columns):
    df = (
        classify_urls(table(spark, list(enumerate(urls)), URLS), model, RULES)
        .orderBy("page_id")
        .select(*columns)
    )
    return list(map(tuple, df.collect()))


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    expected = {
        "HTTP://WWW.Example.NET/en/A?b#c": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?next=http://a/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://É.internet/a\nb": ("É.internet", "/a\nb", None, "allow"),
        "http://x.a.org/bcd": ("x.a.org", "/bcd", "x.a.org/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judged(spark, model, expected, "host", "path", "rule", "verdict") == list(
        expected.values()
    )


def test_model_classifies_unseen_urls_by_host_and_full_path(spark, model):
    urls = [
        "http://night-casino.example/",
        "http://city.example/jackpot/9",
        "http://city.example/museum",
    ]
    urls += [urls[0], "http://city.example/" + "q" * 200_000 + "/jackpot/"]
    verdicts = [verdict for (verdict,) in judged(spark, model, urls, "verdict")]
    assert verdicts == ["block", "block", "allow", "block", "block"]


def test_classification_plan_has_no_python_udf_or_shuffle(spark, sample_dir, model):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    plan = (
        classify_urls(pages_df, model, RULES)
        .select("verdict")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Exchange", "html")
    )


def test_handles_empty_and_single_class_inputs(spark):
    empty_model = train_url_model(table(spark, [], LABELLED))
    block_only_model = train_url_model(
        table(spark, [("http://a.example/", "block")], LABELLED)
    )
    assert judged(spark, empty_model, ["http://b.example/"], "verdict") == [("allow",)]
    assert judged(spark, block_only_model, ["http://b.example/"], "verdict") == [
        ("block",)
    ]
    assert classify_urls(table(spark, [], URLS), empty_model, {}).isEmpty()


def test_rejects_malformed_rules(spark, model):
    with pytest.raises(ValueError, match="example.org"):
        classify_urls(table(spark, [], URLS), model, {"example.org": "block"})
