"""Test URL filtering rules and the trained classifier. All hostnames are fictitious."""

import random

from citeloom.llm.queries import URL_RULES
from citeloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from tests.helpers import to_multiset, get_executed_plan, create_df, write_parquet
from tests.llm.documents import generate_text


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        domain, page = generate_text(rng.random(), 2).split()
        yield rng.choice(
            [
                (f"http://{domain}casino.test/{page}", BLOCK),
                (f"http://{domain}.test/free-pills/{page}", BLOCK),
                (f"http://{domain}.test/casino-history/{page}", ALLOW),
                (f"https://www.{domain}.test/{page}?free-pills", ALLOW),
            ]
        )


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/" + "x" * 200_000
    expected = [
        (
            "HTTP://WWW.Example.ORG/es/a?b#c",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        *[
            (
                "x://com/de/\nhttp://a.org/",
                "com",
                "/de/\nhttp://a.org/",
                "com/de/",
                BLOCK,
            )
        ]
        * 2,
        (f"http://a.org{long_path}", "a.org", long_path, "org/", ALLOW),
        ("http://Ä.org?/", "Ä.org", "", None, BLOCK),
        ("http://a.org:80/", "a.org:80", "/", None, BLOCK),
        *[(url, "", "", None, BLOCK) for url in ("a.org/", "", None)],
    ]
    model = train_url_model(
        create_df(spark, "url string, verdict string", [(None, BLOCK), ("", None)])
    )
    pages_df = create_df(spark, "url string", [row[:1] for row in expected])
    assert to_multiset(
        classify_urls(pages_df, URL_RULES, model).drop("block_probability")
    ) == to_multiset(expected)


def test_rule_tiebreak_prefers_longer_host_then_block(spark):
    rules = [Rule(BLOCK, "b", "/cd"), Rule(ALLOW, "a.b", "/"), Rule(ALLOW, "b", "/cd")]
    pages_df = create_df(spark, "url string", [("x://a.b/cd",), ("x://b/cd",)])
    assert [row.verdict for row in apply_rules(pages_df, rules).collect()] == [
        ALLOW,
        BLOCK,
    ]
    assert [row.verdict for row in apply_rules(pages_df, []).collect()] == [None, None]


def test_model_classifies_unseen_urls_without_python_udfs_or_shuffle(spark, tmp_path):
    train_df = create_df(
        spark, "url string, verdict string", generate_labelled_urls(1, 900)
    )
    model = train_url_model(train_df, max_examples=400)
    pages_df = create_df(
        spark, "url string, truth string", generate_labelled_urls(2, 500)
    )
    classified_df = classify_urls(
        spark.read.parquet(write_parquet(pages_df, tmp_path / "pages")), [], model
    )
    assert classified_df.filter("verdict = truth").count() >= 490
    assert not any(
        name in get_executed_plan(classified_df)
        for name in ("Python", "Arrow", "Exchange")
    )
