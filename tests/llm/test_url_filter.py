"""Tests for URL rules on hand-picked cases and the model on held-out URLs. All URLs are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotledger.llm.queries import URL_RULES, url_verdicts
from lotledger.llm.url_filter import UrlModel, fit_url_model, classify_urls
from tests.llm.corpora import to_multiset, generate_text, read_stored_rows
from tests.support import get_physical_plan

LONG_PATH = "/es/" + "ü" * 50_000
CASES = {
    "http://a.com/x": ("a.com", "/x", "com/", "allow"),
    "http://a.com": ("a.com", "", None, "block"),
    "http://a.com?x=/en/": ("a.com", "", None, "block"),
    "HTTP://Example.COM/en/a?q#f": ("example.com", "/en/a", "example.com/en/", "block"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "x://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://net/fr/#a?b": ("net", "/fr/", "net/fr/", "block"),
    "http://É.net:80/es/": ("É.net:80", "/es/", None, "block"),
    "a://b.org/\nc://d.com/": ("b.org", "/\nc://d.com/", None, "block"),
    f"http://a.net{LONG_PATH}": ("a.net", LONG_PATH, "net/es/", "block"),
    "example.com/en/": ("", "", None, "block"),
    "": ("", "", None, "block"),
    None: ("", "", None, "block"),
}


def create_labeled_urls_df(spark, rows):
    schema = pa.schema({"url": pa.string(), "blocked": pa.bool_()})
    records = [{"url": url, "blocked": blocked} for url, blocked in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    pages = create_labeled_urls_df(
        spark, [(url, None) for url in CASES] * 2
    ).withColumn("host", F.lit(1))
    classified_df = classify_urls(pages, URL_RULES, UrlModel((0.0,), intercept=3.0))
    expected = Counter({(url, *result): 2 for url, result in CASES.items()})
    assert (
        to_multiset(classified_df, "url", "host", "path", "rule", "verdict") == expected
    )


def test_model_classifies_held_out_urls(spark):
    rng, rows = random.Random(0), []
    for seed in range(800):
        site, page = generate_text(seed, 2).split()
        host = rng.choice(["casino", "news", "wiki"])
        path_segment = rng.choice(["pills", "casino", "a"])
        is_blocked = host == "casino" or path_segment == "pills"
        rows.append((f"https://{site}{host}.org/{path_segment}/{page}", is_blocked))
    model = fit_url_model(
        create_labeled_urls_df(spark, [*rows[:600], (None, True), ("x", None)]),
        max_urls=500,
    )
    predictions = classify_urls(
        create_labeled_urls_df(spark, rows[600:]), [], model
    ).collect()
    assert sum((row.verdict == "block") == row.blocked for row in predictions) >= 196


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], "allow"), ([("http://a/", True)], "block")]
)
def test_model_predicts_constant_verdict_without_both_classes(spark, rows, verdict):
    model = fit_url_model(create_labeled_urls_df(spark, rows))
    assert (
        classify_urls(create_labeled_urls_df(spark, [("http://b/", None)]), [], model)
        .first()
        .verdict
        == verdict
    )
    assert (
        classify_urls(create_labeled_urls_df(spark, []), URL_RULES, model).collect()
        == []
    )


def test_url_verdicts_query_classifies_pages_without_udf_or_shuffle(spark, data):
    result_df = url_verdicts(spark, data)
    rows = result_df.collect()
    verdict_by_rule = {rule.name: rule.verdict for rule in URL_RULES}
    assert sorted((row.page_id,) for row in rows) == sorted(
        read_stored_rows(data, "pages", ["page_id"])
    )
    for row in rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.score > 0.5 else "allow"
        )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)
