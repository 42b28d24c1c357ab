"""Rule-based URL filtering, with a logistic regression fallback for unmatched URLs.

The model's features are hashed character n-grams of the host and path. It is trained on a small
table of labelled URLs, and its fixed-size weight vector is embedded in the query plan as a literal,
so classifying pages is a single projection of built-in functions.
"""

import json
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.columns import let, with_struct_fields
from lotledger.sources.scratch import materialise

NGRAM_LENGTHS = (3, 4, 5)
FEATURE_BUCKETS = 1 << 14
MAX_TRAINING_URLS = 20_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on a lowercase host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression with one weight per n-gram bucket. Positive weights favour blocking."""

    weights: tuple[float, ...]
    intercept: float

    def block_probability(self, url: Column) -> Column:
        """Return the probability that the URL should be blocked."""
        # One JSON string is far cheaper to build than an array of literals, and is constant-folded.
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        margin = F.aggregate(
            _hash_ngrams(url, len(self.weights)),
            F.lit(self.intercept),
            lambda acc, bucket: acc + weights[bucket],
        )
        return 1 / (1 + F.exp(-margin))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first ``://`` to ``/``, ``?`` or ``#``); empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path up to any ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return ``(url, blocked)`` training labels for the pages that match a rule."""
    verdict = _longest_matching_rule(F.col("url"), rules)["verdict"]
    return pages.select("url", (verdict == "block").alias("blocked")).dropna()


def fit_url_model(
    labelled: DataFrame,
    max_urls: int = MAX_TRAINING_URLS,
    n_buckets: int = FEATURE_BUCKETS,
    regularisation: float = 0.001,
) -> UrlModel:
    """Fit the model to ``(url, blocked)``, using at most ``max_urls`` rows sampled by hash.

    Rows with a null are ignored. If either class is missing, the model predicts the smoothed
    fraction of blocked URLs for every input, which is 0.5 for an empty table.
    """
    sample = (
        labelled.select("url", F.col("blocked").cast("double").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("url"), "url", "label")
        .limit(max_urls)
    )
    terms = _hash_ngrams(F.col("url"), n_buckets).cast("array<string>").alias("terms")
    examples = materialise(sample.select("label", terms))
    n_blocked, n_allowed = examples.agg(
        *(F.count_if(F.col("label") == y) for y in (1, 0))
    ).first()
    if not (n_blocked and n_allowed):
        return UrlModel((0.0,), math.log((n_blocked + 1) / (n_allowed + 1)))
    vectoriser = CountVectorizerModel.from_vocabulary(
        [str(bucket) for bucket in range(n_buckets)],
        inputCol="terms",
        outputCol="features",
    )
    regression = LogisticRegression(
        maxIter=30, regParam=regularisation, standardization=False
    )
    model = regression.fit(vectoriser.transform(examples))
    return UrlModel(
        tuple(model.coefficients.toArray().round(6).tolist()), model.intercept
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``score`` for each ``url``.

    The longest matching rule takes precedence, with ties broken by list order. If no rule matches,
    a URL is blocked when its score exceeds ``threshold``. A null URL, or one without ``://``, has
    an empty host and path and falls back to the model. URLs are never truncated, duplicate rows
    get the same result, and existing columns with the output names are overwritten.
    """
    url = F.col("url")

    def build_result(rule: Column, score: Column) -> Column:
        model_verdict = F.when(score > threshold, "block").otherwise("allow")
        return F.struct(
            url_host(url).alias("host"),
            url_path(url).alias("path"),
            rule["name"].alias("rule"),
            F.coalesce(rule["verdict"], model_verdict).alias("verdict"),
            score.alias("score"),
        )

    rule_and_score = F.struct(
        _longest_matching_rule(url, rules).alias("rule"),
        model.block_probability(url).alias("score"),
    )
    return with_struct_fields(
        pages, let(rule_and_score, lambda x: build_result(x["rule"], x["score"]))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _longest_matching_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""

    def find_longest_match(parts: Column) -> Column:
        matches = [
            F.when(
                parts["host"].endswith(f".{rule.host}")
                & parts["path"].startswith(rule.path),
                F.struct(
                    F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
                ),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        ]
        return F.coalesce(
            *matches, F.lit(None).cast("struct<name: string, verdict: string>")
        )

    dotted_host = F.concat(F.lit("."), url_host(url))
    return let(
        F.struct(dotted_host.alias("host"), url_path(url).alias("path")),
        find_longest_match,
    )


def _hash_ngrams(url: Column, n_buckets: int) -> Column:
    """Return the distinct hash buckets of the URL's n-grams, hashing host and path separately."""

    def hash_part(part: Column, name: str, length: int) -> Column:
        padded = F.concat(F.lit("^"), part, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return F.transform(
            ngrams, lambda ngram: F.pmod(F.hash(F.lit(name), ngram), n_buckets)
        )

    parts = {"host": url_host(url), "path": url_path(url)}
    bucket_arrays = [
        hash_part(part, name, length)
        for name, part in parts.items()
        for length in NGRAM_LENGTHS
    ]
    return F.array_distinct(F.concat(*bucket_arrays))
