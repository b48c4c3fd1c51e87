"""Allow or block URLs using rules, falling back to a classifier when no rule matches.

The classifier is a logistic regression on hashed character n-grams of the host and path. URLs are classified using
only built-in column functions, in a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    split,
    transform,
    when,
    xxhash64,
)

from luxfield.llm.urls import url_host, url_path

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)


class UrlModel(NamedTuple):
    """Logistic model whose log odds of blocking are the ``intercept`` plus the weights of the active n-gram buckets."""

    weights: list[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        weights = split(lit(",".join(map(repr, self.weights))), ",").cast(
            "array<double>"
        )
        # Matches the buckets that HashingTF assigns to numeric terms.
        buckets = transform(
            _ngram_hashes(host, path),
            lambda ngram: pmod(F.hash(ngram), lit(len(self.weights))),
        )
        active_buckets = array_distinct(buckets)
        log_odds = aggregate(
            active_buckets,
            lit(self.intercept),
            lambda acc, bucket: acc + get(weights, bucket),
        )
        return 1 / (1 + exp(-log_odds))


def train_url_model(
    labelled_urls: DataFrame,
    n_buckets: int = 1 << 15,
    reg_param: float = 0.01,
    max_urls: int = 100_000,
) -> UrlModel:
    """Train a model on a hash-based sample of at most ``max_urls`` rows of ``url`` and ``verdict``.

    Rows with a null URL or a verdict other than allow or block are ignored. If only one class remains, the model
    predicts it for every URL. If no rows remain, it allows everything.
    """
    valid_urls = (
        labelled_urls.select("url", "verdict")
        .dropna()
        .filter(col("verdict").isin(ALLOW, BLOCK))
    )
    sample = valid_urls.orderBy(xxhash64("url"), "url", "verdict").limit(max_urls)
    if sample.isEmpty():
        return UrlModel([0.0], float("-inf"))
    ngrams = _ngram_hashes(url_host("url"), url_path("url"))
    label = (col("verdict") == BLOCK).cast("double")
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=n_buckets, binary=True
    )
    examples = hashing_tf.transform(
        sample.select(ngrams.alias("grams"), label.alias("label"))
    )
    model = LogisticRegression(
        family="binomial", regParam=reg_param, standardization=False, maxIter=50
    ).fit(examples)
    return UrlModel(model.coefficients.toArray().tolist(), model.intercept)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str],
    block_threshold: float = 0.5,
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict``.

    ``rules`` is a manually maintained mapping from patterns like ``example.org/en/`` to verdicts. A rule matches its
    host and all subdomains by path prefix. The longest match takes precedence, and block rules win ties. If no rule
    matches, ``rule`` is null and the model decides, including for null or malformed URLs, whose parts are empty.
    Rows are classified independently and duplicates are kept. Existing columns with the added names are overwritten.
    """
    if invalid_rules := [
        pattern
        for pattern, verdict in rules.items()
        if "/" not in pattern or verdict not in (ALLOW, BLOCK)
    ]:
        raise ValueError(
            f"rules need a host, a path and the verdict allow or block: {invalid_rules}"
        )
    host = col("host")
    path = col("path")
    no_rule = lit(None).cast("string")

    def matches_rule(pattern: str) -> Column:
        domain, _, prefix = pattern.partition("/")
        return concat(lit("."), host).endswith(f".{domain.lower()}") & path.startswith(
            f"/{prefix}"
        )

    ranked_patterns = sorted(
        rules, key=lambda pattern: (-len(pattern), rules[pattern] != BLOCK, pattern)
    )
    rule_verdicts = (
        when(col("rule") == pattern, verdict) for pattern, verdict in rules.items()
    )
    model_verdict = when(col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        pages.withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumn(
            "rule",
            coalesce(
                *(when(matches_rule(pattern), pattern) for pattern in ranked_patterns),
                no_rule,
            ),
        )
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn("verdict", coalesce(*rule_verdicts, model_verdict))
    )


def _ngram_hashes(host: Column, path: Column) -> Column:
    """Hash host and path n-grams in separate namespaces. The host is padded with dots to mark its boundaries."""

    def hash_ngrams(part: str, text: Column, length: int) -> Column:
        ngrams = regexp_extract_all(text, lit(f"(?s)(?=(.{{{length}}}))."))
        return transform(ngrams, lambda ngram: xxhash64(lit(part), ngram))

    parts = {"host": concat(lit("."), host, lit(".")), "path": lower(path)}
    return concat(
        *(
            hash_ngrams(part, text, length)
            for part, text in parts.items()
            for length in NGRAM_LENGTHS
        )
    )
