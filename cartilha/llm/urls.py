"""URL filtering with allow/block rules and a fallback classifier for unmatched URLs.

The classifier is a logistic regression on hashed character n-grams of the host and path. URLs are
parsed, matched and scored with built-in column functions, without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.llm.arrays import sizes_to_group_ids
from cartilha.llm.columns import (
    ascii_lower,
    let,
    numeric_array_literal,
    with_struct_fields,
)
from cartilha.llm.optimise import minimise

ALLOW = "allow"
BLOCK = "block"
NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for a lowercase host and its subdomains, scoped to a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression for blocking URLs: an intercept and a weight per n-gram hash bucket."""

    intercept: float
    weights: list[float]

    def block_probability(self, host: Column, path: Column) -> Column:
        """Predict the probability that a URL should be blocked."""
        weights = numeric_array_literal(self.weights, "double")

        def compute_logit(feature_ids: Column) -> Column:
            total = F.aggregate(
                feature_ids, F.lit(0.0), lambda acc, idx: acc + weights[idx]
            )
            return self.intercept + total / F.sqrt(
                F.greatest(F.size(feature_ids), F.lit(1))
            )

        return 1 / (
            1 + F.exp(-let(_hash_ngrams(host, path, len(self.weights)), compute_logit))
        )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Parse each ``url`` into ``host`` and ``path``, and add the matching ``rule`` and ``verdict``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The
    path extends from there to ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``.
    The longest matching rule takes precedence, with ties going to the first listed. If no rule
    matches, ``rule`` and ``verdict`` are null.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", r"://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    parsed_df = with_struct_fields(
        pages, F.struct(ascii_lower(host).alias("host"), path.alias("path"))
    )

    def make_result(rule: str | None, verdict: str | None) -> Column:
        fields = F.struct(F.lit(rule), F.lit(verdict))
        return fields.cast("struct<rule: string, verdict: string>")

    rule_matches = [
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            make_result(str(rule), rule.verdict),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return with_struct_fields(
        parsed_df, F.coalesce(*rule_matches, make_result(None, None))
    )


def train_url_model(
    labelled_df: DataFrame,
    max_rows: int = 5000,
    max_url_chars: int = 2048,
    num_features: int = 1 << 15,
    reg_param: float = 0.1,
    max_iter: int = 100,
) -> UrlModel:
    """Train the classifier on ``url`` and ``verdict`` (``allow`` or ``block``).

    Training uses the ``max_rows`` distinct rows with the smallest hashes, among those with a
    verdict and a URL of at most ``max_url_chars``. With no such rows, every URL gets probability
    0.5. ``reg_param`` is the L2 regularization strength, relative to the summed loss.
    """
    sample_df = (
        labelled_df.filter(
            F.col("verdict").isin(ALLOW, BLOCK) & (F.length("url") <= max_url_chars)
        )
        .select("url", (F.col("verdict") == BLOCK).cast("double").alias("blocked"))
        .distinct()
        .orderBy(F.xxhash64("url"), "blocked")
        .limit(max_rows)
    )
    ngrams = _hash_ngrams(F.col("host"), F.col("path"), num_features).alias("grams")
    table = apply_rules(sample_df, ()).select(ngrams, "blocked").toArrow()
    features = table["grams"].combine_chunks()
    labels = table["blocked"].to_numpy()
    feature_ids = features.flatten().to_numpy()
    counts = features.value_lengths().to_numpy()
    row_ids = sizes_to_group_ids(counts)
    scale = np.maximum(counts, 1) ** -0.5

    def compute_loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = coefficients[-1] + scale * np.bincount(
            row_ids, coefficients[feature_ids], len(counts)
        )
        error = np.exp(-np.logaddexp(0, -logits)) - labels
        gradient = np.append(
            np.bincount(feature_ids, (error * scale)[row_ids], num_features),
            error.sum(),
        )
        loss = (np.logaddexp(0, logits) - labels * logits).sum()
        l2_gradient = reg_param * coefficients
        return loss + l2_gradient @ coefficients / 2, gradient + l2_gradient

    *weights, intercept = (
        minimise(compute_loss_and_gradient, num_features + 1, max_iter)
        .round(6)
        .tolist()
    )
    return UrlModel(intercept, weights)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the columns from :func:`apply_rules` and the model's ``block_probability`` to each page.

    If no rule matches, the verdict is ``block`` when the probability exceeds ``threshold`` and
    ``allow`` otherwise. Null or unparseable URLs are scored by the intercept alone. URLs are never
    truncated, duplicate rows get the same verdict, and empty input produces empty output.
    """
    probability = model.block_probability(F.col("host"), F.col("path")).alias(
        "block_probability"
    )
    scored_df = with_struct_fields(apply_rules(pages, rules), F.struct(probability))
    prediction = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored_df.withColumn("verdict", F.coalesce("verdict", prediction))


def _hash_ngrams(host: Column, path: Column, num_features: int) -> Column:
    """Hash n-grams to feature indices. Host and path get boundary markers and separate salts."""

    def hash_component(name: str, component: Column, length: int) -> Column:
        padded = F.concat(F.lit("^"), component, F.lit("$"))
        ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{length}}}))"))
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(name), ngram), F.lit(num_features)),
        )

    components = {"host": host, "path": path}
    return F.concat(
        *[
            hash_component(*item, length)
            for item in components.items()
            for length in NGRAM_LENGTHS
        ]
    )
