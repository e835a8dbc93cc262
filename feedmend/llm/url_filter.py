"""Allow or block URLs using explicit rules, falling back to a character-level classifier when no rule matches.

URLs labelled by the rules, plus any additional examples, train one character model for allowed URLs and one for blocked
URLs. A fifth of them is held out to calibrate the models' per-character log-likelihood ratio as a probability.
"""

import string
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    pmod,
    regexp_extract,
    struct,
    tanh,
    translate,
    when,
    xxhash64,
)

from feedmend.llm.corpus import non_null_text
from feedmend.llm.markov import CharacterModels
from feedmend.operators.skew import lookup_with_counts
from feedmend.storage.scratch import Scratch, persist_result

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_CALIBRATION_FOLDS = 5

# Decimal places of the log ratios in calibration. They lie within a few hundred of 0, which bounds the rows collected.
_CALIBRATION_DIGITS = 2


def classify_urls(
    pages_df: DataFrame,
    rules: Mapping[str, str],
    examples_df: DataFrame | None = None,
    order: int = 4,
    block_threshold: float = 0.9,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule``, ``verdict`` and model scores for each (``page_id``, ``url``) row.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``ALLOW`` or ``BLOCK``. Rules also match
    subdomains. The longest matching rule takes precedence, with ties broken by the longer host. If no rule matches, a
    URL is blocked when its ``block_probability`` is at least ``block_threshold``. ``examples_df`` provides additional
    labelled ``(url, verdict)`` rows.

    A URL that is null or lacks ``://`` has an empty host and path. Training URLs are deduplicated, and those with
    conflicting verdicts are excluded. Unless the holdout set contains both classes, the probability is null and the
    models block nothing. Null ids and duplicate rows are preserved in the output.
    """
    rule_results_df = _apply_rules(
        pages_df.select("page_id", non_null_text("url").alias("text")), rules
    )
    verdicts_df = rule_results_df.select("text", "verdict")
    if examples_df is not None:
        verdicts_df = verdicts_df.union(
            examples_df.select(non_null_text("url"), "verdict")
        )
    is_blocked = when(col("verdict").isin(ALLOW, BLOCK), col("verdict") == BLOCK)
    label = when(F.min(is_blocked) == F.max(is_blocked), F.min(is_blocked))
    distinct_df = verdicts_df.groupBy("text").agg(
        label.alias("rejected"), count("*").alias("count")
    )
    is_holdout = pmod(xxhash64("text"), lit(_CALIBRATION_FOLDS)) == 0
    # Use two hashes as a compact key for the URL in shuffles that have one row per character.
    url_key = struct(xxhash64("text").alias("long"), F.hash("text").alias("short"))

    with Scratch(pages_df.sparkSession) as scratch:
        keyed_df = distinct_df.withColumns({"key": url_key, "kept_back": is_holdout})
        urls_df, metrics = scratch.keep_and_measure(keyed_df, rows=F.sum("count"))
        models = CharacterModels.count(
            urls_df.filter("rejected IS NOT NULL AND NOT kept_back"), order, scratch
        )
        scored_df = scratch.keep(urls_df.join(models.log_ratios(urls_df), "key"))
        probability = _calibrate_probability(
            scored_df.filter("rejected IS NOT NULL AND kept_back")
        )
        predictions_df = scored_df.select(
            "key", "count", "log_ratio", probability.alias("block_probability")
        )
        model_verdict = when(
            col("block_probability") >= block_threshold, BLOCK
        ).otherwise(ALLOW)
        joined_df = lookup_with_counts(
            rule_results_df.withColumn("key", url_key).drop("text"),
            predictions_df,
            "key",
            metrics.get("rows") or 0,
        )
        return persist_result(
            joined_df.withColumn("verdict", coalesce("verdict", model_verdict)).drop(
                "key"
            )
        )


def _apply_rules(urls_df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    host = translate(
        regexp_extract("text", _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    parsed_df = urls_df.withColumns(
        {"host": host, "path": regexp_extract("text", _HOST_AND_PATH, 2)}
    )
    rule_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.find("/")), reverse=True
    ):
        if "/" not in rule or rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(f"The rule {rule!r} needs a host, a path and a verdict.")
        domain = rule[: rule.index("/")]
        path_prefix = rule[rule.index("/") :]
        is_match = concat(lit("."), "host").endswith(f".{domain}") & col(
            "path"
        ).startswith(path_prefix)
        rule_exprs.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    best_match = coalesce(
        *rule_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
    return parsed_df.withColumn("winner", best_match).select(
        *parsed_df.columns, "winner.*"
    )


def _calibrate_probability(holdout_df: DataFrame) -> Column:
    """Map ``log_ratio`` to a probability by Platt scaling (Platt, 1999). Label smoothing keeps the fit finite."""
    bin_counts = (
        holdout_df.groupBy(F.round("log_ratio", _CALIBRATION_DIGITS), "rejected")
        .count()
        .collect()
    )
    log_ratios, labels, weights = np.array(sorted(bin_counts), float).reshape(-1, 3).T
    positives = weights @ labels
    negatives = weights @ (1 - labels)
    if not (positives and negatives):
        return lit(None).cast("double")
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    slope, intercept = _fit_logistic(
        np.column_stack([log_ratios, np.ones(len(log_ratios))]), targets, weights
    )
    return (1 + tanh((slope * col("log_ratio") + intercept) / 2)) / 2


def _fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    num_iterations: int = 50,
) -> list[float]:
    """Fit a weighted logistic regression using Newton's method with a line search over halved step sizes."""

    def loss(coefficients: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ coefficients)
            - targets * (features @ coefficients)
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(num_iterations):
        probabilities = np.exp(-np.logaddexp(0, -features @ coefficients))
        hessian = (
            features.T * weights * probabilities * (1 - probabilities)
        ) @ features
        step = np.linalg.lstsq(
            hessian, features.T @ (weights * (targets - probabilities))
        )[0]
        coefficients = min(
            (coefficients + step / 2**halvings for halvings in range(12)), key=loss
        )
    return coefficients.tolist()
