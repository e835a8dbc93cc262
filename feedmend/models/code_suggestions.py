"""Suggest mappings for carrier codes that are missing from the code maps.

Two signals are summed as log odds against a "none of the known values" baseline:

* Spelling: the character trigram similarity between the code and a mapped code.
* Co-occurrence: how closely the CRM values of the code's policies follow the distribution for a known mapped value.
  The CRM lags behind the carriers, so its values are not taken as labels; the distribution is learned from mapped codes.

The weights are fitted on the mapped codes using leave-one-out features, which treat each code as if it were unmapped.
"""

from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    exp,
    explode,
    expr,
    format_string,
    get,
    greatest,
    length,
    lit,
    log1p,
    lower,
    mode,
    regexp_replace,
    sequence,
    size,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from feedmend.functions.keys import KEY_FIELDS
from feedmend.functions.numbers import is_real_number, placeholder_as_null
from feedmend.models.holdout import FOLDS
from feedmend.operators.codes import ANY_CODE, STATUS, filter_unmapped_codes
from feedmend.operators.policies import key_fields
from feedmend.operators.skew import lookup

CODE_KEY = ["feed", "kind", "code"]

# The last two measure co-occurrence: the mean log lift of a code's policies, and that mean times log1p(policy_count).
FEATURES = ("constant", "similarity", "company", "weighty_company")

# Weak L2 regularization keeps the weights finite when the mapped codes are perfectly separable.
_RIDGE_PENALTY = 0.1


def code_usage(codes: DataFrame, policies: DataFrame) -> DataFrame:
    """Count records and matched policies per code and CRM value (``seen``).

    A record matches a policy only if exactly one policy in its feed has its number; otherwise ``seen`` is null.
    """
    coverage = get(key_fields("identity_key"), KEY_FIELDS.index("coverage"))
    by_number = policies.filter(is_real_number()).groupBy(
        "feed", col("policy_number").alias("number")
    )
    policy_stats = by_number.agg(
        count("*").alias("holders"),
        F.min("status").alias("status"),
        F.min(coverage).alias("family"),
    )
    code_counts = codes.groupBy(
        *CODE_KEY, placeholder_as_null().alias("number")
    ).count()
    joined = lookup(
        code_counts,
        policy_stats.filter("holders = 1"),
        ["feed", "number"],
        scatter_by="code",
    )
    crm_value = when(col("kind") == STATUS, col("status")).otherwise(col("family"))
    return joined.groupBy(*CODE_KEY, crm_value.alias("seen")).agg(
        F.sum("count").alias("records"), count(crm_value).alias("policies")
    )


def build_candidate_features(usage: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Build leave-one-out ``features`` for each pair of used code and mapped value that has supporting evidence."""
    mappings = code_maps.filter(col("code") != ANY_CODE)
    used_codes = usage.groupBy(*CODE_KEY).agg(F.sum("policies").alias("policy_count"))
    candidates = (
        _spelling_similarity(used_codes, mappings)
        .join(_cooccurrence_lift(usage, mappings), [*CODE_KEY, "mapped"], "full")
        .join(used_codes, CODE_KEY)
    )
    # Clip at zero: the CRM may not reflect a code at all yet, so co-occurrence must not count against a mapping.
    mean_log_lift = greatest(try_divide("lift", "policy_count"), lit(0.0))
    features = array(
        lit(1.0),
        zeroifnull("similarity"),
        mean_log_lift,
        mean_log_lift * log1p("policy_count"),
    )
    return candidates.select(
        *CODE_KEY, "mapped", "similar_code", features.alias("features")
    )


@dataclass(frozen=True)
class SuggestionModel:
    """A conditional logit model on ``FEATURES`` that chooses one of a code's candidate mappings, or none of them."""

    weights: list[float]
    hidden_codes: int
    hidden_accuracy: float | None

    @classmethod
    def fit(cls, candidates: DataFrame, code_maps: DataFrame) -> Self:
        """Fit and cross-validate on the mapped codes. Collects at most one row per pair of code map entries."""
        labels = code_maps.selectExpr(*CODE_KEY, "mapped AS truth")
        rows = sorted(
            candidates.join(labels, CODE_KEY)
            .selectExpr(*CODE_KEY, "mapped", "features", "mapped = truth")
            .collect()
        )
        examples = []
        for _, code_rows in groupby(rows, key=lambda row: row[: len(CODE_KEY)]):
            features, is_correct = zip(*(row[-2:] for row in code_rows), strict=True)
            examples.append(
                (
                    np.array([*features, np.zeros(len(FEATURES))]),
                    [*is_correct, True].index(True),
                )
            )
        hits = []
        for fold in range(FOLDS):
            weights = _fit_conditional_logit(
                [example for i, example in enumerate(examples) if i % FOLDS != fold]
            )
            hits += [
                np.argmax(features @ weights) == label
                for features, label in examples[fold::FOLDS]
            ]
        return cls(
            _fit_conditional_logit(examples).tolist(),
            len(hits),
            float(np.mean(hits)) if hits else None,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        schema = (
            "weights map<string, double>, hidden_codes bigint, hidden_accuracy double"
        )
        row = (
            dict(zip(FEATURES, self.weights, strict=True)),
            self.hidden_codes,
            self.hidden_accuracy,
        )
        return spark.createDataFrame([row], schema)

    def suggest(
        self, usage: DataFrame, candidates: DataFrame, code_maps: DataFrame
    ) -> DataFrame:
        """Return each unmapped code's most likely mapping, in the columns of ``code_maps``, with its probability."""
        unmapped = filter_unmapped_codes(usage, code_maps).groupBy(*CODE_KEY)
        unmapped = unmapped.agg(
            F.sum("records").alias("record_count"),
            F.sum("policies").alias("policy_count"),
        )
        odds = exp(
            sum(get("features", i) * weight for i, weight in enumerate(self.weights))
        )
        scored = unmapped.join(candidates.withColumn("odds", odds), CODE_KEY, "left")
        best = scored.groupBy(*unmapped.columns).agg(
            F.max(struct("odds", "mapped", "similar_code")).alias("best"),
            (F.sum("odds") + 1).alias("all_odds"),
        )
        suggestions = best.selectExpr(
            "*",
            "best.mapped",
            "best.similar_code",
            "best.odds / all_odds AS confidence",
        )
        by_mapped_value = code_maps.groupBy("kind", "mapped")
        early_mappings = by_mapped_value.agg(
            mode("mapped_early", deterministic=True).alias("mapped_early")
        )
        return suggestions.join(early_mappings, ["kind", "mapped"], "left").select(
            *CODE_KEY,
            "mapped",
            "mapped_early",
            "confidence",
            "similar_code",
            "record_count",
            "policy_count",
        )


def _fit_conditional_logit(
    examples: list[tuple[np.ndarray, int]], num_iterations: int = 20
) -> np.ndarray:
    """Maximize the penalized likelihood with Newton's method. Each example is (feature matrix, correct row index)."""

    def loss(weights: np.ndarray) -> float:
        log_losses = (
            np.logaddexp.reduce(features @ weights) - features[label] @ weights
            for features, label in examples
        )
        return sum(log_losses) + _RIDGE_PENALTY * weights @ weights / 2

    weights = np.zeros(len(FEATURES))
    for _ in range(num_iterations):
        gradient = _RIDGE_PENALTY * weights
        hessian = _RIDGE_PENALTY * np.eye(len(weights))
        for features, label in examples:
            probabilities = np.exp(
                features @ weights - np.logaddexp.reduce(features @ weights)
            )
            centred = features - probabilities @ features
            gradient = gradient - centred[label]
            hessian = hessian + (centred.T * probabilities) @ centred
        step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - step * step_size for step_size in (1, 0.3, 0.05)), key=loss
        )
    return weights


def _spelling_similarity(codes: DataFrame, mappings: DataFrame) -> DataFrame:
    """Compute each code's highest Dice ``similarity`` to each mapped value's name or its other codes."""
    entries = mappings.selectExpr(
        "kind", "mapped", "feed AS listed_by", "code AS similar_code"
    )
    spellings = entries.union(
        mappings.selectExpr("kind", "mapped", "null", "mapped")
    ).distinct()
    trigram_matches = _explode_trigrams(codes, "code").join(
        _explode_trigrams(spellings, "similar_code"), ["kind", "trigram"]
    )
    non_self_matches = trigram_matches.filter(
        "NOT (feed <=> listed_by AND code = similar_code)"
    )
    pairs = non_self_matches.groupBy(
        *CODE_KEY, "mapped", "listed_by", "similar_code"
    ).agg(expr("2 * count(*) / max(code_size + similar_code_size) AS similarity"))
    closest = pairs.groupBy(*CODE_KEY, "mapped").agg(
        F.max(struct("similarity", "similar_code")).alias("closest")
    )
    return closest.select(*CODE_KEY, "mapped", "closest.*")


def _cooccurrence_lift(usage: DataFrame, mappings: DataFrame) -> DataFrame:
    """Sum the log ``lift`` of each code's CRM values per mapped value, estimated from that value's other codes.

    Smoothing keeps the lift finite: each mapped value gets a pseudo-count of one, distributed like all mapped codes.
    """
    matched_usage = usage.filter("policies > 0")
    mapped_usage = matched_usage.join(mappings, CODE_KEY)

    def count_policies(alias: str, *group_cols: str) -> DataFrame:
        return mapped_usage.groupBy(*group_cols).agg(F.sum("policies").alias(alias))

    marginals = count_policies("with_value", "kind", "seen").join(
        count_policies("overall", "kind"), "kind"
    )
    code_totals = count_policies("of_code", *CODE_KEY, "mapped").withColumnRenamed(
        "mapped", "own_meaning"
    )
    counts = (
        matched_usage.join(code_totals, CODE_KEY, "left")
        .join(
            marginals.selectExpr("kind", "seen", "with_value / overall AS share"),
            ["kind", "seen"],
        )
        .join(count_policies("with_meaning", "kind", "mapped"), "kind")
        .join(
            count_policies("together", "kind", "mapped", "seen"),
            ["kind", "mapped", "seen"],
            "left",
        )
    )
    joint_count = "zeroifnull(together) - if(mapped = own_meaning, policies, 0)"
    mapped_count = "with_meaning - if(mapped = own_meaning, of_code, 0)"
    lift = f"sum(policies * ln(({joint_count} + share) / ({mapped_count} + 1) / share)) AS lift"
    return counts.groupBy(*CODE_KEY, "mapped").agg(expr(lift))


def _explode_trigrams(df: DataFrame, text_col: str) -> DataFrame:
    """Explode a column into one row per distinct ``trigram``, with the trigram count. Ignores case and punctuation."""
    normalized = regexp_replace(
        format_string(" %s ", lower(text_col)), r"[^\p{L}\p{N}]+", " "
    )

    def extract_trigram(start: Column) -> Column:
        return substring("words", start, 3)

    starts = sequence(lit(1), greatest(length("words") - 2, lit(1)))
    with_trigrams = df.withColumn("words", normalized).withColumn(
        "trigrams", array_distinct(transform(starts, extract_trigram))
    )
    return with_trigrams.select(
        *df.columns,
        size("trigrams").alias(f"{text_col}_size"),
        explode("trigrams").alias("trigram"),
    )
