"""Two variable-order character Markov models, stored as DataFrames so that they scale with their training data.

A character's probability is interpolated across contexts of length 0, 1, ..., ``order`` using Witten-Bell smoothing
(Witten and Bell, 1991). Each longer context is weighted by its frequency relative to the number of distinct characters
that followed it.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count_if,
    explode,
    expr,
    lit,
    log,
    regexp_extract_all,
    sequence,
    substr,
    when,
)

from feedmend.operators.skew import lookup_with_counts, lookup
from feedmend.storage.scratch import Scratch

_CLASSES = ("accepted", "rejected")
_START, _END = "\x02", "\x03"

# Prior probability of any character, used as the base case for interpolation.
_UNIFORM_PRIOR = 1 / 256


@dataclass(frozen=True)
class CharacterModels:
    """Per-class n-gram counts: ``grams`` by context and next character, and ``contexts`` aggregated by context."""

    order: int
    grams: DataFrame
    contexts: DataFrame
    scratch: Scratch

    @classmethod
    def count(cls, examples: DataFrame, order: int, scratch: Scratch) -> Self:
        """Fit both models by counting the character n-grams in all ``(text, rejected)`` examples."""
        by_gram = examples.select(
            explode(_char_ngrams(order)).alias("gram"), "rejected"
        ).groupBy("gram")
        counts = by_gram.agg(
            expr("count_if(NOT rejected) AS accepted"),
            expr("count_if(rejected) AS rejected"),
        )
        by_suffix = _with_suffixes(counts, order).groupBy("ending", "context")
        grams = scratch.keep(
            by_suffix.agg(*(F.sum(label).alias(label) for label in _CLASSES))
        )
        contexts = grams.groupBy("context").agg(
            *(F.sum(label).alias(f"{label}_total") for label in _CLASSES),
            *(count_if(col(label) > 0).alias(f"{label}_kinds") for label in _CLASSES),
        )
        return cls(order, grams.drop("context"), scratch.keep(contexts), scratch)

    def log_ratios(self, texts: DataFrame) -> DataFrame:
        """Average log P(rejected) - log P(accepted) over the characters and end marker of each ``(key, text)``.

        Each distinct n-gram is scored once. N-grams like ``https`` appear in nearly every text and would skew the join,
        so scores for the most frequent ones are broadcast, and only the remaining occurrences are shuffled.
        """
        occurrences = texts.select(
            "key", explode(_char_ngrams(self.order)).alias("gram")
        )
        log_ratio = log(col("rejected_probability") / col("accepted_probability"))
        # Cast to decimal so that sums do not depend on aggregation order.
        scores = self._probabilities(occurrences.groupBy("gram").count()).select(
            col("ending").alias("gram"),
            "count",
            log_ratio.cast("decimal(14,10)").alias("value"),
        )
        scores, metrics = self.scratch.keep_and_measure(
            scores, occurrences=F.sum("count")
        )
        by_text = lookup_with_counts(
            occurrences, scores, "gram", metrics.get("occurrences") or 0
        ).groupBy("key")
        return by_text.agg(avg("value").cast("double").alias("log_ratio"))

    def _probabilities(self, gram_counts: DataFrame) -> DataFrame:
        """Return each ``(gram, count)`` keyed by ``ending``, with each model's probability of its last character.

        Distinct suffixes are evaluated from shortest to longest, each from the previous level. This bounds skew: no
        join key has more rows than there are distinct characters.
        """
        by_suffix = _with_suffixes(gram_counts, self.order).groupBy(
            "size", "ending", "context"
        )
        with_contexts = lookup(
            by_suffix.agg(F.sum("count").alias("count")), self.contexts, ["context"]
        )
        stats = self.scratch.keep(
            lookup(with_contexts, self.grams, ["ending"]).fillna(0)
        )
        prob_cols = {
            f"{label}_probability": _interpolate_probability(label)
            for label in _CLASSES
        }
        level = (
            stats.filter("size = 1")
            .withColumns(dict.fromkeys(prob_cols, lit(_UNIFORM_PRIOR)))
            .withColumns(prob_cols)
        )
        for size in range(2, self.order + 2):
            next_level = stats.filter(col("size") == size).withColumn(
                "shorter", substr("ending", lit(2))
            )
            level = next_level.join(
                level.selectExpr("ending AS shorter", *prob_cols), "shorter"
            ).withColumns(prob_cols)
        return level


def _char_ngrams(order: int) -> Column:
    """Extract character n-grams of length ``order + 1`` from ``text``, padded with start and end markers."""
    padded = concat(lit(_START * order), "text", lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _with_suffixes(grams: DataFrame, order: int) -> DataFrame:
    exploded_df = grams.withColumn("size", explode(sequence(lit(1), lit(order + 1))))
    return exploded_df.selectExpr(
        "*",
        "right(gram, size) AS ending",
        "left(right(gram, size), size - 1) AS context",
    )


def _interpolate_probability(label: str) -> Column:
    """Apply Witten-Bell interpolation between an n-gram's counts and its lower-order probability."""
    count, total, n_types, backoff = (
        col(f"{label}{suffix}") for suffix in ("", "_total", "_kinds", "_probability")
    )
    return when(total > 0, (count + n_types * backoff) / (total + n_types)).otherwise(
        backoff
    )
