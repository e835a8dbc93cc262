"""Predict the risk that an application is declined or withdrawn, by logistic regression on carrier, coverage and age.

The features have low cardinality, so policies are aggregated once per combination and the counts are used as sample
weights. This gives the same fit as training on all rows, at an optimization cost independent of the row count.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    get,
    lit,
    months_between,
    when,
)

from feedmend.functions.dates import parse_date
from feedmend.functions.keys import KEY_FIELDS, ZIP_KEY
from feedmend.functions.statuses import (
    ACTIVE,
    DECEASED,
    DECLINED,
    TERMINATED,
    WITHDRAWN,
)

FEATURES = ["carrier", "coverage", "age", "age_squared", "age_known"]
TYPICAL_AGE, OLDEST_AGE = 70, 120
# Feature hashing needs no vocabulary, so scoring handles carriers and coverages not seen in training.
HASHED_FEATURES = 2**12


def with_features(policies: DataFrame) -> DataFrame:
    """Return ``policy_id``, the ``FEATURES`` (never null) and ``label`` (null until the outcome is known)."""
    parsed = policies.withColumn("fields", ZIP_KEY.fields("identity_key"))
    fields = {name: get("fields", i) for i, name in enumerate(KEY_FIELDS)}
    birth_date, effective_date = (
        parse_date(fields[name], "yyyy_M_d") for name in ("birth", "effective")
    )
    with_age = parsed.withColumn(
        "years", floor(months_between(effective_date, birth_date) / 12)
    )

    years, status = col("years"), col("status")
    age_known = coalesce(years.between(0, OLDEST_AGE), lit(False))
    scaled_age = when(age_known, (years - TYPICAL_AGE) / 10).otherwise(0.0)
    label = when(status.isin(DECLINED, WITHDRAWN), 1).when(
        status.isin(ACTIVE, TERMINATED, DECEASED), 0
    )
    return with_age.select(
        "policy_id",
        concat_ws("", "carrier_id").alias("carrier"),
        concat_ws("", fields["coverage"]).alias("coverage"),
        scaled_age.alias("age"),
        (scaled_age * scaled_age).alias("age_squared"),
        age_known.alias("age_known"),
        label.alias("label"),
    )


def fit(weighted_examples: DataFrame) -> PipelineModel:
    """Train on ``(*FEATURES, label, weight)``."""
    # A pseudo-count of 0.5 per class keeps the fit well defined when the data contains only one class.
    prior = weighted_examples.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        "'' AS carrier",
        "'' AS coverage",
        "0D AS age",
        "0D AS age_squared",
        "false AS age_known",
        "int(id) AS label",
        "0.5D AS weight",
    )
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight", family="binomial", regParam=1e-3, tol=1e-5
    )
    return Pipeline(stages=[hasher, regression]).fit(
        weighted_examples.select(*prior.columns).union(prior)
    )


def with_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).select(
        *features.columns, vector_to_array("probability")[1].alias("risk")
    )


def quality_report(model: PipelineModel, weighted_examples: DataFrame) -> DataFrame:
    """Return one row with the policy count, observed and predicted fallout rates, Brier score and ROC AUC."""
    scored = with_risk(model, weighted_examples)
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="weight"
    ).evaluate(scored)
    return scored.selectExpr(
        "coalesce(sum(weight), 0) AS policy_count",
        "sum(weight * label) / sum(weight) AS observed",
        "sum(weight * risk) / sum(weight) AS predicted",
        "sum(weight * pow(risk - label, 2)) / sum(weight) AS brier_score",
    ).withColumn("area_under_roc", when(col("policy_count") > 0, auc))
