"""Jobs that train a model, evaluate it on held-out data, save it and run inference."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from feedmend.feeds import FEEDS, feed_has
from feedmend.models import code_suggestions as codes
from feedmend.models import fallout, linker
from feedmend.models.holdout import is_held_out
from feedmend.operators.codes import explode_codes
from feedmend.plans.identities import keyed_policies
from feedmend.sources.archive import Archive
from feedmend.sources.tables import Tables
from feedmend.storage.files import TempFolder
from feedmend.storage.scratch import Scratch
from feedmend.storage.warehouse import Warehouse


def learned_identity_linker(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Link each staged row with a parseable identity key to its most likely policy, without using policy numbers.

    The model is saved as ``identity_linker`` and can be loaded with ``IdentityLinker.from_table``. Its accuracy on
    held-out rows is saved as ``identity_linker_accuracy``.
    """
    tables = Tables(spark, data_dir, warehouse)
    rows = tables.read("staged_rows")
    policies = keyed_policies(tables)
    with Scratch(spark) as scratch, tables.warehouse.transaction() as transaction:
        examples = scratch.keep(linker.labelled_examples(rows, policies))
        training = examples.filter("NOT held_out")
        mismatch_masks = linker.observed_mismatch_masks(training)
        candidates = scratch.keep(
            linker.generate_candidates(rows, policies, mismatch_masks)
        )
        model = linker.IdentityLinker.calibrate(mismatch_masks, training, candidates)

        links_by_key = scratch.keep(model.choose(candidates, policies))
        accuracy = linker.accuracy_report(
            linker.join_links(examples.filter("held_out"), links_by_key)
        )
        links = linker.join_links(rows, links_by_key).select(
            "feed", "line_no", "policy_id", "score"
        )
        transaction.replace("identity_linker", model.to_table(spark))
        transaction.replace("identity_linker_accuracy", accuracy)
        transaction.replace("identity_links", links)
    return tables.warehouse.read("identity_links")


def application_fallout_model(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Predict each policy's risk of being declined or withdrawn. Risk is null only if no policy has an outcome yet.

    The model is saved and can be loaded with ``load_fallout_model``. Its evaluation metrics on held-out policies are
    saved as ``fallout_model_quality``.
    """
    tables = Tables(spark, data_dir, warehouse)
    features = fallout.with_features(tables.read("policies"))
    labelled = features.filter("label IS NOT NULL").withColumn(
        "held_out", is_held_out("policy_id")
    )
    counts = labelled.groupBy(*fallout.FEATURES, "label", "held_out").agg(
        count("*").alias("weight")
    )
    with Scratch(spark) as scratch:
        examples, metrics = scratch.keep_and_measure(counts, cells=count("*"))
        if not metrics["cells"]:
            return features.selectExpr("policy_id", "label", "double(null) AS risk")
        model_dir = TempFolder(spark, f"{tables.warehouse.root}/models", "fallout")
        fallout.fit(examples.filter("NOT held_out")).save(model_dir.path)
        # Reload the model: a freshly fitted one serializes its training summary, and thus the session, into every task.
        model = PipelineModel.load(model_dir.path)
        with tables.warehouse.transaction() as transaction:
            transaction.state["fallout_model"] = model_dir.name
            transaction.replace(
                "fallout_model_quality",
                fallout.quality_report(model, examples.filter("held_out")),
            )
    return fallout.with_risk(model, features).select("policy_id", "label", "risk")


def load_fallout_model(warehouse: Warehouse) -> PipelineModel:
    """Load the saved model for use with ``fallout.with_risk``."""
    return PipelineModel.load(
        f"{warehouse.root}/models/{warehouse.state['fallout_model']}"
    )


def suggest_code_mappings(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Suggest a ``code_maps`` row for each unmapped status and plan code in the archive, for manual approval.

    ``confidence`` is the fitted model's probability for the suggestion. It is low when the code appears to have a new
    meaning. Both the suggestion and its confidence are null when there is no evidence. The weights, and their accuracy
    on held-out mapped codes, are saved as ``code_suggestion_model``.
    """
    tables = Tables(spark, data_dir, warehouse)
    return _fit_and_store_suggestions(
        tables,
        Archive(tables).canonical_rows(),
        keyed_policies(tables),
        "code_suggestion",
    )


def suggest_staged_code_mappings(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Suggest a ``code_maps`` row for each unmapped code in ``next_staged_rows``, before those files are reconciled.

    A row with an unmapped status would be rejected, and one with an unmapped plan has no identity key. Evidence comes
    from the policies in ``policy_export``, whose statuses clerks have often looked up manually. The output schema
    matches ``suggest_code_mappings``, and the weights are saved as ``staged_code_suggestion_model``.
    """
    tables = Tables(spark, data_dir, warehouse)
    rows = tables.read("next_staged_rows").filter(feed_has(FEEDS))
    return _fit_and_store_suggestions(
        tables, rows, keyed_policies(tables, "policy_export"), "staged_code_suggestion"
    )


def _fit_and_store_suggestions(
    tables: Tables, rows: DataFrame, policies: DataFrame, table_prefix: str
) -> DataFrame:
    """Fit on the mapped codes, and save the model and its suggestions for the unmapped codes in one commit."""
    code_maps = tables.read("code_maps")
    with Scratch(
        tables.spark
    ) as scratch, tables.warehouse.transaction() as transaction:
        usage = scratch.keep(codes.code_usage(explode_codes(rows), policies))
        features = scratch.keep(codes.build_candidate_features(usage, code_maps))
        model = codes.SuggestionModel.fit(features, code_maps)
        transaction.replace(f"{table_prefix}_model", model.to_table(tables.spark))
        transaction.replace(
            f"{table_prefix}s", model.suggest(usage, features, code_maps)
        )
    return tables.warehouse.read(f"{table_prefix}s")
