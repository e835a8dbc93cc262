"""Build training sequences from raw documents: filter by quality, deduplicate, decontaminate, sanitise and pack.

Each stage consumes the output of the previous one, and all but the last preserve the input columns.
See the underlying operators for how each stage handles nulls, empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from feedmend.llm.decontamination import drop_contaminated
from feedmend.llm.jobs import PACKING_END_ID, read_table, training_labels
from feedmend.llm.near_duplicates import drop_near_duplicates
from feedmend.llm.packing import pack_by_retrieval
from feedmend.llm.quality import drop_low_quality, fit_quality_model
from feedmend.llm.sanitisation import sanitise
from feedmend.storage.scratch import Scratch, persist_result


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier rejects. Null text is scored as empty; with no labels, all rows are kept."""
    return drop_low_quality(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id among near duplicates, once. Rows without an id and texts without words all stay."""
    return drop_near_duplicates(docs)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text overlaps with the benchmark. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and recompute ``n_chars`` if present. All rows are kept, and null text stays null."""
    masked_df = sanitise(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, one per row. Null or empty text yields only the end token."""
    return pack_by_retrieval(docs, PACKING_END_ID)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate_documents),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written to shared storage so it survives executor loss."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, pack) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return persist_result(pack(spark, docs, sf_dir))
