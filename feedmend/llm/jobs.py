"""Jobs that run each operator on a full corpus table with its production settings.

Tables are stored as ``<name>.parquet`` in one directory. The jobs return digests of the operators' texts, ids and
spans, which are small enough to store and compare across runs.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    lower,
    regexp_replace,
    sha2,
    struct,
    substr,
    transform,
    trim,
)

from feedmend.llm.decontamination import flag_contaminated
from feedmend.llm.identifiers import IDENTIFIERS
from feedmend.llm.infilling import apply_fim, invert_fim
from feedmend.llm.licenses import scan_licenses
from feedmend.llm.mixing import cyclic_weights, plan_mix
from feedmend.llm.near_duplicates import Similarity, find_near_duplicates
from feedmend.llm.packing import pack_by_retrieval
from feedmend.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from feedmend.llm.repeated_passages import remove_repeated_passages
from feedmend.llm.repetition import evaluate_repetition
from feedmend.llm.sanitisation import TERM, find_personal_data
from feedmend.llm.token_files import read_token_files, write_token_files
from feedmend.llm.tokens import ID_TYPE
from feedmend.llm.url_filter import ALLOW, BLOCK, classify_urls
from feedmend.llm.vector_codes import compress_vectors
from feedmend.operators.skew import with_group_aggregates
from feedmend.storage.files import TempFolder

PACKING_END_ID = 1
TOKEN_FILE_END_ID = 2
HOLDOUT_FOLDS = 5
SOURCE_WEIGHTS = [5, 2, 1]

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate a classifier."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % HOLDOUT_FOLDS == 0, lit(False)
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 85% Jaccard similarity on five-word shingles, and keep the first of each group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(min_percent=85)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into sequences of 2048 tokens, and return the location of each document piece."""
    sequences = pack_by_retrieval(
        read_table(spark, data_dir, "documents"), PACKING_END_ID
    )

    def with_checksum(piece: Column) -> Column:
        start, size = (
            (piece[name] * ID_TYPE.itemsize).cast("int")
            for name in ("offset", "length")
        )
        return piece.withField("ids_crc32", crc32(substr("ids", start + 1, size)))

    pieces = sequences.select("sequence_id", inline(transform("pieces", with_checksum)))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "score",
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids as Arrow stream files, then read them back and summarize each document."""
    output_dir = output_dir or TempFolder.shared(spark, "tokens").path
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, TOKEN_FILE_END_ID
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or fuzzy match of a benchmark item, or of a long enough part of one."""
    flags = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flags.selectExpr(
        "doc_id",
        "contaminated",
        "bigint(size(item_ids)) AS n_items",
        "array_join(item_ids, ',') AS items",
        "edits",
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and whether it passes the repetition filter."""
    return evaluate_repetition(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "repeat_chars", "longest_repeat"),
    )


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every word 13-gram that appears in an earlier document, and hash the remaining text."""
    cleaned_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " ")
    )
    return cleaned_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on 80% of the labels, and score every document."""
    documents = read_table(spark, data_dir, "documents")
    scores = score_quality(
        documents, fit_quality_model(documents, training_labels(spark, data_dir))
    )
    predicted = (col("score") >= MIN_SCORE).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses, their notice spans, and the most restrictive terms among them."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        array_join("licenses", ",").alias("licenses"),
        "terms",
        _format_spans(col("notices"), "license").alias("notices"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII and the terms that reveal it, and return each document's spans and counts by identifier kind."""
    pii_df = find_personal_data(read_table(spark, data_dir, "documents"))

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    identifier_spans = F.filter("spans", lambda span: span["kind"] != TERM)
    return pii_df.select(
        "doc_id",
        *(count_spans(identifier.kind) for identifier in IDENTIFIERS),
        sha2(_format_spans(identifier_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(col("spans"), "kind").alias("spans"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to 90% of the texts, and hash both the transformed and the restored text."""
    fim_df = apply_fim(read_table(spark, data_dir, "documents"))
    restored_df = invert_fim(fim_df.withColumn("output_sha256", sha2("text", 256)))
    return restored_df.withColumn("restored_sha256", sha2("text", 256)).drop("text")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to four bytes, and report its error, its label's total error and a codebook hash."""
    compressed = compress_vectors(
        read_table(spark, data_dir, "embeddings"), carry=["label"]
    )
    digest = hashlib.sha256(
        ",".join(map(str, compressed.codebooks.ravel().tolist())).encode()
    ).hexdigest()
    codes_df = compressed.codes.withColumn("label", struct("label"))
    return with_group_aggregates(
        codes_df, ["label"], salt_by="vec_id", label_error=F.sum("error")
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the corpus word budget across sources with cyclic weights 5, 2, 1 and at most 3 copies per document."""
    documents = read_table(spark, data_dir, "documents")
    plan = plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def _format_spans(spans: Column, label: str) -> Column:
    """Format spans as a comma-separated list of ``label:start:end``."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[label], span["start"], span["end"])
        ),
        ",",
    )
