"""Train a text quality classifier on labelled documents, and use it to score or filter a corpus."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col

from feedmend.llm.arrays import slice_by_size
from feedmend.llm.corpus import (
    CHUNK_BYTES,
    map_chunks,
    prepare_workers,
    select_texts,
    non_null_text,
)
from feedmend.llm.discriminant import Moments, QuadraticDiscriminant
from feedmend.llm.text_statistics import STATISTICS, text_statistics

MIN_SCORE = 0.3


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.75,
    shrinkage: float = 0.1,
) -> QuadraticDiscriminant:
    """Fit on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``), using text features only.

    Per-class moments are aggregated in Spark, so no sampling is needed and only statistics are shuffled. Null ids and
    other label values are ignored, duplicate labels count once, and documents with conflicting labels are excluded.
    Duplicate rows of a labelled document each count. If either class has no examples, the model scores every text with
    the smoothed fraction of positive examples, which is 0.5 for an empty training set.
    """
    labels_by_doc = labels.filter("quality IN (0, 1)").groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    consistent_labels = labels_by_doc.agg(avg("quality").alias("quality")).filter(
        "quality IN (0, 1)"
    )
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)])
    examples = map_chunks(select_texts(documents), _compute_features, schema).join(
        consistent_labels, "doc_id"
    )
    class_sums = examples.groupBy("quality").agg(
        F.count("*"),
        array(*(F.sum(name) for name in STATISTICS)),
        array(
            *(
                F.sum(col(left) * col(right))
                for left in STATISTICS
                for right in STATISTICS
            )
        ),
    )
    num_features = len(STATISTICS)
    moments = dict.fromkeys(
        (0, 1),
        Moments(0, np.zeros(num_features), np.zeros((num_features, num_features))),
    )
    for quality, count, total, products in class_sums.collect():
        moments[int(quality)] = Moments(
            count, np.array(total), np.reshape(products, (num_features, num_features))
        )
    return QuadraticDiscriminant.fit(moments[0], moments[1], pooling, shrinkage)


def score_quality(documents: DataFrame, model: QuadraticDiscriminant) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the text is high quality, for each input row.

    Rows are scored independently, without a shuffle. A null text is scored as an empty string; a null id stays null.
    """
    return documents.select("doc_id", _score_column(documents, model).alias("score"))


def drop_low_quality(
    documents: DataFrame, model: QuadraticDiscriminant, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, preserving all columns."""
    return documents.filter(_score_column(documents, model) >= min_score)


def _compute_features(chunk: pa.RecordBatch) -> dict:
    return {
        "doc_id": chunk["doc_id"],
        **dict(zip(STATISTICS, text_statistics(chunk["text"]).T)),
    }


def _score_column(documents: DataFrame, model: QuadraticDiscriminant) -> Column:
    prepare_workers(documents.sparkSession)

    @arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for batch in slice_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
            scores[batch] = model.probabilities(text_statistics(texts[batch]))
        return pa.array(scores)

    return quality_score(non_null_text())
