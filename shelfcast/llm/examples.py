"""Size-limited samples of labelled documents for training the classifiers."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.ragged import RaggedArray
from shelfcast.llm.texts import sliced_udf, text_column


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_examples`` documents, sampled by a hash of ``doc_id``.

    Rows of ``labels`` with a null id or label are ignored. The sample is deduplicated by id, keeping the maximum
    label and text, and then by text, so heavily duplicated documents carry no more weight than other examples.
    """
    sampled_labels = (
        labels.select(
            "doc_id",
            (F.col(label_column).cast("double") > 0).cast("int").alias("label"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", F.coalesce(text_column(), F.lit("")).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )


def with_features(
    sample: DataFrame, extract_features: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Replace the sample's ``text`` column with a ``features`` array."""

    def featurize_batch(texts: pa.Array) -> pa.Array:
        matrix = extract_features(texts)
        return RaggedArray.from_lengths(
            matrix.ravel(), np.full(len(matrix), matrix.shape[1])
        ).to_lists()

    return sample.withColumn(
        "features", sliced_udf(featurize_batch, "array<double>")(F.col("text"))
    ).drop("text")


def collect_feature_matrix(sample: DataFrame, num_features: int) -> np.ndarray:
    """Collect a size-limited sample as a matrix: features, then the other columns, in deterministic row order."""
    table = sample.toArrow()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    matrix = np.column_stack(
        [
            features,
            *(column.to_numpy() for column in table.drop_columns("features").columns),
        ]
    )
    return matrix[np.lexsort(matrix.T)]
