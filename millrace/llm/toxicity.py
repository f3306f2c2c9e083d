"""Score documents for toxicity with a bag-of-subwords classifier.

The model is trained on a bounded sample of labelled documents and then applied to the full text of each one.
Words are represented by character n-grams, so a misspelled insult shares most embeddings with the original.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm import subwords
from millrace.llm.documents import (
    restore_input_columns,
    stash_input_columns,
    text_or_empty,
)
from millrace.llm.staging import materialize
from millrace.llm.subwords import SubwordModel, TrainingConfig
from millrace.llm.tasks import rebatch_by_bytes
from millrace.operators.joins import broadcast_if_small
from millrace.session import distribute_package

_SLICE_BYTES = 1 << 19


def train(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4000,
    bytes_per_class: int = 16 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a model on ``(doc_id, toxic)`` labels, using the text as the only feature.

    Collects at most ``rows_per_class`` distinct, untruncated texts per class, totalling at most
    ``bytes_per_class``. Sampling is hash-based, so it is deterministic. Labels other than 0 and 1, and labels
    with no matching document, are ignored. If a class is missing, every text gets the same score.
    """
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id").alias("lot")
    matched = labels.select("doc_id", F.col("toxic").cast("int"), sample_hash).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    non_toxic, toxic = (
        matched.filter(F.col("toxic") == label).orderBy("lot").limit(rows_per_class)
        for label in (0, 1)
    )
    sampled_labels = broadcast_if_small(
        materialize(non_toxic.union(toxic).distinct(), "chosen-labels"),
        128 * rows_per_class,
    )

    byte_length = F.octet_length("text")
    class_window = Window.partitionBy("toxic").orderBy("lot", "text")
    sample = (
        docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy("toxic", "text")
        .agg(F.min("lot").alias("lot"))
        .filter(byte_length <= bytes_per_class)
        .withColumn("rows", F.row_number().over(class_window))
        .filter(F.col("rows") <= rows_per_class)
        .withColumn("bytes", F.sum(byte_length).over(class_window))
        .filter(F.col("bytes") <= bytes_per_class)
        .toArrow()
        .sort_by([("toxic", "ascending"), ("rows", "ascending")])
    )
    return subwords.fit(
        sample["text"].combine_chunks(),
        sample["toxic"].to_numpy().astype(np.int64),
        config,
    )


def score(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1 to every row, without a shuffle.

    Null, empty and wordless texts get the model's baseline score. Texts are not truncated and duplicates score
    the same. Other columns are kept and an existing ``toxicity`` is replaced. Empty input gives empty output.
    """
    distribute_package(docs.sparkSession)

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        margins = model.margins()
        batches = rebatch_by_bytes(
            [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
        )
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(model.probabilities(batch["text"], margins) for batch in batches),
                ]
            )
        )

    scored = stash_input_columns(
        docs, predict_toxicity(F.make_valid_utf8(text_or_empty())).alias("toxicity")
    )
    return restore_input_columns(scored, {"toxicity": F.col("toxicity")})
