"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. That output is materialized in the cluster's shared directory
and read back, so losing an executor never triggers recomputation of an earlier stage.

In every stage, null text is treated as empty, long text is not truncated, nulls in other columns pass through,
columns outside the five-column ``documents`` schema are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import plans, simhash, suffix_dedup, toxicity
from millrace.llm.staging import passing_tables, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, using a model trained on the labels in ``sf_dir``.

    Duplicate rows are kept or dropped together. Empty texts are kept unless the labels indicate they are toxic.
    """
    scored_df = toxicity.score(docs, plans.train_toxicity_model(docs, sf_dir))
    return _select_document_columns(
        scored_df.filter(F.col("toxicity") < plans.TOXIC_SCORE)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Null texts and texts without words form a single cluster. At most one copy of a duplicate row is kept.
    """
    return _select_document_columns(
        simhash.drop_near_duplicates(docs, plans.SHINGLE_WORDS, plans.MAX_BIT_DISTANCE)
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove any remaining long duplicate substrings and recompute ``n_chars``.

    Documents made up entirely of such substrings are dropped, including duplicate rows unless they are
    shorter than the minimum match length. Texts that were already empty are kept.
    """
    deduped_df = suffix_dedup.remove_repeated_bytes(docs, plans.MIN_REPEAT_BYTES)
    return _recompute_n_chars(deduped_df.filter("n_removed = 0 OR n_removed < n_bytes"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to match its budget and recompute ``n_chars``.

    A document sampled twice yields two rows, and documents without words are dropped.
    A null source is treated as a separate source.
    """
    return _recompute_n_chars(plans.plan_training_mix(docs).documents())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each token chunk a position in a training sequence.

    An empty text yields one chunk containing only the end-of-text token ID.
    """
    return plans.pack_documents(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces an empty result.

    Intermediate tables are deleted once the final stage's output has been written.
    """
    docs = plans.read_corpus(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_stage) = STAGES
    with passing_tables(spark) as materialize_temp:
        for name, stage in intermediate_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir), name)
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select("doc_id", "text", "lang", "source", "n_chars")


def _recompute_n_chars(df: DataFrame) -> DataFrame:
    return _select_document_columns(
        df.withColumn("n_chars", F.length("text").cast("long"))
    )
