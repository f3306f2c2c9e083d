"""Reports that run each corpus operator with its production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import mixing, packing, quality, simhash, toxicity
from millrace.llm.embedding_dedup import find_near_duplicate_vectors
from millrace.llm.substring_dedup import remove_repeated_passages
from millrace.llm.subwords import SubwordModel
from millrace.llm.suffix_dedup import remove_repeated_bytes
from millrace.llm.token_store import write_tokens
from millrace.llm.tokenizing import vocabulary_path
from millrace.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from millrace.session import make_scratch_path
from millrace.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

END_ID = 2
SEQUENCE_TOKENS = 1024
PACKING_VOCABULARY = "byte_bpe_50k.json"
STORE_VOCABULARY = "word_bpe_49k.json"
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_REPEAT_BYTES = 200
PASSAGE_WORDS = 50
MIN_COSINE = 0.98
TOXIC_SCORE = 0.7
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def train_toxicity_model(docs_df: DataFrame, data_dir: str) -> SubwordModel:
    """Train a toxicity model, excluding the labels held out for evaluation."""
    return toxicity.train(
        docs_df,
        read_corpus(docs_df.sparkSession, data_dir, "labels").filter(~_is_held_out()),
    )


def plan_training_mix(docs_df: DataFrame) -> mixing.Mix:
    """Plan a mix of 1.5x the corpus size, with source weights cycling through 3, 1, 2 and at most two epochs per source."""
    return mixing.plan_mix(
        docs_df, mixing.cyclic_weights([3, 1, 2]), total=1.5, max_epochs=2
    )


def pack_documents(docs_df: DataFrame, with_ids: bool) -> DataFrame:
    """Return each piece's position in the training sequences and its checksum, plus its token ids if ``with_ids``."""
    pieces_df = packing.chunk_documents(
        docs_df, vocabulary_path(PACKING_VOCABULARY), END_ID, SEQUENCE_TOKENS
    )
    checksummed_df = pieces_df.select(
        *pieces_df.drop("ids").columns, F.crc32("ids").alias("ids_crc32"), "ids"
    )
    return packing.pack(
        checksummed_df if with_ids else checksummed_df.drop("ids"), SEQUENCE_TOKENS
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    components_df = simhash.find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return components_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page is allowed, using the longest matching rule and falling back to the host link graph."""
    return filter_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read it back to report their offsets, token counts and checksums."""
    docs_df = read_corpus(spark, data_dir, "documents")
    store = write_tokens(
        docs_df,
        make_scratch_path(spark, "tokens"),
        vocabulary_path(STORE_VOCABULARY),
        END_ID,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples from each document, with its source's size and target."""
    allocation_df = plan_training_mix(
        read_corpus(spark, data_dir, "documents")
    ).allocation()
    return allocation_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document are in long duplicate substrings, with a digest of the remaining bytes."""
    return remove_repeated_bytes(
        read_corpus(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clusters of near-duplicate vectors within each label and the representative kept for each cluster."""
    return find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), MIN_COSINE, within=["label"]
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into training sequences and report each piece's position."""
    return pack_documents(read_corpus(spark, data_dir, "documents"), with_ids=False)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document duplicate passages in earlier documents, with a digest of the rest."""
    return remove_repeated_passages(
        read_corpus(spark, data_dir, "documents"), PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept_words"), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic quality measures, whether it fails a base rule, and whether it passes all rules."""
    measures = [
        quality.n_words,
        quality.word_chars,
        quality.n_symbols,
        quality.n_dup_lines,
        quality.n_repeat_words,
    ]
    evaluated_df = quality.apply_quality_rules(
        read_corpus(spark, data_dir, "documents"), report=measures
    )
    is_too_short, is_repetitive = (
        rule.failure(measures) for rule in quality.BASE_RULES
    )
    measure_cols = [measure.__name__ for measure in measures]
    return evaluated_df.select(
        "doc_id",
        *measure_cols,
        (is_too_short | is_repetitive).alias("base_failed"),
        "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and predicted label, flagging the third held out for evaluation."""
    docs_df = read_corpus(spark, data_dir, "documents")
    score = F.col("toxicity")
    return toxicity.score(docs_df, train_toxicity_model(docs_df, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1
