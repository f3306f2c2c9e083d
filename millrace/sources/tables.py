"""Batch and streaming readers for Parquet tables, always with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from millrace.files import Location

_TEXT_LINES_SCHEMA = "seq bigint, ts timestamp, line string"

SCHEMAS = {
    "access_lines": "seq bigint, ts timestamp, origin string, line string",
    "broker_messages": (
        "topic string, partition_id bigint, msg_offset bigint, ts timestamp, msg_key binary, payload binary"
    ),
    "collector_events": "seq bigint, ts timestamp, headers map<string,string>, payload binary",
    "shard_records": "shard_id string, sequence_no string, ts timestamp, partition_key string, payload binary",
    "stored_requests": "ip string, url string, status int, agent string, ts timestamp",
    "posts": "seq bigint, ts timestamp, author struct<name:string>, text string",
    "post_feed": _TEXT_LINES_SCHEMA,
    "profile_train_lines": _TEXT_LINES_SCHEMA,
    "profile_test_lines": _TEXT_LINES_SCHEMA,
    "spend_train_lines": _TEXT_LINES_SCHEMA,
    "spend_test_lines": _TEXT_LINES_SCHEMA,
    "visit_points": "seq bigint, ts timestamp, label double, features array<double>",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` as a streaming DataFrame."""
    return stream_parquet(spark, table_path(data_dir, table_name), SCHEMAS[table_name])


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def stream_stored_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``ts`` and ``line`` from any Parquet table, such as a job's output, plus ``seq`` and ``origin`` if present."""
    lines = stream_parquet(
        spark, path, SCHEMAS["access_lines"], files_per_batch, recursiveFileLookup=True
    )
    files = spark.read.schema(lines.schema).parquet(path).inputFiles()
    stored_columns = spark.read.parquet(files[0]).columns if files else []
    return lines.select(
        "ts",
        "line",
        *(column for column in ("seq", "origin") if column in stored_columns),
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    **options: object,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly arriving files in a directory."""
    if Location(spark, path).is_file():
        # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
        parent, slash, file_name = path.rpartition("/")
        path = f"{parent}{slash}{{{file_name}}}"
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .options(**options)
        .parquet(path)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that ingests new files of any age. Spark's default ``maxFileAge`` skips files over a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
