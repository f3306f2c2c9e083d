"""Stream plain text lines from a monitored directory or a TCP socket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.tables import create_file_stream_reader

DEFAULT_HOST = "127.0.0.1"
DEFAULT_PORT = 9999


def stream_text_folder(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(ts, file, line)`` from every text file that arrives under ``input_dir``.

    A line's arrival time is its file's modification time. Each file is read once, regardless of
    its age, so move completed files into the directory rather than writing them in place.
    """
    return _select_file_lines(
        create_file_stream_reader(spark, files_per_batch).text(input_dir)
    )


def stream_socket_lines(
    spark: SparkSession, host: str = DEFAULT_HOST, port: int = DEFAULT_PORT
) -> DataFrame:
    """Stream ``(ts, line)`` from a TCP server, where ``ts`` is the line's arrival time.

    A socket cannot be replayed: lines in flight when a job fails are lost. A single partition is
    used because Spark would otherwise distribute lines round-robin and lose their order. For high
    throughput or durability, use a file or broker source.
    """
    options = {"host": host, "port": port, "includeTimestamp": True, "numPartitions": 1}
    socket_df = spark.readStream.format("socket").options(**options).load()
    return socket_df.select(
        F.col("timestamp").alias("ts"), F.col("value").alias("line")
    )


def _select_file_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_modification_time").alias("ts"),
        F.col("_metadata.file_path").alias("file"),
        F.make_valid_utf8("value").alias("line"),
    )
