"""Compressed storage for token ids, with random access to individual documents.

A store is a directory containing:

``frames/``  seekable Zstandard files with one frame per document, labeled with the document ids
``index/``   a table mapping each document to its file and frame
``files/``   a table listing each file and its starting token offset

Each task attempt writes to unique file names, and only files from attempts committed by Spark are
listed. Executor loss can therefore leave orphaned files, but they are never visible to readers.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.files import Location
from millrace.llm.documents import text_or_empty
from millrace.llm.seekable import FrameReader, FrameWriter
from millrace.llm.staging import low_resource_settings
from millrace.llm.tasks import Batches, Columns, map_batches, run_starts
from millrace.llm.tokenizing import TOKEN, encode_batches, broadcast_encoder
from millrace.session import write_and_reload

_INDEX_SCHEMA = "doc_id long, file string, frame int, n_tokens long"
_FILES_SCHEMA = "file string, start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_MAX_DOCUMENTS_PER_FILE = 1 << 18
_BATCH_BYTES = 4 << 20
# Hadoop URI schemes that have a different name in Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing store. ``folder`` must be on a file system accessible to both Spark and Arrow."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)`` for every document, where ``start`` is its global token offset.

        All values are read from the stored files. A frame checksum mismatch fails the job.
        """
        return self._read(
            self._table("files", _FILES_SCHEMA).withColumn(
                "frames", F.lit(None).cast("array<int>")
            )
        )

    def fetch(self, doc_ids: DataFrame) -> DataFrame:
        """Like ``read``, but only decompress and return documents whose ``doc_id`` is in ``doc_ids``."""
        frames = self._table("index", _INDEX_SCHEMA).join(
            doc_ids.select("doc_id"), "doc_id", "left_semi"
        )
        frames_by_file = frames.groupBy("file").agg(
            F.sort_array(F.collect_list("frame")).alias("frames")
        )
        return self._read(
            self._table("files", _FILES_SCHEMA).join(frames_by_file, "file")
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _read(self, requests: DataFrame) -> DataFrame:
        # Repartition explicitly: each row represents a whole file, so Spark cannot estimate the work from row size.
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        frames_uri = (Location(self.spark, self.folder) / "frames").uri
        return map_batches(
            requests.repartition(n_partitions, "file"),
            _read_files,
            _DOCUMENTS_SCHEMA,
            folder=frames_uri,
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    file_tokens: int = 1 << 27,
    level: int = 1,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write the documents to a new store in ascending id order.

    Files roll over after the document that reaches ``file_tokens``. Null or empty text encodes to just ``end_id``.
    Null ids sort first, ties on id are broken by a hash of the text, and duplicate rows are all written.
    Each document is a single frame regardless of length, other columns are ignored, and empty input gives
    an empty store. Raises an error if ``folder`` already contains a store.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    index_entries = map_batches(
        texts.orderBy("doc_id", F.xxhash64("text")),
        _write_files,
        _INDEX_SCHEMA,
        folder=(Location(spark, folder) / "frames").uri,
        encoder=broadcast_encoder(spark, vocabulary, end_id),
        file_tokens=file_tokens,
        level=level,
    )
    with low_resource_settings(spark):
        index = write_and_reload(index_entries, f"{folder}/index")
    # File names sort in document order. This unpartitioned window processes only one row per file.
    token_count = F.sum("n_tokens")
    start = F.sum(token_count).over(Window.orderBy("file")) - token_count
    write_and_reload(index.groupBy("file").agg(start.alias("start")), f"{folder}/files")
    return TokenStore(spark, folder)


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI for Arrow: map the scheme and percent-encode the path, which Hadoop leaves unescaped."""
    scheme, _, path = hadoop_uri.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, safe='/:@')}"


def _write_files(
    batches: Batches, folder: str, encoder: Broadcast, file_tokens: int, level: int
) -> Columns:
    fs, path = _resolve_file_system(folder)
    fs.create_dir(path)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    documents = _iter_documents(encode_batches(batches, encoder))
    for file_index, first_doc in enumerate(documents):
        file_name = f"{partition_id:08}-{file_index:06}-{attempt_id}.zst"
        with fs.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=_BATCH_BYTES
        ) as stream:
            doc_ids, token_counts = _write_frames(
                FrameWriter(stream, level), chain([first_doc], documents), file_tokens
            )
        yield doc_ids, pa.repeat(file_name, len(token_counts)), np.arange(
            len(token_counts)
        ), token_counts


def _iter_documents(batches: Batches) -> Iterator[tuple[int | None, bytes]]:
    for batch in batches:
        yield from zip(
            batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True
        )


def _write_frames(
    writer: FrameWriter, documents: Iterable[tuple[int | None, bytes]], file_tokens: int
) -> tuple[list, list]:
    doc_ids, token_counts, total_tokens = [], [], 0
    for doc_id, token_bytes in documents:
        writer.add(token_bytes)
        doc_ids.append(doc_id)
        token_counts.append(len(token_bytes) // TOKEN.itemsize)
        total_tokens += token_counts[-1]
        if total_tokens >= file_tokens or len(token_counts) == _MAX_DOCUMENTS_PER_FILE:
            break
    writer.finish(json.dumps({"doc_ids": doc_ids}).encode())
    return doc_ids, token_counts


def _read_files(batches: Batches, folder: str) -> Columns:
    fs, path = _resolve_file_system(folder)
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{request['file']}") as stream:
            reader = FrameReader(stream)
            doc_ids = pa.array(json.loads(reader.labels())["doc_ids"], pa.int64())
            token_counts = reader.sizes // TOKEN.itemsize
            starts = request["start"] + token_counts.cumsum() - token_counts
            frames = np.array(request["frames"] or range(len(token_counts)))
            for frame_batch in np.split(
                frames, run_starts(reader.sizes[frames].cumsum() // _BATCH_BYTES)[1:]
            ):
                yield doc_ids.take(frame_batch), starts[frame_batch], token_counts[
                    frame_batch
                ], [reader.frame(frame) for frame in frame_batch.tolist()]


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(to_arrow_uri(uri))
