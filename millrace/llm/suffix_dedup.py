"""Remove long byte substrings that occur more than once in a corpus, using suffix arrays.

Suffixes are partitioned by minimiser, so any that could share a ``min_bytes`` prefix go to the same bucket. Each
bucket builds a suffix array, where occurrences of a substring are adjacent and share a prefix of that length.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import spans
from millrace.llm.documents import (
    identity,
    let,
    stashed_column,
    restore_input_columns,
    stash_input_columns,
    text_or_empty,
)
from millrace.llm.minimisers import WindowScheme, find_removable_spans
from millrace.llm.suffix_array import build_lcp_array, build_suffix_array
from millrace.llm.tasks import get_bytes_and_offsets, concat_ranges


class ByteCountScheme(WindowScheme):
    """Byte-level window scheme that counts the occurrences of each window, capped at two."""

    def split(self, data: bytes) -> bytes:
        return data

    def codes(self, units: bytes) -> np.ndarray:
        return np.frombuffer(units, np.uint8)

    def pack(self, units: bytes) -> bytes:
        return units

    def combine(self, tally: Column) -> Column:
        return F.least(F.sum(tally), F.lit(2))

    def tally_bucket(self, segments: pa.Array, tallies: np.ndarray) -> np.ndarray:
        text, offsets = get_bytes_and_offsets(segments)
        window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - self.span + 1)
        suffix_array = build_suffix_array(text, self.span)
        substring_ids = np.empty(len(text), np.int64)
        substring_ids[suffix_array] = np.cumsum(
            build_lcp_array(text, suffix_array, self.span) < self.span
        )
        # Substrings that cross a segment boundary are not valid windows, so exclude them from the counts.
        substring_ids = substring_ids[window_starts]
        return np.minimum(np.bincount(substring_ids, tallies)[substring_ids], 2).astype(
            np.int64
        )


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, bucket_limit: int = 256
) -> DataFrame:
    """Remove all occurrences, including the first, of every repeated substring of ``min_bytes`` UTF-8 bytes.

    Substrings are matched against the original input. They may overlap or repeat within a text, but never
    cross document boundaries. Every row is returned, with:

    ``text``        the retained text, excluding partial UTF-8 characters at span boundaries
    ``kept_bytes``  the exact retained bytes
    ``spans``       the maximal removed spans ``[start, stop)``, as byte offsets into the input
    ``n_bytes``     the number of bytes in the input
    ``n_removed``   the number of bytes in ``spans``

    Null text is treated as empty and stays null. Texts shorter than ``min_bytes`` are unchanged. Ids are ignored:
    rows with null or duplicate ids are processed normally, so duplicate rows all have their text removed.
    Texts are not truncated, and other columns are preserved unless an output column has the same name.
    Empty input gives empty output. ``bucket_limit`` caps the work per bucket and does not affect the result.
    """
    texts = docs.select(
        *identity(),
        text_or_empty().cast("binary").alias("data"),
        F.lit(1).cast("long").alias("tally")
    )
    duplicate_spans = find_removable_spans(
        texts, ByteCountScheme(min_bytes, bucket_limit), F.col("tally") > 1
    )

    text = stashed_column("text")
    kept_spans = F.col("free")
    text_bytes = F.coalesce(text, F.lit("")).cast("binary")
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0))
    annotated_docs = spans.with_cover(
        stash_input_columns(docs, *identity()), duplicate_spans
    )
    return restore_input_columns(
        annotated_docs.withColumn(
            "free", spans.uncovered_spans(F.col("cover"), n_bytes)
        ),
        {
            "text": F.when(F.size("cover") == 0, text).otherwise(
                let(text_bytes, lambda data: _extract_span_text(data, kept_spans))
            ),
            "kept_bytes": let(
                text_bytes,
                lambda data: _concat_slices(
                    data, kept_spans["start"], kept_spans["stop"]
                ),
            ).cast("binary"),
            "spans": spans.removed_spans(kept_spans),
            "n_bytes": n_bytes.cast("long"),
            "n_removed": n_bytes - spans.total_length(kept_spans),
        },
    )


def _extract_span_text(data: Column, byte_spans: Column) -> Column:
    starts = F.transform(
        byte_spans["start"], lambda position: _snap_to_char_boundary(data, position, 1)
    )
    stops = F.transform(
        byte_spans["stop"], lambda position: _snap_to_char_boundary(data, position, -1)
    )
    return _concat_slices(data, starts, stops)


def _snap_to_char_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest position in ``direction`` that is not a UTF-8 continuation byte."""
    boundary = position + 3 * direction
    for distance in (2, 1, 0):
        candidate = position + distance * direction
        is_continuation = F.substring(data, candidate + 1, 1).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )
        boundary = F.when(is_continuation, boundary).otherwise(candidate)
    return boundary


def _concat_slices(data: Column, starts: Column, stops: Column) -> Column:
    slices = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(data, start + 1, stop - start).cast("string"),
    )
    return F.concat_ws("", slices)
