"""Remove passages that appear in an earlier document, using super-k-mer partitioning.

Consecutive word windows that share a minimiser are shuffled to its bucket as one packed string. Each bucket
dictionary-encodes its words and sorts the windows to find the earliest document with an exact match for each.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import spans
from millrace.llm.documents import (
    identity,
    stashed_column,
    restore_input_columns,
    stash_input_columns,
    text_or_empty,
    split_words,
)
from millrace.llm.minimisers import WindowScheme, find_removable_spans
from millrace.llm.tasks import argsort_rows, concat_ranges


class FirstDocumentScheme(WindowScheme):
    """Word-level window scheme that computes the minimum id of the documents containing each window."""

    def split(self, data: bytes) -> list[bytes]:
        return data.split()

    def codes(self, units: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, units), np.uint64, len(units))

    def pack(self, units: Sequence[bytes]) -> bytes:
        return b" ".join(units)

    def combine(self, tally: Column) -> Column:
        return F.min(tally)

    def tally_bucket(self, segments: pa.Array, tallies: np.ndarray) -> np.ndarray:
        segment_words = pc.split_pattern(segments, " ")
        word_ids = segment_words.flatten().dictionary_encode().indices.to_numpy()
        offsets = segment_words.offsets.to_numpy()
        windows = sliding_window_view(word_ids, self.span)[
            concat_ranges(offsets[:-1], np.diff(offsets) - self.span + 1)
        ]
        order = argsort_rows(windows)
        windows = windows[order]
        is_group_start = np.concatenate(
            [[True], (windows[1:] != windows[:-1]).any(axis=1)]
        )
        min_doc_ids = np.empty_like(tallies)
        min_doc_ids[order] = np.minimum.reduceat(
            tallies[order], np.flatnonzero(is_group_start)
        )[is_group_start.cumsum() - 1]
        return min_doc_ids


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, bucket_limit: int = 256
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input, ignoring whitespace differences. Every row is returned, with:

    ``text``        the retained words joined by single spaces, or the original text if nothing was removed
    ``kept_words``  the retained words
    ``spans``       the maximal removed spans ``[start, stop)``, as word offsets into the input
    ``n_words``     the number of words in the input
    ``n_removed``   the number of words in ``spans``

    Null text has no words and stays null. Repeats within a text or across rows with the same id do not count
    as duplicates. Rows with a null id have no ordering, so they are excluded from matching and left unchanged.
    Texts are not truncated, and other columns are preserved unless an output column has the same name.
    Empty input gives empty output. ``bucket_limit`` caps the work per bucket and does not affect the result.
    """
    texts = docs.filter(F.isnotnull("doc_id")).select(
        *identity(), text_or_empty().cast("binary").alias("data")
    )
    doc_id = F.col("key")
    scheme = FirstDocumentScheme(window_words, bucket_limit)
    duplicate_spans = find_removable_spans(
        texts.withColumn("tally", doc_id), scheme, F.col("tally") < doc_id
    )

    text = stashed_column("text")
    words = F.col("words")
    kept_spans = F.col("free")
    kept_words = F.col("kept")
    kept_slices = F.transform(
        kept_spans,
        lambda span: F.slice(words, span["start"] + 1, span["stop"] - span["start"]),
    )
    annotated_docs = (
        spans.with_cover(stash_input_columns(docs, *identity()), duplicate_spans)
        .withColumn("words", split_words(F.coalesce(text, F.lit(""))))
        .withColumn("free", spans.uncovered_spans(F.col("cover"), F.size(words)))
        .withColumn(
            "kept",
            F.when(F.size("cover") == 0, words).otherwise(F.flatten(kept_slices)),
        )
    )
    return restore_input_columns(
        annotated_docs,
        {
            "text": F.when(F.size("cover") == 0, text).otherwise(
                F.concat_ws(" ", kept_words)
            ),
            "kept_words": kept_words,
            "spans": spans.removed_spans(kept_spans),
            "n_words": F.size(words).cast("long"),
            "n_removed": F.size(words) - spans.total_length(kept_spans),
        },
    )
