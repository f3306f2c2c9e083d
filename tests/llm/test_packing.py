import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import packing, plans
from millrace.llm.tokenizing import vocabulary_path
from millrace.session import with_settings
from tests.llm.corpus import (
    assert_extra_columns_survive,
    to_multiset,
    frame,
    make_edge_case_documents,
    stored,
)
from tests.llm.test_tokens import encode_with_reference

PIECES_SCHEMA = "doc_id long, piece int, length long"


def naive_pieces(docs, capacity):
    doc_ids, texts = zip(*docs, strict=True)
    for doc_id, token_bytes in zip(
        doc_ids, encode_with_reference(plans.PACKING_VOCABULARY, texts), strict=True
    ):
        boundaries = [0, *reversed(range(len(token_bytes) // 4, 0, -capacity))]
        for chunk_index, (start, stop) in enumerate(pairwise(boundaries)):
            yield doc_id, chunk_index, start, stop - start, token_bytes[
                4 * start : 4 * stop
            ]


def count_gapless_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, total = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and total <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@given(st.lists(st.integers(1, 24), max_size=60))
def test_each_bin_contains_longest_remaining_chunk_and_maximizes_fill(lengths):
    remaining = Counter(lengths)
    for pattern, num_bins in packing.plan_bins(Counter(lengths), 24):
        for _ in range(num_bins):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subset_sums = {longest}
            for length in others:
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 24
                }
            assert (
                pattern <= remaining
                and longest in pattern
                and sum(pattern.elements()) == max(subset_sums)
            )
            remaining -= pattern
    assert not remaining


def test_plan_bins_scales_to_histogram_of_a_trillion_chunks():
    histogram = {length: 10**9 + length**2 for length in range(1, 1025)}
    total_bins = sum(num_bins for _, num_bins in packing.plan_bins(histogram, 1024))
    assert (
        total_bins
        <= 1.001 * sum(length * count for length, count in histogram.items()) / 1024
    )


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(spark, data_dir):
    rows = plans.packed_pieces(spark, data_dir).collect()
    chunks = naive_pieces(stored(data_dir, "documents", "doc_id", "text"), 1024)
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*span, zlib.crc32(ids)) for *span, ids in chunks
    )
    assert count_gapless_sequences(rows, 1024) <= 1.005 * math.ceil(
        sum(row.length for row in rows) / 1024
    )


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    chunks_df = packing.chunk_documents(
        frame(spark, make_edge_case_documents()),
        vocabulary_path(plans.PACKING_VOCABULARY),
        2,
        128,
    )
    packed_df = packing.pack(chunks_df, 128)
    rows = packed_df.collect()
    sequences = dict(
        packing.build_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    count_gapless_sequences(rows, 128)
    actual = (
        (
            *r[:4],
            bytes(sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]),
        )
        for r in rows
    )
    assert to_multiset(actual) == to_multiset(
        naive_pieces(make_edge_case_documents(), 128)
    )


def test_pack_fills_every_sequence_where_first_fit_is_suboptimal(spark):
    chunks_df = frame(
        spark,
        [(n % 50, 0, length) for n, length in enumerate([4, 3, 3] * 200)],
        PIECES_SCHEMA,
    )
    packed_df = packing.pack(chunks_df, 10)
    assert count_gapless_sequences(packed_df.collect(), 10) == 200
    assert to_multiset(packed_df) == to_multiset(
        packing.pack(chunks_df.repartition(5), 10)
    )
    assert_extra_columns_survive(packed_df)


def test_duplicate_chunks_are_distributed_across_tasks(spark):
    duplicates_df = spark.range(0, 3000, 1, 30).selectExpr(
        "7L AS doc_id", "0 AS piece", "3L AS length"
    )
    large_input_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with with_settings(spark, large_input_conf):
        rows = (
            packing.pack(duplicates_df, 10)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert count_gapless_sequences(rows, 10) == 1000
    assert max(Counter(row.task for row in rows).values()) <= 1000


def test_pack_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(
            frame(
                spark, [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)], PIECES_SCHEMA
            ),
            10,
        )


def test_empty_input_returns_no_rows(spark):
    assert plans.pack_documents(frame(spark, []), with_ids=True).collect() == []
