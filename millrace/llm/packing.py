"""Pack tokenized documents into as few fixed-length sequences as possible using the minimum bin slack heuristic.

Bin packing depends only on piece lengths, so the plan is computed from a histogram with at most ``capacity``
entries, regardless of corpus size. Spark then numbers the pieces of each length and uses that number to look
up each piece's slot.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.documents import (
    restore_input_columns,
    stash_input_columns,
    text_or_empty,
)
from millrace.llm.prefix_sums import with_prefix_sum
from millrace.llm.staging import materialize
from millrace.llm.tasks import (
    Batches,
    Columns,
    binary_array,
    get_bytes_and_offsets,
    map_batches,
    concat_ranges,
)
from millrace.llm.tokenizing import TOKEN, encode_batches, broadcast_encoder
from millrace.operators.joins import broadcast_if_small

_BLOCK_BITS = 16
_SLOT_TYPE = pa.struct(
    {
        "first": pa.int64(),
        "last": pa.int64(),
        "each": pa.int64(),
        "bin": pa.int64(),
        "at": pa.int64(),
    }
)


def chunk_documents(
    docs_df: DataFrame, vocabulary_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of at most ``capacity`` tokens.

    Returns ``(doc_id, piece, start, length, ids)``. Only documents longer than ``capacity`` are split, with
    the remainder in the first piece. Null or empty text produces just the end id. Rows with a null or
    duplicate id are processed normally, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    encoder = broadcast_encoder(docs_df.sparkSession, vocabulary_path, end_id)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        texts_df, _cut_documents, schema, encoder=encoder, capacity=capacity
    )


def pack(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``(doc_id, piece, length, ...)``.

    Sequences are numbered from 0 and filled without gaps. A length that is null or outside ``1..capacity``
    raises ``ValueError``. Pieces of equal length are assigned slots deterministically, ordered by a hash of
    ``(doc_id, piece)``, and each duplicate row gets its own slot. Other columns are preserved unless an
    output column has the same name. Empty input produces empty output.
    """
    sort_key = F.xxhash64("doc_id", "piece").alias("order")
    row_id = F.monotonically_increasing_id().alias("row")
    materialized_df = materialize(
        stash_input_columns(pieces_df, F.col("length").cast("long"), sort_key, row_id),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    piece_number = F.col("number")
    slot = F.col("slot")
    assigned_df = (
        _number_pieces_by_length(materialized_df)
        .join(_build_slot_table(pieces_df.sparkSession, histogram, capacity), "length")
        .withColumn(
            "slot",
            F.filter(
                "slots",
                lambda candidate: piece_number.between(
                    candidate["first"], candidate["last"]
                ),
            )[0],
        )
    )
    index_in_slot = piece_number - slot["first"]
    sequence_id = slot["bin"] + F.call_function("div", index_in_slot, slot["each"])
    return restore_input_columns(
        assigned_df,
        {
            "sequence_id": sequence_id,
            "offset": slot["at"] + index_in_slot % slot["each"] * F.col("length"),
        },
    )


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Build training rows of ``(sequence_id, ids, doc_ids, offsets)``; attention must not cross the ``offsets``."""
    parts = F.col("parts")
    token_ids = F.aggregate(
        parts["ids"], F.lit(b""), lambda acc, part: F.concat(acc, part)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "parts"
            )
        )
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
        )
    )


def choose_packing_plan(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Run ``plan_bins`` at several slack tolerances and return the plan with the fewest bins.

    Ties go to the lowest tolerance. Zero tolerance is not always best, because filling early bins completely
    can exhaust the short pieces that later bins need.
    """
    plans = (
        list(plan_bins(histogram, capacity, slack_tolerance))
        for slack_tolerance in sorted({0, capacity // 512, capacity // 64})
    )
    return min(plans, key=lambda plan: sum(num_bins for _, num_bins in plan))


def plan_bins(
    histogram: Mapping[int, int], capacity: int, slack_tolerance: int = 0
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) with the number of bins that use it.

    Each bin starts with the longest remaining piece and adds the combination with the least slack, or the
    first one found within ``slack_tolerance``. The search would return the same pattern while enough pieces
    remain, so all bins with that pattern are allocated at once.
    """
    available = Counter(dict(sorted(histogram.items(), reverse=True)))
    while available := +available:
        max_length = next(iter(available))
        available[max_length] -= 1
        pattern = Counter(
            [
                max_length,
                *_solve_subset_sum(available, capacity - max_length, slack_tolerance),
            ]
        )
        available[max_length] += 1
        num_bins = min(available[length] // count for length, count in pattern.items())
        available.subtract(
            {length: num_bins * count for length, count in pattern.items()}
        )
        yield pattern, num_bins


def _solve_subset_sum(
    available: Mapping[int, int], max_sum: int, slack_tolerance: int
) -> list[int]:
    """Return the lengths with the largest sum up to ``max_sum``, stopping early once within ``slack_tolerance``.

    Long pieces are tried first to save short ones for later bins.
    """
    # Bit s of the bitset is set if some subset of the pieces tried so far sums to s.
    reachable = 1
    sum_mask = (2 << max_sum) - 1
    steps = []
    for length, count in available.items():
        for _ in range(min(count, max_sum // length)):
            next_reachable = (reachable | reachable << length) & sum_mask
            if next_reachable == reachable:
                break
            steps.append((length, reachable))
            reachable = next_reachable
        if reachable >> max(max_sum - slack_tolerance, 1):
            break

    remaining_sum = reachable.bit_length() - 1
    selected_lengths = []
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining_sum & 1:
            selected_lengths.append(length)
            remaining_sum -= length
    return selected_lengths


def _number_pieces_by_length(materialized_df: DataFrame) -> DataFrame:
    """Add ``number``, each piece's zero-based index among pieces of the same length.

    Pieces with the same ``order`` are numbered in blocks of rows so that a heavily duplicated piece does not
    skew one task. The materialized ``row`` id breaks ties, which keeps the numbering stable across task retries.
    """
    tie_cols = ["length", "order", "block"]
    blocks_df = materialized_df.withColumn("block", F.shiftright("row", _BLOCK_BITS))
    tie_counts_df = materialize(blocks_df.groupBy(*tie_cols).count(), "piece-ties")
    offsets_df = with_prefix_sum(
        tie_counts_df, "length", "order", F.col("count"), "block"
    )
    index_in_group = (
        F.row_number().over(Window.partitionBy(*tie_cols).orderBy("row")) - 1
    )
    return blocks_df.join(offsets_df, tie_cols).withColumn(
        "number", F.col("before") + index_in_group
    )


def _build_slot_table(
    spark: SparkSession, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Build the ``(length, slots)`` lookup table.

    A slot assigns pieces ``first..last`` to consecutive bins starting at ``bin``, with ``each`` pieces per
    bin starting at offset ``at``.
    """
    slots = defaultdict(list)
    assigned_counts = Counter()
    first_bin = 0
    for pattern, num_bins in choose_packing_plan(histogram, capacity):
        offset = 0
        for length, count in pattern.items():
            slots[length].append(
                (
                    assigned_counts[length],
                    assigned_counts[length] + num_bins * count - 1,
                    count,
                    first_bin,
                    offset,
                )
            )
            assigned_counts[length] += num_bins * count
            offset += length * count
        first_bin += num_bins
    schema = pa.schema({"length": pa.int64(), "slots": pa.list_(_SLOT_TYPE)})
    table = pa.table([list(slots), list(slots.values())], schema=schema)
    return broadcast_if_small(spark.createDataFrame(table), 2 * table.nbytes)


def _cut_documents(batches: Batches, encoder: Broadcast, capacity: int) -> Columns:
    for batch in encode_batches(batches, encoder):
        token_bytes, byte_offsets = get_bytes_and_offsets(batch["ids"])
        token_counts = np.diff(byte_offsets) // TOKEN.itemsize
        piece_counts = -(-token_counts // capacity)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        stops = (
            token_counts[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * capacity
        )
        starts = np.maximum(stops - capacity, 0)
        token_ids = binary_array(
            token_bytes.view(TOKEN), np.concatenate([[0], np.cumsum(stops - starts)])
        )
        yield batch["doc_id"].take(
            row_indices
        ), piece_indices, starts, stops - starts, token_ids
