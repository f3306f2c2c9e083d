"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least one
segment differs in at most one bit. Replacing that bit with a wildcard makes the segments equal, so an
equi-join on single-wildcard variants finds every matching pair. A bit count then verifies each candidate.

Wildcards are encoded as zero bits, so masking a bit that is already zero gives the original segment, which
is indexed only once. In every matching pair, one fingerprint always joins on an unmodified segment.
"""

from itertools import pairwise, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    identity,
    restore_input_columns,
    stash_input_columns,
    text_or_empty,
)
from millrace.llm.staging import materialize
from millrace.llm.tasks import Batches, Columns, map_batches

BITS = 64
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, labeling each connected component by its minimum id.

    Null texts and texts without words get fingerprint zero and are matched normally. Duplicate rows each
    produce an output row, and ``component_id`` is null only if every id in the component is null. Texts are
    not truncated, tied bit votes resolve to 0, other columns are ignored, and empty input gives empty output.
    """
    return _find_components(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the minimum id in each ``find_near_duplicates`` component, preserving all columns.

    Exact duplicates of that row are dropped. Distinct texts that share the minimum id are all kept.
    """
    representatives = _find_components(docs, shingle_words, max_distance).filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    distinct_docs = stash_input_columns(docs, *identity()).dropDuplicates(
        DOCUMENT_KEY_COLUMNS
    )
    return restore_input_columns(
        distinct_docs.join(representatives, DOCUMENT_KEY_COLUMNS, "left_semi"), {}
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Only A-Z is lowercased. Every shingle occurrence counts, and a text shorter than a shingle forms one shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(BITS, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(votes > len(hashes) // 2), "little", signed=True)


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = 64
) -> DataFrame:
    """Return each ``(node, other)`` pair of distinct ``node`` fingerprints within ``max_distance`` at least once.

    Buckets with more than ``bucket_limit`` unmodified segments are excluded from the join. Their members share
    that segment, so they are re-indexed on the remaining bits until the bucket is small or too few bits remain.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"max_distance must be between 0 and {BITS // 2 - 1}")
    n_segments = max_distance // 2 + 1
    width = BITS
    pairs = None
    members = fingerprints.select(
        "node", F.col("node").alias("rest"), F.lit(0).alias("bucket")
    )
    while True:
        signatures = _build_signatures(members, width, n_segments)
        width -= width // n_segments
        bucket_sizes = signatures.filter("intact").groupBy("bucket").count()
        oversized_buckets = materialize(
            bucket_sizes.filter(
                (F.col("count") > bucket_limit) & F.lit(width >= 4 * n_segments)
            ),
            "crowded",
        )
        new_pairs = _verify_candidate_pairs(signatures, oversized_buckets, max_distance)
        pairs = new_pairs if pairs is None else pairs.unionByName(new_pairs)
        if oversized_buckets.isEmpty():
            return pairs
        members = materialize(
            signatures.join(oversized_buckets, "bucket", "left_semi"), "members"
        )


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        *identity(),
        text_or_empty().cast("binary").alias("data"),
    )
    schema = "doc_id long, key long, variant long, fingerprint long"
    fingerprints = materialize(
        map_batches(texts, _fingerprints, schema, shingle_words=shingle_words),
        "fingerprints",
    )
    fingerprints = fingerprints.withColumn("node", F.col("fingerprint"))
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id")),
        "distinct-fingerprints",
    )
    return fingerprints.join(
        connected_components(nodes, find_similar_pairs(nodes, max_distance)), "node"
    )


def _fingerprints(batches: Batches, shingle_words: int) -> Columns:
    for batch in batches:
        yield *batch.columns[:-1], [
            compute_fingerprint(text.as_py(), shingle_words) for text in batch["data"]
        ]


def _build_signatures(members: DataFrame, width: int, n_segments: int) -> DataFrame:
    """Return ``(node, rest, bucket, intact)`` for each segment of the ``width`` bits in ``rest`` and its variants."""
    remaining_bits = F.col("rest")
    segment_structs = []
    for low, high in pairwise(width * i // n_segments for i in range(n_segments + 1)):
        other_bits = F.shiftleft(
            _extract_bits(remaining_bits, high, width), low
        ).bitwiseOR(_extract_bits(remaining_bits, 0, low))
        segment_structs.append(
            F.struct(
                F.lit(low).alias("place"),
                _extract_bits(remaining_bits, low, high).alias("segment"),
                other_bits.alias("rest"),
            )
        )
    wildcards = F.array(
        F.lit(0),
        *(
            F.shiftleft(F.lit(1).cast("long"), bit)
            for bit in range(-(-width // n_segments))
        ),
    )
    segment = F.col("segment")
    wildcard = F.col("wildcard")
    return (
        members.select("node", "bucket", F.inline(F.array(*segment_structs)))
        .withColumn("wildcard", F.explode(wildcards))
        .filter(segment.bitwiseAND(wildcard) == wildcard)
        .select(
            "node",
            "rest",
            F.xxhash64("bucket", "place", segment.bitwiseXOR(wildcard)).alias("bucket"),
            (wildcard == 0).alias("intact"),
        )
    )


def _extract_bits(value: Column, low: int, high: int) -> Column:
    if low == high:
        return F.lit(0).cast("long")
    return F.shiftrightunsigned(F.shiftleft(value, BITS - high), BITS - high + low)


def _verify_candidate_pairs(
    signatures: DataFrame, oversized_buckets: DataFrame, max_distance: int
) -> DataFrame:
    index = signatures.filter("intact").join(oversized_buckets, "bucket", "left_anti")
    node, other = F.col("node"), F.col("other")
    return (
        signatures.join(index.select("bucket", node.alias("other")), "bucket")
        .filter(
            (~F.col("intact") | (node < other))
            & (F.bit_count(node.bitwiseXOR(other)) <= max_distance)
        )
        .select("node", "other")
    )
