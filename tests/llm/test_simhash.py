import random
import re
from itertools import combinations

import pytest
import xxhash

from millrace.llm import plans, simhash
from tests.llm.corpus import (
    assert_extra_columns_survive,
    to_multiset,
    frame,
    make_edge_case_documents,
    find_component_min_ids,
    stored,
)


def naive_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = [
        "1" if 2 * column.count("1") > len(hashes) else "0"
        for column in zip(*hashes, strict=True)
    ]
    return int("".join(majority_bits) or "0", 2)


def naive_components(docs):
    ids = [doc_id for doc_id, _ in docs]
    fingerprints = [naive_fingerprint(text) for _, text in docs]
    edges = [
        (a, b)
        for a, b in combinations(range(len(docs)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return list(zip(ids, fingerprints, find_component_min_ids(ids, edges), strict=True))


def test_report_matches_naive_pairwise_comparison(spark, data_dir):
    expected = naive_components(stored(data_dir, "documents", "doc_id", "text"))
    assert any(doc_id != component for doc_id, _, component in expected)
    assert to_multiset(plans.simhash_components(spark, data_dir)) == to_multiset(
        (doc_id, f"{bits:016x}", component) for doc_id, bits, component in expected
    )


def test_edge_case_documents(spark):
    rows = simhash.find_near_duplicates(
        frame(spark, make_edge_case_documents())
    ).collect()
    unsigned_rows = [
        (doc_id, bits % (1 << 64), component) for doc_id, bits, component in rows
    ]
    assert to_multiset(unsigned_rows) == to_multiset(
        naive_components(make_edge_case_documents())
    )


def test_keeps_one_row_per_component(spark):
    docs = make_edge_case_documents()
    deduplicated_df = simhash.drop_near_duplicates(frame(spark, docs))
    expected = {
        doc
        for doc, (doc_id, _, component) in zip(
            docs, naive_components(docs), strict=True
        )
        if doc_id == component
    }
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(expected)
    assert_extra_columns_survive(deduplicated_df)


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 64), (1, 64), (2, 1000), (2, 3), (3, 8), (5, 60)]
)
def test_finds_all_pairs_in_oversized_buckets(spark, distance, bucket_limit):
    rng = random.Random(distance)
    center = rng.getrandbits(64)
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(300)
    }
    signed = sorted(value - (value >> 63 << 64) for value in fingerprints)
    expected = {
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % (1 << 64)).bit_count() <= distance
    }
    pairs_df = simhash.find_similar_pairs(
        spark.createDataFrame(zip(signed), "node long").coalesce(2),
        distance,
        bucket_limit,
    )
    assert {tuple(sorted(pair)) for pair in pairs_df.distinct().collect()} == expected


def test_empty_input(spark):
    assert simhash.find_near_duplicates(frame(spark, [])).collect() == []
