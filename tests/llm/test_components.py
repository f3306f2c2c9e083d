import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm import components
from millrace.llm.tasks import rebatch_by_bytes, rebatch_by_key
from millrace.session import with_settings
from tests.llm.corpus import to_multiset, find_component_min_ids

EDGES = st.lists(
    st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=60
)


@given(EDGES)
def test_star_edges_map_each_node_to_component_minimum(edges):
    leaves, centers = components.build_star_edges(*np.array(edges).T)
    expected = find_component_min_ids(list(range(31)), edges)
    assert dict(zip(leaves, centers, strict=True)) == {
        n: root for n, root in enumerate(expected) if n != root
    }


def test_contraction_preserves_connectivity_when_edges_exceed_memory_limit(monkeypatch):
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 8)
    edges = np.random.default_rng(0).integers(0, 200, (2, 150))
    batches = pa.table(list(edges), names=["node", "other"]).to_batches(5)
    contracted = np.hstack([np.stack(chunk) for chunk in components._unite(batches)])
    assert find_component_min_ids(
        list(range(200)), contracted.T
    ) == find_component_min_ids(list(range(200)), edges.T)


def test_connected_components_resolves_long_chain_and_large_star_across_partitions(
    spark,
):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((900, leaf) for leaf in range(400, 900)),
    ]
    first_ids = [5000 - node for node in range(1000)]
    nodes_df = spark.createDataFrame(
        list(enumerate(first_ids)), "node long, first_id long"
    )
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        edges_df = spark.createDataFrame(edges, "node long, other long").repartition(8)
        actual = to_multiset(components.connected_components(nodes_df, edges_df))
    assert actual == to_multiset(enumerate(find_component_min_ids(first_ids, edges)))


@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_by_key_preserves_rows_and_never_splits_a_key(
    keys, input_batch_size, target_batch_size
):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        input_batch_size
    )
    groups = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_batch_size)
    ]
    assert sum(groups, []) == sorted(keys)
    assert sum(len(set(group)) for group in groups) == len(set(keys))


@given(st.lists(st.text(max_size=20)))
def test_rebatch_by_bytes_preserves_rows_and_exceeds_limit_by_at_most_one_row(texts):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [
        chunk["text"].to_pylist() for chunk in rebatch_by_bytes([batch], "text", 16)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1]).encode()) < 16 for chunk in chunks)
