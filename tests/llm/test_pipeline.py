import zlib
from collections import Counter

import pytest

import corpus_pipeline
from millrace.llm import plans
from millrace.llm.staging import materialize
from tests.llm.corpus import to_multiset, frame, make_edge_case_documents, generate_text
from tests.llm.test_mixing import naive_targets, size
from tests.llm.test_packing import count_gapless_sequences, naive_pieces
from tests.llm.test_toxicity import DOCS, TRUE_LABELS, generate_toxic_text

PASSAGE = generate_text(60, 5000)
INJECTED_DOCS = {
    1000: generate_toxic_text(5001),
    1001: DOCS[21][1],
    1002: DOCS[22][1].replace("W", "w").replace(" ", "  "),
    1003: f"{generate_text(90, 5002)}|{PASSAGE}",
    1004: f"{PASSAGE}/{generate_text(90, 5003)}",
}


def write_corpus(spark, output_dir, docs):
    rows = [
        (doc_id, text, None, [None, "a", "b"][n % 3], len(text or ""))
        for n, (doc_id, text) in enumerate(docs)
    ]
    frame(spark, rows, plans.SCHEMAS["documents"]).write.parquet(
        str(output_dir / "documents.parquet")
    )
    spark.createDataFrame(TRUE_LABELS, "doc_id long, toxic int").write.parquet(
        str(output_dir / "labels.parquet")
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    edge_case_docs = [
        (doc_id and doc_id % 1000 + 2000, text)
        for doc_id, text in make_edge_case_documents()[1:]
    ]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*DOCS[20:], *INJECTED_DOCS.items(), *edge_case_docs],
    )


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        stage_outputs.append(docs_df.collect())
    return stage_outputs


def test_filters_remove_injected_content_and_preserve_clean_documents(outputs):
    non_toxic, deduplicated, trimmed = (
        {row.doc_id: row.text for row in rows} for rows in outputs[:3]
    )
    clean = {doc_id: text for doc_id, text in DOCS[20:] if doc_id % 5}
    assert {doc_id for doc_id in non_toxic if doc_id and doc_id < 2000} == {
        *clean,
        1001,
        1002,
        1003,
        1004,
    }
    assert deduplicated.keys() & INJECTED_DOCS.keys() == {1003, 1004}
    assert [trimmed[doc_id] for doc_id in (1003, 1004)] == [
        INJECTED_DOCS[doc_id].replace(PASSAGE, "") for doc_id in (1003, 1004)
    ]
    assert clean.items() <= trimmed.items()


def test_stages_preserve_document_columns_and_keep_n_chars_accurate(outputs):
    for rows in outputs[:-1]:
        assert list(rows[0].asDict()) == ["doc_id", "text", "lang", "source", "n_chars"]
        assert all(row.n_chars == len(row.text) for row in rows if row.text)


def test_mix_meets_targets_for_filtered_documents_and_is_fully_packed(outputs):
    *_, filtered, mixed, packed = outputs
    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += size(row.text)
    _, targets = naive_targets([(row.doc_id, row.text, row.source) for row in filtered])
    assert all(
        abs(word_counts[source] - target) <= 0.5 for source, target in targets.items()
    )
    chunks = naive_pieces([row[:2] for row in mixed], 1024)
    assert to_multiset(row[:6] for row in packed) == to_multiset(
        (*span, zlib.crc32(ids), ids) for *span, ids in chunks
    )
    count_gapless_sequences(packed, 1024)


def test_run_matches_applying_stages_in_order(spark, corpus_dir, outputs):
    assert to_multiset(corpus_pipeline.run(spark, corpus_dir)) == to_multiset(
        outputs[-1]
    )


@pytest.mark.parametrize(
    ("stage", "rows_per_id"),
    [
        (corpus_pipeline.drop_toxic, {None: 1, 1: 1, 2: 1, 3: 2, 4: 2, 5: 1}),
        (corpus_pipeline.drop_near_duplicates, {None: 1, 1: 1, 3: 1, 4: 1, 5: 1}),
        (corpus_pipeline.cut_repeats, {None: 1, 1: 1, 2: 1, 3: 2, 5: 1}),
        (corpus_pipeline.mix_sources, {None: 2, 3: 4, 4: 4, 5: 2}),
        (corpus_pipeline.pack_sequences, {None: 1, 1: 1, 2: 1, 3: 2, 4: 2, 5: 1}),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, corpus_dir, stage, rows_per_id
):
    docs = [
        (None, "no id"),
        (1, None),
        (2, ""),
        *[(3, "twice"), (4, PASSAGE)] * 2,
        (5, generate_text(30_000, 1)),
    ]
    rows = [
        (doc_id, text, None, "long" if doc_id == 5 else None, None)
        for doc_id, text in docs
    ]
    result = stage(
        spark, frame(spark, rows, plans.SCHEMAS["documents"]), corpus_dir
    ).collect()
    assert (
        Counter(row.doc_id for row in result if not row.asDict().get("piece"))
        == rows_per_id
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
