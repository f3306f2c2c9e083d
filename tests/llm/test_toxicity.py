import random
import zlib

import numpy as np
import pytest

from millrace.llm import plans, subwords, toxicity
from tests.llm.corpus import (
    assert_extra_columns_survive,
    frame,
    make_edge_case_documents,
    generate_text,
    stored,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults used only in tests.
INSULTS = ["blorthead", "snivelgrub", "muckwhistle"]


def generate_toxic_text(seed, insults=INSULTS):
    return f"{generate_text(40, seed)} {' '.join(random.Random(seed).choices(insults, k=2))} {generate_text(20, seed + 1)}"


DOCS = [
    (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(60, n))
    for n in range(300)
]
TRUE_LABELS = [(n, int(n % 5 == 0)) for n in range(300)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(0, 1), (None, 1), (1, None), (2, 7), (999, 1), (500, 0)]
    return toxicity.train(
        frame(spark, [*DOCS, DOCS[0], (500, None)]),
        frame(spark, TRUE_LABELS + edge_case_labels, LABELS_SCHEMA),
    )


def score_texts(spark, model, texts):
    return [
        row.toxicity
        for row in toxicity.score(frame(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    ]


def test_report_is_accurate_on_held_out_set(spark, data_dir):
    rows = plans.toxicity_scores(spark, data_dir).collect()
    assert sorted((row.doc_id,) for row in rows) == sorted(
        stored(data_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    labels = dict(stored(data_dir, "labels", "doc_id", "toxic"))
    predictions_by_label = [
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) <= 0.03
        and np.mean(predictions_by_label[1]) >= 0.75
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def train_model(name, labels):
        spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
            str(tmp_path / name / "labels.parquet")
        )
        return plans.train_toxicity_model(frame(spark, DOCS), str(tmp_path / name))

    flipped_labels = [
        (n, toxic ^ (zlib.crc32(str(n).encode()) % 3 == 1)) for n, toxic in TRUE_LABELS
    ]
    assert np.array_equal(
        train_model("true", TRUE_LABELS).margins(),
        train_model("flipped", flipped_labels).margins(),
    )


def test_detects_unseen_misspellings(spark, model):
    misspellings = ["Blorthhead!", "snivelgrubz", "muckwistle"]
    assert (
        min(
            score_texts(
                spark,
                model,
                [generate_toxic_text(n, misspellings) for n in range(1000, 1020)],
            )
        )
        >= 0.7
    )
    assert (
        max(
            score_texts(spark, model, [generate_text(60, n) for n in range(1000, 1020)])
        )
        < 0.3
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    assert (
        score_texts(spark, model, [generate_text(50_000, 1) + " blorthead" * 2000])[0]
        >= 0.7
    )


def test_edge_case_documents(spark, model):
    scored_df = toxicity.score(frame(spark, make_edge_case_documents()), model)
    rows = scored_df.collect()
    assert len(rows) == len(make_edge_case_documents()) and all(
        0 <= row.toxicity < 0.7 for row in rows
    )
    assert len({row.toxicity for row in rows if row.doc_id in (0, 1, 2)}) == 1
    assert_extra_columns_survive(scored_df)


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        subwords, "fit", lambda texts, labels, _: (texts.to_pylist(), labels.tolist())
    )
    docs_df = frame(spark, DOCS)
    labels_df = frame(spark, TRUE_LABELS, LABELS_SCHEMA)
    assert toxicity.train(docs_df, labels_df, rows_per_class=7)[1] == [0] * 7 + [1] * 7
    texts, _ = toxicity.train(docs_df, labels_df, bytes_per_class=2000)
    assert 3000 < len("".join(texts).encode()) <= 4000 and set(texts) <= {
        text for _, text in DOCS
    }


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, labels):
    constant_model = toxicity.train(
        frame(spark, DOCS), frame(spark, labels, LABELS_SCHEMA)
    )
    (constant_score,) = set(
        score_texts(
            spark, constant_model, [generate_toxic_text(1), generate_text(9, 1), None]
        )
    )
    assert constant_score <= 0.5
    assert toxicity.score(frame(spark, []), constant_model).collect() == []
