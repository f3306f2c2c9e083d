import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer, models

from millrace.llm import plans, tokenizing
from millrace.llm.seekable import CorruptFile, FrameReader, FrameWriter
from millrace.llm.token_store import to_arrow_uri, write_tokens
from millrace.llm.tokenizing import TOKEN, Encoder, vocabulary_path
from tests.llm.corpus import (
    to_multiset,
    frame,
    make_edge_case_documents,
    generate_text,
    stored,
)

FRAGMENTS = [
    *"   \n\t\0\xa0\x85\x1c\u2003\u3000\u0301'aZΣ7.,",
    "'s",
    "\0a.\0",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)


def encode_with_reference(vocabulary, texts):
    """Encode each full text with the ``tokenizers`` library and return its token IDs, plus the EOS ID, as bytes."""
    tokenizer = (
        vocabulary
        if isinstance(vocabulary, Tokenizer)
        else Tokenizer.from_file(vocabulary_path(vocabulary))
    )
    return [
        np.array(
            [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], TOKEN
        ).tobytes()
        for t in texts
    ]


@pytest.fixture(
    scope="module", params=[plans.PACKING_VOCABULARY, plans.STORE_VOCABULARY]
)
def tokenizers(request):
    tokenizer = Tokenizer.from_file(vocabulary_path(request.param))
    return tokenizer, Encoder(tokenizer.to_str(), 2)


@pytest.fixture
def write(spark, tmp_path):
    store_dir = str(tmp_path / "token store")
    vocabulary = vocabulary_path(plans.STORE_VOCABULARY)
    return lambda docs, **options: write_tokens(
        frame(spark, docs), store_dir, vocabulary, 2, **options
    )


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_cached_word_encoding_matches_full_text_encoding(tokenizers, texts):
    tokenizer, encoder = tokenizers
    assert encoder._by_words
    assert encoder.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        tokenizer, texts
    )


def test_word_cache_resets_when_full(tokenizers, monkeypatch):
    tokenizer, encoder = tokenizers
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 5000)
    for text in (generate_text(100, seed) for seed in range(6)):
        assert encoder.encode(pa.array([text])).to_pylist() == encode_with_reference(
            tokenizer, [text]
        )
    assert len(encoder._known_words) <= 200


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(
        models.BPE(
            {"q": 0, " ": 1, "z": 3, "q ": 4, "q z": 5}, [("q", " "), ("q ", "z")]
        )
    )
    assert Encoder(tokenizer.to_str(), 2).encode(
        pa.array(["q z q"])
    ).to_pylist() == encode_with_reference(tokenizer, ["q z q"])


def test_report_matches_reference_tokenizer(spark, data_dir):
    doc_ids, texts = zip(
        *sorted(stored(data_dir, "documents", "doc_id", "text")), strict=True
    )
    encoded_texts = encode_with_reference(plans.STORE_VOCABULARY, texts)
    token_counts = [len(content) // 4 for content in encoded_texts]
    expected = zip(
        doc_ids,
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, encoded_texts),
        strict=False,
    )
    assert to_multiset(plans.stored_tokens(spark, data_dir)) == to_multiset(expected)


def test_edge_case_documents_round_trip_in_order_through_standard_zstd_files(write):
    doc_ids, texts = zip(*make_edge_case_documents(), strict=True)
    store = write(make_edge_case_documents(), file_tokens=1000)
    rows = store.read().orderBy("start").collect()
    expected = zip(
        doc_ids, encode_with_reference(plans.STORE_VOCABULARY, texts), strict=True
    )
    assert to_multiset((row.doc_id, bytes(row.ids)) for row in rows) == to_multiset(
        expected
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(d for d in doc_ids if d is not None),
    ]
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    files = sorted(Path(store.folder, "frames").iterdir())
    compressed = b"".join(file.read_bytes() for file in files)
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .readall()
    )
    assert len(files) > 3 and decompressed == b"".join(row.ids for row in rows)


def test_fetch_reads_only_requested_frames(spark, write):
    store = write([(n, generate_text(50, n)) for n in range(20)])
    expected = to_multiset(store.read().filter("doc_id IN (3, 19)"))
    (file,) = Path(store.folder, "frames").iterdir()
    # Simulate corruption: a flipped bit in the first document and a partial file left by a lost executor.
    content = bytearray(file.read_bytes())
    content[40] ^= 1
    file.write_bytes(content)
    file.with_name("00000000-000000-lost.zst").write_bytes(content[:100])
    assert (
        to_multiset(
            store.fetch(
                spark.createDataFrame(
                    [(19,), (3,), (3,), (77,), (None,)], "doc_id long"
                )
            )
        )
        == expected
    )
    with pytest.raises(PythonException, match="CorruptFile"):
        store.read().collect()


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(write):
    assert write([]).read().collect() == []
    with pytest.raises(AnalysisException):
        write([(1, "more")])


@pytest.mark.parametrize(
    ("hadoop", "arrow"),
    [
        ("s3a://bucket/token store", "s3://bucket/token%20store"),
        ("hdfs://names:8020/100%/s3a:", "hdfs://names:8020/100%25/s3a:"),
        ("file:/tokens#1", "file:/tokens%231"),
    ],
)
def test_converts_hadoop_paths_to_arrow_uris(hadoop, arrow):
    assert to_arrow_uri(hadoop) == arrow


def test_rejects_corrupted_and_truncated_files():
    stream = io.BytesIO()
    writer = FrameWriter(stream, level=1)
    writer.add(b"too short to compress")
    writer.finish(b"label")
    content = stream.getvalue()
    reader = FrameReader(io.BytesIO(content))
    assert (reader.frame(0), reader.labels()) == (b"too short to compress", b"label")
    # Simulate corruption and truncation.
    with pytest.raises(CorruptFile, match="checksum"):
        FrameReader(io.BytesIO(content.replace(b"short", b"shirt"))).frame(0)
    for truncated in (content[:-1], content[-12:], b""):
        with pytest.raises(CorruptFile):
            FrameReader(io.BytesIO(truncated))
