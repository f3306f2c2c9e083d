"""Tokenize documents into token ids using a Hugging Face ``tokenizers`` vocabulary file."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from millrace.llm.tasks import (
    Batches,
    binary_array,
    get_bytes_and_offsets,
    rebatch_by_bytes,
)

# Token ids are always serialized as little-endian unsigned 32-bit integers.
TOKEN = np.dtype("<u4")

_SLICE_BYTES = 4 << 20
_MEMO_BYTES = 80 << 20
_WORDS_PER_CALL = 128
# Delimits words encoded in a single call. It cannot occur inside a word, since words split at a period after a letter.
_SEPARATOR = "\0a.\0"
_PROBE_TEXT = "It's 12 345 o'clock , 'twas  said:\n\n ΟΔΟΣ e\u0301 \u0301 a\u00a0 b\t c ... ; 日本 語 😀 end. x,y z.'s "


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def broadcast_encoder(spark: SparkSession, vocabulary: str, end_id: int) -> Broadcast:
    """Broadcast an ``Encoder``. It embeds the whole vocabulary file, so executors need no access to that file."""
    return spark.sparkContext.broadcast(
        Encoder(Path(vocabulary).read_text(encoding="utf-8"), end_id)
    )


def encode_batches(batches: Batches, encoder: Broadcast) -> Batches:
    """Tokenize ``(doc_id, text)`` batches into ``(doc_id, ids)`` batches."""
    for batch in rebatch_by_bytes(batches, "text", _SLICE_BYTES):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": encoder.value.encode(batch["text"])}
        )
        # The word cache is copied as it grows, and Arrow would otherwise retain the memory of every earlier copy.
        pa.default_memory_pool().release_unused()


class Encoder:
    """Encodes each text as token ids followed by ``end_id``, without adding other special tokens.

    Many tokenizers pre-tokenize at every space, comma and period that follows a word. For those, each
    distinct word is encoded once and cached, which is several times faster on natural text. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._arguments = tokenizer_json, end_id
        self._end_id = end_id
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = self._known_ids = pa.array([], pa.large_binary())
        self._by_words = _splits_between_words(self._tokenizer)
        if self._by_words:
            self._tokenizer.add_special_tokens([_SEPARATOR])

    def __reduce__(self) -> tuple:
        return Encoder, self._arguments

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as a binary value. Texts must not be null."""
        id_bytes, offsets = (
            self._encode_words(texts) if self._by_words else self._encode_whole(texts)
        )
        offsets = offsets // TOKEN.itemsize
        terminated_ids = np.insert(id_bytes.view(TOKEN), offsets[1:], self._end_id)
        return binary_array(terminated_ids, offsets + np.arange(len(offsets)))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return get_bytes_and_offsets(
            pa.array(
                [self._ids(text.as_py()).tobytes() for text in texts], pa.large_binary()
            )
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_bytes, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = _find_word_boundaries(text_bytes, text_offsets)
        words = binary_array(text_bytes, word_offsets).dictionary_encode()
        id_bytes, id_offsets = get_bytes_and_offsets(
            self._look_up(words.dictionary).take(words.indices)
        )
        return id_bytes, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        match_indices = (
            pc.index_in(self._known_words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(match_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[match_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(match_indices) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_each(new_words)]
        )
        ids = self._known_ids.take(cache_indices)
        if self._known_ids.nbytes + self._known_words.nbytes > _MEMO_BYTES:
            # Evict the newer half of the cache, since frequent words tend to appear early.
            older_half = slice(len(self._known_words) // 2)
            self._known_words, self._known_ids = (
                self._known_words[older_half],
                self._known_ids[older_half],
            )
        return ids

    def _encode_each(self, words: pa.Array) -> pa.Array:
        id_chunks = [np.zeros(0, TOKEN)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_batch = words.slice(start, _WORDS_PER_CALL).to_numpy(
                zero_copy_only=False
            )
            id_chunks.append(
                self._ids(_SEPARATOR.encode().join([*word_batch, b""]).decode())
            )
        ids = np.concatenate(id_chunks)
        word_ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return binary_array(
            np.delete(ids, word_ends),
            np.concatenate([[0], word_ends - np.arange(len(word_ends))]),
        )

    def _ids(self, text: str) -> np.ndarray:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN,
        )


def _splits_between_words(tokenizer: Tokenizer) -> bool:
    """Check whether a probe text normalizes and pre-tokenizes the same way whole as it does word by word."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def split_words(text: str) -> list[str]:
        data, offsets = get_bytes_and_offsets(pa.array([text]))
        return [
            word.decode()
            for word in binary_array(
                data, _find_word_boundaries(data, offsets)
            ).to_pylist()
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        token.rstrip or len(split_words(token.content)) > 1 for token in added_tokens
    ):
        return False
    return pre_tokenize(_PROBE_TEXT) == [
        piece for word in split_words(_PROBE_TEXT) for piece in pre_tokenize(word)
    ]


def _find_word_boundaries(
    text_bytes: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    """Return offsets of text boundaries, spaces after definite non-whitespace, and commas or periods after ASCII letters."""
    is_boundary = np.zeros(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = (text_bytes[1:] == 0x20) & (text_bytes[:-1] > 0x20)
    # Every non-ASCII whitespace character has a UTF-8 lead byte of C2, E1, E2 or E3.
    is_boundary[2:-1] &= text_bytes[:-2] != 0xC2
    is_boundary[3:-1] &= (text_bytes[:-3] < 0xE1) | (text_bytes[:-3] > 0xE3)
    lowercase = text_bytes[:-1] | 0x20
    is_punctuation = (text_bytes[1:] == ord(",")) | (text_bytes[1:] == ord("."))
    is_boundary[1:-1] |= (
        is_punctuation & (lowercase >= ord("a")) & (lowercase <= ord("z"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
