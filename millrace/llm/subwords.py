"""A text classifier over bags of character n-grams, based on Joulin et al. (2017) and Bojanowski et al. (2017)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.tasks import (
    get_bytes_and_offsets,
    run_starts,
    rebatch_by_bytes,
    concat_ranges,
)

BUCKET_BITS = 21
NGRAM_LENGTHS = range(3, 7)

_PUNCTUATION = ".,;:!?\"'()[]{}"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLICE_BYTES = 1 << 18
# Cap n-gram counts per text, since repeating a word more than three times adds little evidence.
_MAX_COUNT_PER_TEXT = 3


@dataclass(frozen=True)
class Bags:
    """Bags of n-grams for a batch of texts, stored as two mappings: text to words, and distinct word to n-grams.

    Words are lowercased, stripped of punctuation and wrapped in ``<`` and ``>`` to mark word boundaries.
    """

    n_texts: int
    n_words: int
    token_text: np.ndarray
    token_word: np.ndarray
    gram_word: np.ndarray
    gram_bucket: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        """Build n-gram bags from ``texts``, which must be non-null and valid UTF-8."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        marked_words = pc.binary_join_element_wise(
            "<", pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _PUNCTUATION), ">", ""
        )
        code_points = np.frombuffer(
            get_bytes_and_offsets(marked_words)[0]
            .tobytes()
            .decode()
            .encode("utf-32-le"),
            "<u4",
        )
        word_ids = np.repeat(
            np.arange(len(marked_words), dtype=np.int32), pc.utf8_length(marked_words)
        )

        hashes = code_points * _HASH_MULTIPLIER
        ngram_word_ids = []
        buckets = []
        for length in range(2, NGRAM_LENGTHS.stop):
            hashes = (
                (hashes ^ hashes >> 32)[:-1] + code_points[length - 1 :]
            ) * _HASH_MULTIPLIER
            if length in NGRAM_LENGTHS:
                valid_starts = np.flatnonzero(
                    word_ids[: len(hashes)] == word_ids[length - 1 :]
                )
                ngram_word_ids.append(word_ids[valid_starts])
                buckets.append(
                    (hashes[valid_starts] >> 64 - BUCKET_BITS).astype(np.int32)
                )
        token_text = pc.list_parent_indices(tokens).to_numpy()
        token_word = encoded.indices.to_numpy()
        return cls(
            len(texts),
            len(marked_words),
            token_text,
            token_word,
            np.concatenate(ngram_word_ids),
            np.concatenate(buckets),
        )

    def sums(self, bucket_weights: np.ndarray | None = None) -> np.ndarray:
        """Sum ``bucket_weights`` over each text's n-grams, or count the n-grams if no weights are given."""
        weights = None if bucket_weights is None else bucket_weights[self.gram_bucket]
        word_sums = np.bincount(self.gram_word, weights, self.n_words)
        return np.bincount(self.token_text, word_sums[self.token_word], self.n_texts)

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nonzero n-gram counts as ``(text index, bucket, count)`` arrays."""
        ngrams_per_word = np.bincount(self.gram_word, minlength=self.n_words)
        buckets_by_word = self.gram_bucket[self.gram_word.argsort(kind="stable")]
        buckets = buckets_by_word[
            concat_ranges(
                (ngrams_per_word.cumsum() - ngrams_per_word)[self.token_word],
                ngrams_per_word[self.token_word],
            )
        ]
        keys = np.sort(
            np.repeat(self.token_text, ngrams_per_word[self.token_word]) << BUCKET_BITS
            | buckets
        )
        starts = run_starts(keys)
        return (
            keys[starts] >> BUCKET_BITS,
            keys[starts] % (1 << BUCKET_BITS),
            np.diff(starts, append=len(keys)),
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a ``SubwordModel`` with full-batch Adam on class-balanced cross-entropy loss.

    Only the top ``vocabulary`` n-grams for class 1 get an embedding. Each must be over ``min_lift`` times as
    frequent in class 1 as in class 0, with a G statistic of at least ``min_evidence``. Other n-grams have zero
    vectors and only add to the denominator of the mean, which prevents overfitting to rare words.
    """

    dimensions: int = 16
    vocabulary: int = 1000
    min_lift: float = 15.0
    min_evidence: float = 18.0
    steps: int = 300
    learning_rate: float = 0.1
    decay: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """Binary classifier that averages a text's n-gram embeddings, then applies a linear layer and softmax."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def margins(self) -> np.ndarray:
        """Return each bucket's log-odds contribution. Both layers are linear, so this can be precomputed."""
        bucket_margins = np.zeros(1 << BUCKET_BITS, np.float32)
        bucket_margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return bucket_margins

    def probabilities(self, texts: pa.Array, margins: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each text. Texts without n-grams are scored on the bias alone."""
        bags = Bags.of(texts)
        log_odds = (
            bags.sums(margins) / np.maximum(bags.sums(), 1)
            + self.bias[1]
            - self.bias[0]
        )
        return (1 + np.tanh(log_odds / 2)) / 2


def fit(texts: pa.Array, labels: np.ndarray, config: TrainingConfig) -> SubwordModel:
    """Jointly train the embeddings and softmax layer. Fall back to the smoothed prior if a class is missing."""
    class_counts = np.bincount(labels, minlength=2)
    buckets = (
        _select_vocabulary(texts, labels, config)
        if class_counts.all()
        else np.zeros(0, np.int64)
    )
    rng = np.random.default_rng(config.seed)
    model = SubwordModel(
        buckets,
        np.zeros((len(buckets), config.dimensions)),
        rng.normal(size=(config.dimensions, 2)),
        np.zeros(2) if len(buckets) else np.log(class_counts + 1.0),
    )
    if not len(buckets):
        return model

    text_indices, vocab_indices, frequencies = map(
        np.concatenate, zip(*_ngram_frequencies(texts, buckets), strict=True)
    )
    sample_weights = (1 / (2 * class_counts))[labels, None]
    params = model.embeddings, model.weights, model.bias
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        # Compute (bags @ embeddings) @ weights right to left, which is cheaper. The gradients are reordered likewise.
        ngram_logits = model.embeddings @ model.weights
        logits = (
            _sparse_product(
                text_indices, vocab_indices, frequencies, ngram_logits, len(labels)
            )
            + model.bias
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(2)[labels]
        ) * sample_weights
        ngram_errors = _sparse_product(
            vocab_indices, text_indices, frequencies, errors, len(buckets)
        )
        gradients = (
            ngram_errors @ model.weights.T,
            model.embeddings.T @ ngram_errors,
            errors.sum(axis=0),
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
            )
            param -= config.learning_rate * (direction + config.decay * param)
    return model


def _select_vocabulary(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    counts_by_class = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for offset, bags in _iter_ngram_bags(texts):
        text_indices, buckets, counts = bags.counts()
        capped_counts = np.minimum(counts, _MAX_COUNT_PER_TEXT).astype(np.int32)
        np.add.at(
            counts_by_class.reshape(-1),
            labels[offset + text_indices] << BUCKET_BITS | buckets,
            capped_counts,
        )
    totals = np.maximum(counts_by_class.sum(axis=1, keepdims=True), 1)
    in_multiple_texts = counts_by_class[1] > _MAX_COUNT_PER_TEXT
    candidates = np.flatnonzero(
        in_multiple_texts
        & (
            counts_by_class[1] / totals[1]
            > config.min_lift * counts_by_class[0] / totals[0]
        )
    )
    observed = counts_by_class[:, candidates]
    expected = observed.sum(axis=0) * totals / totals.sum()
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    top_indices = np.argsort(-g_statistic, kind="stable")[: config.vocabulary]
    return np.sort(
        candidates[top_indices[g_statistic[top_indices] >= config.min_evidence]]
    )


def _ngram_frequencies(
    texts: pa.Array, vocab_buckets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(text index, index in vocab_buckets, relative frequency in the text)`` arrays for each batch."""
    bucket_to_index = np.full(1 << BUCKET_BITS, -1, np.int32)
    bucket_to_index[vocab_buckets] = np.arange(len(vocab_buckets))
    for offset, bags in _iter_ngram_bags(texts):
        text_indices, buckets, counts = bags.counts()
        in_vocab = bucket_to_index[buckets] >= 0
        yield offset + text_indices[in_vocab], bucket_to_index[
            buckets[in_vocab]
        ], counts[in_vocab] / bags.sums()[text_indices[in_vocab]]


def _iter_ngram_bags(texts: pa.Array) -> Iterator[tuple[int, Bags]]:
    offset = 0
    for batch in rebatch_by_bytes(
        [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
    ):
        yield offset, Bags.of(batch["text"])
        offset += len(batch)


def _sparse_product(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    size: int,
) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(rows, values * dense_column[columns], size)
            for dense_column in dense.T
        ]
    )
