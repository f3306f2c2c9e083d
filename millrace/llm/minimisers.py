"""Group identical windows across a corpus without shuffling every window.

A window's *minimiser* is the smallest hash among its short substrings, so identical windows share a
minimiser. Consecutive windows with the same minimiser form a *piece* (a super-k-mer), which is shuffled to
that minimiser's bucket as one packed string. Hashes are only used for partitioning; a ``WindowScheme``
compares the actual windows within each bucket.

Three optimisations reduce shuffle size and skew without affecting the results:

* Pieces whose minimiser occurs only once cannot contain a duplicate window and are filtered out early.
* Identical pieces are deduplicated before the shuffle, so a million copies of a text add one row to a bucket.
* Pieces with a skewed minimiser, such as a boilerplate phrase in many different contexts, are split again
  using a longer minimiser. The longest is the window itself, whose bucket holds one distinct piece.
"""

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.documents import DOCUMENT_KEY_COLUMNS
from millrace.llm.staging import Stage, passing_tables, materialize
from millrace.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    run_starts,
    rebatch_by_bytes,
    rebatch_by_key,
)

_BLOCK_WINDOWS = 1 << 16
_SLICE_BYTES = 1 << 20
_PIECES_PER_BATCH = 512
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64((1 << 24) - 1)

_PIECE_LOCATIONS_SCHEMA = (
    "key long, variant long, start int, windows int, minimiser long, hits int"
)
_OCCURRENCES_SCHEMA = (
    "key long, variant long, tally long, start int, windows int, minimiser long,"
    " piece_key long, piece_variant long, data binary"
)
_RANGES_SCHEMA = "key long, variant long, start int, stop int, tally long"


@dataclass(frozen=True)
class WindowScheme(ABC):
    """Defines the units of a window and how tallies are aggregated across its occurrences.

    A window has ``span`` units. A minimiser with more than ``bucket_limit`` distinct pieces is treated as skewed.
    """

    span: int
    bucket_limit: int = 256

    def __post_init__(self) -> None:
        if not 1 <= self.span <= _BLOCK_WINDOWS:
            raise ValueError(
                f"a window must be between 1 and {_BLOCK_WINDOWS} units long"
            )

    @abstractmethod
    def split(self, data: bytes) -> Sequence:
        """Split a text or piece into units."""

    @abstractmethod
    def codes(self, units: Sequence) -> np.ndarray:
        """Encode each unit as an unsigned integer. Equal units must have equal codes."""

    @abstractmethod
    def pack(self, units: Sequence) -> bytes:
        """Serialise units into a piece that ``split`` decodes back to the same units."""

    @abstractmethod
    def combine(self, tally: Column) -> Column:
        """Return the aggregate expression that merges the tallies of identical pieces."""

    @abstractmethod
    def tally_bucket(self, pieces: pa.Array, tallies: np.ndarray) -> np.ndarray:
        """Given one tally per window of ``pieces``, in order, return each window's aggregate over identical windows."""


def find_removable_spans(
    texts_df: DataFrame, scheme: WindowScheme, is_removable: Column
) -> DataFrame:
    """Return ``(key, variant, cover)`` for each text that has windows to remove.

    ``texts_df`` has columns ``(key, variant, data, tally)``. ``is_removable`` is a predicate on the text's
    ``key`` and the window's ``tally`` aggregated over its occurrences. It must be false for a window that
    occurs once, and additional occurrences must never turn it from true to false. ``cover`` lists the unit
    spans ``[start, stop)`` covered by removable windows. The spans are unordered and may overlap.
    """
    span = scheme.span
    covered_span = F.struct("start", (F.col("stop") + span - 1).alias("stop"))
    with passing_tables(texts_df.sparkSession) as stage:
        ranges_df = _aggregate_windows(
            texts_df, scheme, sorted({max(span // 4, 1), span - span // 6, span}), stage
        )
        return materialize(
            ranges_df.filter(is_removable)
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(F.collect_set(covered_span).alias("cover")),
            "covers",
        )


def _aggregate_windows(
    texts_df: DataFrame, scheme: WindowScheme, widths: Sequence[int], stage: Stage
) -> DataFrame:
    """Return ``(key, variant, start, stop, tally)``, the aggregated tally of each window in ``[start, stop)``.

    Ranges may overlap. Every duplicate window is in at least one range whose tally includes all its occurrences.
    """
    width, *longer_widths = widths
    occurrences_df = stage(
        _find_candidate_pieces(texts_df, scheme, width, stage), "piece-occurrences"
    )
    piece_cols = [
        F.col("piece_key").alias("key"),
        F.col("piece_variant").alias("variant"),
        "minimiser",
        "windows",
        "data",
    ]
    pieces_df = stage(
        occurrences_df.groupBy(*piece_cols).agg(
            scheme.combine(F.col("tally")).alias("tally")
        ),
        "pieces",
    )

    needs_resplit = (F.col("count") > scheme.bucket_limit) & F.lit(bool(longer_widths))
    skewed_keys_df = stage(
        pieces_df.groupBy("minimiser").count().filter(needs_resplit), "crowded"
    )
    buckets_df = (
        pieces_df.join(skewed_keys_df, "minimiser", "left_anti")
        .repartition("minimiser")
        .sortWithinPartitions("minimiser")
    )
    ranges_df = map_batches(buckets_df, _tally_buckets, _RANGES_SCHEMA, scheme=scheme)
    if not skewed_keys_df.isEmpty():
        skewed_pieces_df = pieces_df.join(skewed_keys_df, "minimiser", "left_semi")
        whole_piece_ranges_df = skewed_pieces_df.select(
            *DOCUMENT_KEY_COLUMNS,
            F.lit(0).alias("start"),
            F.col("windows").alias("stop"),
            "tally",
        )
        resplit_ranges_df = stage(
            _merge_adjacent_ranges(
                _aggregate_windows(skewed_pieces_df, scheme, longer_widths, stage)
            ),
            "recut-ranges",
        )
        ranges_df = ranges_df.unionByName(whole_piece_ranges_df).unionByName(
            resplit_ranges_df
        )

    piece_ranges_df = ranges_df.withColumnsRenamed(
        {"key": "piece_key", "variant": "piece_variant"}
    )
    offsets_df = occurrences_df.select(
        *DOCUMENT_KEY_COLUMNS,
        "piece_key",
        "piece_variant",
        F.col("start").alias("shift"),
    )
    shifted_bounds = [
        (F.col(bound) + F.col("shift")).alias(bound) for bound in ("start", "stop")
    ]
    # Use a sort-merge join: both sides grow with the corpus, and Spark can split partitions skewed by a frequent piece.
    return offsets_df.join(
        piece_ranges_df.hint("merge"), ["piece_key", "piece_variant"]
    ).select(*DOCUMENT_KEY_COLUMNS, *shifted_bounds, "tally")


def _merge_adjacent_ranges(ranges_df: DataFrame) -> DataFrame:
    """Merge a piece's adjacent or overlapping ranges with equal tallies, to limit fan-out when joining to its occurrences."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY_COLUMNS, "tally").orderBy(
        "start", "stop"
    )
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "tally", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )


def _find_candidate_pieces(
    texts_df: DataFrame, scheme: WindowScheme, width: int, stage: Stage
) -> DataFrame:
    locations_df = stage(
        map_batches(
            texts_df.select(*DOCUMENT_KEY_COLUMNS, "data"),
            _sites,
            _PIECE_LOCATIONS_SCHEMA,
            scheme=scheme,
            width=width,
        ),
        "sites",
    )
    shared_minimisers_df = (
        locations_df.groupBy("minimiser")
        .agg(F.sum("hits").alias("hits"))
        .filter("hits > 1")
        .select("minimiser")
    )
    candidate_locations_df = (
        locations_df.join(
            stage(shared_minimisers_df, "shared-minimisers"), "minimiser", "left_semi"
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("start", "windows", "minimiser")).alias("sites"))
    )
    candidate_texts_df = texts_df.select(*DOCUMENT_KEY_COLUMNS, "tally", "data").join(
        stage(candidate_locations_df, "shared-sites"), DOCUMENT_KEY_COLUMNS
    )
    return map_batches(
        candidate_texts_df, _pack_pieces, _OCCURRENCES_SCHEMA, scheme=scheme
    )


def _sites(batches: Batches, scheme: WindowScheme, width: int) -> Columns:
    for batch in rebatch_by_bytes(batches, "data", _SLICE_BYTES):
        codes = [scheme.codes(scheme.split(data)) for data in batch["data"].to_pylist()]
        blocks = list(
            _split_by_minimiser(
                np.concatenate(codes),
                np.array([len(text_codes) for text_codes in codes]),
                scheme.span,
                width,
            )
        )
        if blocks:
            row_indices, *location_cols = map(np.concatenate, zip(*blocks, strict=True))
            yield batch["key"].take(row_indices), batch["variant"].take(
                row_indices
            ), *location_cols


def _split_by_minimiser(
    codes: np.ndarray, lengths: np.ndarray, span: int, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(text index, start, windows, minimiser, hits)`` arrays for the pieces of the texts concatenated in ``codes``.

    ``hits`` counts the positions where the minimiser occurs in the piece; it exceeds 1 only for periodic text.
    """
    hashes_per_window = span - width + 1
    text_starts = lengths.cumsum() - lengths
    window_limits = text_starts + lengths - span + 1
    text_boundaries = np.concatenate([text_starts, window_limits])
    for block_start in range(0, len(codes) - span + 1, _BLOCK_WINDOWS):
        hashes = _rolling_hashes(
            codes[block_start : block_start + _BLOCK_WINDOWS + span - 1], width
        )
        window_minima = _sliding_minimum(
            (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64),
            hashes_per_window,
        )
        block_stop = block_start + len(window_minima)
        starts = np.union1d(
            block_start + run_starts(window_minima),
            text_boundaries[
                (text_boundaries >= block_start) & (text_boundaries < block_stop)
            ],
        )
        counts = np.diff(starts, append=block_stop)
        text_indices = np.searchsorted(text_starts, starts, side="right") - 1
        in_bounds = starts < window_limits[text_indices]
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        text_indices = text_indices[in_bounds]
        minimisers = hashes[window_minima[starts - block_start] & _POSITION_MASK].view(
            np.int64
        )

        run_offsets = run_starts(text_indices, minimisers)
        positions_in_run = starts - np.repeat(
            starts[run_offsets], np.diff(run_offsets, append=len(starts))
        )
        piece_offsets = run_starts(
            text_indices, minimisers, positions_in_run // hashes_per_window
        )
        if len(piece_offsets):
            starts_in_text = (
                starts[piece_offsets] - text_starts[text_indices[piece_offsets]]
            )
            hits = np.diff(piece_offsets, append=len(starts))
            yield text_indices[piece_offsets], starts_in_text, np.add.reduceat(
                counts, piece_offsets
            ), minimisers[piece_offsets], hits


def _rolling_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash, modulo 2**64, of every ``width`` consecutive codes."""
    prefix_sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_HASH_MULTIPLIER)[: len(codes)], out=prefix_sums[1:])
    return (
        (prefix_sums[width:] - prefix_sums[:-width])
        * _powers(pow(_HASH_MULTIPLIER, -1, 1 << 64))[: len(prefix_sums) - width]
        * _HASH_MULTIPLIER
    )


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    return np.full(2 * _BLOCK_WINDOWS, base, np.uint64).cumprod()


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _pack_pieces(batches: Batches, scheme: WindowScheme) -> Columns:
    for batch in rebatch_by_bytes(batches, "data", _SLICE_BYTES):
        starts, window_counts, minimisers = batch["sites"].flatten().flatten()
        row_indices = np.repeat(np.arange(len(batch)), batch["sites"].value_lengths())
        units = [scheme.split(data) for data in batch["data"].to_pylist()]
        start_offsets = starts.to_numpy()
        piece_bounds = np.column_stack(
            [
                row_indices,
                start_offsets,
                start_offsets + window_counts.to_numpy() + scheme.span - 1,
            ]
        ).tolist()
        pieces = [
            scheme.pack(units[row_index][start:stop])
            for row_index, start, stop in piece_bounds
        ]
        digests = np.frombuffer(
            b"".join([hashlib.sha256(piece).digest() for piece in pieces]), "<i8"
        ).reshape(-1, 4)
        source_rows = batch.select([*DOCUMENT_KEY_COLUMNS, "tally"]).take(row_indices)
        yield *source_rows.columns, starts, window_counts, minimisers, digests[
            :, 0
        ], digests[:, 1], pieces


def _tally_buckets(batches: Batches, scheme: WindowScheme) -> Columns:
    for bucket in rebatch_by_key(batches, "minimiser", _PIECES_PER_BATCH):
        window_counts = bucket["windows"].to_numpy()
        piece_indices = np.repeat(np.arange(len(bucket)), window_counts)
        tallies = scheme.tally_bucket(
            bucket["data"], bucket["tally"].to_numpy()[piece_indices]
        )
        run_offsets = run_starts(piece_indices, tallies)
        row_indices = piece_indices[run_offsets]
        starts = run_offsets - (window_counts.cumsum() - window_counts)[row_indices]
        stops = starts + np.diff(run_offsets, append=len(piece_indices))
        yield bucket["key"].take(row_indices), bucket["variant"].take(
            row_indices
        ), starts, stops, tallies[run_offsets]
