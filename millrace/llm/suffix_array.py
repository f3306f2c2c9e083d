"""Suffix array construction for one bucket of text, using the two-stage sort of Itoh and Tanaka (1999)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from millrace.llm.tasks import run_starts, argsort_rows

ALPHABET_SIZE = 256


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of a non-empty byte array, sorted by the first ``depth`` bytes of each suffix.

    Only S-type suffixes (those smaller than the next suffix) are sorted directly. They are placed at the end
    of their first-byte bucket, and one ascending scan of the buckets induces the order of the L-type suffixes.
    """
    run_offsets = run_starts(text)
    is_s_type = np.repeat(
        np.append(text[run_offsets[:-1]] < text[run_offsets[1:]], False),
        np.diff(run_offsets, append=len(text)),
    )
    # Reverse the positions so that the shorter suffix sorts first when zero padding causes a tie.
    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    s_suffixes = s_suffixes[
        argsort_rows(sliding_window_view(np.pad(text, (0, depth)), depth)[s_suffixes])
    ]

    bucket_sizes = np.bincount(text, minlength=ALPHABET_SIZE)
    bucket_ends = bucket_sizes.cumsum()
    bucket_heads = bucket_ends - bucket_sizes
    suffix_array = np.empty(len(text), np.int64)
    s_counts = np.bincount(text[s_suffixes], minlength=ALPHABET_SIZE)
    suffix_array[
        np.arange(len(s_suffixes))
        + np.repeat(bucket_ends - s_counts.cumsum(), s_counts)
    ] = s_suffixes
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def induce_predecessors(suffixes: np.ndarray) -> None:
        induced = suffixes[follows_l_type[suffixes]] - 1
        first_bytes = text[induced]
        counts = np.bincount(first_bytes, minlength=ALPHABET_SIZE)
        slots = np.arange(len(induced)) + np.repeat(
            bucket_heads + counts - counts.cumsum(), counts
        )
        suffix_array[slots] = induced[first_bytes.argsort(kind="stable")]
        bucket_heads[:] += counts

    induce_predecessors(np.array([len(text)]))
    for byte in np.flatnonzero(bucket_sizes):
        scan_start = bucket_ends[byte] - bucket_sizes[byte]
        # Runs of the same byte induce suffixes into the bucket currently being scanned.
        while scan_start < (scan_stop := bucket_heads[byte]):
            induce_predecessors(suffix_array[scan_start:scan_stop])
            scan_start = scan_stop
        induce_predecessors(suffix_array[scan_start : bucket_ends[byte]])
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor, capped at ``depth``."""
    size = len(text)
    padded = np.pad(text, (0, 2 * depth + 16))
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.concatenate([[size], suffix_array[:-1]])

    # If dropping a shared first byte from a suffix pair gives the next pair, the next LCP is reducible: it is one less.
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        text[:-1] == padded[predecessors[:-1]]
    )
    is_reducible[::depth] = False
    positions = np.flatnonzero(~is_reducible)
    prev_positions = predecessors[positions]
    lcp_lengths = np.minimum(
        _match_lengths(padded, positions, prev_positions, 2 * depth),
        size - np.maximum(positions, prev_positions),
    )
    permuted_lcp = np.repeat(
        positions + lcp_lengths, np.diff(positions, append=size)
    ) - np.arange(size)
    return np.minimum(permuted_lcp, depth)[suffix_array]


def _match_lengths(
    padded: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1).copy()
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    for offset in range(0, limit, 8):
        diff_bits = uint64_windows[left + offset] ^ uint64_windows[right + offset]
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - 1))
        lengths[active_pairs] = (trailing_zeros >> 3).astype(np.int64) + offset
        matches = np.flatnonzero(diff_bits == 0)
        if not len(matches):
            break
        left = left[matches]
        right = right[matches]
        active_pairs = active_pairs[matches]
    return lengths
