"""Suffix array construction for one text shard using bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

QGRAM_BYTES = 8

# Sentinel owner ID for a text that is already known to be duplicated.
MULTIPLE_OWNERS = 1

_SUFFIX_BATCH_SIZE = 1 << 15
_COMPARE_BATCH_BYTES = 1 << 22


def encode_qgrams(
    data: bytes, n_bytes: int = QGRAM_BYTES, width: int = 1
) -> np.ndarray:
    """Encode the `n_bytes` starting at each `width`-byte symbol as an integer, zero-padding past the end."""
    words = np.ndarray(
        len(data) // width, ">u8", data + bytes(QGRAM_BYTES), strides=(width,)
    )
    return words.astype(np.uint64) >> np.uint64(8 * (QGRAM_BYTES - n_bytes))


def build_suffix_array(data: bytes, depth: int, width: int = 1) -> np.ndarray:
    """Return suffix start positions, sorted by at least their first `depth` symbols of `width` bytes.

    Suffixes are initially bucketed by their first q-gram, and each points to the first slot of its
    bucket. A bucket whose suffixes share a prefix up to some offset is sorted by the pointers at that
    offset and split into sub-buckets. Pointers are updated in place, so later buckets are sorted by
    the refined pointers, as are this bucket's sub-buckets in the next pass.
    """
    keys = encode_qgrams(data, width=width)
    suffix_array = np.argsort(keys)
    bucket_pointers = np.full(len(keys) + depth, -1)

    def split_buckets(slots: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """Update the bucket pointers of the suffixes in `slots` and return the slots that still share a bucket."""
        is_boundary = np.r_[True, sorted_keys[1:] != sorted_keys[:-1], True]
        bucket_pointers[suffix_array[slots]] = np.maximum.accumulate(
            slots * is_boundary[:-1]
        )
        return slots[~(is_boundary[:-1] & is_boundary[1:])]

    unsorted = (
        split_buckets(np.arange(len(keys)), keys[suffix_array])
        if data
        else suffix_array
    )
    offset = QGRAM_BYTES // width
    while offset < depth and len(unsorted):
        batch_starts = np.unique(
            np.searchsorted(
                unsorted, bucket_pointers[suffix_array[unsorted[::_SUFFIX_BATCH_SIZE]]]
            )
        )
        remaining = []
        for slots in np.split(unsorted, batch_starts[1:]):
            suffixes = suffix_array[slots]
            keys = (bucket_pointers[suffixes] << 32) + bucket_pointers[
                suffixes + offset
            ]
            sort_order = np.argsort(keys)
            suffix_array[slots] = suffixes[sort_order]
            remaining.append(split_buckets(slots, keys[sort_order]))
        unsorted = np.concatenate(remaining)
        offset = 2 * offset
    return suffix_array


def find_repeated_windows(
    data: bytes, owner_ids: np.ndarray, length: int, width: int, within_owner: bool
) -> np.ndarray:
    """Return the sorted start positions of the windows of `length` symbols that occur more than once.

    `owner_ids` maps each position to the positive ID of the text containing its window, to `MULTIPLE_OWNERS`,
    or to 0 if it has no window. Identical windows are adjacent in the suffix array. Duplicates within a single
    owner count only if `within_owner` is set.
    """
    suffix_array = build_suffix_array(data, length, width)
    starts = suffix_array[owner_ids[suffix_array] > 0]
    windows = sliding_window_view(np.frombuffer(data, f"u{width}"), length)
    matches_previous = np.r_[False, np.diff(windows[starts, -1]) == 0]
    candidates = np.flatnonzero(matches_previous)
    for batch in np.array_split(
        candidates, len(candidates) * length * width // _COMPARE_BATCH_BYTES + 1
    ):
        matches_previous[batch] = (
            windows[starts[batch]] == windows[starts[batch - 1]]
        ).all(axis=1)
    run_ids = np.cumsum(~matches_previous)
    window_owners = owner_ids[starts]
    is_repeat = (window_owners == MULTIPLE_OWNERS) | matches_previous & (
        within_owner | (window_owners != np.roll(window_owners, 1))
    )
    return np.sort(starts[np.bincount(run_ids, is_repeat)[run_ids] > 0])
