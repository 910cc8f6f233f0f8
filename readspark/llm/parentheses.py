"""Balanced parentheses encoding of an ordered forest, with a range min-max tree (Navarro and Sadakane, 2014).

A node is identified by the position of its opening bit. The *excess* at a position is the number of opening
bits minus closing bits before it. It changes by one per bit, so a block contains an excess value if and only
if it lies between the block's minimum and maximum. All operations are vectorized over arrays of positions.
"""

from __future__ import annotations

import numpy as np

_FAN_OUT = 8
_CHILD_OFFSETS = np.arange(_FAN_OUT)

# Lookup table, indexed by byte value, of the excess before each bit and after the last bit.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int32
)
_BYTE_EXCESS = np.cumulative_sum(
    2 * _BYTE_BITS - 1, axis=1, dtype=np.int32, include_initial=True
)


class BalancedParentheses:
    """A forest as a packed bit vector (True for an opening parenthesis), with per-byte excess and leaf rank samples."""

    def __init__(self, bits: np.ndarray):
        padded = np.r_[bits, False, False]
        self._bytes = np.packbits(padded[:-1])
        self._excess_before = np.cumulative_sum(
            _BYTE_EXCESS[self._bytes, -1], include_initial=True
        )[:-1]
        self._leaf_bytes = np.packbits(padded[:-1] & ~padded[1:])
        self._leaves_before = np.cumulative_sum(
            np.bitwise_count(self._leaf_bytes), dtype=int, include_initial=True
        )

        min_excess = self._excess_before + _BYTE_EXCESS[:, :-1].min(axis=1)[self._bytes]
        max_excess = self._excess_before + _BYTE_EXCESS[:, :-1].max(axis=1)[self._bytes]
        self._levels = []
        while len(min_excess) > 1:
            padding = 0, -len(min_excess) % _FAN_OUT
            mins, maxs = (
                np.pad(bounds, padding, "edge").reshape(-1, _FAN_OUT)
                for bounds in (min_excess, max_excess)
            )
            self._levels.append((mins, maxs))
            min_excess, max_excess = mins.min(axis=1), maxs.max(axis=1)

    def excess(self, positions: np.ndarray) -> np.ndarray:
        """Return the excess at each position. For a node, this is its depth."""
        byte, bit = np.divmod(positions, 8)
        return self._excess_before[byte] + _BYTE_EXCESS[self._bytes[byte], bit]

    def rank_open(self, positions: np.ndarray) -> np.ndarray:
        """Count the opening parentheses before each position. For a node, this is its preorder index."""
        return (positions + self.excess(positions)) // 2

    def rank_leaves(self, positions: np.ndarray) -> np.ndarray:
        """Count the leaves, i.e. `()` pairs, that start before each position."""
        byte, bit = np.divmod(positions, 8)
        return self._leaves_before[byte] + np.bitwise_count(
            self._leaf_bytes[byte] >> (8 - bit)
        )

    def find_close(self, nodes: np.ndarray) -> np.ndarray:
        """Return the position of each node's matching closing parenthesis."""
        return self._search(nodes + 1, self.excess(nodes), 1) - 1

    def enclose(self, nodes: np.ndarray) -> np.ndarray:
        """Return the parent of each node. The input must not contain root nodes."""
        return self._search(nodes - 1, self.excess(nodes) - 1, -1)

    def _search(
        self, starts: np.ndarray, targets: np.ndarray, step: int, level: int = 0
    ) -> np.ndarray:
        """Find the nearest bit (or block, above level 0) with each target excess, from `starts` in direction `step`."""
        blocks, offsets = np.divmod(starts, _FAN_OUT)
        matches = self._holding(level, blocks, targets) & (
            step * (_CHILD_OFFSETS - offsets[:, None]) >= 0
        )
        if (unmatched := ~matches.any(axis=1)).any():
            blocks[unmatched] = self._search(
                blocks[unmatched] + step, targets[unmatched], step, level + 1
            )
            matches[unmatched] = self._holding(
                level, blocks[unmatched], targets[unmatched]
            )
        return (
            _FAN_OUT * blocks
            + _CHILD_OFFSETS[::step][matches[:, ::step].argmax(axis=1)]
        )

    def _holding(
        self, level: int, blocks: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the children of each block that contain the block's target excess."""
        if level == 0:
            return (
                _BYTE_EXCESS[self._bytes[blocks], :-1]
                == (targets - self._excess_before[blocks])[:, None]
            )
        mins, maxs = self._levels[level - 1]
        return (mins[blocks] <= targets[:, None]) & (targets[:, None] <= maxs[blocks])
