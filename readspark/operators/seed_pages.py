"""Pack genome positions and seeds into binary records of a few bytes each to minimize shuffle size.

Each record holds a *context*: a short `core` k-mer and its two `flanks`, at two bits per base. The core determines
the record's join `key`. Records with the same key are shuffled in *chunks*, which are then grouped into *pages*.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, product

import numpy as np
import pyarrow as pa

from readspark.operators.seed_design import FLANK, Anchor

_CONTEXT_FIELDS = [("flanks", "<u8"), ("core", "<u2"), ("number", "<i8")]
_EXTENT_FIELDS = ("length", "before", "span")
_POSITION_DTYPE = np.dtype(_CONTEXT_FIELDS)
SEED_DTYPE = np.dtype(
    [
        *_CONTEXT_FIELDS,
        ("calls", "<u8"),
        ("anchor", "<u2"),
        ("slack", "u1"),
        ("is_forward", "?"),
    ]
    + [(name, "<i4") for name in _EXTENT_FIELDS]
)
CHUNK_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "first": pa.int64(),
        "n_records": pa.int64(),
        "slip": pa.binary(),
    }
)
MATCH_SCHEMA = pa.schema(
    {
        "probe": pa.int64(),
        "_id": pa.int64(),
        "is_forward": pa.bool_(),
        "spot": pa.int64(),
    }
    | dict.fromkeys(("offset", *_EXTENT_FIELDS), pa.int32())
)

# Any character other than A, C, G and T is encoded as A and flagged as uncalled.
_BASE_CODES = bytes(max(b"ACGT".find(byte), 0) for byte in range(256))
_CALLED_BASE_FLAGS = bytes(byte in b"ACGT" for byte in range(256))
_LOW_BITS_MASK = 0x5555555555555555

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CODEC = "zstd"
_TILES_PER_BATCH = 256
_PARTITION_BUFFER_BYTES = 1 << 25
_PAIRS_PER_BATCH = 1 << 19


def _encode_bases(sequences: pa.Array, lookup_table: bytes) -> np.ndarray:
    """Encode equal-length sequences with `_BASE_CODES` or `_CALLED_BASE_FLAGS`, one row per sequence."""
    return np.frombuffer(
        b"".join(sequences.to_pylist()).translate(lookup_table), np.uint8
    ).reshape(len(sequences), -1)


def _words(letters: np.ndarray) -> np.ndarray:
    """Pack the `FLANK` bases starting at each position of a 2D array into one word."""
    words, width = letters, 1
    for dtype in (np.uint8, np.uint8, np.uint16, np.uint32):
        words = words[:, :-width].astype(dtype) << 2 * width | words[:, width:]
        width = 2 * width
    return words


def _extract_cores_and_flanks(
    words: np.ndarray, rows: np.ndarray, starts: np.ndarray, core: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cores at the given `rows` and `starts` of the packed words, and their flanks."""
    flat_idx = rows * words.shape[1] + starts
    left, cores, right = (words.take(flat_idx + shift) for shift in (-FLANK, 0, core))
    return cores >> 2 * (FLANK - core), left.astype(np.uint64) << 2 * FLANK | right


def _hash_cores(cores: np.ndarray) -> np.ndarray:
    """Hash cores to give a pseudorandom rather than lexicographic minimizer order."""
    mixed = (cores + 1) * np.uint32(0x9E3779B1)
    return (mixed ^ mixed >> 15) * np.uint32(0x85EBCA6B)


def positions_of(
    core: int, cover: int, mismatches: int, size: int, tiles: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Yield a record for each core that is the minimizer of some cover.

    Each tile row holds a tile number and the sequence for `size` core positions.
    """
    n_extra_bases = cover - core
    for batch in tiles:
        for start in range(0, len(batch), _TILES_PER_BATCH):
            tile_numbers, sequences = batch.slice(start, _TILES_PER_BATCH).columns
            words, calls = _words(_encode_bases(sequences, _BASE_CODES)), _encode_bases(
                sequences, _CALLED_BASE_FLAGS
            )
            hashes = _hash_cores(words >> 2 * (FLANK - core))

            def slice_at(array: np.ndarray, offset: int) -> np.ndarray:
                return array[:, FLANK + offset : FLANK + offset + size]

            core_hashes = slice_at(hashes, 0)
            is_left_min = True
            is_right_min = True
            n_larger_neighbors = np.zeros(core_hashes.shape, np.uint8)
            for step in range(1, n_extra_bases + 1):
                is_left_min &= slice_at(hashes, -step) > core_hashes
                is_right_min &= slice_at(hashes, step) >= core_hashes
                n_larger_neighbors = n_larger_neighbors + is_left_min + is_right_min
            n_called = sum(slice_at(calls, offset) for offset in range(core))
            rows, cols = np.nonzero(
                (n_larger_neighbors >= n_extra_bases) & (n_called + mismatches >= core)
            )
            records = np.empty(len(rows), _POSITION_DTYPE)
            records["core"], records["flanks"] = _extract_cores_and_flanks(
                words, rows, FLANK + cols, core
            )
            records["number"] = tile_numbers.to_numpy()[rows] * size + cols
            yield records


def seeds_of(
    anchors: Sequence[Anchor],
    core: int,
    complement: bool,
    sequences: Iterable[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Yield a seed record for each part, strand and cover variant. `slack` is the remaining mismatch budget.

    The `forward` and `backward` sequences must be of equal length, with room for a flank on both sides of any anchor.
    """
    for batch in filter(len, sequences):
        ids, leading, trailing, length, slack = (
            column.to_numpy() for column in batch.columns[:5]
        )
        for is_forward, bases in ((True, batch["forward"]), (False, batch["backward"])):
            codes = _encode_bases(bases, _BASE_CODES)
            calls = _encode_bases(bases, _CALLED_BASE_FLAGS)
            codes = codes ^ 3 if complement and not is_forward else codes
            for _, group in groupby(
                enumerate(anchors), lambda entry: (entry[1].lengths, entry[1].part)
            ):
                first_anchor_idx, anchor = next(group)
                eligible = np.flatnonzero(
                    (anchor.lengths.start <= length) & (length < anchor.lengths.stop)
                )
                rows, seeds = _enumerate_seeds(
                    codes[eligible], calls[eligible], slack[eligible], anchor, core
                )
                rows = eligible[rows]
                seeds["anchor"] += first_anchor_idx
                seeds["number"], seeds["is_forward"], seeds["length"] = (
                    ids[rows],
                    is_forward,
                    length[rows],
                )
                seeds["before"], seeds["span"] = (leading if is_forward else trailing)[
                    rows
                ], (leading + length + trailing)[rows]
                yield seeds


def _enumerate_seeds(
    codes: np.ndarray, calls: np.ndarray, slack: np.ndarray, anchor: Anchor, core: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source row indices and the seeds for the anchor's cover, with `anchor` relative to the cover start."""
    free_cols = [FLANK + pos for pos in anchor.cover if pos not in anchor.part]
    variants = np.array(list(product(range(4), repeat=len(free_cols))), np.uint8)
    remaining_slack = slack[:, None] - (
        (codes[:, None, free_cols] != variants) & (calls[:, None, free_cols] > 0)
    ).sum(axis=2)
    is_called = calls[:, FLANK + anchor.part.start : FLANK + anchor.part.stop].all(
        axis=1
    )
    rows, variant_idx = np.nonzero((remaining_slack >= 0) & is_called[:, None])
    window = slice(anchor.cover.start, anchor.cover.stop + 2 * FLANK)
    codes, calls = codes[rows], calls[rows]
    codes[:, free_cols], calls[:, free_cols] = variants[variant_idx], 1
    words = _words(codes[:, window])
    seed_idx = np.arange(len(rows))
    seeds = np.empty(len(rows), SEED_DTYPE)
    minimizer_offsets = _hash_cores(
        words[:, FLANK : FLANK + len(anchor.cover) - core + 1] >> 2 * (FLANK - core)
    ).argmin(axis=1)
    seeds["core"], seeds["flanks"] = _extract_cores_and_flanks(
        words, seed_idx, FLANK + minimizer_offsets, core
    )
    seeds["calls"] = _extract_cores_and_flanks(
        _words(calls[:, window]), seed_idx, FLANK + minimizer_offsets, core
    )[1]
    seeds["anchor"], seeds["slack"] = (
        minimizer_offsets,
        remaining_slack[rows, variant_idx],
    )
    return rows, seeds


def deal(
    record_arrays: Iterable[np.ndarray], n_keys: int, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Partition records by key into `CHUNK_SCHEMA` rows of up to `chunk_size`. `n_keys` must be a power of two."""
    buffer = []
    for records in record_arrays:
        buffer.append(records)
        if sum(array.nbytes for array in buffer) >= _PARTITION_BUFFER_BYTES:
            yield _encode_chunks(np.concatenate(buffer), n_keys, chunk_size)
            buffer = []
    if buffer:
        yield _encode_chunks(np.concatenate(buffer), n_keys, chunk_size)


def _encode_chunks(records: np.ndarray, n_keys: int, chunk_size: int) -> pa.RecordBatch:
    """Serialize chunks, dropping core bits implied by the key, delta-encoding `number` and compressing byte planes."""
    quotients = records["core"] // n_keys
    keys = (records["core"] + 5 * quotients) % n_keys
    records["core"] = quotients
    records = records.take(np.argsort(keys, kind="stable"))
    codec, rows, start = pa.Codec(_CODEC), [], 0
    for key, end in enumerate(np.bincount(keys).cumsum().tolist()):
        for offset in range(start, end, chunk_size):
            chunk = records[offset : min(offset + chunk_size, end)]
            numbers = chunk["number"]
            numbers[1:] = numbers[1:] - numbers[:-1]
            byte_planes = (
                chunk.view(np.uint8).reshape(len(chunk), -1)[:, 8:].T.tobytes()
            )
            payload = (
                len(chunk).to_bytes(8)
                + chunk["flanks"].tobytes()
                + codec.compress(byte_planes, asbytes=True)
            )
            rows.append(
                {
                    "key": key,
                    "first": int(numbers[0]),
                    "n_records": len(chunk),
                    "slip": payload,
                }
            )
        start = end
    return pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def _decode_page(page: pa.ListScalar, dtype: np.dtype) -> np.ndarray:
    codec, chunks = pa.Codec(_CODEC), page.as_py()
    sizes = [int.from_bytes(chunk[:8]) for chunk in chunks]
    records, start = np.empty(sum(sizes), dtype), 0
    flanks = records["flanks"]
    numbers = records["number"]
    non_flank_bytes = records.view(np.uint8).reshape(len(records), -1)[:, 8:]
    for size, chunk in zip(sizes, chunks):
        rows = slice(start, start := start + size)
        flanks[rows] = np.frombuffer(chunk, "<u8", size, 8)
        byte_planes = codec.decompress(
            chunk[8 + 8 * size :], size * non_flank_bytes.shape[1]
        )
        non_flank_bytes[rows] = np.frombuffer(byte_planes, np.uint8).reshape(-1, size).T
        numbers[rows] = numbers[rows].cumsum()
    return records


def match_pages(
    anchors: Sequence[Anchor], core: int, pages: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match each page of `positions` against its paired page of `seeds`, yielding `MATCH_SCHEMA` batches.

    A `probe` is a hash of the reference bases matched by seeds of one extent. Each row links a probe to either
    a sequence or a genome position (`spot`) of its core. This avoids a cross product when many reads match many
    copies of a repeat.
    """
    for batch in pages:
        for key, positions, seeds in zip(
            batch["key"].to_pylist(), batch["positions"], batch["seeds"]
        ):
            yield from _find_matches(
                key,
                _decode_page(positions, _POSITION_DTYPE),
                _decode_page(seeds, SEED_DTYPE),
                anchors,
                core,
            )


def _find_matches(
    key: int,
    positions: np.ndarray,
    seeds: np.ndarray,
    anchors: Sequence[Anchor],
    core: int,
) -> Iterator[pa.RecordBatch]:
    positions = positions.take(
        np.argsort(positions["flanks"] ^ positions["core"] * _HASH_MULTIPLIER)
    )
    group_starts = np.flatnonzero(
        _is_group_start(positions["flanks"], positions["core"])
    )
    group_sizes = np.diff(group_starts, append=len(positions))
    flanks = positions["flanks"][group_starts]
    core_hashes = positions["core"][group_starts] * _HASH_MULTIPLIER
    for anchor_idx in np.unique(seeds["anchor"]).tolist():
        anchor = anchors[anchor_idx]
        anchor_seeds = seeds.compress(seeds["anchor"] == anchor_idx)
        hits = np.empty((2 + len(_EXTENT_FIELDS), 0), np.int64)
        for seed_idx, context_idx in _find_close_pairs(
            anchor_seeds, flanks, core_hashes, anchor
        ):
            matched_seeds = anchor_seeds.take(seed_idx)
            overhang = np.maximum(
                anchor.offset + core + FLANK - matched_seeds["length"], 0
            ).astype(np.uint64)
            covered_bases = (
                flanks[context_idx] & (1 << 2 * (FLANK + min(anchor.offset, FLANK))) - 1
            ) >> 2 * overhang
            extent = [matched_seeds[name] for name in _EXTENT_FIELDS]
            probes = _digest(
                core_hashes[context_idx],
                np.uint64(key * len(anchors) + anchor_idx),
                covered_bases,
                *extent,
            )
            unique_idx = _unique_pair_indices(probes, seed_idx)
            yield _build_match_batch(
                probe=probes[unique_idx],
                _id=matched_seeds["number"][unique_idx],
                is_forward=matched_seeds["is_forward"][unique_idx],
            )
            hits = np.hstack([hits, [probes, context_idx, *extent]])
            hits = hits[:, _unique_pair_indices(hits[0], hits[1])]
        for hit_idx, position_idx in _expand_ranges(
            group_starts[hits[1]], group_sizes[hits[1]]
        ):
            extent = dict(
                zip(_EXTENT_FIELDS, hits[2:, hit_idx]),
                offset=np.full(len(hit_idx), anchor.offset),
            )
            yield _build_match_batch(
                probe=hits[0, hit_idx], spot=positions["number"][position_idx], **extent
            )


def _find_close_pairs(
    seeds: np.ndarray, flanks: np.ndarray, core_hashes: np.ndarray, anchor: Anchor
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (seed, context) index pairs within the seed's mismatch budget, each only for its first matching mask."""
    seed_flanks = seeds["flanks"].copy()
    calls = seeds["calls"].copy()
    seed_core_hashes = seeds["core"] * _HASH_MULTIPLIER
    hash_bits = len(seeds).bit_length() + 6
    buckets = np.empty_like(flanks)
    for mask_idx, mask in enumerate(anchor.masks):
        eligible = np.flatnonzero(~calls & (mask & _LOW_BITS_MASK) == 0)
        seed_keys = seed_flanks[eligible] & mask ^ seed_core_hashes[eligible]
        order = np.argsort(seed_keys)
        eligible = eligible[order]
        seed_keys = seed_keys[order]
        bloom_filter = np.zeros(1 << hash_bits, bool)
        bloom_filter[
            (seed_keys * _HASH_MULTIPLIER >> 64 - hash_bits).view(np.int64)
        ] = True
        np.bitwise_and(flanks, np.uint64(mask), out=buckets)
        buckets ^= core_hashes
        buckets *= _HASH_MULTIPLIER
        buckets >>= 64 - hash_bits
        candidates = np.flatnonzero(bloom_filter.take(buckets.view(np.int64)))
        context_keys = flanks[candidates] & mask ^ core_hashes[candidates]
        order = np.argsort(context_keys)
        candidates = candidates[order]
        context_keys = context_keys[order]
        starts = seed_keys.searchsorted(context_keys)
        for candidate_idx, key_idx in _expand_ranges(
            starts, seed_keys.searchsorted(context_keys, "right") - starts
        ):
            seed_idx = eligible[key_idx]
            context_idx = candidates[candidate_idx]
            diff_bits = seed_flanks[seed_idx] ^ flanks[context_idx]
            mismatch_bits = (diff_bits | diff_bits >> 1) & calls[seed_idx]
            is_match = (np.bitwise_count(mismatch_bits) <= seeds["slack"][seed_idx]) & (
                seed_core_hashes[seed_idx] == core_hashes[context_idx]
            )
            mismatched_or_uncalled = mismatch_bits | ~calls[seed_idx] & _LOW_BITS_MASK
            for earlier_mask in (*anchor.earlier, *anchor.masks[:mask_idx]):
                is_match &= mismatched_or_uncalled & earlier_mask != 0
            if is_match.any():
                yield seed_idx[is_match], context_idx[is_match]


def _expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Explode ranges into (range index, element) arrays, in batches of at most `_PAIRS_PER_BATCH`."""
    ends = sizes.cumsum()
    total = int(ends[-1]) if len(ends) else 0
    for batch_start in range(0, total, _PAIRS_PER_BATCH):
        flat_idx = np.arange(batch_start, min(batch_start + _PAIRS_PER_BATCH, total))
        range_idx = ends.searchsorted(flat_idx, "right")
        yield range_idx, flat_idx - ends[range_idx] + sizes[range_idx] + starts[
            range_idx
        ]


def _is_group_start(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))


def _unique_pair_indices(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    order = np.lexsort((first, second))
    return order[_is_group_start(first[order], second[order])]


def _digest(digest: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    for column in columns:
        digest = (digest ^ column.astype(np.uint64)) * _HASH_MULTIPLIER
        digest ^= digest >> 32
    return digest.view(np.int64)


def _build_match_batch(**columns: np.ndarray) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["probe"]), field.type)
        for field in MATCH_SCHEMA
    }
    return pa.RecordBatch.from_pydict(null_columns | columns, MATCH_SCHEMA)
