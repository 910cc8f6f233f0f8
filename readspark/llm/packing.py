"""Serialization of word and numeric arrays to compressed binary values for shuffles and scratch tables."""

from __future__ import annotations

import struct
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

# Header of a packed numeric array: the NumPy type code and the row count (0 for a vector).
_NUMBERS_HEADER_FORMAT = "<cI"

# Header of a packed sequence: the byte offset where its dictionary ends and its codes begin.
_SEQUENCE_HEADER_FORMAT = "<I"


def pack_words(words: pa.Array) -> bytes:
    """Compress a non-empty array of words into one binary value. Words must not contain spaces."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b" ")
    return zstandard.compress(joined[0].as_buffer(), 1)


def unpack_words(values: Iterable[bytes]) -> pa.Array:
    """Decompress packed values and concatenate their words in order."""
    return pc.split_pattern(
        pa.array([zstandard.decompress(value) for value in values], pa.binary()), b" "
    ).flatten()


def pack_numbers(
    numbers: np.ndarray, compressor: zstandard.ZstdCompressor | None = None
) -> bytes:
    """Compress a vector or matrix of counts or floats into one binary value. Floats are cast to float32.

    Bytes are grouped by significance (byte shuffling) and each byte plane is compressed separately,
    since the high-order bytes vary little.
    """
    dtype = (
        np.dtype(np.float32)
        if numbers.dtype.kind == "f"
        else np.min_scalar_type(numbers.max(initial=0))
    )
    planes = (
        numbers.astype(dtype.newbyteorder("<"), order="C")
        .reshape(-1, 1)
        .view(np.uint8)
        .T
    )
    chunks = [
        struct.pack(
            _NUMBERS_HEADER_FORMAT,
            dtype.char.encode(),
            len(numbers) if numbers.ndim == 2 else 0,
        )
    ]
    stream = (compressor or zstandard.ZstdCompressor(1)).compressobj(planes.size)
    for plane in planes:
        chunks += [
            stream.compress(np.ascontiguousarray(plane)),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, stream.flush()])


def unpack_numbers(values: Iterable[bytes]) -> np.ndarray:
    """Decompress packed arrays and concatenate them along the last axis."""
    arrays = list(map(_unpack_array, values))
    return np.concatenate(
        arrays, axis=-1, dtype=np.float32 if arrays[0].dtype.kind == "f" else np.int64
    )


def _unpack_array(value: bytes) -> np.ndarray:
    type_code, n_rows = struct.unpack_from(_NUMBERS_HEADER_FORMAT, value)
    dtype = np.dtype(f"<{type_code.decode()}")
    planes = np.frombuffer(
        zstandard.decompress(value[struct.calcsize(_NUMBERS_HEADER_FORMAT) :]), np.uint8
    )
    numbers = np.column_stack(np.split(planes, dtype.itemsize)).ravel().view(dtype)
    return numbers.reshape(n_rows, -1) if n_rows else numbers


def pack_sequences(
    vocabulary: pa.Array, codes: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    """Split `codes` into sequences of the given positive `lengths` and dictionary-encode each as one binary value.

    A large corpus has thousands of short sequences per batch, so every step except compression is vectorized.
    """
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    offsets = np.r_[0, np.cumsum(lengths)]
    encoded = pa.array(sequence_ids * len(vocabulary) + codes).dictionary_encode()
    indices = encoded.indices.to_numpy()
    dictionary = vocabulary.take(encoded.dictionary.to_numpy() % len(vocabulary))
    dictionary_starts = indices[offsets[:-1]]
    joined = pc.binary_join(
        pa.ListArray.from_arrays(np.r_[dictionary_starts, len(dictionary)], dictionary),
        b" ",
    )

    # Indices are assigned in order of first occurrence, so 0 can encode "the next dictionary entry".
    is_new = np.diff(np.maximum.accumulate(indices), prepend=np.int32(-1)) > 0
    indices = (indices - dictionary_starts[sequence_ids] + 1) * ~is_new
    compressor = zstandard.ZstdCompressor(1)
    packed = []
    for text, (start, stop) in zip(joined, pairwise(offsets.tolist())):
        words = compressor.compress(text.as_buffer())
        codes_offset = struct.calcsize(_SEQUENCE_HEADER_FORMAT) + len(words)
        packed.append(
            struct.pack(_SEQUENCE_HEADER_FORMAT, codes_offset)
            + words
            + pack_numbers(indices[start:stop], compressor)
        )
    return packed


def unpack_sequences(values: Iterable[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Return the concatenated dictionaries of the packed sequences, and the sequences as indices into that array."""
    dictionaries, codes, n_words = [], [], 0
    for value in values:
        (codes_offset,) = struct.unpack_from(_SEQUENCE_HEADER_FORMAT, value)
        indices = unpack_numbers([value[codes_offset:]])
        first_occurrences = np.flatnonzero(indices == 0)
        indices[first_occurrences] = np.arange(1, len(first_occurrences) + 1)
        dictionaries.append(
            value[struct.calcsize(_SEQUENCE_HEADER_FORMAT) : codes_offset]
        )
        codes.append(indices + (n_words - 1))
        n_words += len(first_occurrences)
    return unpack_words(dictionaries), np.concatenate(codes)
