"""Corpus bigram counts, hash-partitioned into a grid of size-bounded shards.

A bigram (or *cell*) consists of a context, which is the previous token, and a word. The context's
hash selects the grid row and the word's hash selects the column. This spreads the bigrams of a very
frequent word over a whole row and column, while any word's totals depend only on those shards. Words
and counts are shuffled in compressed blocks, because one Spark row per token would be many times
larger than the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from readspark.llm.batches import (
    Batches,
    map_sorted_groups,
    group_indices_by_key,
    rebatch_by_bytes,
)
from readspark.llm.packing import (
    pack_numbers,
    pack_sequences,
    pack_words,
    unpack_numbers,
    unpack_sequences,
)
from readspark.llm.words import split_words

# End-of-text token. As a context, it marks the start of a text.
END = b"\n"

# Values of the `part` column, which identifies the kind of shard data in a row.
CELLS, SEATING, CONTEXTS, WORDS = range(4)

TEXT_BATCH_BYTES = 1 << 22
BLOCK_BATCH_BYTES = 1 << 24

# `n_bytes` estimates a block's unpacked size, since a very frequent bigram compresses to almost nothing.
BLOCK_SCHEMA = "shard long, contexts binary, words binary, n_bytes long"
_BYTES_PER_BIGRAM = 16


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


@dataclass(frozen=True)
class ShardGrid:
    """A square grid of shards, with an equal number of buckets for aggregating per-word totals."""

    side: int

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to buckets monotonically. The bucket modulo `side` is the grid row or column."""
        return (hashes >> np.uint64(33)).astype(np.int64) * self.side**2 >> 31

    def deal(
        self, vocabulary: pa.Array, contexts: np.ndarray, words: np.ndarray
    ) -> Iterator[tuple[dict, np.ndarray]]:
        """Partition dictionary-encoded bigrams by shard, yielding each shard's serialized block and input indices."""
        grid_index = (self.bucket_of(_hash_words(vocabulary)) % self.side).astype(
            np.int32
        )
        shard_indices = dict(
            group_indices_by_key(grid_index[contexts] * self.side + grid_index[words])
        )
        order = np.concatenate(list(shard_indices.values()))
        sizes = np.array(list(map(len, shard_indices.values())))
        sequences = [
            pack_sequences(vocabulary, codes[order], sizes)
            for codes in (contexts, words)
        ]
        for (shard, indices), *packed in zip(shard_indices.items(), *sequences):
            n_bytes = _BYTES_PER_BIGRAM * len(indices) + sum(map(len, packed))
            yield {
                "shard": shard,
                "contexts": packed[0],
                "words": packed[1],
                "n_bytes": n_bytes,
            }, indices


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary of `texts` and each token's context code, word code and text index."""
    tokenized = split_words(texts)
    words = np.insert(
        tokenized.codes, np.cumsum(tokenized.counts), len(tokenized.vocabulary)
    ).astype(np.int64)
    text_indices = np.repeat(np.arange(len(texts)), tokenized.counts + 1)
    return (
        pa.concat_arrays([tokenized.vocabulary, pa.array([END])]),
        np.roll(words, 1),
        words,
        text_indices,
    )


@dataclass(frozen=True)
class ShardBigrams:
    """A shard's distinct bigrams in a fixed order, as indices into its context and word vocabularies."""

    context_of: np.ndarray
    word_of: np.ndarray
    customers: np.ndarray

    @staticmethod
    def unpack(packed: list[bytes]) -> ShardBigrams:
        """Deserialize the `cells` column of a `count_bigrams` row."""
        sizes, word_codes, counts = (unpack_numbers([value]) for value in packed)
        return ShardBigrams(np.repeat(np.arange(len(sizes)), sizes), word_codes, counts)


def count_bigrams(texts: DataFrame, grid: ShardGrid) -> DataFrame:
    """Count bigrams by shard. All texts contribute bigrams, but only `train` texts add to the counts (`customers`).

    Each shard has three `part` values. CELLS holds the bigrams in `cells` and the token count in `size`.
    CONTEXTS and WORDS hold the vocabularies, with one row per `bucket` containing `size` packed `words`.
    """
    schema = f"{BLOCK_SCHEMA}, customers binary, n_tokens long"
    blocks = texts.select("data", "train").mapInArrow(
        partial(_count_blocks, grid), schema
    )
    schema = "shard long, part long, bucket long, words binary, cells array<binary>, size long"
    return map_sorted_groups(
        blocks, ["shard"], [], partial(_merge_blocks, grid), schema
    )


def _sum_bigram_counts(
    contexts: np.ndarray, words: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    bigram_keys, inverse = np.unique(contexts << 32 | words, return_inverse=True)
    return (
        bigram_keys >> 32,
        bigram_keys & 0xFFFFFFFF,
        np.bincount(inverse, counts).astype(np.int64),
    )


def _count_blocks(grid: ShardGrid, batches: Batches) -> Batches:
    for texts in rebatch_by_bytes(batches, "data", TEXT_BATCH_BYTES):
        vocabulary, contexts, words, text_indices = tokenize(texts["data"])
        tokens = np.sort(
            contexts << 32
            | words << 1
            | texts["train"].to_numpy(zero_copy_only=False)[text_indices]
        )
        run_starts = np.flatnonzero(np.diff(tokens >> 1, prepend=-1))
        train_counts, total_counts = np.add.reduceat(tokens & 1, run_starts), np.diff(
            run_starts, append=len(tokens)
        )
        yield pa.RecordBatch.from_pylist(
            [
                block
                | {
                    "customers": pack_numbers(train_counts[indices]),
                    "n_tokens": int(total_counts[indices].sum()),
                }
                for block, indices in grid.deal(
                    vocabulary,
                    tokens[run_starts] >> 32,
                    (tokens[run_starts] & 0xFFFFFFFF) >> 1,
                )
            ]
        )


def _extend_vocabulary(
    vocabulary: pa.Array, codes: np.ndarray, packed: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    block_words, block_codes = unpack_sequences(packed.to_pylist())
    encoded = pa.concat_arrays([vocabulary, block_words]).dictionary_encode()
    return (
        encoded.dictionary,
        np.r_[codes, encoded.indices.to_numpy()[len(vocabulary) :][block_codes]],
    )


def _bucket_vocabulary(
    grid: ShardGrid, part: int, vocabulary: pa.Array, codes: np.ndarray
) -> tuple[list[dict], np.ndarray]:
    """Sort a vocabulary by hash and return one row per bucket, plus `codes` remapped to the new order."""
    hashes = _hash_words(vocabulary)
    order = np.argsort(hashes)
    ranks = np.empty(len(hashes), np.int64)
    ranks[order] = np.arange(len(order))
    rows = [
        {
            "part": part,
            "bucket": bucket,
            "words": pack_words(vocabulary.take(order[indices])),
            "size": len(indices),
        }
        for bucket, indices in group_indices_by_key(grid.bucket_of(hashes[order]))
    ]
    return rows, ranks[codes]


def _merge_blocks(grid: ShardGrid, batches: Batches) -> Batches:
    context_vocab = word_vocab = pa.array([], pa.binary())
    context_codes = word_codes = counts = np.zeros(0, np.int64)
    n_tokens = 0
    for blocks in rebatch_by_bytes(batches, "n_bytes", BLOCK_BATCH_BYTES):
        context_vocab, context_codes = _extend_vocabulary(
            context_vocab, context_codes, blocks["contexts"]
        )
        word_vocab, word_codes = _extend_vocabulary(
            word_vocab, word_codes, blocks["words"]
        )
        counts = np.r_[counts, unpack_numbers(blocks["customers"].to_pylist())]
        context_codes, word_codes, counts = _sum_bigram_counts(
            context_codes, word_codes, counts
        )
        n_tokens += pc.sum(blocks["n_tokens"]).as_py()
    context_rows, context_codes = _bucket_vocabulary(
        grid, CONTEXTS, context_vocab, context_codes
    )
    word_rows, word_codes = _bucket_vocabulary(grid, WORDS, word_vocab, word_codes)
    order = np.argsort(context_codes << 32 | word_codes)
    packed_bigrams = [
        pack_numbers(values)
        for values in (np.bincount(context_codes), word_codes[order], counts[order])
    ]
    bigram_row = {
        "part": CELLS,
        "bucket": 0,
        "words": None,
        "cells": packed_bigrams,
        "size": n_tokens,
    }
    shard_key = {"shard": blocks["shard"][0].as_py()}
    yield pa.RecordBatch.from_pylist(
        [shard_key | row for row in (bigram_row, *context_rows, *word_rows)]
    )
