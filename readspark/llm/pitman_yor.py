"""Distributed Gibbs sampling of a hierarchical Pitman-Yor bigram model over a sharded corpus.

In Chinese restaurant process terms, each context is a restaurant whose customers are the words that
follow it. Each table adds one customer to a parent restaurant shared by all contexts, and the parent's
base distribution is uniform over the vocabulary plus one unknown word.

Each sweep has two stages. First, every shard resamples the table counts of its cells (distinct bigrams)
and counts customers and tables per word. Then every bucket aggregates those partial counts, resamples
the parent, and returns the weights for the next sweep. Words are shuffled as strings only in the first
sweep. Later sweeps identify them by their indices within the bucket (`slots`).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from readspark.errors import OptionError
from readspark.llm.batches import Batches, map_sorted_groups
from readspark.llm.bigrams import CELLS, CONTEXTS, SEATING, WORDS, ShardBigrams
from readspark.llm.packing import pack_numbers, unpack_numbers, unpack_words
from readspark.llm.seating import PitmanYorParams
from readspark.scratch import ScratchTables

_ROUTING_COLUMNS = ["shard", "part", "bucket"]


@dataclass(frozen=True)
class ModelOptions:
    """Model and sampler options. Predictions are averaged over `chains` independent chains of `sweeps` Gibbs sweeps.

    Each task processes the bigrams from roughly `shard_bytes` of text.
    """

    contexts: PitmanYorParams = PitmanYorParams(discount=0.8, strength=10.0)
    parent: PitmanYorParams = PitmanYorParams(discount=0.7, strength=10.0)
    chains: int = 3
    sweeps: int = 4
    seed: int = 0
    shard_bytes: int = 1 << 24

    def __post_init__(self):
        if min(self.chains, self.sweeps, self.shard_bytes) < 1 or self.seed < 0:
            raise OptionError(
                "chains, sweeps and shard_bytes must be positive, and the seed not negative"
            )


@dataclass(frozen=True)
class ParentTotals:
    """Distinct and total training token counts, plus the parent's customer and table counts per chain."""

    n_types: int
    n_tokens: int
    customers: np.ndarray
    tables: np.ndarray


def sample_seating(
    scratch: ScratchTables, shards: DataFrame, options: ModelOptions
) -> tuple[DataFrame, ParentTotals]:
    """Run all sweeps and return the per-`shard` rows and parent totals for `predict`. Sweep 0 initializes one table per cell."""
    cells = shards.filter(f"part = {CELLS}").select(*_ROUTING_COLUMNS, "cells")
    sweep_input = shards
    parent = None
    parent_pull = np.full((options.chains, 1), options.parent.discount)
    sum_exprs = {f"sum{i}": f"sum(sums[{i}])" for i in range(2 + 2 * options.chains)}
    schema = "shard long, part long, bucket long, slots binary, numbers binary"
    for sweep in range(options.sweeps + 1):
        resample = partial(_resample_shard, options, sweep, parent)
        shard_counts = scratch.store(
            "tallies", map_sorted_groups(sweep_input, ["shard"], [], resample, schema)
        )

        aggregate = partial(_aggregate_bucket, options, sweep, parent_pull)
        word_counts = shard_counts.filter(f"part != {SEATING}")
        aggregated = map_sorted_groups(
            word_counts,
            ["part", "bucket"],
            ["shard"],
            aggregate,
            f"{schema}, size long, sums array<long>",
        )
        totals = scratch.measure("totals", aggregated, **sum_exprs)

        n_types, n_tokens, *chain_totals = (
            totals.facts[name] or 0 for name in sum_exprs
        )
        parent = ParentTotals(n_types, n_tokens, *np.reshape(chain_totals, (2, -1, 1)))
        rng = np.random.default_rng([options.seed, sweep])
        parent_pull = options.parent.draw_pull(parent.tables, rng) / (n_types + 1)
        sweep_input = cells.unionByName(
            totals.rows.drop("sums"), allowMissingColumns=True
        )

    seating = shard_counts.filter(f"part = {SEATING}").select(
        *_ROUTING_COLUMNS, "numbers"
    )
    counts = scratch.store("totals", totals.rows.select(seating.columns)).union(
        scratch.store("tallies", seating)
    )
    return shards.unionByName(counts, allowMissingColumns=True), parent


def _part(rows: pa.Table, part: int, column: str) -> pa.Table:
    """Return the rows of `part` with a non-null `column`, sorted by bucket to align with the shard's vocabulary."""
    return rows.filter(
        pc.and_(pc.equal(rows["part"], part), pc.is_valid(rows[column]))
    ).sort_by("bucket")


def _values(rows: pa.Table, part: int, column: str) -> list:
    return _part(rows, part, column)[column].to_pylist()


def _unpack_part_numbers(rows: pa.Table, part: int) -> np.ndarray:
    return unpack_numbers(_values(rows, part, "numbers"))


def _sum_by_index(indices: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return np.array([np.bincount(indices, row, size) for row in counts], np.int64)


def _split_and_pack(values: np.ndarray, sizes: list[int]) -> pa.Array:
    return pa.array(
        [
            pack_numbers(chunk)
            for chunk in np.split(values, np.cumsum(sizes)[:-1], axis=-1)
        ]
    )


def _resample_shard(
    options: ModelOptions, sweep: int, parent: ParentTotals | None, batches: Batches
) -> Batches:
    rows = pa.Table.from_batches(list(batches))
    shard = rows["shard"][0].as_py()
    cells = ShardBigrams.unpack(*_values(rows, CELLS, "cells"))

    # A cell with one customer always has exactly one table, so only tables beyond the first are sampled.
    repeated_cells = np.flatnonzero(cells.customers > 1)
    extra_tables = np.zeros((options.chains, len(repeated_cells)), np.int64)
    if parent:
        parent_probs = _unpack_part_numbers(rows, WORDS)[
            :, cells.word_of[repeated_cells]
        ] / (options.parent.strength + parent.customers)
        new_table_weights = (
            _unpack_part_numbers(rows, CONTEXTS)[:, cells.context_of[repeated_cells]]
            * parent_probs
        )
        rng = np.random.default_rng([options.seed, sweep, SEATING, shard])
        extra_tables = (
            options.contexts.draw_tables(
                cells.customers[repeated_cells], new_table_weights, rng
            )
            - 1
        )
    column_names = [*_ROUTING_COLUMNS, "slots", "numbers"]
    yield pa.record_batch(
        [[shard], [SEATING], [0], [b""], [pack_numbers(extra_tables)]], column_names
    )

    for part, codes in ((CONTEXTS, cells.context_of), (WORDS, cells.word_of)):
        key_column = "slots" if parent else "words"
        buckets = _part(rows, part, key_column)
        sizes = buckets["size"].to_pylist()
        customers, first_tables = _sum_by_index(
            codes, [cells.customers, cells.customers > 0], sum(sizes)
        )
        counts = np.vstack(
            [
                customers,
                first_tables
                + _sum_by_index(codes[repeated_cells], extra_tables, sum(sizes)),
            ]
        )
        bucket_counts = buckets.select([*_ROUTING_COLUMNS, key_column]).append_column(
            "numbers", _split_and_pack(counts, sizes)
        )
        yield from bucket_counts.rename_columns(column_names).to_batches()


def _aggregate_bucket(
    options: ModelOptions, sweep: int, parent_pull: np.ndarray, batches: Batches
) -> Batches:
    """Aggregate one bucket and emit sampled weights for each shard's words, or their total counts on the last sweep."""
    rows = pa.concat_batches(list(batches))
    part = rows["part"][0].as_py()
    bucket = rows["bucket"][0].as_py()
    rng = np.random.default_rng([options.seed, sweep, part, bucket])
    shard_counts = [unpack_numbers([packed]) for packed in rows["numbers"].to_pylist()]
    sizes = [counts.shape[1] for counts in shard_counts]
    packed_keys = rows["slots"].to_pylist()
    slots = (
        unpack_numbers(packed_keys)
        if sweep
        else unpack_words(packed_keys).dictionary_encode().indices.to_numpy()
    )
    counts = _sum_by_index(slots, np.hstack(shard_counts), slots.max() + 1)

    sums = None
    if part == CONTEXTS:
        weights = options.contexts.draw_pull(counts[1:], rng)
    else:
        new_table_weights = np.repeat(parent_pull, counts.shape[1])[None]
        tables = options.parent.draw_tables(
            counts[1:].ravel(), new_table_weights, rng
        ).reshape(options.chains, -1)
        weights = (
            rng.standard_gamma(counts[1:] - options.parent.discount * tables)
            + parent_pull
        )
        counts = np.vstack([counts, tables])
        sums = [np.count_nonzero(counts[0]), *counts.sum(axis=1)]
    yield pa.record_batch(
        {
            **{name: rows[name] for name in _ROUTING_COLUMNS},
            "slots": rows["slots"] if sweep else _split_and_pack(slots, sizes),
            "numbers": _split_and_pack(
                (counts if sweep == options.sweeps else weights).take(slots, axis=1),
                sizes,
            ),
            "size": sizes,
            "sums": pa.array([sums] + [None] * (len(sizes) - 1), pa.list_(pa.int64())),
        }
    )


@dataclass(frozen=True)
class Predictions:
    """A shard's vocabularies and cells, with each cell's `probability` and each word's training `frequency`."""

    contexts: pa.Array
    words: pa.Array
    cells: ShardBigrams
    probability: np.ndarray
    frequency: np.ndarray


def predict(rows: pa.Table, parent: ParentTotals, options: ModelOptions) -> Predictions:
    """Compute a shard's predictive probabilities, averaged over the chains."""
    cells = ShardBigrams.unpack(*_values(rows, CELLS, "cells"))
    context_counts = _unpack_part_numbers(rows, CONTEXTS)
    word_counts = _unpack_part_numbers(rows, WORDS)
    parent_customers, parent_tables = np.split(word_counts[1:], 2)
    base_weight = options.parent.new_table_weight(parent.tables) / (parent.n_types + 1)
    parent_probs = (
        parent_customers - options.parent.discount * parent_tables + base_weight
    )
    parent_probs /= options.parent.strength + parent.customers

    tables = np.minimum(cells.customers, 1.0)
    tables[cells.customers > 1] += _unpack_part_numbers(rows, SEATING).mean(axis=0)
    weight = cells.customers - options.contexts.discount * tables
    for backoff_weights, backoff_probs in zip(
        options.contexts.new_table_weight(context_counts[1:]) / options.chains,
        parent_probs,
    ):
        weight += backoff_weights[cells.context_of] * backoff_probs[cells.word_of]
    probability = (
        weight / (options.contexts.strength + context_counts[0])[cells.context_of]
    )
    vocabularies = [
        unpack_words(_values(rows, part, "words")) for part in (CONTEXTS, WORDS)
    ]
    return Predictions(*vocabularies, cells, probability, word_counts[0].copy())
