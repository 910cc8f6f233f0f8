"""The genome side of the seed join, either computed for a single search or read from a stored index."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import from_arrow_schema

from readspark.config import require
from readspark.operators.genome import TILE_SIZE
from readspark.operators.seed_design import FLANK, count_seeds, get_cover_sizes
from readspark.operators.seed_pages import CHUNK_SCHEMA, deal, positions_of
from readspark.scratch import SizedDataFrame, measure

KEYS_PER_BUCKET = 1 << 22
PAGES_PER_BUCKET = 8

_SAMPLE_ONE_IN = 50
_MAX_BUCKETS = 100_000
_CHUNKS_PER_PAGE = 8
_MIN_RECORDS_PER_TASK = 1 << 17


@dataclass(frozen=True)
class KeyLayout:
    """Partitioning scheme for the seed index.

    K-mers of length `core` are distributed over `n_keys` join keys, and their pages of about `page_size`
    records over `n_buckets` buckets. The minimizer of every window of `cover` bases is indexed, once for
    all seed types, unless it has more unknown bases than the allowed number of `mismatches`.
    """

    mismatches: int
    core: int
    cover: int
    n_keys: int
    page_size: int
    n_buckets: int

    @classmethod
    def of(
        cls,
        tiles: SizedDataFrame,
        mismatches: int,
        sequence_counts: dict[int, int],
        bucket_keys: int = KEYS_PER_BUCKET,
    ) -> KeyLayout:
        """Choose the layout that shuffles the least data, given the `sequence_counts` per seed window.

        A seed costs as much as two genome positions.
        """
        cover_sizes = get_cover_sizes(min(sequence_counts), mismatches)
        page_size = bucket_keys // PAGES_PER_BUCKET
        core = cover_sizes.start
        n_bases = tiles.facts["n_letters"]
        n_records, cover = min(
            (
                2 * n_bases // (size - core + 2)
                + 2 * count_seeds(sequence_counts, mismatches, size),
                size,
            )
            for size in cover_sizes
        )
        parallelism = min(
            tiles.rows.sparkSession.sparkContext.defaultParallelism,
            n_records // _MIN_RECORDS_PER_TASK,
        )
        n_pages = max(2 * n_records // page_size, PAGES_PER_BUCKET * parallelism, 1)
        n_keys = min(1 << (n_pages - 1).bit_length(), 4**core)
        n_buckets = min(max(n_records // bucket_keys, parallelism, 1), _MAX_BUCKETS)
        return cls(mismatches, core, cover, n_keys, page_size, n_buckets)

    def slips(
        self,
        df: DataFrame,
        make_records: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]],
    ) -> DataFrame:
        """Apply `make_records` to each partition of `df` and pack the records into chunks by `key`."""
        n_keys = self.n_keys
        chunk_size = max(self.page_size // _CHUNKS_PER_PAGE, 1)
        return df.mapInArrow(
            lambda batches: deal(make_records(batches), n_keys, chunk_size),
            from_arrow_schema(CHUNK_SCHEMA),
        )

    def keys(self, tiles: SizedDataFrame, sampled: bool = False) -> DataFrame:
        """Return the genome positions in keyed chunks. Positions are numbered across tiles in `tile_no` order."""
        n_tasks = tiles.facts["n_letters"] // (_SAMPLE_ONE_IN * KEYS_PER_BUCKET) + 1
        tiles_df = (
            tiles.rows.sample(1 / _SAMPLE_ONE_IN, 0).repartition(n_tasks)
            if sampled
            else tiles.spread
        )
        sequences = tiles_df.selectExpr(
            "tile_no",
            f"binary(left(tile_letters, {TILE_SIZE + 2 * FLANK + self.cover})) AS text",
        )
        return self.slips(
            sequences,
            partial(positions_of, self.core, self.cover, self.mismatches, TILE_SIZE),
        )

    def index(self, tiles: SizedDataFrame) -> IndexedGenome:
        """Return the tiles with their pages of `positions`. The pages are lazy and recomputed on every read."""
        skewed_keys = SizedDataFrame(
            tiles.rows.sparkSession.range(0).selectExpr("id AS key", "1 AS n_lanes"),
            0,
            0,
            {},
        )
        if tiles.facts["n_letters"] > self.page_size:
            n_salts = expr(
                f"int(sum(n_records) * {_SAMPLE_ONE_IN} div {self.page_size}) + 1 AS n_lanes"
            )
            skewed_keys = measure(
                self.keys(tiles, sampled=True)
                .groupBy("key")
                .agg(n_salts)
                .where("n_lanes > 1")
            )
        salt = "pmod(hash(first), coalesce(n_lanes, 1)) AS lane"
        chunks = self.keys(tiles).join(broadcast(skewed_keys.rows), "key", "left")
        partitioned = chunks.selectExpr("key", salt, "slip").repartition(
            self.n_buckets, "key", "lane"
        )
        pages = partitioned.groupBy("key", "lane").agg(
            expr("collect_list(slip) AS positions")
        )
        return IndexedGenome(
            tiles.rows,
            tiles.n_rows,
            tiles.n_bytes,
            tiles.facts,
            pages,
            skewed_keys,
            self,
        )


@dataclass(frozen=True)
class IndexedGenome(SizedDataFrame):
    """Genome tiles with their seed index, `keys`. Once it is stored, searches do not need to recompute it.

    `keys` holds pages of `positions`, bucketed by `key` and the salt column `lane`. `crowded` lists the skewed
    keys with their salt count, `n_lanes`; all other keys have a single salt. `colors` is the colour-space index
    of the same genome, if one was built.
    """

    keys: DataFrame
    crowded: SizedDataFrame
    layout: KeyLayout
    colors: IndexedGenome | None = None

    def shortest(self, mismatches: int) -> int:
        """Return the minimum length at which sequences with that many mismatches are guaranteed to be found."""
        return max(self.layout.core * (mismatches + 1), self.layout.cover)

    def require_fit(self, mismatches: int, min_length: int) -> None:
        """Raise if a search with these parameters could miss alignments using this index."""
        max_mismatches = self.layout.mismatches
        require(
            mismatches <= max_mismatches and min_length >= self.shortest(mismatches),
            f"the index was built for {max_mismatches} mismatches in sequences from {self.shortest(max_mismatches)} letters,"
            f" but this job needs {mismatches} from {min_length}; build another",
        )

    def join(self, seeds: DataFrame, broadcast_seeds: bool) -> DataFrame:
        """Join the index with `seeds` on `key`.

        Only the seeds are broadcast or shuffled; the shuffle is skipped if they are already bucketed like the index.
        """
        if broadcast_seeds:
            return self.keys.join(broadcast(seeds), "key")
        salted_seeds = seeds if "lane" in seeds.columns else self.in_lanes(seeds)
        return self.keys.join(salted_seeds.hint("merge"), ["key", "lane"])

    def in_lanes(self, seeds: DataFrame) -> DataFrame:
        """Replicate each seed once per salt value (`lane`) of its key."""
        salts = "explode(sequence(0, coalesce(n_lanes, 1) - 1)) AS lane"
        return seeds.join(self.crowded.lookup, "key", "left").selectExpr(
            *seeds.columns, salts
        )


def get_min_probe_length(
    tiles: SizedDataFrame, mismatches: int, requested_length: int
) -> int:
    """Return `requested_length`, raised to the minimum probe length the index supports if the genome is indexed."""
    return (
        max(requested_length, tiles.shortest(mismatches))
        if isinstance(tiles, IndexedGenome)
        else requested_length
    )
