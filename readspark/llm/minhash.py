"""Near-duplicate document detection using min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013).

Each permutation of the shingle hashes yields two signature values, its minimum and its maximum, so a
signature needs half as many permutations as standard MinHash. Each value matches between two sets with
probability equal to their Jaccard similarity. The two are negatively correlated, which reduces the
variance of the estimate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, monotonically_increasing_id
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from readspark.errors import OptionError
from readspark.llm.batches import limit_arrow_batch_size, make_document_udf
from readspark.llm.rows import TEXT_BYTES_SQL, deduplicate_by_group, row_key
from readspark.llm.set_links import SHINGLES_PER_PAGE, JaccardSearch
from readspark.operators.skew import broadcast_or_salted_join
from readspark.scratch import ScratchTables, materialize, workbench

_SHINGLE_BATCH_SIZE = 1 << 10


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hashing with shingles of `shingle_words` words and a Jaccard similarity threshold of `min_percent`.

    Each LSH band has `band_values` signature values. The number of bands is chosen so that a pair exactly at
    the threshold shares no band (a false negative) with probability below `miss_chance`.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_values: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self):
        if min(self.shingle_words, self.band_values) < 1:
            raise OptionError(
                "a shingle needs at least one word, and a band at least one value"
            )
        if not (0 < self.min_percent <= 100 and 0 < self.miss_chance < 1):
            raise OptionError(
                "the similarity must be 1 to 100 percent, and the chance of a miss between 0 and 1"
            )

    @property
    def n_bands(self) -> int:
        """Number of LSH bands. Always even, as each permutation group yields a band of minima and one of maxima."""
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_values
        return (
            2 * math.ceil(math.log(self.miss_chance, band_miss_prob) / 2)
            if band_miss_prob
            else 2
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One odd multiplier per signature value. Multiplying by an odd number permutes the 64-bit integers."""
        seeds = [b"permutation %d" % i for i in range(self.n_bands * self.band_values)]
        return np.array([xxh3_64_intdigest(seed) | 1 for seed in seeds], np.uint64)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the text's distinct shingles."""
        words = text.lower().split()
        ngrams = map(
            b" ".join,
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            ),
        )
        hashes = np.sort(
            np.fromiter(map(xxh3_64_intdigest, ngrams), np.uint64).view(np.int64)
        )
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the per-permutation minima of a non-empty shingle set, followed by the per-permutation maxima."""
        permutations = self._multipliers[: len(self._multipliers) // 2, None]
        minima, maxima = [], []
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = permutations * shingles[
                start : start + _SHINGLE_BATCH_SIZE
            ].view(np.uint64)
            minima.append(permuted.min(axis=1))
            maxima.append(permuted.max(axis=1))
        return np.concatenate([np.minimum.reduce(minima), np.maximum.reduce(maxima)])

    def sketch(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the text's shingle count, a digest of its shingle set, and one hash key per LSH band."""
        shingles = self.shingles(text)
        if not len(shingles):
            return 0, None, None
        band_keys = (
            (self.signature(shingles) * self._multipliers)
            .reshape(-1, self.band_values)
            .sum(axis=1)
        )
        return len(shingles), xxh3_128_digest(shingles), band_keys.view(np.int64)


def find_near_duplicate_groups(
    documents: DataFrame,
    hashing: MinMaxHash = MinMaxHash(),
    page_shingles: int = SHINGLES_PER_PAGE,
) -> DataFrame:
    """Return `doc_id`, `row_key`, `n_shingles`, `component_id`, `group_size` and `keeper` for each row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Documents that share an LSH band are
    candidate pairs, and are linked if their exact Jaccard similarity meets the threshold. Each group is a
    connected component: `component_id` is its smallest ID, and `keeper` is the `row_key` of that document.
    The input is scanned twice.

    A text shorter than the shingle size forms a single shingle. Null texts and texts without words have an
    empty shingle set and form singleton groups. Long texts are not truncated. Duplicate rows remain separate
    members of the same group. A null ID becomes the `component_id` only if every ID in the group is null. If
    different texts tie for the smallest ID, the lowest `row_key` is the `keeper`. Other columns are ignored,
    and empty input returns no rows.
    """
    texts = documents.select("doc_id", row_key(), expr(f"{TEXT_BYTES_SQL} AS data"))
    sketch = make_document_udf(
        hashing.sketch, "struct<n_shingles: long, set_key: binary, bands: array<long>>"
    )("data")
    with workbench(documents.sparkSession) as bench, limit_arrow_batch_size(
        documents.sparkSession
    ):
        sketches = bench.store(
            "rows",
            texts.withColumn("sketch", sketch).select("doc_id", "row_key", "sketch.*"),
        )

        # Deduplicate identical shingle sets so that the similarity search and the graph process each only once.
        distinct_sets = sketches.filter("n_shingles > 0").groupBy(
            "set_key", "n_shingles", "bands"
        )
        distinct_sets = distinct_sets.agg(
            expr("count(*) AS n_rows"),
            expr("min(struct(doc_id IS NULL, doc_id, row_key)) AS lowest"),
        )
        nodes = bench.store(
            "nodes", distinct_sets.withColumn("node", monotonically_increasing_id())
        )
        search = JaccardSearch(bench, hashing.min_percent, page_shingles)
        roots = search.components(
            nodes, partial(_build_shingle_sets, bench, hashing, texts, nodes)
        )

        members = (
            nodes.drop("bands")
            .join(roots, "node", "left")
            .withColumn("root", coalesce("root", "node"))
        )
        members = bench.store("grouped", members)
        groups = members.groupBy("root").agg(
            F.sum("n_rows").alias("group_size"), F.min("lowest").alias("lowest")
        )
        groups = groups.filter("group_size > 1").selectExpr(
            "root",
            "group_size",
            "lowest.doc_id AS lowest_id",
            "lowest.row_key AS keeper",
        )
        labels = broadcast_or_salted_join(
            members.select("set_key", "root"), bench.measure("groups", groups), ["root"]
        )
        labeled_df = broadcast_or_salted_join(
            sketches.drop("bands"), bench.measure("labels", labels), ["set_key"], "left"
        )
        return materialize(
            labeled_df.selectExpr(
                "doc_id",
                "row_key",
                "n_shingles",
                "coalesce(lowest_id, doc_id) AS component_id",
                "coalesce(group_size, 1) AS group_size",
                "coalesce(keeper, row_key) AS keeper",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Keep only the `keeper` of each group from `find_near_duplicate_groups`, once even if its row is duplicated.

    Texts without words are always kept. All input columns are preserved, regardless of their names.
    """
    return deduplicate_by_group(
        documents, find_near_duplicate_groups(documents, hashing)
    )


def _build_shingle_sets(
    bench: ScratchTables,
    hashing: MinMaxHash,
    texts: DataFrame,
    nodes: DataFrame,
    wanted: DataFrame,
):
    """Return `node`, `bands` and `shingles` for the nodes in `wanted`, using one representative text per node."""
    representatives = nodes.join(wanted, "node", "left_semi").select(
        "lowest.row_key", "node"
    )
    node_texts = texts.join(
        bench.measure("examples", representatives).lookup, "row_key"
    ).dropDuplicates(["node"])
    with_bands = node_texts.join(nodes.select("node", "bands").hint("merge"), "node")
    return with_bands.select(
        "node",
        "bands",
        make_document_udf(hashing.shingles, "array<long>")("data").alias("shingles"),
    )
