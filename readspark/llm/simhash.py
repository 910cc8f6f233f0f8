"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr
from xxhash import xxh64_intdigest

from readspark.errors import OptionError
from readspark.llm.batches import limit_arrow_batch_size, make_document_udf
from readspark.llm.gray_index import PAGE_SIZE, find_near_duplicate_edges
from readspark.llm.rows import TEXT_BYTES_SQL, deduplicate_by_group, row_key
from readspark.operators.components import components
from readspark.operators.skew import broadcast_or_salted_join
from readspark.scratch import materialize, measure

_SEED = 42


def simhash(text: bytes, shingle_words: int) -> int:
    """Return a signed 64-bit fingerprint in which each bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, `fingerprint`, `component_id`, `group_size` and `keeper`.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Documents are linked if the Hamming
    distance between their fingerprints is at most `max_distance`, and each connected component is a group.
    `component_id` is the group's smallest id, and `keeper` is the `row_key` of that document.

    A text with fewer than `shingle_words` words is a single shingle. Null and blank texts have
    fingerprint zero, so they form one group. Texts are never truncated. Duplicate rows remain
    separate members of the same group. `component_id` is null only if all ids in the group are null. If
    different texts tie for the smallest id, the lowest `row_key` is the `keeper`. Other columns
    are ignored, and empty input gives empty output.
    """
    if shingle_words < 1:
        raise OptionError("a shingle needs at least one word")
    fingerprint = make_document_udf(
        partial(simhash, shingle_words=shingle_words), "long"
    )(expr(TEXT_BYTES_SQL))
    with limit_arrow_batch_size(documents.sparkSession):
        fingerprinted = materialize(
            documents.select("doc_id", row_key(), fingerprint.alias("fingerprint"))
        )

    # Deduplicate fingerprints so the search and the graph process each once, however many copies a text has.
    unique_fingerprints = measure(
        fingerprinted.groupBy("fingerprint").agg(
            expr("count(*) AS n_rows"),
            expr("min(struct(doc_id IS NULL, doc_id, row_key)) AS lowest"),
        )
    )
    roots = components(
        find_near_duplicate_edges(unique_fingerprints, max_distance, page_size)
    ).withColumnRenamed("node", "fingerprint")
    members = materialize(
        unique_fingerprints.rows.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    groups = members.groupBy("root").agg(
        F.sum("n_rows").alias("group_size"), F.min("lowest").alias("lowest")
    )
    labels = broadcast_or_salted_join(
        members.select("fingerprint", "root"),
        measure(groups.filter("group_size > 1")),
        ["root"],
    )
    labels = labels.selectExpr(
        "fingerprint",
        "group_size",
        "lowest.doc_id AS lowest_id",
        "lowest.row_key AS keeper",
    )
    return broadcast_or_salted_join(
        fingerprinted, measure(labels), ["fingerprint"], "left"
    ).selectExpr(
        "doc_id",
        "row_key",
        "fingerprint",
        "coalesce(lowest_id, doc_id) AS component_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keeper, row_key) AS keeper",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, even if the `keeper` row is duplicated.

    All input columns are preserved, regardless of their names.
    """
    return deduplicate_by_group(
        documents, near_duplicate_groups(documents, shingle_words, max_distance)
    )
