import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from readspark.llm import gray_index
from readspark.llm.queries import load, simhash_groups
from readspark.llm.simhash import drop_near_duplicates, simhash
from readspark.scratch import measure
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import ROWS, tokenize_words


def fingerprint(text):
    words = tokenize_words(text)
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {frozenset(members) for members in components.values()}


def find_all_near_pairs(fingerprints, max_distance):
    bits = np.array(fingerprints).view(np.uint64)
    return [
        (fingerprints[a], fingerprints[b])
        for a, b in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    ]


@pytest.fixture(scope="module")
def wanted_groups():
    fingerprints = [fingerprint(row[1]) for row in ROWS]
    edges = [
        (a, b)
        for a in range(len(ROWS))
        for b in range(a)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return [
        [(ROWS[i][0], fingerprints[i]) for i in members]
        for members in find_connected_components(range(len(ROWS)), edges)
    ]


def lowest_id(group):
    return min((doc_id for doc_id, _ in group if doc_id is not None), default=None)


def test_groups_match_brute_force(spark, odd_corpus, wanted_groups):
    assert any(len({bits for _, bits in group}) > 1 for group in wanted_groups)
    expected = [
        (doc_id, f"{bits:016x}", lowest_id(group), len(group))
        for group in wanted_groups
        for doc_id, bits in group
    ]
    assert_same_rows(simhash_groups(spark, odd_corpus), expected)


def test_deduplication_keeps_one_row_per_group_without_broadcasts(
    at_scale, odd_corpus, wanted_groups
):
    documents_df = load(at_scale, odd_corpus, "documents")
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(lowest_id(group),) for group in wanted_groups],
    )


def test_short_text_simhash_matches_spark_xxhash64(spark):
    assert (
        simhash("Two  WÖrds".encode(), 4)
        == spark.range(1).select(xxhash64(lit("two wÖrds"))).first()[0]
    )


@pytest.mark.parametrize(("distance", "page_size"), [(4, 13), (1, 200), (7, 5000)])
def test_index_components_match_all_pairs_components(spark, distance, page_size):
    rng = random.Random(distance)
    fingerprints = [0, -1, *(rng.getrandbits(64) - (1 << 63) for _ in range(400))]
    for _ in range(900):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
        )
        fingerprints.append(
            ((rng.choice(fingerprints) + (1 << 63)) ^ flip_mask) - (1 << 63)
        )
    fingerprints = sorted(set(fingerprints))
    measured = measure(
        spark.createDataFrame([(bits,) for bits in fingerprints], "fingerprint long")
    )
    edges = collect_rows(
        gray_index.find_near_duplicate_edges(measured, distance, page_size)
    )
    pairs = find_all_near_pairs(fingerprints, distance)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )


def test_dense_group_produces_few_edges(spark):
    edges = collect_rows(
        gray_index.find_near_duplicate_edges(
            measure(spark.range(1024).toDF("fingerprint")), 4
        )
    )
    assert (
        len(find_connected_components(range(1024), edges)) == 1
        and len(edges) < 3 * 1024
    )


def test_empty_corpus_returns_no_groups(spark, empty_corpus):
    assert simhash_groups(spark, empty_corpus).isEmpty()
