import math
import struct
from collections import Counter
from functools import reduce
from itertools import count

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from readspark.errors import OptionError
from readspark.llm.mixing import MixingTarget, mix_sources, compute_source_weights
from readspark.llm.queries import source_mixture
from readspark.session import overridden
from tests.comparing import assert_same_rows
from tests.labs import NO_OPTIMIZATION_SETTINGS
from tests.llm.corpus import ROWS, tokenize_words

SIZES = [900_000, 80_000, 15_000, 5_000]


def weights(spark, **target_options):
    sources_df = spark.sql(
        f"SELECT explode(array({', '.join(map(str, SIZES))})) AS source_tokens"
    )
    return compute_source_weights(sources_df, MixingTarget(**target_options)).collect()


def normalized_entropy(shares):
    return -sum(share * math.log(share) for share in shares) / math.log(len(shares))


def test_exponent_achieves_target_entropy(spark):
    rows = weights(spark, entropy=0.8, max_epochs=None)
    assert normalized_entropy([row.weight for row in rows]) == pytest.approx(
        0.8, abs=1e-6
    )
    scale = sum(size ** rows[0].exponent for size in SIZES)
    assert [row.weight for row in rows] == pytest.approx(
        [row.source_tokens**row.exponent / scale for row in rows]
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    rows = weights(spark, entropy=0.99, max_epochs=3)
    assert max(row.budget / row.source_tokens for row in rows) == pytest.approx(
        3, abs=1e-3
    )
    with pytest.raises(OptionError, match="cannot fill"):
        weights(spark, max_epochs=1.5, budget=2_000_000)


def test_weights_are_uniform_without_constraints(spark):
    assert {row.weight for row in weights(spark, entropy=None, max_epochs=None)} == {
        0.25
    }


def test_sampling_meets_budgets_evenly_and_deterministically(spark):
    source_expr = "CASE WHEN id % 20 = 0 THEN NULL WHEN id % 20 < 4 THEN 'medium' ELSE 'hot' END AS source"
    corpus_df = spark.range(0, 4000, 1, 4).selectExpr(
        "id AS doc_id", source_expr, "1 + id * 7 % 40 AS size"
    )
    target = MixingTarget(entropy=0.9, budget=60_000, block_tokens=300)
    samples = mix_sources(corpus_df, col("source"), col("size"), target).collect()

    for name, n_documents in (("hot", 3200), ("medium", 600), (None, 200)):
        source_samples = [row for row in samples if row.source == name]
        assert (
            abs(
                sum(row.n_tokens for row in source_samples)
                - source_samples[0].weight * 60_000
            )
            <= 21
        )
        doc_counts = [
            *Counter(row.doc_id for row in source_samples).values(),
            *[0] * n_documents,
        ][:n_documents]
        assert max(doc_counts) - min(doc_counts) <= 1 and max(doc_counts) <= 4
        first_half_tokens = sum(
            row.n_tokens for row in source_samples if row.progress < 0.5
        )
        assert first_half_tokens == pytest.approx(
            source_samples[0].weight * 30_000, rel=0.1
        )

    block_order = sorted(
        {(row.progress, row.epoch, row.block) for row in samples if row.source is None}
    )
    first_epoch, second_epoch = (
        [block for _, epoch, block in block_order if epoch == i] for i in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    with overridden(spark, NO_OPTIMIZATION_SETTINGS):
        assert_same_rows(
            mix_sources(corpus_df.repartition(7), col("source"), col("size"), target),
            samples,
        )


def spark_xxhash64(*parts: bytes) -> int:
    """Reproduce Spark's xxhash64, which seeds each part's hash with the hash of the preceding parts."""
    return (
        reduce(lambda seed, part: xxh64_intdigest(part, seed), parts, 42) + 2**63
    ) % 2**64 - 2**63


def sample_sequentially(source, sizes, budget, target):
    """Sample documents epoch by epoch until less than half of the next one fits in the remaining budget."""
    seed, n_blocks = struct.pack("<i", target.seed), 1
    while n_blocks * target.block_tokens < sum(sizes.values()):
        n_blocks *= 2
    hash_keys = {
        doc_id: spark_xxhash64(seed, struct.pack("<q", doc_id)) for doc_id in sizes
    }
    for epoch in count():
        a, b = (
            spark_xxhash64(
                seed, struct.pack("<i", n), source.encode(), struct.pack("<i", epoch)
            )
            for n in (1, 2)
        )
        for _, key, doc_id in sorted(
            ((key * (a | 1) + b) % n_blocks, key, doc_id)
            for doc_id, key in hash_keys.items()
        ):
            if sizes[doc_id] > 2 * budget:
                return
            budget -= sizes[doc_id]
            yield doc_id, epoch, key % n_blocks


def test_samples_match_brute_force(spark):
    rows = [
        (
            i,
            "small" if i % 25 == 0 else "medium" if i % 5 == 0 else "hot",
            1 + i * 7 % 41,
        )
        for i in range(900)
    ]
    target = MixingTarget(
        entropy=0.9, max_epochs=None, budget=15_000, block_tokens=200, seed=5
    )
    sources = {
        name: {i: size for i, source, size in rows if source == name}
        for name in ("small", "medium", "hot")
    }
    low, high = 0, 1
    for _ in range(50):
        raw_weights = [
            sum(sizes.values()) ** ((low + high) / 2) for sizes in sources.values()
        ]
        shares = [value / sum(raw_weights) for value in raw_weights]
        low, high = (
            ((low + high) / 2, high)
            if normalized_entropy(shares) > target.entropy
            else (low, (low + high) / 2)
        )
    expected = [
        sample
        for (name, sizes), share in zip(sources.items(), shares)
        for sample in sample_sequentially(
            name, sizes, round(share * target.budget), target
        )
    ]
    corpus_df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    actual_df = mix_sources(corpus_df, col("source"), col("size"), target)
    assert_same_rows(actual_df.select("doc_id", "epoch", "block"), expected)


def test_handles_edge_case_rows_without_python_udfs(spark, odd_corpus):
    mixture_df = source_mixture(spark, odd_corpus)
    samples = mixture_df.collect()
    inputs = {
        (doc_id, source, len(tokenize_words(text)))
        for doc_id, text, _, source, _ in ROWS
        if tokenize_words(text)
    }
    assert {(row.doc_id, row.source, row.n_tokens) for row in samples} <= inputs
    assert {row.source for row in samples} == {"big", "medium", "small", None}
    assert set(Counter(row.epoch for row in samples if row.doc_id == 500).values()) == {
        2
    }
    assert "Python" not in mixture_df._jdf.queryExecution().toString()


def test_empty_input(spark, empty_corpus):
    assert source_mixture(spark, empty_corpus).isEmpty()
