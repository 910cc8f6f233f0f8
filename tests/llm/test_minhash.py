import random
from itertools import combinations

import numpy as np
import pytest

from readspark.errors import OptionError
from readspark.llm import set_links
from readspark.llm.minhash import (
    MinMaxHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from readspark.llm.queries import load, minhash_groups
from tests.comparing import assert_same_rows
from tests.llm.corpus import ROWS, generate_text, tokenize_words


def brute_force(rows, min_percent=85):
    """Group near-duplicates by all-pairs comparison, yielding (id, n_shingles, min_id, id == min_id, group_size)."""
    tokenized = [tokenize_words(row[1]) for row in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= min_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            merged = groups[a] | groups[b]
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    for row, shingles, group in zip(rows, shingle_sets, groups):
        min_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        yield row[0], len(shingles), min_id, row[0] == min_id, len(group)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def assert_groups(actual_df, texts):
    actual_df = actual_df.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id", "group_size"
    )
    assert_same_rows(actual_df, brute_force(list(enumerate(texts))))


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_plain_minhash():
    hasher = MinMaxHash()
    rng = np.random.default_rng(1)
    estimates = []
    for _ in range(3000):
        union = rng.integers(-(2**63), 2**63, 4)
        estimates.append(
            np.mean(hasher.signature(union[:3]) == hasher.signature(union[1:]))
        )
    minhash_variance = 0.5 * 0.5 / (hasher.n_bands * hasher.band_values)
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.003)
    assert np.var(estimates) == pytest.approx(minhash_variance * 2 / 3, rel=0.15)


def test_lsh_false_negative_rate_at_threshold_is_below_configured_limit():
    hasher = MinMaxHash(shingle_words=1, min_percent=85, miss_chance=0.05)
    n_missed = 0
    for trial in range(2000):
        words = [f"{trial}-{i}".encode() for i in range(40)]
        bands_a, bands_b = (
            hasher.sketch(b" ".join(subset))[2] for subset in (words[:37], words[3:])
        )
        n_missed += not (bands_a == bands_b).any()
    assert 0 < n_missed < 0.05 * 2000


def test_groups_match_brute_force(spark, odd_corpus):
    expected = list(brute_force(ROWS))
    assert {row[4] for row in expected} >= {1, 2, 3}
    assert_same_rows(minhash_groups(spark, odd_corpus), expected)


def test_chains_and_clusters_near_threshold_are_grouped_correctly(at_scale, documents):
    rng = random.Random(2)
    template = generate_text(1, 150)
    chain = [generate_text(2, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    cluster = [apply_random_edits(rng, template, rng.randint(2, 4)) for _ in range(100)]
    words = generate_text(3, 24).split()
    boundary_texts = [" ".join(words), " ".join(words[:21]), " ".join(words[4:])]
    texts = (
        chain
        + cluster
        + [apply_random_edits(rng, text, 2) for text in cluster[:40]]
        + boundary_texts
    )
    assert_groups(
        find_near_duplicate_groups(
            documents(texts), MinMaxHash(min_percent=85), page_shingles=2000
        ),
        texts,
    )


def test_duplicates_and_shared_passages_skip_page_comparison(
    spark, documents, monkeypatch
):
    rng = random.Random(4)
    template = generate_text(5, 200)
    passage = generate_text(6, 90)
    texts = [template] * 50 + [apply_random_edits(rng, template, 1) for _ in range(100)]
    texts += [passage + generate_text(1000 + i, 30) for i in range(100)]
    monkeypatch.delattr(set_links.JaccardSearch, "_visits")
    assert_groups(
        find_near_duplicate_groups(documents(texts), MinMaxHash(min_percent=85)), texts
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark, odd_corpus):
    input_df = load(spark, odd_corpus, "documents")
    deduplicated_df = drop_near_duplicates(input_df, MinMaxHash(min_percent=85))
    expected = {row[:2] for row, result in zip(ROWS, brute_force(ROWS)) if result[3]}
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input(spark, empty_corpus):
    assert minhash_groups(spark, empty_corpus).isEmpty()


@pytest.mark.parametrize(
    "options", [{"min_percent": 0}, {"shingle_words": 0}, {"miss_chance": 1}]
)
def test_rejects_invalid_options(options):
    with pytest.raises(OptionError):
        MinMaxHash(**options)
