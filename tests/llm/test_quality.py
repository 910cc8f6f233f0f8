import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from readspark.llm.quality import (
    extract_domain,
    assess_document_quality,
    add_smoothed_host_rates,
)
from readspark.llm.queries import host_quality
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import ROWS, generate_text

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(doc_id, text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    counts = (
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, len(words), *counts, failed, not failed


def test_signals_match_brute_force(spark, odd_corpus):
    actual = [row[:8] for row in collect_rows(host_quality(spark, odd_corpus))]
    assert_same_rows(actual, [brute_force(row[0], row[1] or "") for row in ROWS])


def test_hosts_are_classified_by_smoothed_rates(at_scale):
    text_by_kind = {
        "clean": generate_text(1, 40),
        "short": "too short",
        "symbols": "$$$ ### " + generate_text(2, 30),
    }
    counts_by_host = {f"good{i}": (38, 1, 1) for i in range(8)}
    counts_by_host |= {
        "spam": (3, 57, 0),
        "shady": (20, 0, 40),
        "unlucky": (0, 0, 1),
        None: (1, 30, 1),
    }
    rows = [
        (kind, text_by_kind[kind], host and f"https://WWW.{host}.example/{i}")
        for host, counts in counts_by_host.items()
        for kind, count in zip(text_by_kind, counts)
        for i in range(count)
    ]
    pages_df = at_scale.createDataFrame(rows, "doc_id string, text string, url string")
    results = assess_document_quality(pages_df, extract_domain(col("url"))).collect()
    verdicts = {row.host: row.host_verdict for row in results}
    assert [verdicts[f"{name}.example"] for name in ("spam", "shady", "unlucky")] == [
        "rejected",
        "suspect",
        "trusted",
    ]
    retained = {
        (row.host, row.doc_id)
        for row in results
        if row.kept and not (row.host or "").startswith("good")
    }
    assert retained == {
        ("shady.example", "clean"),
        ("unlucky.example", "symbols"),
        (None, "clean"),
        (None, "symbols"),
    }


def test_fitted_prior_recovers_true_beta_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 4000)
    failures = rng.binomial(sizes, rng.beta(3, 9, 4000))
    hosts_df = spark.createDataFrame(
        zip(sizes.tolist(), failures.tolist()), "n_documents long, n_failed long"
    )
    for n_documents, n_failed, rate in collect_rows(add_smoothed_host_rates(hosts_df)):
        assert rate == pytest.approx((n_failed + 3) / (n_documents + 12), abs=0.02)


def test_empty_input(spark, empty_corpus):
    assert host_quality(spark, empty_corpus).isEmpty()
