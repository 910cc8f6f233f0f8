"""Heuristic quality filtering at the document and host level.

Word-count heuristics are noisy for individual documents, but a consistently high failure rate
identifies a low-quality host. Each host's failure rate is shrunk toward the global mean using a beta
prior fitted across all hosts, so a small sample (such as two failures in three pages) doesn't reject it.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, lower, regexp_replace, try_parse_url

from readspark.llm.batches import limit_arrow_batch_size, make_document_udf
from readspark.llm.rows import TEXT_BYTES_SQL, row_key, anti_join_documents
from readspark.operators.skew import broadcast_or_salted_join
from readspark.reporting import log
from readspark.scratch import materialize, measure

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5

# ASCII whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_HALF_WEIGHT_DOC_COUNT = 10


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Short or repetitive documents are always dropped; the other rules apply via the host verdict.

    A host is `suspect` or `rejected` if the smoothed fraction of its documents failing any rule exceeds
    the corresponding rate. For a suspect host, documents that fail any rule are dropped; for a rejected
    host, all are. The prior strength is clipped to `prior_documents`, so by default it is at least
    that of a uniform prior and stays finite even when all hosts have the same rate.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3, 10)
    suspect_rate: float = 0.5
    rejected_rate: float = 0.8
    prior_documents: tuple[float, float] = (2.0, 10_000.0)

    def base_failures(self) -> dict[str, str]:
        """Return SQL failure conditions, keyed by name, for the rules that reject a document regardless of host."""
        return {
            "too_short": f"n_words < {self.min_words}",
            "repetitive": f"100 * n_repeat_words > {self.max_repeat_percent} * n_words",
        }

    def failures(self) -> dict[str, str]:
        """Return SQL failure conditions for all rules, keyed by name."""
        min_length, max_length = self.mean_word_length
        return self.base_failures() | {
            "symbols": f"n_symbols > {self.max_symbols_per_word} * n_words",
            "duplicate_lines": f"n_dup_lines > {self.max_dup_line_share} * n_lines",
            "word_length": f"word_chars NOT BETWEEN {min_length} * n_words AND {max_length} * n_words",
        }


def text_signals(text: bytes) -> tuple[int, ...]:
    """Count a text's words, word characters, symbols, non-blank lines, duplicate lines and words in repeated n-grams."""
    words = text.split()
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return (
        len(words),
        len(text.translate(None, _UNCOUNTED_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_ngrams(words),
    )


def _count_words_in_repeated_ngrams(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_WINDOW_WORDS))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    starts = np.flatnonzero(np.fromiter(map(ngram_counts.get, ngrams), np.int64) > 1)
    return int(np.minimum(np.diff(starts), _WINDOW_WORDS).sum()) + _WINDOW_WORDS


def extract_domain(url: Column) -> Column:
    """Return the URL's lowercased host without a leading `www.` or `m.`, or null if it has no host."""
    return regexp_replace(
        lower(try_parse_url(url, lit("HOST"))), r"^(www\d*|m)\.|\.$", ""
    )


def add_smoothed_host_rates(
    hosts: DataFrame,
    prior_documents: tuple[float, float] = QualityRules.prior_documents,
) -> DataFrame:
    """Add `host_rate`, the posterior mean of `n_failed / n_documents` under a prior fitted to all hosts.

    Uses the weighted method of moments (Kleinman, 1973): the prior variance is the variance of host rates
    in excess of binomial noise. Weights saturate with host size, so no single large host dominates the prior.
    """
    weight = f"(n_documents / (n_documents + {_HALF_WEIGHT_DOC_COUNT}))"
    raw_rate = "(n_failed / n_documents)"
    moment_terms = {
        "weights": weight,
        "squared_weights": f"pow({weight}, 2)",
        "noise": f"{weight} / n_documents",
        "squared_noise": f"pow({weight}, 2) / n_documents",
        "rates": f"{weight} * {raw_rate}",
        "squared_rates": f"{weight} * pow({raw_rate}, 2)",
    }
    host_stats = measure(
        hosts, **{name: f"sum({term})" for name, term in moment_terms.items()}
    )
    sums, fitted_strength = host_stats.facts, np.inf
    mean = sums["rates"] / sums["weights"] if host_stats.n_rows else 0.0
    if host_stats.n_rows > 1 and 0 < mean < 1:
        noise = sums["noise"] - sums["squared_noise"] / sums["weights"]
        excess_variance = (sums["squared_rates"] - mean * sums["rates"]) / (
            mean * (1 - mean)
        ) - noise
        max_excess_variance = (
            sums["weights"] - sums["squared_weights"] / sums["weights"] - noise
        )
        if excess_variance > 0 and max_excess_variance > 0:
            fitted_strength = max_excess_variance / excess_variance - 1
    if (
        strength := float(np.clip(fitted_strength, *prior_documents))
    ) != fitted_strength:
        log.warning(
            "the hosts' fitted prior counts for %g documents; prior_documents makes it %g",
            fitted_strength,
            strength,
        )
    smoothed_rate = (col("n_failed") + strength * mean) / (
        col("n_documents") + strength
    )
    return host_stats.rows.withColumn("host_rate", smoothed_rate)


def assess_document_quality(
    documents: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's quality signals, `failed_rules`, `base_failed`, `host_rate`, `host_verdict` and `kept`.

    Words are split on ASCII whitespace. Null or empty text has no words and fails as too short. Text is
    never truncated. Duplicate rows each produce an output row and count toward their host, and a null
    `doc_id` is treated like any other id. Documents with a null `host` have no host verdict, so only
    the base rules can reject them. Other columns are ignored, and empty input produces no rows.
    """
    signal_schema = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"
    signals = make_document_udf(text_signals, signal_schema)(
        expr(TEXT_BYTES_SQL)
    ).alias("signals")
    failed_rules_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in rules.failures().items()
    )
    rule_results = (
        documents.select(
            "doc_id", row_key(host), host.cast("string").alias("host"), signals
        )
        .select("doc_id", "row_key", "host", "signals.*")
        .selectExpr(
            "*",
            f"array_compact(array({failed_rules_sql})) AS failed_rules",
            f"{' OR '.join(rules.base_failures().values())} AS base_failed",
        )
    )
    with limit_arrow_batch_size(documents.sparkSession):
        rule_results = materialize(rule_results)
    host_counts = (
        rule_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            expr("count(*) AS n_documents"),
            expr("count_if(size(failed_rules) > 0) AS n_failed"),
        )
    )
    verdict_sql = f"""CASE WHEN host_rate > {rules.rejected_rate} THEN 'rejected'
        WHEN host_rate > {rules.suspect_rate} THEN 'suspect' ELSE 'trusted' END AS host_verdict"""
    host_verdicts = measure(
        add_smoothed_host_rates(host_counts, rules.prior_documents).selectExpr(
            "host", "host_rate", verdict_sql
        )
    )
    kept_sql = """CASE host_verdict WHEN 'rejected' THEN false WHEN 'suspect' THEN size(failed_rules) = 0
        ELSE NOT base_failed END AS kept"""
    return broadcast_or_salted_join(
        rule_results, host_verdicts, ["host"], "left"
    ).selectExpr("*", kept_sql)


def drop_low_quality_documents(
    documents: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `assess_document_quality` marks as `kept`, with all columns unchanged."""
    rejected_keys = (
        assess_document_quality(documents, host, rules)
        .filter("NOT kept")
        .select("row_key")
        .distinct()
    )
    return anti_join_documents(documents, row_key(host), measure(rejected_keys))
