"""Corpus operators with their production settings, applied to a directory of Parquet tables.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url, html) and
`benchmark` (item_id, text). Each query processes full tables and untruncated texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from readspark.llm import (
    decontamination,
    html_text,
    language_model,
    licenses,
    minhash,
    mixing,
    pii,
    quality,
    repeats,
    simhash,
)
from readspark.scratch import materialize
from readspark.sources.tables import table_path


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `tables_dir`."""
    return spark.read.parquet(table_path(tables_dir, name))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the visible text of each page."""
    pages = html_text.extract_text(load(spark, tables_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and group, using 4-word shingles and Hamming distance <= 4."""
    groups = simhash.near_duplicate_groups(
        load(spark, tables_dir, "documents"), shingle_words=4, max_distance=4
    )
    fingerprint_sql = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups.selectExpr("doc_id", fingerprint_sql, "component_id", "group_size")


def minhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 5-word shingles and Jaccard similarity >= 85%."""
    hasher = minhash.MinMaxHash(shingle_words=5, min_percent=85)
    groups = minhash.find_near_duplicate_groups(
        load(spark, tables_dir, "documents"), hasher
    )
    return groups.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "group_size",
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matching benchmark items."""
    report = decontamination.measure_contamination(
        load(spark, tables_dir, "documents"), load(spark, tables_dir, "benchmark")
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
        "n_near",
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with 95% of the entropy of a uniform distribution over sources."""
    n_words = mixing.word_count(col("text")).alias("n_words")
    word_counts = materialize(
        load(spark, tables_dir, "documents").select("doc_id", "source", n_words)
    )
    return mixing.mix_sources(word_counts, col("source"), col("n_words")).drop(
        "n_words"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how much of each document is lost by removing all repeated 400-byte substrings.

    This includes repeats within a document and misses shorter copied passages, so the report also counts
    the passages of over 50 words shared with another document, and the words in them.
    """
    documents = load(spark, tables_dir, "documents")
    shared_passages = repeats.find_shared_passages(documents, min_words=51)
    removal_stats = repeats.remove_repeated_substrings(
        documents, min_bytes=400
    ).selectExpr(
        "row_key",
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
    return removal_stats.join(shared_passages.lookup, "row_key", "left").selectExpr(
        *removal_stats.columns[1:],
        "coalesce(aggregate(passages, 0L, (n, passage) -> n + passage.end - passage.start), 0) AS n_shared_words",
        "bigint(coalesce(array_size(passages), 0)) AS n_shared_passages",
        "passages IS NOT NULL AS shares_passage",
    )


def host_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality signals and filter result, using `source` as the host."""
    return quality.assess_document_quality(
        load(spark, tables_dir, "documents"), col("source")
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "host_rate",
        "host_verdict",
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four kinds that are always reported."""
    base_kinds = tuple(
        recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.always
    )

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return pii.detect_pii(load(spark, tables_dir, "documents")).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(pii_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in base_kinds
        ],
        f"sha2({format_spans_sql(f'filter(pii_spans, span -> span.kind IN {base_kinds})')}, 256) AS base_sha256",
        f"{format_spans_sql('pii_spans')} AS spans",
        "array_join(pii_spans.score, ',') AS scores",
        "bigint(size(pii_spans)) AS n_spans",
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with a seventh of the documents held out."""
    is_train = expr("crc32(binary(string(doc_id))) % 7 != 2")
    scores = language_model.score_documents(
        load(spark, tables_dir, "documents"), is_train
    )
    return scores.selectExpr(
        "doc_id",
        "NOT trained AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licenses it matches in full or declares."""
    return licenses.scan_licenses(load(spark, tables_dir, "documents")).selectExpr(
        "doc_id",
        "canonical_sha256",
        "whole_text_license",
        "array_join(licenses, ',') AS licenses",
        "bigint(size(matches)) AS n_matches",
    )
