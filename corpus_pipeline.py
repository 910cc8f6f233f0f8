"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, mask and mix.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables. Each
result is materialized as Parquet, so losing an executor never recomputes an earlier stage.

All stages handle nulls in any column, empty and very long texts, duplicate rows and empty input.
All but the last preserve the input columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from readspark.llm.decontamination import drop_contaminated
from readspark.llm.mixing import mix_sources
from readspark.llm.pii import mask_pii
from readspark.llm.quality import drop_low_quality_documents
from readspark.llm.queries import load
from readspark.llm.simhash import drop_near_duplicates
from readspark.scratch import materialize, workbench


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and those that fail source-level quality checks.

    Duplicate rows are kept or dropped together. A document with no source is evaluated on its own.
    """
    return drop_low_quality_documents(docs, col("source"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates.

    Texts with no words form one group, identical rows are kept once, and null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in 13-grams that also occur in the benchmark.

    Texts with no words are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. All rows are kept, and nulls stay null."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input's word count, with source weights smoothed to 95% of the uniform entropy.

    A document yields one row each time it is sampled; documents with no words yield none. Null is
    treated as a separate source, and rows with the same id are sampled together. The sampling
    metadata columns overwrite input columns of the same name.
    """
    return mix_sources(docs, col("source"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_masking", mask),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mixture from the `documents` table. At most two stage outputs are on disk at a time."""
    docs = load(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workbench(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store("documents", stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
