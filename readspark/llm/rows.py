"""Row keys and document filters that work with any id type and any additional columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, md5, struct, unhex, xxhash64

from readspark.scratch import SizedDataFrame, measure

TEXT_BYTES_SQL = "coalesce(binary(string(text)), X'')"


def row_key(*extra_cols: Column) -> Column:
    """Build a non-null, 16-byte `row_key` column that identifies a row by its id, text and `extra_cols`."""
    content_hash = xxhash64("text", *extra_cols).cast("string")
    return unhex(md5(concat_ws(":", content_hash, col("doc_id").cast("string")))).alias(
        "row_key"
    )


def semi_join_documents(
    documents: DataFrame, join_key: Column, keys: SizedDataFrame
) -> DataFrame:
    """Return the documents whose `join_key` matches a `row_key` in `keys`, with all columns unchanged."""
    return _filter_by_row_key(documents, join_key, keys, "left_semi")


def anti_join_documents(
    documents: DataFrame, join_key: Column, keys: SizedDataFrame
) -> DataFrame:
    """Return the documents whose `join_key` matches no `row_key` in `keys`, with all columns unchanged."""
    return _filter_by_row_key(documents, join_key, keys, "left_anti")


def deduplicate_by_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one document per group. `groups` lists every row's `row_key`, `group_size` and `keeper` (the key to keep)."""
    members = groups.filter("group_size > 1")
    duplicate_keys = measure(
        members.groupBy("row_key", expr("row_key = keeper AS stays"))
        .count()
        .filter("NOT stays OR count > 1"),
        n_repeated_keepers="count_if(stays)",
    )
    unique_docs = anti_join_documents(documents, row_key(), duplicate_keys)
    if not duplicate_keys.facts["n_repeated_keepers"]:
        return unique_docs
    tied_docs = semi_join_documents(
        documents, row_key(), measure(duplicate_keys.rows.filter("stays"))
    )
    # Break ties between rows with the same id and text by their JSON form, so that reruns are deterministic.
    nested = tied_docs.select(struct("*").alias("document"), row_key())
    deduped = nested.groupBy("row_key").agg(
        expr("min_by(document, to_json(document)) AS document")
    )
    return unique_docs.union(deduped.select("document.*"))


def _filter_by_row_key(
    documents: DataFrame, join_key: Column, keys: SizedDataFrame, how: str
) -> DataFrame:
    nested = documents.select(struct("*").alias("document"), join_key)
    return nested.join(keys.lookup, "row_key", how).select("document.*")


def get_doc_id_type(documents: DataFrame) -> str:
    """Return the SQL type of `doc_id`, for the output schemas of tasks that pass it through."""
    return documents.select("doc_id").dtypes[0][1]
