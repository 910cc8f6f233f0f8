"""Score documents with a hierarchical Pitman-Yor language model trained on a subset of them."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, length, lit

from readspark.llm.batches import (
    Batches,
    limit_arrow_batch_size,
    map_sorted_groups,
    rebatch_by_bytes,
    streaming_cogroup,
)
from readspark.llm.bigrams import (
    BLOCK_BATCH_BYTES,
    BLOCK_SCHEMA,
    CELLS,
    END,
    TEXT_BATCH_BYTES,
    ShardGrid,
    count_bigrams,
    tokenize,
)
from readspark.llm.packing import unpack_sequences
from readspark.llm.pitman_yor import ModelOptions, ParentTotals, predict, sample_seating
from readspark.llm.rows import TEXT_BYTES_SQL, get_doc_id_type
from readspark.scratch import materialize, measure, workbench

_MIN_GRID_SIDE = 3
_BYTES_PER_TOKEN = 4

# Columns summed per document. Each text has one end token, so `n_ends` is the number of copies of its row.
_SUM_COLUMN_TYPES = {
    "n_tokens": "long",
    "n_unknown": "long",
    "n_ends": "long",
    "base_score": "double",
    "score": "double",
}


def score_documents(
    documents: DataFrame, train: Column, options: ModelOptions = ModelOptions()
) -> DataFrame:
    """Train a model on the documents where `train` is true, and score all documents with it.

    To score one corpus against another, pass their union. Texts are split on ASCII whitespace, A to
    Z are lowercased, and one end token is appended. No word or bigram is pruned from the model.

    The result has `doc_id`, `trained`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens` (total training tokens), `score` (log10 probability under the model), `perplexity`
    and `base_score` (a unigram baseline with add-one smoothing). The model is deterministic for the
    same texts and options.

    A null or empty text consists of just the end token, and long texts are never truncated. A null
    `train` is treated as false, and a null `doc_id` as a regular id. Duplicate rows all count toward
    training but produce a single output row. With no training data, every token is the unknown word,
    with probability 1. Other columns are ignored, and an empty input yields an empty result.
    """
    train_flag = coalesce(train, lit(False)).alias("train")
    texts = documents.select("doc_id", train_flag, expr(f"{TEXT_BYTES_SQL} AS data"))
    n_bytes = texts.agg(F.sum(length("data"))).first()[0] or 0
    grid = ShardGrid(
        max(math.ceil(math.sqrt(n_bytes / options.shard_bytes)), _MIN_GRID_SIDE)
    )

    # The tag distinguishes texts that share a doc_id. Its lowest bit is the training flag.
    tagged_texts = texts.selectExpr(
        "doc_id", "hash(data) & -2 | int(train) AS tag", "data"
    )
    with workbench(documents.sparkSession) as scratch, limit_arrow_batch_size(
        documents.sparkSession
    ):
        shards = scratch.store("shards", count_bigrams(texts, grid))
        model, parent = sample_seating(scratch, shards, options)

        # Salt shards skewed by a very frequent bigram: replicate the shard and spread its tokens across the replicas.
        n_replicas_expr = (
            f"ceil({_BYTES_PER_TOKEN} * size / {options.shard_bytes}) AS n_lanes"
        )
        replica_counts = measure(
            shards.where(f"part = {CELLS}").selectExpr("shard", n_replicas_expr)
        ).lookup
        model = model.join(replica_counts, "shard").selectExpr(
            "*", "explode(sequence(0L, n_lanes - 1)) AS lane"
        )
        key_schema = (
            f"origin long, doc_id array<{get_doc_id_type(documents)}>, tag array<int>"
        )
        schema = f"{key_schema}, n_tokens array<long>, {BLOCK_SCHEMA}"
        blocks = tagged_texts.mapInArrow(
            partial(_build_token_blocks, grid), schema
        ).join(replica_counts, "shard")
        blocks = blocks.selectExpr("*", "pmod(shiftright(origin, 32), n_lanes) AS lane")

        schema = f"{key_schema}, {', '.join(f'{name} array<{data_type}>' for name, data_type in _SUM_COLUMN_TYPES.items())}"
        block_scores = streaming_cogroup(
            model,
            blocks,
            ["shard", "lane"],
            partial(_score_blocks, parent, options),
            schema,
        )
        schema = f"doc_id {get_doc_id_type(documents)}, tag int, {', '.join(map(' '.join, _SUM_COLUMN_TYPES.items()))}"
        partial_sums = map_sorted_groups(
            block_scores, ["origin"], [], _sum_block_scores, schema
        )
        sums = materialize(
            partial_sums.groupBy("doc_id", "tag").agg(
                *[F.sum(name).alias(name) for name in _SUM_COLUMN_TYPES]
            )
        )
    return sums.selectExpr(
        "doc_id",
        "tag & 1 = 1 AS trained",
        "n_tokens div n_ends AS n_tokens",
        "(n_tokens - n_unknown) div n_ends AS n_known",
        f"{parent.n_tokens}L AS train_tokens",
        "base_score / n_ends AS base_score",
        "score / n_ends AS score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def _to_list_array(
    sizes: list[int] | np.ndarray, values: pa.Array | np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(sizes)].astype(np.int32), pa.array(values)
    )


def _build_token_blocks(grid: ShardGrid, batches: Batches) -> Batches:
    """Build one block per text batch and shard, holding the tokens in text order and the token count of each text."""
    for batch_index, texts in enumerate(
        rebatch_by_bytes(batches, "data", TEXT_BATCH_BYTES)
    ):
        vocabulary, contexts, words, token_rows = tokenize(texts["data"])
        blocks, token_indices = zip(*grid.deal(vocabulary, contexts, words))
        row_indices, n_tokens = zip(
            *(
                np.unique(token_rows[indices], return_counts=True)
                for indices in token_indices
            )
        )
        sizes, row_indices = [len(indices) for indices in row_indices], np.concatenate(
            row_indices
        )
        yield pa.record_batch(
            {
                "origin": np.full(
                    len(blocks), TaskContext.get().partitionId() << 32 | batch_index
                ),
                "doc_id": _to_list_array(sizes, texts["doc_id"].take(row_indices)),
                "tag": _to_list_array(sizes, texts["tag"].take(row_indices)),
                "n_tokens": _to_list_array(sizes, np.concatenate(n_tokens)),
                **{name: [block[name] for block in blocks] for name in blocks[0]},
            }
        )


def _places(packed: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    dictionary, indices = unpack_sequences(packed.to_pylist())
    return pc.index_in(dictionary, vocabulary).to_numpy()[indices]


def _score_blocks(
    parent: ParentTotals, options: ModelOptions, model: pa.Table, batches: Batches
) -> Batches:
    shard = predict(model, parent, options)
    bigram_index = pd.Index(shard.cells.context_of << 32 | shard.cells.word_of)
    word_metrics = {
        "n_unknown": (shard.frequency == 0).astype(np.int64),
        "n_ends": pc.equal(shard.words, END).cast(pa.int64()).to_numpy(),
        "base_score": np.log10(
            (shard.frequency + 1) / (parent.n_tokens + parent.n_types + 1)
        ),
    }
    for blocks in rebatch_by_bytes(batches, "n_bytes", BLOCK_BATCH_BYTES):
        context_ids = _places(blocks["contexts"], shard.contexts)
        word_ids = _places(blocks["words"], shard.words)
        token_metrics = {
            name: values[word_ids] for name, values in word_metrics.items()
        }
        token_metrics["score"] = np.log10(
            shard.probability[
                bigram_index.get_indexer(context_ids.astype(np.int64) << 32 | word_ids)
            ]
        )
        n_tokens, sizes = (
            blocks["n_tokens"].flatten().to_numpy(),
            pc.list_value_length(blocks["tag"]).to_numpy(),
        )
        start_offsets = np.cumsum(n_tokens) - n_tokens
        sums = {
            name: _to_list_array(sizes, np.add.reduceat(values, start_offsets))
            for name, values in token_metrics.items()
        }
        yield pa.record_batch(
            {name: blocks[name] for name in ("origin", "doc_id", "tag", "n_tokens")}
            | sums
        )


def _sum_block_scores(batches: Batches) -> Batches:
    for blocks in batches:
        flattened = pa.table(
            {
                name: blocks[name].flatten()
                for name in ("doc_id", "tag", *_SUM_COLUMN_TYPES)
            }
        )
        sums = flattened.group_by(["doc_id", "tag"], use_threads=False).aggregate(
            [(name, "sum") for name in _SUM_COLUMN_TYPES]
        )
        yield from sums.rename_columns(
            {f"{name}_sum": name for name in _SUM_COLUMN_TYPES}
        ).select(flattened.column_names).to_batches()
