"""Batch tokenization of texts into dictionary-encoded words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from readspark.llm.batches import rebatch_by_bytes

_TOKENIZE_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class TokenizedTexts:
    """Concatenated tokens of several texts. `codes` indexes into `vocabulary`; `counts` holds each text's token count."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array, separators: bytes = b"") -> TokenizedTexts:
    """Tokenize UTF-8 bytes on ASCII whitespace and `separators`, lowercasing ASCII letters only."""
    translation_table = bytes(
        0x20 if byte in separators else byte for byte in range(256)
    ).lower()
    counts, token_chunks = [], []
    for batch in rebatch_by_bytes(
        [pa.record_batch({"text": texts})], "text", _TOKENIZE_BATCH_BYTES
    ):
        normalized = pa.array(
            [text.translate(translation_table) for text in batch["text"].to_pylist()],
            pa.binary(),
        )
        token_lists = pc.ascii_split_whitespace(normalized.view(pa.string()))
        tokens = token_lists.flatten().view(pa.binary())
        is_nonempty = pc.greater(pc.binary_length(tokens), 0)
        token_chunks.append(tokens.filter(is_nonempty))
        counts.append(
            np.bincount(
                pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy(),
                minlength=len(batch),
            )
        )
    encoded = pa.concat_arrays(token_chunks).dictionary_encode()
    token_chunks.clear()
    pa.default_memory_pool().release_unused()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.concatenate(counts)
    )
