"""Positional inverted index with phrase and proximity search.

The index is partitioned by document into segments of bounded size. Posting lists therefore stay
bounded as the corpus grows, even for frequent terms, and each segment can be searched independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from readspark.errors import OptionError
from readspark.llm.batches import (
    Batches,
    concat_ranges,
    group_indices_by_key,
    rebatch_by_bytes,
    stable_argsort,
    streaming_cogroup,
)
from readspark.llm.rows import TEXT_BYTES_SQL, get_doc_id_type, row_key
from readspark.llm.words import split_words
from readspark.operators.skew import broadcast_or_salted_join
from readspark.scratch import measure

SEGMENT_BYTES = 1 << 23

# A term is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
_SEPARATOR_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"

_POSITION_BITS = 40
_POSITION_SENTINEL = 1 << (_POSITION_BITS - 2)
_CANDIDATE_BATCH_SIZE = 1 << 19


def extract_terms(text: str) -> str:
    """Return SQL that tokenizes `text` into an array of terms, matching the index's tokenization."""
    return f"regexp_extract_all(translate({text}, '{_LETTERS.upper()}', '{_LETTERS}'), r'{_TERM_PATTERN}', 0)"


def build_index_rows(
    documents: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index all terms in the documents without a shuffle. Materialize the result before searching it.

    Each row is either a posting list for one `segment`, with the term's positions packed as 32-bit
    integers, or, when `term` is null, a document with its position range.
    """
    schema = f"""segment long, term binary, n_postings long, postings binary,
        doc_id {get_doc_id_type(documents)}, row_key binary, first_position long, n_words long"""
    texts = documents.select("doc_id", row_key(), expr(f"{TEXT_BYTES_SQL} AS data"))
    return texts.mapInArrow(partial(_build_posting_lists, segment_bytes), schema)


def _build_posting_lists(segment_bytes: int, batches: Batches) -> Batches:
    for batch_index, texts in enumerate(
        rebatch_by_bytes(batches, "data", segment_bytes)
    ):
        words = split_words(texts["data"], _SEPARATOR_BYTES)
        sizes = np.bincount(words.codes, minlength=len(words.vocabulary))
        buffers = [
            np.r_[0, 4 * np.cumsum(sizes)].astype(np.int32),
            stable_argsort(words.codes).astype("<u4"),
        ]
        postings = pa.Array.from_buffers(
            pa.binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
        )
        posting_lists = pa.table(
            {"term": words.vocabulary, "n_postings": sizes, "postings": postings}
        )
        position_ranges = {
            "first_position": np.cumsum(words.counts) - words.counts,
            "n_words": words.counts,
        }
        doc_table = pa.table(
            {"doc_id": texts["doc_id"], "row_key": texts["row_key"], **position_ranges}
        )
        rows = pa.concat_tables([posting_lists, doc_table], promote_options="default")
        segment_ids = np.full(
            len(rows), TaskContext.get().partitionId() << 32 | batch_index
        )
        yield from rows.add_column(0, "segment", pa.array(segment_ids)).to_batches()


@dataclass(frozen=True)
class PositionalIndex:
    """The materialized output of `build_index_rows`, reusable across searches."""

    rows: DataFrame

    @property
    def documents(self) -> DataFrame:
        """Document metadata, with one row per indexed input row."""
        return self.rows.filter("term IS NULL").select(
            "segment", "doc_id", "row_key", "first_position", "n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of each distinct `phrase`, given as terms separated by single spaces.

        A match contains the terms in order within one document, with at most `slop` intervening
        words in total. The result has `doc_id`, `row_key`, `phrase`, the `start` and `end` word offsets,
        and the number of `gaps` (0 for an exact match). Only the shortest match is returned for each
        occurrence of the phrase's rarest term.
        """
        if slop < 0:
            raise OptionError("slop must not be negative")
        tokenized = (
            phrases.select("phrase")
            .distinct()
            .selectExpr("phrase", "split(phrase, ' ') AS terms")
        )
        query_terms = tokenized.selectExpr(
            "phrase", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        query_terms = measure(
            query_terms.withColumn("term", col("term").cast("binary"))
        ).rows
        posting_lists = self.rows.filter("term IS NOT NULL").select(
            "segment", "term", "n_postings", "postings"
        )
        posting_lists = posting_lists.join(
            measure(query_terms.select("term").distinct()).lookup, "term", "left_semi"
        )

        frequencies = measure(
            posting_lists.groupBy("term").agg(F.sum("n_postings").alias("frequency"))
        )
        rarest_first = measure(
            broadcast_or_salted_join(query_terms, frequencies, ["term"])
            .groupBy("phrase", "length")
            .agg(
                expr(
                    "sort_array(collect_list(struct(frequency, offset, term))) AS ranked"
                )
            )
            .filter("size(ranked) = length")
            .selectExpr(
                "ranked[0].term AS term",
                "phrase",
                "ranked.term AS terms",
                "ranked.offset AS offsets",
            )
        )
        # Route each phrase only to the segments that contain its rarest term.
        routed = broadcast_or_salted_join(
            posting_lists.select("segment", "term"), rarest_first, ["term"]
        ).drop("term")
        schema = f"doc_id {get_doc_id_type(self.rows)}, row_key binary, phrase string, start long, end long, gaps long"
        segments = posting_lists.unionByName(self.documents, allowMissingColumns=True)
        return streaming_cogroup(
            segments, routed, ["segment"], partial(_search_segment, slop), schema
        )


def _search_segment(slop: int, rows: pa.Table, routed: Batches) -> Batches:
    segment = _IndexSegment(rows)
    for batch in routed:
        for length, row_indices in group_indices_by_key(
            pc.list_value_length(batch["terms"]).to_numpy()
        ):
            phrases = batch.take(row_indices)
            flat_term_ids = pc.index_in(
                phrases["terms"].flatten(), segment.terms
            ).fill_null(-1)
            term_ids = flat_term_ids.to_numpy().astype(np.int64).reshape(-1, length)
            offsets = phrases["offsets"].flatten().to_numpy().reshape(-1, length)
            candidates = np.flatnonzero((term_ids >= 0).all(axis=1))
            for _, chunk_indices in group_indices_by_key(
                np.cumsum(segment.sizes[term_ids[candidates, 0]])
                // _CANDIDATE_BATCH_SIZE
            ):
                chunk = candidates[chunk_indices]
                phrase_idx, anchor = segment.intersect(
                    term_ids[chunk], offsets[chunk], slop
                )
                start, end = segment.tightest(
                    term_ids[chunk], offsets[chunk], phrase_idx, anchor
                )
                within_slop = end - start <= length + slop
                yield segment.matches(
                    phrases["phrase"].take(chunk[phrase_idx[within_slop]]),
                    start[within_slop],
                    end[within_slop],
                    length,
                )


class _IndexSegment:
    """A segment's posting lists as one sorted key array, with the term id in the high bits and the position in the low bits."""

    def __init__(self, rows: pa.Table):
        posting_lists = rows.filter(pc.is_valid(rows["term"]))
        self.terms = posting_lists["term"].combine_chunks()
        self.sizes = posting_lists["n_postings"].to_numpy()
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.positions = np.frombuffer(
            b"".join(posting_lists["postings"].to_numpy()), "<u4"
        ).astype(np.int64)
        keys = (
            np.repeat(np.arange(len(posting_lists)), self.sizes) << _POSITION_BITS
        ) + self.positions
        self.keys = np.r_[
            -1 << _POSITION_BITS, keys, len(posting_lists) << _POSITION_BITS
        ]
        self.documents = rows.filter(pc.greater(rows["n_words"], 0)).sort_by(
            "first_position"
        )

    def intersect(
        self, term_ids: np.ndarray, offsets: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the postings of each phrase's rarest term where all other terms are within `slop` of their expected positions."""
        sizes = self.sizes[term_ids[:, 0]]
        phrase_idx = np.repeat(np.arange(len(term_ids)), sizes)
        anchor = self.positions[
            self.firsts[term_ids[phrase_idx, 0]] + concat_ranges(sizes)
        ]
        for rank in range(1, term_ids.shape[1]):
            expected = (
                (term_ids[phrase_idx, rank] << _POSITION_BITS)
                + anchor
                + offsets[phrase_idx, rank]
                - offsets[phrase_idx, 0]
            )
            found = (
                self.keys[np.searchsorted(self.keys, expected - slop)]
                <= expected + slop
            )
            phrase_idx = phrase_idx[found]
            anchor = anchor[found]
        return phrase_idx, anchor

    def tightest(
        self,
        term_ids: np.ndarray,
        offsets: np.ndarray,
        phrase_idx: np.ndarray,
        anchor: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest range around each anchor that contains its phrase's terms in order."""
        ordered_term_keys = (
            np.take_along_axis(term_ids, np.argsort(offsets, axis=1), axis=1)
            << _POSITION_BITS
        )
        first = anchor
        last = anchor
        anchor_offset = offsets[phrase_idx, 0]
        for offset in range(term_ids.shape[1]):
            term_key = ordered_term_keys[phrase_idx, offset]
            next_position = (
                self.keys[np.searchsorted(self.keys, term_key + last, "right")]
                - term_key
            )
            last = np.where(
                offset > anchor_offset,
                np.minimum(next_position, _POSITION_SENTINEL),
                last,
            )
        for offset in reversed(range(term_ids.shape[1])):
            term_key = ordered_term_keys[phrase_idx, offset]
            prev_position = (
                self.keys[np.searchsorted(self.keys, term_key + first) - 1] - term_key
            )
            first = np.where(
                offset < anchor_offset,
                np.maximum(prev_position, -_POSITION_SENTINEL),
                first,
            )
        return first, last + 1

    def matches(
        self, phrases: pa.Array, start: np.ndarray, end: np.ndarray, length: int
    ) -> pa.RecordBatch:
        """Convert ranges to document-relative word offsets, dropping any that cross a document boundary."""
        doc_starts = self.documents["first_position"].to_numpy()
        doc_idx = np.searchsorted(doc_starts, start, "right") - 1
        doc_columns = {
            name: self.documents[name].combine_chunks().take(doc_idx)
            for name in ("doc_id", "row_key")
        }
        start = start - doc_starts[doc_idx]
        end = end - doc_starts[doc_idx]
        batch = pa.record_batch(
            {
                **doc_columns,
                "phrase": phrases,
                "start": start,
                "end": end,
                "gaps": end - start - length,
            }
        )
        return batch.filter(end <= self.documents["n_words"].to_numpy()[doc_idx])
