"""Detect benchmark contamination in training text using a positional index of the corpus."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from readspark.errors import OptionError
from readspark.llm.batches import limit_arrow_batch_size
from readspark.llm.postings import PositionalIndex, build_index_rows, extract_terms
from readspark.llm.rows import row_key, anti_join_documents
from readspark.operators.skew import broadcast_or_salted_join
from readspark.scratch import materialize, measure, workbench


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if exact benchmark n-gram matches cover at least `percent` of its words.

    Proximity matches with up to `slop` intervening words are reported but do not affect the decision.
    """

    window_words: int = 13
    percent: int = 5
    slop: int = 2

    def __post_init__(self):
        if self.window_words < 1 or not 0 <= self.percent <= 100:
            raise OptionError(
                "a window needs at least one word, and the percentage must be 0 to 100"
            )


def build_benchmark_ngrams(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct `window_words`-grams as `item_id` and `phrase`. A shorter item yields a single phrase."""
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", f"{extract_terms('text')} AS terms"
    ).filter("size(terms) > 0")
    starts = (
        f"explode(sequence(1, greatest(size(terms) - {window_words - 1}, 1))) AS start"
    )
    phrase = f"array_join(slice(terms, start, {window_words}), ' ') AS phrase"
    return items_df.selectExpr("*", starts).selectExpr("item_id", phrase).distinct()


def measure_contamination_in_index(
    index: PositionalIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Like `measure_contamination`, but for a corpus that already has a stored index."""
    ngrams = measure(build_benchmark_ngrams(benchmark, rule.window_words))
    matches_df = materialize(index.search(ngrams.rows, rule.slop))
    spans_df = matches_df.groupBy("row_key").agg(
        expr(
            "sort_array(collect_set(struct(start, end)) FILTER (WHERE gaps = 0)) AS exact"
        ),
        expr("sort_array(collect_set(struct(start, end))) AS near"),
    )
    exact_matches_df = (
        matches_df.filter("gaps = 0").select("row_key", "phrase").distinct()
    )
    items_df = (
        broadcast_or_salted_join(exact_matches_df, ngrams, ["phrase"])
        .groupBy("row_key")
        .agg(expr("sort_array(collect_set(item_id)) AS items"))
    )
    joined_df = index.documents.join(spans_df, "row_key", "left").join(
        items_df, "row_key", "left"
    )
    return joined_df.selectExpr(
        "doc_id",
        "row_key",
        "n_words",
        f"{_covered_length('exact')} AS n_hit",
        f"{_covered_length('near')} AS n_near",
        "coalesce(items, array()) AS items",
        "coalesce(exact, array()) AS spans",
    ).selectExpr(
        "*", f"n_hit > 0 AND 100 * n_hit >= {rule.percent} * n_words AS contaminated"
    )


def _covered_length(spans: str) -> str:
    """Return SQL that counts the positions covered by the union of sorted spans."""
    added_length = "greatest(span.end - greatest(span.start, so_far.reach), 0)"
    step = f"(so_far, span) -> struct(so_far.n + {added_length} AS n, greatest(span.end, so_far.reach) AS reach)"
    return f"coalesce(aggregate({spans}, struct(0L AS n, 0L AS reach), {step}).n, 0)"


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Measure how much each row of `documents` overlaps with `benchmark` (`item_id`, `text`).

    Each output row has `doc_id`, `row_key`, `n_words`, the word offsets of exact matches (`spans`), the
    number of words in exact matches (`n_hit`) and in exact or proximity matches (`n_near`), the sorted
    ids of the items with an exact match (`items`), and the `contaminated` flag.

    Texts on either side that are null or have no words match nothing. Texts are processed in full,
    regardless of length. Duplicate documents each get a row, and a null `doc_id` is treated like any
    other id. Benchmark rows that share an id form one item; rows with a null id can match but are not
    listed in `items`. Other columns are ignored. An empty benchmark matches nothing, and empty
    `documents` produces empty output.
    """
    with workbench(documents.sparkSession) as scratch, limit_arrow_batch_size(
        documents.sparkSession
    ):
        index = PositionalIndex(scratch.store("index", build_index_rows(documents)))
        return materialize(measure_contamination_in_index(index, benchmark, rule))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows flagged by `measure_contamination`, leaving all columns unchanged."""
    contaminated_df = measure_contamination(
        documents, benchmark, replace(rule, slop=0)
    ).filter("contaminated")
    return anti_join_documents(
        documents, row_key(), measure(contaminated_df.select("row_key").distinct())
    )
