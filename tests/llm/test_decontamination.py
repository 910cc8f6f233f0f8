import random
from collections import defaultdict
from hashlib import sha256
from itertools import combinations

from readspark.llm.decontamination import measure_contamination
from readspark.llm.postings import PositionalIndex, build_index_rows
from readspark.llm.queries import benchmark_contamination, load
from readspark.scratch import materialize
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import BENCHMARK_ITEMS, ROWS, tokenize_words

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force(rows, benchmark_items):
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize_words(text, WORD_PATTERN)
        for i in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[tuple(words[i : i + 13])].add(item_id)
    for doc_id, text, *_ in rows:
        words = tokenize_words(text, WORD_PATTERN)
        hits = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for i in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + length])):
                    hits.update(range(i, i + length))
                    matched_ids |= item_ids - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))).encode()).hexdigest()
        yield doc_id, len(words), len(hits), len(matched_ids), digest, bool(
            hits
        ) and 20 * len(hits) >= len(words)


def test_contamination_matches_brute_force(spark, odd_corpus):
    expected = list(brute_force(ROWS, BENCHMARK_ITEMS))
    assert {(260, 13, True), (261, 13, False)} <= {
        (row[1], row[2], row[5]) for row in expected
    }
    actual = collect_rows(benchmark_contamination(spark, odd_corpus))
    assert_same_rows([row[:6] for row in actual], expected)
    assert (0, 4) in {(row[2], row[6]) for row in actual}


def test_phrase_and_proximity_search_with_many_segments(at_scale, documents):
    rng = random.Random(5)
    texts = [rng.choices("aaabbc", k=rng.randint(0, 25)) for _ in range(60)]
    phrases = {" ".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(25)} | {
        "a z"
    }
    index = PositionalIndex(
        materialize(
            build_index_rows(documents(map(" ".join, texts)), segment_bytes=300)
        )
    )
    phrases_df = at_scale.createDataFrame(
        [(phrase,) for phrase in phrases], "phrase string"
    )
    actual = set(collect_rows(index.search(phrases_df, slop=2).drop("row_key")))

    valid_matches = {
        (
            doc_id,
            phrase,
            start,
            positions[-1] + 1,
            positions[-1] + 1 - start - len(positions),
        )
        for doc_id, words in enumerate(texts)
        for phrase in phrases
        for start in range(len(words))
        for rest in combinations(
            range(start + 1, min(start + len(phrase.split()) + 2, len(words))),
            phrase.count(" "),
        )
        if (positions := (start, *rest))
        and " ".join(words[i] for i in positions) == phrase
    }
    assert index.documents.select("segment").distinct().count() > 10
    assert actual <= valid_matches
    assert {match for match in actual if not match[4]} == {
        match for match in valid_matches if not match[4]
    }
    assert {match[:2] for match in actual} == {match[:2] for match in valid_matches}


def test_empty_documents_or_benchmark(spark, odd_corpus, empty_corpus, documents):
    assert measure_contamination(
        load(spark, empty_corpus, "documents"), load(spark, odd_corpus, "benchmark")
    ).isEmpty()
    result_df = measure_contamination(
        documents([None, "some words"]), load(spark, empty_corpus, "benchmark")
    )
    assert_same_rows(
        result_df.select("n_words", "n_hit", "contaminated"),
        [(0, 0, False), (2, 0, False)],
    )
