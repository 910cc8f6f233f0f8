import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from numpy.random import default_rng
from pyspark.sql.functions import col, lit

from readspark.llm import stirling
from readspark.llm.language_model import score_documents
from readspark.llm.pitman_yor import ModelOptions
from readspark.llm.queries import language_model_scores
from readspark.llm.seating import MAX_TABULATED_CUSTOMERS, PitmanYorParams
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import ROWS, tokenize_words

END = "\n"


class ReferenceRestaurantSampler:
    """Textbook Chinese restaurant process sampler that stores every table and resamples one customer at a time."""

    def __init__(self, level, parent, rng):
        self.level = level
        self.parent = parent
        self.draw = rng
        self.tables = defaultdict(list)

    def weights(self, word):
        parent_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(word)
        )
        new_table_weight = (
            self.level.new_table_weight(sum(map(len, self.tables.values())))
            * parent_prob
        )
        return [size - self.level.discount for size in self.tables[word]] + [
            new_table_weight
        ]

    def probability(self, word):
        return sum(self.weights(word)) / (
            self.level.strength + sum(map(sum, self.tables.values()))
        )

    def seat(self, word):
        (table,) = self.draw.choices(
            range(len(self.tables[word]) + 1), self.weights(word)
        )
        if table == len(self.tables[word]):
            self.tables[word].append(0)
            if not isinstance(self.parent, float):
                self.parent.seat(word)
        self.tables[word][table] += 1

    def unseat(self, word):
        (table,) = self.draw.choices(range(len(self.tables[word])), self.tables[word])
        self.tables[word][table] -= 1
        if not self.tables[word][table]:
            del self.tables[word][table]
            if not isinstance(self.parent, float):
                self.parent.unseat(word)


def extract_bigrams(text):
    return list(pairwise([END, *tokenize_words(text), END]))


def generate_markov_text(rng):
    words = [rng.randrange(20)]
    while len(words) < 25:
        words.append(
            (3 * words[-1] + rng.choice([0, 0, 1])) % 20
            if rng.random() < 0.8
            else rng.randrange(20)
        )
    return " ".join(f"w{word}" for word in words)


@pytest.mark.parametrize("customers", [2, 7, 60, MAX_TABULATED_CUSTOMERS + 300, 3000])
@pytest.mark.parametrize("pull", [0.01, 3, 80, 2000])
def test_sampled_table_counts_follow_conditional_distribution(customers, pull):
    params = PitmanYorParams(0.8, 1)
    table_counts = np.arange(customers + 1)
    log_weights = params.log_seatings(customers)[customers] + table_counts * math.log(
        pull
    )
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    std = math.sqrt(probs @ (table_counts - mean) ** 2)
    samples = params.draw_tables(
        np.full(4000, customers), np.full((1, 4000), pull), default_rng(0)
    )
    assert (samples.mean(), samples.std()) == pytest.approx(
        (mean, std), abs=0.1 * std + 0.02
    )
    freqs = np.bincount(samples[0], minlength=customers + 1) / samples.size
    assert np.abs(np.cumsum(freqs - probs)).max() < 1.95 / math.sqrt(samples.size)


@pytest.mark.parametrize("discount", [0.01, 0.3, 0.7, 0.8, 0.99])
def test_log_coefficients_match_stirling_recurrence(discount):
    log_table = stirling.compute_log_stirling_table(2500, discount)
    for customers in (MAX_TABULATED_CUSTOMERS + 1, 2500):
        actual = stirling.compute_log_coefficients(
            np.full(customers, customers), np.arange(customers) + 1, discount
        )
        assert actual + math.lgamma(customers) == pytest.approx(
            log_table[customers, 1 : customers + 1], abs=1e-7
        )


@pytest.mark.parametrize("pull", [0.3, 500, 1e6, 1e9])
def test_table_counts_for_a_billion_customers_match_closed_form(pull):
    """With a discount of 0.5, S(c, t + 1) / S(c, t) equals 4 (c - t) / (t (2c - t - 1))."""
    customers = 10**9
    (samples,) = PitmanYorParams(0.5, 1).draw_tables(
        np.full(3000, customers), np.full((1, 3000), pull), default_rng(1)
    )
    tables = np.arange(
        max(samples.min() - np.ptp(samples), 1),
        samples.max() + np.ptp(samples) + 1,
        dtype=np.float64,
    )
    log_weights = np.r_[
        0,
        np.log(
            4 * pull * (customers - tables) / (tables * (2 * customers - tables - 1))
        ).cumsum(),
    ]
    freqs = np.bincount(samples - int(tables[0]), minlength=len(log_weights)) / len(
        samples
    )
    assert np.abs(
        np.cumsum(freqs - np.exp(log_weights - np.logaddexp.reduce(log_weights)))
    ).max() < 1.95 / math.sqrt(len(samples))


def test_default_model_learns_probabilities_of_high_frequency_bigrams(documents):
    transitions = {"a": [0.1, 0.6, 0.3], "b": [0.5, 0.2, 0.3], "c": [0.25, 0.25, 0.5]}
    rng, texts, true_scores = random.Random(6), [], []
    for _ in range(44):
        words = ["a"]
        while len(words) < 2000:
            words += rng.choices("abc", transitions[words[-1]])
        texts.append(" ".join(words))
        true_scores.append(
            sum(
                math.log10(transitions[prev]["abc".index(word)])
                for prev, word in pairwise(words)
            )
        )
    # Each score also includes the log probability of not emitting the end token 1,999 times, then emitting it.
    end_log_prob = math.log10(1 / 2000) + 1999 * math.log10(1 - 1 / 2000)
    held_out = (
        score_documents(documents(texts), col("doc_id") < 40)
        .filter("NOT trained")
        .collect()
    )
    expected = {i: true_scores[i] + end_log_prob for i in range(40, 44)}
    assert {row.doc_id: row.score for row in held_out} == pytest.approx(
        expected, rel=0.002
    )


def test_weights_for_three_customers_match_the_five_seating_arrangements():
    assert np.exp(PitmanYorParams(0.25, 1).log_seatings(3)[3]) == pytest.approx(
        [0, 0.75 * 1.75, 3 * 0.75, 1]
    )


def test_counts_and_base_scores_match_brute_force(spark, odd_corpus):
    rows = [
        (doc_id, text or "", doc_id is None or zlib.crc32(b"%d" % doc_id) % 7 == 2)
        for doc_id, text, *_ in ROWS
    ]
    counts = Counter(
        word
        for _, text, held_out in rows
        if not held_out
        for _, word in extract_bigrams(text)
    )
    expected = []
    for doc_id, text, held_out in set(rows):
        train_counts = [counts[word] for _, word in extract_bigrams(text)]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in train_counts
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(train_counts),
                sum(map(bool, train_counts)),
                counts.total(),
                base_score,
            )
        )
    actual = collect_rows(language_model_scores(spark, odd_corpus))
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(
        row[6] < 0 and row[7] == pytest.approx(10 ** (-row[6] / row[2]))
        for row in actual
    )


def test_held_out_scores_match_reference_sampler_and_beat_unigram_baseline(
    at_scale, documents
):
    rng = random.Random(4)
    options = ModelOptions(chains=12, sweeps=4, shard_bytes=400)
    texts = [generate_markov_text(rng) for _ in range(50)] + ["w3 unknown w9"]
    train_bigrams = [bigram for text in texts[:40] for bigram in extract_bigrams(text)]
    parent = ReferenceRestaurantSampler(
        options.parent, 1 / (len({word for _, word in train_bigrams}) + 1), rng
    )
    samplers = defaultdict(
        lambda: ReferenceRestaurantSampler(options.contexts, parent, rng)
    )
    mean_probs = dict.fromkeys(
        (bigram for text in texts[40:] for bigram in extract_bigrams(text)), 0.0
    )
    for sweep in range(60):
        for context, word in train_bigrams:
            if sweep:
                samplers[context].unseat(word)
            samplers[context].seat(word)
        for context, word in mean_probs if sweep >= 20 else ():
            mean_probs[context, word] += samplers[context].probability(word) / 40

    held_out = (
        score_documents(documents(texts), col("doc_id") < 40, options)
        .filter("NOT trained")
        .collect()
    )
    expected = {
        i: sum(math.log10(mean_probs[bigram]) for bigram in extract_bigrams(texts[i]))
        for i in range(40, len(texts))
    }
    assert {row.doc_id: row.score for row in held_out} == pytest.approx(
        expected, rel=0.02
    )
    assert sum(row.score for row in held_out) > 0.7 * sum(
        row.base_score for row in held_out
    )


def test_empty_training_set_and_empty_input(documents):
    options = ModelOptions(sweeps=1)
    null_predicate = lit(None).cast("boolean")
    scores_df = score_documents(documents(["a b", None]), null_predicate, options)
    assert_same_rows(
        scores_df,
        [(0, False, 3, 0, 0, 0.0, 0.0, 1.0), (1, False, 1, 0, 0, 0.0, 0.0, 1.0)],
    )
    assert score_documents(documents([]), lit(True), options).isEmpty()
