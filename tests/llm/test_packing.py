import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from readspark.llm.batches import rebatch_by_bytes
from readspark.llm.bigrams import BLOCK_BATCH_BYTES, ShardGrid
from readspark.llm.packing import (
    pack_numbers,
    pack_sequences,
    unpack_numbers,
    unpack_sequences,
)

VOCABULARY = pa.array(
    [
        b"\n",
        b"\xff\x00",
        "é".encode(),
        b"x" * 5000,
        *(b"w%d" % i for i in range(70_000)),
    ]
)


@pytest.mark.parametrize("shape", [(0,), (1,), (300,), (3, 0), (1, 1), (3, 50)])
@pytest.mark.parametrize("highest", [0, 255, 256, 1 << 16, 1 << 40, 0.5])
def test_numbers_round_trip_concatenated_along_last_axis(shape, highest):
    numbers = (
        np.linspace(highest, 0, np.prod(shape)).astype(type(highest)).reshape(shape)
    )
    expected = np.concatenate([numbers, numbers[..., ::2]], axis=-1)
    actual = unpack_numbers([pack_numbers(numbers), pack_numbers(numbers[..., ::2])])
    assert np.array_equal(
        actual, expected.astype(np.float32) if isinstance(highest, float) else expected
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 9), min_size=1), min_size=1))
def test_sequences_round_trip_and_store_each_word_once_per_sequence(sequences):
    packed = pack_sequences(
        VOCABULARY, np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    dictionary, codes = unpack_sequences(packed[::-1])
    assert dictionary.take(codes) == VOCABULARY.take(np.concatenate(sequences[::-1]))
    assert len(dictionary) == sum(len(set(sequence)) for sequence in sequences)


def test_sequence_vocabulary_can_exceed_uint16_range():
    sequence = np.tile(np.arange(len(VOCABULARY))[::-1], 2)
    dictionary, codes = unpack_sequences(
        pack_sequences(VOCABULARY, sequence, np.array([len(sequence)]))
    )
    assert dictionary.take(codes) == VOCABULARY.take(sequence)


def test_blocks_of_a_high_frequency_bigram_are_unpacked_in_small_batches():
    word_ids = np.zeros(500_000, np.int64)
    ((block, _),) = ShardGrid(3).deal(VOCABULARY, word_ids, word_ids)
    batches = list(
        rebatch_by_bytes(
            [pa.RecordBatch.from_pylist([block] * 100)], "n_bytes", BLOCK_BATCH_BYTES
        )
    )
    assert len(block["words"]) < 1000
    assert sum(map(len, batches)) == 100 and max(map(len, batches)) <= 3
