"""Exact round trips, compression, and damage that the checksum finds."""

import numpy as np
import pytest

from repolens.llm.range_coder import HEADER, decode_block, encode_block


@pytest.mark.parametrize("n", [0, 1, 2, 255, 1000, 40_000])
def test_round_trip_of_skewed_ids(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 49_407)
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_extreme_ids_and_long_runs():
    ids = np.concatenate([np.zeros(5000, int), np.full(5000, 49_407), np.arange(49_408), np.tile([5, 7, 49_000], 9000)])
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def test_repetition_is_cheaper_than_noise():
    rng = np.random.default_rng(1)
    noise = rng.integers(0, 40_000, 60_000)
    phrases = np.tile(noise[:600], 100)
    assert len(encode_block(phrases)) < len(encode_block(noise)) / 4 < 60_000 * 2 / 3


def test_damage_is_found():
    block = bytearray(encode_block(np.arange(500)))
    block[-3] ^= 1
    with pytest.raises(ValueError):
        decode_block(bytes(block))


def test_large_blocks_advance_in_thousands_of_lanes():
    ids = np.minimum(np.random.default_rng(3).zipf(1.3, 1_000_000), 49_407)
    block = encode_block(ids)
    assert HEADER.unpack_from(block)[2] == len(ids) // 256
    assert np.array_equal(decode_block(block), ids)
