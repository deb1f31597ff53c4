"""Vectorized XXH64 for many short byte ranges, several times faster than a library call each."""

import numpy as np
import xxhash

# The five primes from the XXH64 specification.
P1 = 0x9E3779B185EBCA87
P2 = 0xC2B2AE3D27D4EB4F
P3 = 0x165667B19E3779F9
P4 = 0x85EBCA77C2B2AE63
P5 = 0x27D4EB2F165667C5

# Vectorization thresholds: minimum number of equal-length ranges, and exclusive byte length limit.
_WORTH_AN_ARRAY, _LONG = 128, 255


def read_lanes(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)


def xxh64(data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """Compute the unsigned XXH64 hash of each byte range in ``data``."""
    lanes = read_lanes(data)
    hashes = np.empty(len(starts), np.uint64)
    lengths = np.minimum(ends - starts, _LONG).astype(np.uint8)
    length_groups = np.split(
        np.argsort(lengths, kind="stable"), np.cumsum(np.bincount(lengths))
    )
    for length, indices in enumerate(length_groups):
        if len(indices) >= _WORTH_AN_ARRAY and length < _LONG:
            hashes[indices] = _hash_fixed_length(lanes, starts[indices], length, seed)
        elif len(indices):
            ranges = zip(starts[indices].tolist(), ends[indices].tolist(), strict=True)
            hashes[indices] = [
                xxhash.xxh64_intdigest(data[start:end], seed) for start, end in ranges
            ]
    return hashes


def _hash_fixed_length(
    lanes: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    stripes_end = length // 32 * 32
    lanes_end = length // 8 * 8
    value = np.full(len(starts), (seed + P5) % 2**64, np.uint64)
    if stripes_end:
        accumulators = [(seed + initial) % 2**64 for initial in (P1 + P2, P2, 0, -P1)]
        for lane in range(stripes_end // 8):
            accumulators[lane % 4] = _round(
                accumulators[lane % 4], lanes[starts + 8 * lane]
            )
        value = sum(map(_rotate_left, accumulators, (1, 7, 12, 18)))
        for acc in accumulators:
            value = (value ^ _round(0, acc)) * P1 + P4
    value += length
    for offset in range(stripes_end, lanes_end, 8):
        value = _rotate_left(value ^ _round(0, lanes[starts + offset]), 27) * P1 + P4
    tail = lanes[starts + lanes_end]
    if length & 4:
        value = _rotate_left(value ^ (tail & 0xFFFFFFFF) * P1, 23) * P2 + P3
        tail = tail >> 32
    for _ in range(length & 3):
        value = _rotate_left(value ^ (tail & 0xFF) * P5, 11) * P1
        tail = tail >> 8
    value = (value ^ value >> 33) * P2
    value = (value ^ value >> 29) * P3
    return value ^ value >> 32


def _round(acc: np.ndarray | int, lane: np.ndarray) -> np.ndarray:
    return _rotate_left(lane * P2 + acc, 31) * P1


def _rotate_left(value: np.ndarray, bits: int) -> np.ndarray:
    return value << bits | value >> (64 - bits)
