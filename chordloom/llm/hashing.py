"""Deterministic 64-bit word hashes that are consistent across tasks."""

import numpy as np
import xxhash

from chordloom.llm.arrays import Spans

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def read_leading_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Read ``sizes`` bytes (at most eight) from each start offset as a little-endian 64-bit integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return sliding_windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def hash_spans(spans: Spans) -> np.ndarray:
    """Hash all bytes of each span. Short spans are vectorized, eight bytes per step; long ones are hashed individually."""
    data = spans.data
    starts = spans.starts
    sizes = spans.ends - spans.starts
    hashes = mix64(
        mix64(read_leading_bytes(data, starts, sizes)) + sizes.view(np.uint64)
    )
    for offset in range(8, _MAX_VECTORISED_BYTES, 8):
        active = np.flatnonzero(sizes > offset)
        hashes[active] = mix64(
            hashes[active]
            ^ read_leading_bytes(data, starts[active] + offset, sizes[active] - offset)
        )
    for index in np.flatnonzero(sizes > _MAX_VECTORISED_BYTES):
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : spans.ends[index]]
        )
    return hashes
