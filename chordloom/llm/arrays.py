"""NumPy views of Arrow string and list arrays, for vectorized processing of whole blocks of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"


def byte_class(members: Iterable[int]) -> bytes:
    """Build a lookup table for ``byte_class_mask`` that matches the given byte values."""
    members = set(members)
    return bytes(value in members for value in range(256))


NOT_SPACE = byte_class(set(range(256)) - set(WHITE_SPACE))
# Word characters of lower-cased text: digits, a-z and all non-ASCII bytes.
ALPHANUMERIC = byte_class(
    [*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)]
)


def byte_class_mask(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group id of each element, for consecutive groups of the given sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def lists_from_counts(
    values: np.ndarray | pa.Array, counts: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def lists_from_group_ids(
    values: np.ndarray | pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    """Build ``num_groups`` lists from values that are already sorted by group id."""
    return lists_from_counts(values, np.bincount(group_ids, minlength=num_groups))


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``limit`` by at most the size of their first element."""
    if len(sizes):
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
        )
        yield from (
            slice(start, stop)
            for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
        )


def factorize(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return an integer code for each value, and the distinct values in order of first occurrence."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def map_conditionally(
    values: pa.Array, mask: pa.BooleanArray, if_false: Callable, if_true: Callable
) -> pa.Array:
    """Apply the element-wise array function ``if_true`` where ``mask`` is set and ``if_false`` elsewhere."""
    if not mask.true_count:
        return if_false(values)
    combined = pa.concat_arrays(
        [if_false(values.filter(pc.invert(mask))), if_true(values.filter(mask))]
    )
    return combined.take(pc.sort_indices(pc.sort_indices(mask)))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two columns of 31-bit integers, and the count of each pair."""
    keys = np.sort(first.astype(np.int64) << 32 | second)
    starts = run_starts(keys)
    distinct = keys[starts]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(starts, append=len(keys))


def index_in(values: pa.Array | np.ndarray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings, and the offsets that delimit each string."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from buffers; the zero-copy inverse of ``strings_to_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def strings_to_padded_buffers(
    strings: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``strings_to_buffers``, but pad each string with the prefix ``before`` and the suffix ``after``."""
    before, after, separator = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    return strings_to_buffers(
        pc.binary_join_element_wise(
            before, strings.cast(pa.large_binary()), after, separator
        )
    )


class Spans(NamedTuple):
    """Ordered byte ranges of ``data``. The spans at indices ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return counts_to_group_ids(self.counts())

    def strings(self) -> pa.LargeStringArray:
        if (
            len(self.starts)
            and self.starts[0] == 0
            and np.array_equal(self.starts[1:], self.ends[:-1])
        ):
            return buffers_to_strings(self.data, np.append(self.starts, self.ends[-1]))
        offsets = np.zeros(2 * len(self.starts) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        return buffers_to_strings(self.data, offsets).take(
            np.arange(1, len(offsets) - 1, 2)
        )


def find_word_spans(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Spans:
    """Find the maximal runs of bytes in the class ``word_bytes``, which must not include the newline."""
    data, offsets = strings_to_padded_buffers(texts, after=b"\n")
    boundaries = np.flatnonzero(
        np.diff(byte_class_mask(data, word_bytes), prepend=False)
    )
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))


def split_at_positions(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> Spans:
    """Split texts in ``strings_to_buffers`` format at ``positions`` into non-empty spans that cover every byte."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Spans(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
    )


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lines of all texts and the line count per text. An empty text is one empty line."""
    lines = pc.split_pattern(texts, "\n")
    return lines.flatten(), lines.value_lengths().to_numpy()
