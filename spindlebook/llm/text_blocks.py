"""Utilities for splitting Arrow text batches into byte blocks and dictionary-encoding their segments.

Words repeat heavily in a corpus, so expensive per-word work runs only once per distinct word in a block.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20


class Segments(NamedTuple):
    """Dictionary-encoded segments. Text i consists of the entries of `distinct` at `codes[bounds[i]:bounds[i + 1]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


class TextBlock(NamedTuple):
    """Consecutive texts of a batch, starting at `first_row`. Text i is `data[bounds[i]:bounds[i + 1]]` in UTF-8."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def cut(self, start_mask: np.ndarray) -> Segments:
        """Split into dictionary-encoded segments at each text boundary and each byte where `start_mask` is true."""
        is_boundary = np.append(start_mask, True)
        is_boundary[self.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        encoded = segments.dictionary_encode()
        return Segments(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(offsets, self.bounds),
        )


def split_into_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Group non-null texts into blocks of at most `block_bytes`. An oversized text is kept whole in its own block."""
    data, offsets = get_bytes_and_offsets(texts)
    for start, end in bounded_ranges(offsets, block_bytes):
        yield TextBlock(
            start,
            data[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, including the final end offset."""
    binary_values = values.cast(pa.large_binary())
    _, offsets, data = binary_values.buffers()
    return np.frombuffer(data or b"", np.uint8), np.frombuffer(
        offsets, np.int64, len(binary_values) + 1, 8 * binary_values.offset
    )


def bounded_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield half-open index ranges that cover all items, given their cumulative sizes in `offsets`.

    Each range totals at most `max_size`, unless it consists of a single oversized item.
    """
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's segment index, where consecutive `offsets` delimit the segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
