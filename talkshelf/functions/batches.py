"""Split Arrow text batches into smaller batches to bound task memory.

Spark passes up to 10,000 full texts per batch. They take many times more memory as Python strings,
tokens and chunks, so only a small slice is converted at a time.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**19


def iter_text_batches(batches: Iterable[pa.Array]) -> Iterator[list[str | None]]:
    """Yield texts in order, in lists of at most ``SLICE_BYTES``; a larger one gets its own list."""
    for texts in batches:
        byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        byte_offsets = np.concatenate([[0], byte_lengths.cumsum()])
        start = 0
        while start < len(texts):
            max_end = (
                int(
                    byte_offsets.searchsorted(
                        byte_offsets[start] + SLICE_BYTES, "right"
                    )
                )
                - 1
            )
            end = max(max_end, start + 1)
            yield texts[start:end].to_pylist()
            start = end
