"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd 64-bit integer nearest to 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine arrays of 64-bit values element-wise into order-sensitive 64-bit hashes."""
    combined = _GOLDEN_RATIO_64
    for hashes in hash_arrays:
        combined = (combined ^ hashes) * _GOLDEN_RATIO_64
        combined ^= combined >> np.uint64(29)
    return combined


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of every element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the integer sum of ``values`` for each group from 0 to ``num_groups`` - 1."""
    return np.bincount(group_ids, values, num_groups).astype(np.int64)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices that each exceed ``target_size`` by at most their last item."""
    chunk_ids = lengths_to_offsets(sizes + 1)[:-1] // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def rebatch(
    batches: Iterable[pa.RecordBatch],
    get_row_sizes: Callable[[pa.RecordBatch], np.ndarray],
    target_size: int,
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_size``, regardless of Spark's batch boundaries."""
    buffer, buffered_size = [], 0
    for batch in batches:
        sizes = get_row_sizes(batch)
        for chunk in slice_by_size(sizes, max(target_size // 16, 1)):
            buffer.append(batch[chunk])
            buffered_size += int((sizes[chunk] + 1).sum())
            if buffered_size >= target_size:
                output_batch = pa.concat_batches(buffer)
                buffer = []
                buffered_size = 0
                yield output_batch
                pa.default_memory_pool().release_unused()
    if buffer:
        yield pa.concat_batches(buffer)


def iter_record_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Yield the rows as Python dicts, in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield batch.slice(start, 256).to_pylist()
