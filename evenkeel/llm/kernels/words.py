"""Word tokenization and 64-bit hashing of words and n-grams. Hashes are deterministic across tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITESPACE_BYTES = b" \t\n\v\f\r"
SLICE_BYTES = 2**20
LONG_WORD_BYTES = 32
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices with about ``n_bytes`` of ``text`` to limit the size of derived arrays."""
    for batch in filter(len, batches):
        slice_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // n_bytes
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, end - start)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. Inverse of ``to_utf8_buffer``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Split ``values`` into one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def hash_pairs(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Combine ordered pairs of hashes using the SplitMix64 mixing function."""
    hashes = left * GOLDEN_GAMMA + right
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(factor)
    return hashes ^ (hashes >> np.uint64(31))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` elements by repeatedly combining the hashes of shorter windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    ``starts`` and ``ends`` are the byte offsets of the words in ``data``. ``byte_bounds`` delimits the texts by byte
    offset, and ``bounds`` delimits them by word index.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE_BYTES):
        self.data, self.byte_bounds = to_utf8_buffer(texts)
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(
            self.data.tobytes().translate(word_byte_table), bool
        )
        is_boundary = np.zeros(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[self.byte_bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        word_segments = np.flatnonzero(is_word_byte[boundaries[:-1]])
        self.starts = boundaries[word_segments]
        self.ends = boundaries[word_segments + 1]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed from its length and its contents in 8-byte chunks."""
        padded = self.data.tobytes() + bytes(8)
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        masks = np.array([256**n - 1 for n in range(9)], np.uint64)
        sizes = self.ends - self.starts
        hashes = hash_pairs(
            sizes.astype(np.uint64), chunks[self.starts] & masks[np.minimum(sizes, 8)]
        )
        for offset in range(8, LONG_WORD_BYTES, 8):
            idx = np.flatnonzero(sizes > offset)
            hashes[idx] = hash_pairs(
                hashes[idx],
                chunks[self.starts[idx] + offset]
                & masks[np.minimum(sizes[idx] - offset, 8)],
            )
        for idx in np.flatnonzero(sizes > LONG_WORD_BYTES):
            hashes[idx] = xxhash.xxh3_64_intdigest(
                padded[self.starts[idx] : self.ends[idx]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every ``width``-word window within a single text."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )
