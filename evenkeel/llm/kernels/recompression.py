"""Per-document kernels for ``llm.repeats``. A *span* is ``n_windows`` consecutive windows starting at word ``first``."""

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.llm.kernels.words import (
    TokenizedTexts,
    sizes_to_offsets,
    to_list_array,
    hash_pairs,
    concat_ranges,
    slice_batches,
    from_utf8_buffer,
    hash_windows,
)

# A symbol may be as short as two common words, so a landmark's hash includes this many words on either side.
CONTEXT = 3
# Pair compression rounds after each run compression round. Run compression removes two symbols from every window's
# interior but rarely finds a run in prose.
PAIR_ROUNDS = 3


def find_landmarks(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of each window's landmark, which depends only on the words in the window.

    Rounds alternate between compressing maximal runs and compressing left-right symbol pairs, where a hash of the
    symbol and round decides the side. A window's *interior* is the part that parses identically in any context: each
    round trims the boundary symbols that could merge outwards. The landmark is the last symbol formed in the interior.
    """
    context = min(CONTEXT, (width - 1) // 2)
    interior_starts = starts + context
    interior_ends = starts + width - context
    active_windows = np.arange(len(starts))
    landmarks = word_hashes[interior_starts]
    landmark_starts = interior_starts.copy()
    landmark_ends = interior_starts + 1
    symbols = word_hashes
    word_offsets = np.arange(len(word_hashes) + 1)
    for level in count():
        if not len(active_windows):
            context_hashes = hash_windows(word_hashes, context)
            return (
                hash_pairs(
                    hash_pairs(context_hashes[landmark_starts - context], landmarks),
                    context_hashes[landmark_ends],
                ),
                landmark_starts,
            )
        is_boundary = np.ones(len(symbols) + 1, bool)
        if level % (1 + PAIR_ROUNDS) == 0:
            is_boundary[1:-1] = symbols[1:] != symbols[:-1]
            drop_first, keep_last = True, False
        else:
            is_right = hash_pairs(symbols, np.uint64(level)).view(np.int64) < 0
            is_boundary[1:-1] = is_right[:-1] | ~is_right[1:]
            drop_first = is_right[interior_starts]
            keep_last = is_right[interior_ends - 1]
        parents = np.cumsum(is_boundary) - 1
        group_offsets = np.flatnonzero(is_boundary)
        interior_starts = parents[interior_starts] + drop_first
        interior_ends = parents[interior_ends - 1] + keep_last
        nonempty = np.flatnonzero(interior_starts < interior_ends)
        interior_starts = interior_starts[nonempty]
        interior_ends = interior_ends[nonempty]
        active_windows = active_windows[nonempty]

        group_sizes = np.diff(group_offsets)
        merged = np.flatnonzero(group_sizes > 1)
        merged_hashes = hash_pairs(
            hash_pairs(
                symbols[group_offsets[merged]], symbols[group_offsets[merged] + 1]
            ),
            group_sizes[merged].astype(np.uint64),
        )
        symbols = symbols[group_offsets[:-1]]
        word_offsets = word_offsets[group_offsets]
        symbols[merged] = merged_hashes
        next_merged = np.append(merged, len(symbols))[
            sizes_to_offsets(group_sizes > 1)[interior_starts]
        ]
        in_interior = np.flatnonzero(next_merged < interior_ends)
        updated = active_windows[in_interior]
        selected = next_merged[in_interior]
        landmarks[updated], landmark_starts[updated], landmark_ends[updated] = (
            symbols[selected],
            word_offsets[selected],
            word_offsets[selected + 1],
        )


def landmark_stretches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each landmark's occurrence count per batch slice, with the window span of its first occurrence."""
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"])
        starts, doc_indices = words.windows(width)
        hashes, positions = find_landmarks(words.names(), starts, width)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (hashes[1:] != hashes[:-1]) | (
            positions[1:] != positions[:-1]
        )
        span_offsets = np.flatnonzero(is_boundary)
        hashes, first_indices, counts = np.unique(
            hashes[span_offsets[:-1]], return_index=True, return_counts=True
        )
        span_columns = _build_span_columns(
            batch,
            words,
            starts[span_offsets[first_indices]],
            doc_indices[span_offsets[first_indices]],
            np.diff(span_offsets)[first_indices],
        )
        yield pa.record_batch(
            {"name": hashes.view(np.int64), "times": counts, **span_columns}
        )


def named_windows(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Fingerprint each window outside the ``cleared`` spans with a 64-bit hash and a 32-bit additive checksum."""
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"])
        starts, doc_indices = _candidate_windows(words, batch["cleared"], width)
        word_hashes = words.names()
        prefix_sums = sizes_to_offsets(word_hashes.view(np.int64))
        yield pa.record_batch(
            {
                "name": hash_windows(word_hashes, width)[starts].view(np.int64),
                "checksum": (
                    (prefix_sums[starts + width] - prefix_sums[starts]) >> 32
                ).astype(np.int32),
                "times": batch["copies"].to_numpy()[doc_indices],
                **_build_span_columns(
                    batch, words, starts, doc_indices, np.ones(len(starts))
                ),
            }
        )


def cut_windows(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Remove the words of all windows outside the ``cleared`` spans, along with their trailing whitespace."""
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"])
        starts, doc_indices = _candidate_windows(words, batch["cleared"], width)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (np.diff(starts) > width) | (np.diff(doc_indices) > 0)
        span_starts = starts[is_boundary[:-1]]
        span_ends = starts[is_boundary[1:]] + width
        doc_indices = doc_indices[is_boundary[:-1]]

        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[span_ends],
            words.byte_bounds[doc_indices + 1],
        )
        n_bytes = byte_ends - words.starts[span_starts]
        remaining_bytes = np.delete(
            words.data, concat_ranges(words.starts[span_starts], n_bytes)
        )
        doc_offsets = np.searchsorted(doc_indices, np.arange(len(batch) + 1))
        spans = pa.StructArray.from_arrays(
            [
                span_starts - words.bounds[doc_indices],
                span_ends - words.bounds[doc_indices],
            ],
            ["start", "end"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": from_utf8_buffer(
                    remaining_bytes,
                    words.byte_bounds - sizes_to_offsets(n_bytes)[doc_offsets],
                ),
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(
                    sizes_to_offsets(span_ends - span_starts)[doc_offsets]
                ),
                "removed": to_list_array(doc_offsets, spans),
            }
        )


def _build_span_columns(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    starts: np.ndarray,
    doc_indices: np.ndarray,
    n_windows: np.ndarray,
) -> dict:
    relative_starts = (starts - words.bounds[doc_indices]).astype(np.int32)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "first": relative_starts,
        "n_windows": n_windows.astype(np.int32),
    }


def _candidate_windows(
    words: TokenizedTexts, cleared_spans: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    span_starts, n_windows = (
        field.to_numpy() for field in cleared_spans.flatten().flatten()
    )
    span_docs = np.repeat(
        np.arange(len(cleared_spans)),
        pc.list_value_length(cleared_spans).fill_null(0).to_numpy(),
    )
    is_candidate = np.ones(len(words.starts) + 1, bool)
    is_candidate.put(
        concat_ranges(words.bounds[span_docs] + span_starts, n_windows),
        False,
        mode="clip",
    )
    starts, doc_indices = words.windows(width)
    return starts[is_candidate[starts]], doc_indices[is_candidate[starts]]
