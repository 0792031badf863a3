"""CGK embeddings of word windows, LSH keys sampled from them, and exact edit-distance verification of candidates."""

import string
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.llm.kernels.words import (
    WHITESPACE_BYTES,
    TokenizedTexts,
    sizes_to_offsets,
    to_list_array,
    hash_pairs,
    slice_batches,
    hash_windows,
)

SEPARATORS = WHITESPACE_BYTES + string.punctuation.encode()
MAX_WINDOW = 64
SAMPLES_PER_KEY = 4
KEYS_PER_WALK = 8
MAX_BATCH_CELLS = 2**20
HASH_LIST_TYPE = pa.list_(pa.int64())
REGION_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "first": pa.int64(),
        "end": pa.int64(),
        "keys": HASH_LIST_TYPE,
        "words": HASH_LIST_TYPE,
    }
)


class SearchParams(NamedTuple):
    """Search parameters shared by passages of similar length."""

    width: int  # Number of words embedded per window.
    longest: int  # Maximum passage length, in words.
    min_pairs: int  # Minimum number of bigrams preserved by any allowed set of edits.
    reach: int  # Maximum number of words a full-item match can extend on either side of a hit.
    n_walks: int


def passage_bounds(n_words: int) -> list[tuple[int, int]]:
    """Split a long item into evenly sized passages. A copy within an edit rate has a passage within that rate too."""
    n_passages = -(-n_words // MAX_WINDOW)
    return list(pairwise(n_words * i // n_passages for i in range(n_passages + 1)))


def compute_lsh_keys(
    names: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int, n_walks: int
) -> np.ndarray:
    """Return one row of LSH keys for the ``width``-word window at each start, zero-padded past its end.

    Each CGK walk emits the word hash at its cursor, then advances or stays based on a random bit derived from the word
    and step. After an edit, two cursors diverge randomly until they realign, so a small edit distance gives a small
    Hamming distance. Each key hashes a few randomly sampled positions, so similar embeddings are likely to share it.
    """
    rng = np.random.RandomState([width, n_walks])
    n_steps = 2 * width
    multipliers = rng.randint(0, 2**64, (n_steps, n_walks, 1), np.uint64) | np.uint64(1)
    salts = rng.randint(0, 2**64, (n_walks * KEYS_PER_WALK, 1), np.uint64)
    sampled_positions = rng.rand(n_steps, len(salts)).argsort(axis=0)[:SAMPLES_PER_KEY]
    walk_indices = np.arange(len(salts)) // KEYS_PER_WALK
    chunk_size = max(MAX_BATCH_CELLS // (n_steps * n_walks), 1)
    keys = []
    for offset in range(0, len(starts), chunk_size):
        chunk_starts = starts[offset : offset + chunk_size]
        cursors = np.tile(chunk_starts, (n_walks, 1))
        chunk_ends = np.minimum(
            chunk_starts + width, ends[offset : offset + chunk_size]
        )
        embeddings = np.empty((n_steps, *cursors.shape), np.uint64)
        for step in range(n_steps):
            embeddings[step] = names.take(cursors, mode="clip") * (cursors < chunk_ends)
            cursors += (embeddings[step] * multipliers[step]).view(np.int64) < 0
        chunk_keys = salts
        for positions in sampled_positions:
            chunk_keys = hash_pairs(chunk_keys, embeddings[positions, walk_indices])
        keys.append(chunk_keys.T)
    return np.concatenate(keys).view(np.int64)


def item_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize ``text`` and replace it with a ``words`` column of word hashes."""
    for batch in slice_batches(batches):
        tokenized = _tokenize_batch(batch)
        yield batch.drop_columns("text").append_column(
            "words", to_list_array(tokenized.bounds, tokenized.names().view(np.int64))
        )


def item_signatures(
    batches: Iterable[pa.RecordBatch], shapes: Mapping[int, SearchParams]
) -> Iterator[pa.RecordBatch]:
    """Split each item's ``words`` into passages and yield their LSH ``keys`` and bigram hashes (``pairs``)."""
    for batch in batches:
        word_hashes = batch["words"].values.to_numpy().view(np.uint64)
        bounds = batch["words"].offsets.to_pylist()
        bigram_hashes, passages_by_params = (
            hash_windows(word_hashes, 2).view(np.int64),
            {},
        )
        for row, (item_start, item_end) in enumerate(pairwise(bounds)):
            for start, stop in passage_bounds(item_end - item_start):
                passages_by_params.setdefault(shapes[stop - start], []).append(
                    (row, item_start + start, item_start + stop)
                )
        for params, passages in passages_by_params.items():
            rows, starts, ends = np.array(passages).T
            keys = pa.array(
                list(
                    compute_lsh_keys(
                        word_hashes, starts, ends, params.width, params.n_walks
                    )
                ),
                HASH_LIST_TYPE,
            )
            passage_bigrams = pa.array(
                [bigram_hashes[start : stop - 1] for _, start, stop in passages],
                HASH_LIST_TYPE,
            )
            yield pa.record_batch(
                {
                    "item": batch["item"].take(rows),
                    "keys": keys,
                    "pairs": passage_bigrams,
                }
            )


def suspect_regions(
    batches: Iterable[pa.RecordBatch], shapes: set[SearchParams], bitmaps
) -> Iterator[pa.RecordBatch]:
    """Embed each document's windows and yield candidate regions around those that may share an LSH key with an item.

    Windows with too few bigrams that occur anywhere in the benchmark cannot match and are skipped before embedding.
    """
    bigram_bitmap, key_bitmap = bitmaps.value
    for batch in slice_batches(batches):
        tokenized = _tokenize_batch(batch)
        region_keys = {}
        regions = []
        word_hashes = tokenized.names()
        cumulative_hits = sizes_to_offsets(
            _might_contain(bigram_bitmap, hash_windows(word_hashes, 2))
        )
        for params in shapes:
            cumulative_hits_at_end = np.pad(
                cumulative_hits, (0, params.longest - 1), "edge"
            )[params.longest - 1 :]
            starts = np.flatnonzero(
                (cumulative_hits_at_end - cumulative_hits >= params.min_pairs)[
                    : len(word_hashes)
                ]
            )
            doc_indices = np.searchsorted(tokenized.bounds, starts, "right") - 1
            hits_in_doc = (
                cumulative_hits[
                    np.minimum(
                        starts + params.longest, tokenized.bounds[doc_indices + 1]
                    )
                    - 1
                ]
                - cumulative_hits[starts]
            )
            starts = starts[hits_in_doc >= params.min_pairs]
            doc_indices = doc_indices[hits_in_doc >= params.min_pairs]
            for region, keys in _keys_by_region(
                word_hashes, tokenized.bounds, starts, doc_indices, params, key_bitmap
            ):
                region_keys.setdefault(region, []).append(keys)
        for (doc_index, start, end), keys in region_keys.items():
            region_words = word_hashes[
                tokenized.bounds[doc_index] + start : tokenized.bounds[doc_index] + end
            ].view(np.int64)
            regions.append(
                (
                    batch["doc_id"][doc_index].as_py(),
                    start,
                    end,
                    np.unique(np.concatenate(keys)),
                    region_words,
                )
            )
        if regions:
            yield pa.record_batch(
                list(zip(*regions, strict=True)), schema=REGION_ARROW_SCHEMA
            )


def closest_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the minimum word-level edit distance from any span of ``words`` to ``item_words``, and the span's end."""
    for batch in filter(len, batches):
        matches = []
        for region, item in zip(batch["words"], batch["item_words"], strict=True):
            region = region.values.to_numpy()
            positions = np.arange(len(region) + 1)
            costs = np.zeros_like(positions)
            for word in item.values.to_numpy():
                costs[1:] = np.minimum(costs[:-1] + (region != word), costs[1:] + 1)
                costs[0] += 1
                costs = np.minimum.accumulate(costs - positions) + positions
            matches.append((costs.min(), costs.argmin()))
        edits, ends = np.array(matches).T
        ends = ends + batch["first"].to_numpy()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "item": batch["item"],
                "edits": edits,
                "end_word": ends,
            }
        )


def _tokenize_batch(batch: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts(pc.utf8_lower(batch["text"]), SEPARATORS)


def _might_contain(bitmap: np.ndarray, names: np.ndarray) -> np.ndarray:
    bit_indices = names.view(np.int64) & (64 * len(bitmap) - 1)
    return (bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)


def _keys_by_region(
    names: np.ndarray,
    bounds: np.ndarray,
    starts: np.ndarray,
    doc_indices: np.ndarray,
    params: SearchParams,
    key_bitmap: np.ndarray,
) -> Iterator[tuple[tuple[int, int, int], np.ndarray]]:
    """Bucket windows by document and start offset, and yield each bucket's region and candidate LSH keys.

    A region is ``(doc_index, start, end)``: the bucket extended by ``params.reach`` words on either side. Buckets are
    at least that wide, so a word belongs to at most three regions, regardless of item length.
    """
    chunk_size = MAX_BATCH_CELLS // (params.n_walks * KEYS_PER_WALK)
    bucket_width = max(MAX_WINDOW, params.reach)
    for offset in range(0, len(starts), chunk_size):
        chunk_starts = starts[offset : offset + chunk_size]
        chunk_docs = doc_indices[offset : offset + chunk_size]
        keys = compute_lsh_keys(
            names, chunk_starts, bounds[chunk_docs + 1], params.width, params.n_walks
        )
        is_candidate = _might_contain(key_bitmap, keys)
        bucket_starts = (
            (chunk_starts - bounds[chunk_docs]) // bucket_width * bucket_width
        )
        group_bounds = np.flatnonzero(
            np.diff(bounds[chunk_docs] + bucket_starts, prepend=-1, append=-1)
        )
        for low, high in pairwise(group_bounds):
            if is_candidate[low:high].any():
                doc_index = chunk_docs[low]
                bucket_start = bucket_starts[low]
                end = min(
                    bucket_start + bucket_width + params.reach,
                    bounds[doc_index + 1] - bounds[doc_index],
                )
                yield (doc_index, max(bucket_start - params.reach, 0), end), keys[
                    low:high
                ][is_candidate[low:high]]
