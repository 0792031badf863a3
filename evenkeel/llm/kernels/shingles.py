"""Document shingling and exact Jaccard comparison against bounded-size blocks of a candidate group."""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import batched, groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from evenkeel.llm.kernels.words import (
    TokenizedTexts,
    sizes_to_offsets,
    to_list_array,
    hash_pairs,
    slice_batches,
    hash_windows,
)

ROWS_PER_BATCH = 10_000


def shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int, share: Fraction
) -> Iterator[pa.RecordBatch]:
    """Replace ``text`` with its shingle set's ``size``, ``digest`` and lowest ``share`` of hashes (``tokens``)."""
    for batch in slice_batches(batches):
        words = TokenizedTexts(pc.ascii_lower(batch["text"]))
        word_hashes = words.names()
        shingles, doc_sets = hash_windows(word_hashes, width), []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= width:
                doc_shingles = np.sort(shingles[start : end - width + 1].view(np.int64))
                doc_sets.append(
                    doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
                )
            else:
                doc_sets.append(
                    hash_pairs(
                        hash_windows(word_hashes[start:end], end - start),
                        np.uint64(end - start),
                    ).view(np.int64)
                )
        prefixes = [
            doc_shingles[: ceil(share * len(doc_shingles))] for doc_shingles in doc_sets
        ]
        yield (
            batch.drop_columns("text")
            .append_column("size", pa.array(map(len, doc_sets), pa.int64()))
            .append_column(
                "digest", pa.array(map(xxhash.xxh3_128_digest, doc_sets), pa.binary())
            )
            .append_column(
                "tokens",
                to_list_array(
                    sizes_to_offsets([*map(len, prefixes)]), np.concatenate(prefixes)
                ),
            )
        )


def compare_blocks(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compare queries with their candidate blocks. Rows must be grouped by tile, with members before queries.

    Each output row adds ``n_links`` to the count for ``doc_id`` and records an edge to ``other``, possibly a self-loop.
    The edges span each connected component, so there are about as many rows as queries, however many pairs match.
    """
    rows = (row for batch in batches for row in _iter_rows(batch))
    links = (
        link
        for _, block in groupby(rows, itemgetter(0))
        for link in _find_block_links(block, threshold)
    )
    for link_batch in batched(links, ROWS_PER_BATCH):
        yield pa.record_batch(
            list(np.array(link_batch, np.int64).T), ["doc_id", "other", "n_links"]
        )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    tokens = batch["tokens"].values.to_numpy()
    token_sets = (
        tokens[start:end]
        for start, end in pairwise(batch["tokens"].offsets.to_pylist())
    )
    return zip(
        *(batch[name].to_pylist() for name in ("tile", "is_query", "doc_id", "copies")),
        token_sets,
        strict=True,
    )


def _find_block_links(
    rows: Iterable[tuple], threshold: Fraction
) -> Iterator[tuple[int, int, int]]:
    """Index a block's members in a bit matrix and probe it with each query. The larger set of a pair is the query."""
    row_groups = groupby(rows, itemgetter(1))
    no_members, members = next(row_groups)
    if no_members:
        return
    _, _, ids, copies, token_sets = zip(*members, strict=True)
    ids, copies, sizes = (
        np.array(ids),
        np.array(copies),
        np.array([*map(len, token_sets)]),
    )
    vocabulary, token_indices = np.unique(
        np.concatenate(token_sets), return_inverse=True
    )
    membership = np.zeros((len(vocabulary), ceil(len(ids) / 8)), np.uint8)
    for member, (start, end) in enumerate(pairwise(sizes_to_offsets(sizes))):
        membership[token_indices[start:end], member // 8] |= 128 >> member % 8

    roots = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    for _, _, doc_id, query_copies, tokens in (
        query for _, queries in row_groups for query in queries
    ):
        token_indices = np.searchsorted(vocabulary, tokens).clip(
            max=len(vocabulary) - 1
        )
        overlaps = np.unpackbits(
            membership[token_indices[vocabulary[token_indices] == tokens]], 1, len(ids)
        ).sum(0, np.int64)
        is_similar = (
            overlaps * threshold.denominator
            >= (sizes + len(tokens) - overlaps) * threshold.numerator
        )
        is_linked = is_similar & (
            (sizes < len(tokens)) | ((sizes == len(tokens)) & (ids < doc_id))
        )
        if is_linked.any():
            n_links[is_linked] += query_copies
            min_root, *other_roots = np.unique(roots[is_linked])
            yield doc_id, min_root, copies[is_linked].sum()
            for root in other_roots:
                roots[roots == root] = min_root
                yield root, min_root, 0
    yield from ((ids[i], ids[i], n_links[i]) for i in np.flatnonzero(n_links))
