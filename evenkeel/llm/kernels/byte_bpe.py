"""Byte-level BPE tokenization that encodes each distinct word in a batch slice only once."""

import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from evenkeel.llm.kernels.words import (
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    slice_batches,
    from_utf8_buffer,
    to_utf8_buffer,
)

# The pre-tokenization regex that byte-level tokenizers apply before merging.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Short Latin-script words that cannot contain a special token. ``tokenizers`` and ``tiktoken`` encode these
# identically in every Unicode version, so they can use the faster ``tiktoken``.
PLAIN_WORD_PATTERN = r"^[ \n][!-;=-~\x{A1}-\x{24F}]{1,64}$"
SLICE_BYTES = 4 * 2**20


class Encoder:
    """Produces the same token ids as ``tokenizers``, without adding special tokens."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
        remapped = [byte for byte in range(256) if byte not in printable]
        unicode_to_byte = dict(enumerate(remapped, 256))
        vocabulary = json.loads(definition)["model"]["vocab"]
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in vocabulary.items()
        }
        self.fast = tiktoken.Encoding(
            "plain",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.n_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.n_bytes[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_utf8_buffer(texts)
        # No pre-token spans from a visible character into whitespace, so words split there encode independently.
        is_boundary = np.zeros(len(data) + 1, bool)
        after_visible = (data[1:-1].view(np.int8) > ord(" ")) | (
            (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        )
        is_boundary[2:-1] = (
            (data[2:] == ord(" ")) | (data[2:] == ord("\n"))
        ) & after_visible
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_utf8_buffer(data, word_offsets).dictionary_encode()

        is_plain = pc.match_substring_regex(
            words.dictionary, PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        order = np.argsort(~is_plain, kind="stable")
        ordered_words = words.dictionary.take(order)
        n_plain = is_plain.sum()
        encoded = pa.concat_arrays(
            [self._plain(ordered_words[:n_plain]), self._any(ordered_words[n_plain:])]
        )
        ids_per_word = encoded.take(
            np.argsort(order, kind="stable")[words.indices.to_numpy()]
        )
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def _plain(self, words: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffer(words)
        ids = self.fast.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        ).astype(np.int32)
        return to_list_array(
            np.searchsorted(sizes_to_offsets(self.n_bytes[ids]), offsets), ids
        )

    def _any(self, words: pa.Array) -> pa.Array:
        ids = [
            self.library.encode(word, add_special_tokens=False).ids
            for word in words.to_pylist()
        ]
        return to_list_array(
            sizes_to_offsets([*map(len, ids)]),
            np.fromiter(chain.from_iterable(ids), np.int32),
        )


def cut_pieces(
    batches: Iterable[pa.RecordBatch], shipped, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    """Encode each text, append ``end_id`` and split into ``capacity``-token pieces. Only the first may be shorter."""
    if "encoder" not in shipped.value:
        shipped.value["encoder"] = Encoder(shipped.value["definition"])
    for batch in slice_batches(batches, SLICE_BYTES):
        ids, doc_offsets = shipped.value["encoder"].encode(batch["text"])
        ids, doc_lengths = (
            np.insert(ids, doc_offsets[1:], end_id).astype("<i4", copy=False),
            np.diff(doc_offsets).astype(np.int64) + 1,
        )
        n_pieces = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        ends = (
            doc_lengths[doc_indices]
            - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        piece_offsets = sizes_to_offsets(ends - starts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": ends - starts,
                "ids_crc32": pa.array(
                    [
                        zlib.crc32(ids[start:end])
                        for start, end in pairwise(piece_offsets)
                    ],
                    pa.int64(),
                ),
                "ids": to_list_array(piece_offsets, ids),
            }
        )
