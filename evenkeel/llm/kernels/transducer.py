"""A BPE tokenizer modeled as a deterministic finite-state transducer whose transitions output token counts.

A state is the character class of the current pre-token, followed by its *pending* bytes: those after the last token
boundary that further input cannot change. The state space is finite but too large to enumerate, so transitions are
compiled lazily and cached in a fixed-size table.
"""

import json
import unicodedata
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache, partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, normalizers

from evenkeel.llm.kernels.words import GOLDEN_GAMMA, sizes_to_offsets

START = ""
BLANK = "_"
DIGIT = "9"
LETTER = "a"
OTHER = "!"
QUOTE = "'"
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
CODE_BITS = 21
TABLE_BITS = 21
MAX_STATES = 400_000
MIN_VECTORIZED_LANES = 16


class Transducer:
    """Counts tokens in NFC-normalized text. Case mapping and character classes come from the tokenizer's own tables."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self.library = Tokenizer.from_str(definition)
        merges = (
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in model["merges"]
        )
        ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.word_end = model["end_of_word_suffix"] or ""
        stripped_tokens = (
            token.removesuffix(self.word_end) for token in model["vocab"]
        )
        self.beginnings = {
            token[: size + 1] for token in stripped_tokens for size in range(len(token))
        }
        # Caching bound methods would create a reference cycle, keeping the tables in worker memory long after
        # their broadcast is released.
        self.boundaries = lru_cache(2**17)(partial(_token_boundary_mask, ranks))
        self.symbols = lru_cache(2**16)(partial(_normalize_to_symbols, self.library))
        self._forget()

    def step(self, state: str, character: str) -> tuple[str, int]:
        """Consume one character and return the next state and the number of tokens emitted."""
        emitted = 0
        for kind, char_bytes in self.symbols(character):
            state, n_tokens = self._read(state, kind, char_bytes)
            emitted += n_tokens
        return state, emitted

    def run(
        self, states: Sequence[str], texts: Sequence[str]
    ) -> tuple[list[str], np.ndarray]:
        """Process all texts in lockstep from their initial states, and return the final states and token counts."""
        if len(self.states) > MAX_STATES:
            self._forget()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        lanes = np.argsort(-lengths, kind="stable")
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        starts = sizes_to_offsets(lengths)[lanes]
        state_ids = np.array([self._number(states[lane]) for lane in lanes], np.int64)
        counts = np.zeros(len(texts), np.int64)
        n_vectorized_steps = (
            lengths[lanes[MIN_VECTORIZED_LANES]]
            if len(texts) > MIN_VECTORIZED_LANES
            else 0
        )
        for pos, n_active in enumerate(
            np.searchsorted(-lengths[lanes], -np.arange(n_vectorized_steps))
        ):
            transitions = self._moves(
                state_ids[:n_active] << CODE_BITS | code_points[starts[:n_active] + pos]
            )
            state_ids[:n_active] = transitions >> 32
            counts[:n_active] += transitions & 0xFFFFFFFF

        final_states = [self.states[state_id] for state_id in state_ids]
        cached_step = lru_cache(2**16)(self.step)
        for i, lane in enumerate(lanes[:MIN_VECTORIZED_LANES]):
            for character in texts[lane][n_vectorized_steps:]:
                final_states[i], emitted = cached_step(final_states[i], character)
                counts[i] += emitted
        inverse_order = np.argsort(lanes)
        return [final_states[i] for i in inverse_order], counts[inverse_order]

    def _forget(self) -> None:
        self.states, self.numbers, self.table = (
            [],
            {},
            np.full((2**TABLE_BITS, 2), -1, np.int64),
        )

    def _number(self, state: str) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
        return self.numbers[state]

    def _moves(self, keys: np.ndarray) -> np.ndarray:
        """Look up the packed (state, count) transition for each (state, character) key, compiling on a cache miss."""
        slots = (
            (keys.view(np.uint64) * GOLDEN_GAMMA) >> np.uint64(64 - TABLE_BITS)
        ).view(np.int64)
        entries = self.table.take(slots, axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        if len(misses):
            missing_keys, compiled = keys[misses].tolist(), {}
            for key in set(missing_keys):
                state, emitted = self.step(
                    self.states[key >> CODE_BITS], chr(key % 2**CODE_BITS)
                )
                compiled[key] = key, self._number(state) << 32 | emitted
            entries[misses] = [compiled[key] for key in missing_keys]
            self.table[slots[misses]] = entries[misses]
        return entries[:, 1]

    def _read(self, state: str, kind: str, char_bytes: str) -> tuple[str, int]:
        current_kind, pending = state[:1], state[1:]
        if current_kind == kind:
            return self._settle(kind, pending + char_bytes)
        if current_kind == QUOTE:
            if pending + char_bytes in CONTRACTIONS:
                return START, self._count(pending + char_bytes)
            if char_bytes and any(
                contraction.startswith(pending + char_bytes)
                for contraction in CONTRACTIONS
            ):
                return state + char_bytes, 0
            if pending == "'":
                return self._read(OTHER + pending, kind, char_bytes)
            state, emitted = self._read(LETTER + pending[1:], kind, char_bytes)
            return state, self._count("'") + emitted
        if kind in (BLANK, DIGIT):
            return START, self._count(pending) + self._count(char_bytes)
        return (QUOTE if char_bytes == "'" else kind) + char_bytes, self._count(pending)

    def _settle(self, kind: str, pending: str) -> tuple[str, int]:
        """Emit the tokens that no further input can change.

        The token covering the last byte must start where the remaining bytes are a prefix of some vocabulary token.
        No merge crosses that position, so the preceding bytes merge independently. A boundary shared by all such
        candidates is stable.
        """
        stable_mask = -1
        for start in range(len(pending)):
            if pending[start:] in self.beginnings:
                stable_mask &= self.boundaries(pending[:start], "")
        return (
            kind + pending[stable_mask.bit_length() - 1 :],
            stable_mask.bit_count() - 1,
        )

    def _count(self, piece: str) -> int:
        return self.boundaries(piece, self.word_end).bit_count() - 1 if piece else 0


def _normalize_to_symbols(
    tokenizer: Tokenizer, character: str
) -> list[tuple[str, str]]:
    """Normalize ``character`` and return the character class and bytes of each resulting character."""
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    symbols = []
    for normalized in tokenizer.normalizer.normalize_str(character):
        if not pre_tokenize(normalized):
            symbols.append((BLANK, ""))
        else:
            kind = (
                DIGIT
                if len(pre_tokenize(normalized * 2)) == 2
                else LETTER if len(pre_tokenize("a" + normalized)) == 1 else OTHER
            )
            symbols.append((kind, pre_tokenize(normalized)[0][0]))
    return symbols


def _token_boundary_mask(
    merges: Mapping[tuple[str, str], int], piece: str, suffix: str
) -> int:
    """Apply BPE merges to ``piece`` in rank order and return a bitmask of token boundaries, including both ends."""
    tokens = [*piece[:-1], piece[-1:] + suffix]
    no_merge_rank = len(merges)
    while ranks := [merges.get(pair, no_merge_rank) for pair in pairwise(tokens)]:
        pos = ranks.index(min(ranks))
        if ranks[pos] == no_merge_rank:
            break
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return 1 | sum(1 << end for end in accumulate(map(len, tokens)))


def make_chunk_mapper(shipped) -> Callable:
    """Create a function that computes each chunk's state map, as described in ``llm.token_counts``."""

    def compute_state_maps(chunks: pa.Array) -> pa.Array:
        normalize_nfc = normalizers.NFC().normalize_str
        texts = [
            text if unicodedata.is_normalized("NFC", text) else normalize_nfc(text)
            for text in chunks.to_pylist()
        ]
        parts = pc.extract_regex(
            pa.array(texts, pa.string()), r"^(?P<head>[^ \t-\r]*(?P<reset>[ \t-\r]?))"
        )
        heads, resets = (part.to_pylist() for part in parts.flatten())
        bodies = [text[len(head) :] for text, head in zip(texts, heads, strict=True)]
        exit_states, counts = _get_cached_transducer(shipped).run(
            [START] * len(bodies), bodies
        )
        exit_states = [
            state if reset else None
            for state, reset in zip(exit_states, resets, strict=True)
        ]
        fields = [
            pa.array(heads, pa.string()),
            pa.array(counts),
            pa.array(exit_states, pa.string()),
        ]
        return pa.StructArray.from_arrays(fields, ["head", "emitted", "exit"])

    return compute_state_maps


def make_head_counter(shipped) -> Callable:
    """Create a function that counts the tokens emitted by each chunk head, given its entry state."""

    def count_head_tokens(states: pa.Array, heads: pa.Array) -> pa.Array:
        return pa.array(
            _get_cached_transducer(shipped).run(states.to_pylist(), heads.to_pylist())[
                1
            ]
        )

    return count_head_tokens


def _get_cached_transducer(shipped) -> Transducer:
    """Return the transducer for a broadcast tokenizer, cached on the broadcast for reuse by the worker's later tasks."""
    if "transducer" not in shipped.value:
        shipped.value["transducer"] = Transducer(shipped.value["definition"])
    return shipped.value["transducer"]
