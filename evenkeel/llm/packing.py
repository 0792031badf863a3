"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing is computed on the length histogram, which has at most
``capacity`` entries regardless of corpus size. This yields a few thousand patterns, each with the number of sequences
that use it. A piece is assigned to a sequence by its rank among pieces of the same length. The result is equivalent to
packing the whole corpus at once, and avoids the wasted space of packing each partition separately.
"""

import json
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.draws import uniform
from evenkeel.functions.quoting import column
from evenkeel.llm.corpus import (
    literal_table,
    broadcast_tokenizer,
    materialize_to_parquet,
    select_texts,
)
from evenkeel.llm.kernels.byte_bpe import cut_pieces
from evenkeel.operators.ordering import BAND, uniform_band, with_rank
from evenkeel.runtime import collect_bounded

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"
PLACEMENT_SCHEMA = "length bigint, first_rank bigint, n_pieces bigint, per_sequence int, first_sequence bigint, first_offset int"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it is longer than ``capacity``.

    All pieces except a document's first are full. The result has ``doc_id``, the ``piece`` number, the ``start`` of its
    ``ids`` in the document, their ``length``, and the ``ids_crc32`` of their little-endian 32-bit encoding. The
    tokenizer must be a JSON file for plain byte-level BPE.

    Edge cases: a null or empty text yields one piece containing only ``end_id``. Duplicate rows each yield their own
    pieces.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    _require_plain_byte_level(json.loads(tokenizer_broadcast.value["definition"]))
    return select_texts(docs).mapInArrow(
        partial(
            cut_pieces, shipped=tokenizer_broadcast, capacity=capacity, end_id=end_id
        ),
        PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` so that sequences are contiguous and within capacity.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Other columns pass through, but
    existing ``sequence_id`` and ``offset`` columns are replaced. Pieces of equal length are ordered by a hash of
    ``doc_id`` and ``piece``, which also randomizes document order.
    """
    passthrough_cols = [
        column(name)
        for name in pieces.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    sort_key = uniform("packing order", "doc_id", "piece").alias("draw")
    rows = materialize_to_parquet(
        pieces.select(F.struct(*passthrough_cols).alias("row"), "length", sort_key)
    )
    counts = dict(collect_bounded(rows.groupBy("length").count(), capacity, "lengths"))
    if not all(length in range(1, capacity + 1) for length in counts):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")

    banded = rows.withColumn(
        BAND, uniform_band(F.col("draw"), max(counts.values(), default=0))
    )
    placements = literal_table(
        pieces.sparkSession,
        _plan_placements(best_two_fit(counts, capacity)),
        PLACEMENT_SCHEMA,
    )
    return (
        with_rank(
            banded, ["length"], [F.col("draw"), F.col("row.doc_id"), F.col("row.piece")]
        )
        .join(F.broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, and its pieces' ``doc_ids`` and ``offsets`` for the attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    columns = [
        "flatten(pieces.ids) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    ]
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr("sequence_id", *columns)
    )


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack the length histogram ``counts``, yielding each pattern of lengths and the number of bins that use it.

    Each bin is filled greedily with the longest pieces that fit. If it then holds more than one, its shortest piece is
    replaced by the best-fitting pair of remaining pieces, provided that this leaves less free space.
    """
    remaining = +Counter(counts)
    while lengths := sorted(remaining):
        pattern, free_space, search_end = Counter(), capacity, len(lengths)
        while search_end := bisect_right(lengths, free_space, hi=search_end):
            search_end -= 1
            length = lengths[search_end]
            pattern[length] = min(remaining[length], free_space // length)
            free_space -= pattern[length] * length
        if free_space and pattern.total() > 1:
            shortest = min(pattern)
            pair = _best_pair(remaining - pattern, free_space + shortest)
            if sum(pair) > shortest:
                pattern = pattern - Counter([shortest]) + Counter(pair)
        n_bins = min(remaining[length] // n for length, n in pattern.items())
        remaining -= Counter({length: n * n_bins for length, n in pattern.items()})
        yield pattern, n_bins


def _best_pair(available: Counter, gap: int) -> tuple[int, ...]:
    """Return the two available lengths with the largest sum at most ``gap``, or an empty tuple if no pair fits."""
    lengths = sorted(
        length
        for length, n in available.items()
        if length < gap
        for _ in range(min(n, 2))
    )
    best, low, high = (), 0, len(lengths) - 1
    while low < high:
        if lengths[low] + lengths[high] > gap:
            high -= 1
        else:
            best = max(best, (lengths[low], lengths[high]), key=sum)
            low += 1
    return best


def _plan_placements(patterns: Iterator[tuple[Counter, int]]) -> Iterator[tuple]:
    """Yield ``PLACEMENT_SCHEMA`` rows that map the rank ranges of each length to sequences and offsets."""
    placed_counts, sequence_id = Counter(), 0
    for pattern, n_bins in patterns:
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            yield length, placed_counts[length], n * n_bins, n, sequence_id, offset
            placed_counts[length] += n * n_bins
            offset += n * length
        sequence_id += n_bins


def _require_plain_byte_level(definition: dict) -> None:
    """Reject a tokenizer whose output would change if texts were encoded word by word or merges applied in id order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")]
        for pair in model.get("merges", [])
    ]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    added_tokens = definition["added_tokens"]
    if not (
        (model["type"], pre_tokenizer.get("type"), definition["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and merge_ids == sorted(set(merge_ids))
        and all(
            "<" in token["content"] and token["content"].split() == [token["content"]]
            for token in added_tokens
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")
