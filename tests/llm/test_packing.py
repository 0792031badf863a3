import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from tokenizers import Tokenizer

from evenkeel.llm import queries
from evenkeel.llm.corpus import tokenizer_file
from evenkeel.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_pieces,
    tokenize_into_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_FRAGMENTS,
    create_documents_df,
    create_empty_documents_df,
    generate_text,
    read_texts,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.PACKING_TOKENIZER)


def reference_token_ids(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def reference_chunks(doc_ids, token_ids_per_doc, capacity):
    for doc_id, token_ids in zip(doc_ids, token_ids_per_doc):
        for chunk_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            chunk = token_ids[max(end - capacity, 0) : end]
            yield doc_id, chunk_index, end - len(chunk), len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def sequence_lengths(rows):
    length_by_sequence = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == length_by_sequence[row.sequence_id]
        length_by_sequence[row.sequence_id] += row.length
    return list(length_by_sequence.values())


def test_packing_preserves_all_tokens_with_high_utilization(spark, data_dir, path):
    texts = read_texts(data_dir)
    rows = queries.packed_pieces(spark, data_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        reference_chunks(texts, reference_token_ids(path, texts.values()), 1024)
    )
    lengths = sequence_lengths(rows)
    assert max(lengths) <= 1024 and len(lengths) <= 1.02 * sum(lengths) / 1024


def test_replaces_smallest_chunk_with_better_fitting_pair():
    assert list(best_two_fit({6: 100, 3: 90, 2: 200}, 10)) == [
        ({6: 1, 2: 2}, 100),
        ({3: 3}, 30),
    ]


@pytest.mark.parametrize("seed", range(10))
def test_pattern_bin_utilization_matches_naive_packing(seed):
    rng = random.Random(seed)
    remaining = sorted(rng.choices(rng.sample(range(3, 51), 8), k=120), reverse=True)
    for pattern, repeats in list(best_two_fit(Counter(remaining), 50)):
        for _ in range(repeats):
            greedy_bin, overflow = [], []
            for length in remaining:
                (greedy_bin if sum(greedy_bin) + length <= 50 else overflow).append(
                    length
                )
            swap_totals = [
                sum(greedy_bin[:-1]) + sum(pair)
                for pair in combinations(overflow, 2)
                if len(greedy_bin) > 1
            ]
            assert sum(pattern.elements()) == max(
                total for total in [sum(greedy_bin), *swap_totals] if total <= 50
            )
            for length in pattern.elements():
                remaining.remove(length)
    assert remaining == []


def test_edge_case_texts_round_trip_through_packing(spark, path):
    rng = random.Random(1)
    texts = [None, "", " ", "a", "a" * 20_000, generate_text(1, 30_000)]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 60)))
        for _ in range(1500)
    ]
    doc_ids = [*range(len(texts)), 9]
    texts = [*texts, texts[9]]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_documents_df(spark, texts, doc_ids), path, 64, 2
        ).selectExpr("*", "1 AS offset"),
        64,
    )
    rows = packed_df.collect()
    expected = reference_token_ids(path, texts)
    assert sorted(row[:5] for row in rows) == sorted(
        reference_chunks(doc_ids, expected, 64)
    )
    assert max(sequence_lengths(rows)) == 64
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in rows:
        assert (
            sequences[row.sequence_id][row.offset :][: row.length]
            == expected[row.doc_id][row.start :][: row.length]
        )


def test_accepts_empty_input_and_rejects_invalid_arguments(spark, path):
    assert (
        pack_pieces(
            tokenize_into_pieces(create_empty_documents_df(spark), path, 8, 2), 8
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        tokenize_into_pieces(
            create_empty_documents_df(spark),
            tokenizer_file(queries.COUNTING_TOKENIZER),
            8,
            2,
        )
    with pytest.raises(ValueError):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 9 AS length"), 8)
