import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from evenkeel.llm import queries
from evenkeel.llm.corpus import tokenizer_file
from evenkeel.llm.kernels import transducer
from evenkeel.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_FRAGMENTS,
    create_documents_df,
    create_empty_documents_df,
    read_texts,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(queries.COUNTING_TOKENIZER)


def reference_token_counts(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


def test_token_counts_match_reference_tokenizer(spark, data_dir, path):
    texts = read_texts(data_dir)
    counts = reference_token_counts(path, texts.values())
    expected = [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 2048)
        for (doc_id, text), n_tokens in zip(texts.items(), counts)
    ]
    assert sorted(queries.token_counts(spark, data_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("chunk_chars", [1, 7, 1000])
def test_edge_case_counts_match_reference_across_chunk_sizes(spark, path, chunk_chars):
    rng = random.Random(chunk_chars)
    texts = [
        None,
        "",
        " ",
        "a" * 5001,
        "'" * 300,
        "x" + "\u0301" * 3000,
        "the quick fox " * 20 * chunk_chars,
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 40)))
        for _ in range(400)
    ]
    docs = create_documents_df(spark, texts)
    rows = sorted(count_tokens(docs.union(docs), path, chunk_chars).collect())
    assert [row.n_tokens for row in rows] == reference_token_counts(path, texts)
    assert [row.n_bytes for row in rows] == [
        len((text or "").encode()) for text in texts
    ]


def test_concatenated_word_counts_match_reference_with_frequent_cache_resets(
    path, monkeypatch
):
    monkeypatch.setattr(transducer, "TABLE_BITS", 6)
    monkeypatch.setattr(transducer, "MAX_STATES", 100)
    fst = transducer.Transducer(Path(path).read_text(encoding="utf-8"))
    rng = random.Random(4)
    words = sorted(
        token.removesuffix("</w>")
        for token in fst.library.get_vocab(False)
        if token.isascii()
    )
    for _ in range(3):
        texts = ["".join(rng.choices(words, k=3)) + " " for _ in range(500)]
        states, counts = fst.run([transducer.START] * len(texts), texts)
        assert set(states) == {
            transducer.START
        } and counts.tolist() == reference_token_counts(path, texts)


def test_state_size_is_bounded_for_long_words(path):
    fst = transducer.Transducer(Path(path).read_text(encoding="utf-8"))
    states, _ = fst.run([transducer.START] * 3, ["a" * 5000, "ha" * 2500, "-" * 5000])
    assert max(map(len, states)) < 100


def test_handles_empty_table_and_rejects_unsupported_tokenizer(spark, path):
    assert count_tokens(create_empty_documents_df(spark), path).count() == 0
    with pytest.raises(ValueError):
        count_tokens(
            create_empty_documents_df(spark), tokenizer_file(queries.PACKING_TOKENIZER)
        )
