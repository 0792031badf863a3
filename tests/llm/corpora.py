"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import re

import pyarrow.parquet as pq

from evenkeel.runtime import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "words",
    "row",
    "size",
    "tokens",
    "rank",
    "kept",
    "copies",
    "spans",
    "scope",
    "arc",
    "length",
    "a.b",
]
# Fragments that tokenizers often disagree on: contractions, special tokens, Unicode composition, case and whitespace.
EDGE_CASE_FRAGMENTS = [
    *"' ' ' s t re r ve l ll M D the un ing a 1 23 ½ ٣ . !! < > </w>".split(),
    *"<|endoftext|> <|startoftext|> <|ENDOFTEXT|>".split(),
    *"é e\u0301 \u0338 İ ß ẞ Σ ΑΣ 한 \u1112 \u1161 \u11ab 漢字".split(),
    *"😀 👩\u200d🚀 \u212b ﬁ \u200b \U00016d67 ê ‰".split(),
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u2028",
        "\u3000",
    ],
]
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeioué"]


def generate_text(seed, n_words):
    """Generate a text of ``n_words`` random words with few duplicates."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, n_edits, seed):
    """Apply ``n_edits`` random word substitutions, deletions or insertions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for i in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        new_word = f"x{rng.random()}".replace(".", "")
        words[i : i + 1] = rng.choice([[new_word], [], [new_word, words[i]]])
    return " ".join(words)


def reference_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS])


def create_documents_df(spark, texts, ids=None, sources=None):
    """Create a documents DataFrame from ``texts``, with conflicting columns and an extra row whose id is null."""
    ids, sources = ids or range(len(texts)), sources or [None] * len(texts)
    rows = [
        (doc_id, text, "en", source)
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return with_conflicting_columns(
        create_small_df(
            spark,
            [*rows, (None, generate_text("no id", 50), None, None)],
            DOCUMENT_SCHEMA,
        )
    )


def create_empty_documents_df(spark):
    return create_small_df(spark, [], DOCUMENT_SCHEMA)


def read_texts(data_dir, table_name="documents"):
    """Read a table into a dict mapping id to text."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table["text"].to_pylist()))
