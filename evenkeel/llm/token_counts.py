"""Token counting with a tokenizer compiled into a finite-state transducer, without materializing the tokens.

Texts are split into fixed-length chunks, possibly mid-word, and processed in parallel. A chunk's entry state is
unknown, so its result is a *state map* from entry state to exit state and token count. Whitespace resets the
transducer, which keeps the map small: only the ``head`` up to the first whitespace depends on the entry state, while
the rest has a fixed count ``emitted`` and a fixed ``exit`` state. If there is no whitespace, the whole chunk is the
head.

State maps compose associatively: heads are concatenated until a chunk has an exit state. A prefix scan over each
document's maps therefore resolves every head's entry state, and a second parallel pass counts the tokens in the heads.
"""

import json
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from evenkeel.llm.corpus import broadcast_tokenizer, select_texts
from evenkeel.llm.kernels.transducer import make_chunk_mapper, make_head_counter

# How the supported tokenizers split text: contractions, runs of letters, single digits, runs of other symbols.
PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Characters that may combine with the preceding character, and so must not start a chunk.
COMBINING_CHAR_PATTERN = r"[\p{M}\p{Cn}\u1160-\u11FF]"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 1000
) -> DataFrame:
    """Return each document's UTF-8 ``n_bytes`` and the ``n_tokens`` that the ``tokenizers`` library would produce.

    The tokenizer must be a JSON file for lowercasing byte-level BPE that drops whitespace. BOS and EOS tokens are not
    added, and a special token's string inside a text counts as one token.

    Edge cases: a null or empty text has zero bytes and tokens. Duplicate rows are reported once. Long texts and words
    are not truncated.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    special_pattern = F.lit(
        _special_token_pattern(json.loads(tokenizer_broadcast.value["definition"]))
    )
    # A special token ends a pre-token just as whitespace does, and a trailing newline flushes the last pre-token.
    plain_text = F.concat(
        F.regexp_replace("text", special_pattern, F.lit(" ")), F.lit("\n")
    )
    chunks = select_texts(docs).select(
        "doc_id",
        F.octet_length("text").cast("bigint").alias("n_bytes"),
        F.regexp_count("text", special_pattern).alias("n_special"),
        F.regexp_extract_all(
            plain_text, F.lit(f"(?s).{{1,{chunk_chars}}}+{COMBINING_CHAR_PATTERN}*+"), 0
        ).alias("chunks"),
    )
    doc_cols = ["doc_id", "n_bytes", "n_special"]
    state_map_udf = F.arrow_udf(
        make_chunk_mapper(tokenizer_broadcast),
        "head string, emitted bigint, exit string",
    )
    state_maps = (
        chunks.select(*doc_cols, F.posexplode_outer("chunks").alias("number", "chunk"))
        .select(*doc_cols, "number", state_map_udf("chunk").alias("map"))
        .select(*doc_cols, "number", "map.*")
        .repartition("doc_id")
        .distinct()
    )
    preceding_rows = (
        Window.partitionBy(*doc_cols)
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_exit = F.last(
        F.when(F.col("exit").isNotNull(), F.struct("number", "exit")), ignorenulls=True
    ).over(preceding_rows)
    concatenated_heads = F.concat_ws(
        "", F.sort_array(F.collect_list(F.struct("number", "head")))["head"]
    )
    composed_maps = (
        state_maps.withColumn("entry", last_exit)
        .groupBy(*doc_cols, "entry")
        .agg(concatenated_heads.alias("head"), F.sum("emitted").alias("emitted"))
    )
    head_token_count = F.arrow_udf(make_head_counter(tokenizer_broadcast), "bigint")(
        F.coalesce("entry.exit", F.lit("")), "head"
    )
    return (
        composed_maps.withColumn("emitted", F.col("emitted") + head_token_count)
        .groupBy(*doc_cols)
        .agg((F.sum("emitted") + F.col("n_special")).alias("n_tokens"))
        .drop("n_special")
    )


def _special_token_pattern(definition: dict) -> str:
    """Build a regex for the special tokens. Raise ``ValueError`` for a tokenizer the transducer would miscount."""
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    normalizers = (definition["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    if not (
        model["type"] == "BPE"
        and [step["type"] for step in normalizers + pre_tokenizers]
        == ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
        and (normalizers[1]["pattern"], pre_tokenizers[0]["pattern"])
        == ({"Regex": r"\s+"}, {"Regex": PRETOKENIZE_PATTERN})
        and not any(
            pre_tokenizers[1][option] for option in ("add_prefix_space", "use_regex")
        )
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "normalized")
        )
    ):
        raise ValueError(
            "Only lower-casing byte-level BPE tokenizers that drop white space can be compiled."
        )
    return (
        "|".join(
            map(
                re.escape,
                sorted(
                    (token["content"] for token in added_tokens), key=len, reverse=True
                ),
            )
        )
        or "(?!)"
    )
