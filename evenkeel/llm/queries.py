"""Predefined corpus queries. Each applies one operator to a whole table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm.chat import render_per_participant
from evenkeel.llm.corpus import literal_table, select_texts, tokenizer_file
from evenkeel.llm.decontamination import find_contamination
from evenkeel.llm.near_duplicates import similarity_classes
from evenkeel.llm.packing import pack_pieces, tokenize_into_pieces
from evenkeel.llm.quality import evaluate_quality
from evenkeel.llm.repeats import remove_repeats
from evenkeel.llm.secret_scan import BASE_DETECTORS, LOOSE_DETECTORS, scan_secrets
from evenkeel.llm.sharding import assign_shards
from evenkeel.llm.token_counts import count_tokens
from evenkeel.llm.url_rules import apply_url_rules
from evenkeel.sources.tables import read_repartitioned, read_table

COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the loss mask formatted as ``start:end`` ranges."""
    samples = render_per_participant(read_table(spark, data_dir, "conversations"))
    return samples.withColumn(
        "loss_spans", _format_spans(F.col("loss_spans"), "start", "end")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed ``CONTEXT_TOKENS``."""
    counts = count_tokens(
        read_repartitioned(spark, data_dir, "documents"),
        tokenizer_file(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict under ``URL_RULES``, along with the matching rule."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed in repeated 35-word windows, and hash the rest, joined by spaces."""
    cleaned = remove_repeats(
        read_repartitioned(spark, data_dir, "documents"), window=35
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter for its language and source."""
    return evaluate_quality(read_repartitioned(spark, data_dir, "documents"))


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity class and link count at a Jaccard threshold of 0.85 on four-word shingles."""
    return similarity_classes(
        read_repartitioned(spark, data_dir, "documents"),
        shingle_words=4,
        threshold=0.85,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest mapping each document piece to its position in sequences of ``SEQUENCE_TOKENS``."""
    docs = read_repartitioned(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, tokenizer_file(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each document with every benchmark item it contains, verbatim or lightly edited."""
    return find_contamination(
        read_repartitioned(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of eight shards whose row counts differ by at most one, with document sizes and checksums."""
    text = F.col("text").cast("binary")
    entries = select_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    balance_policy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(entries, 8).select(
        *entries.columns, balance_policy, "shard", "slot", grown_shard, "hops"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize base detector findings per document. ``spans`` also includes loose findings classified as live.

    A base span covers the whole match, so the span of an assignment starts at the variable name.
    """
    docs = read_repartitioned(spark, data_dir, "documents")
    base_kinds, loose_kinds = (
        [detector.kind for detector in detectors]
        for detectors in (BASE_DETECTORS, LOOSE_DETECTORS)
    )
    detector_order = F.array_position(
        F.lit(base_kinds + loose_kinds), F.col("kind")
    ).alias("order")
    is_base = F.col("kind").isin(base_kinds)
    start = (
        F.when(is_base, F.col("match_start")).otherwise(F.col("start")).alias("start")
    )
    findings = scan_secrets(docs).filter(is_base | (F.col("verdict") == "live"))
    findings_by_doc = findings.groupBy("doc_id").agg(
        F.sort_array(
            F.collect_list(F.struct(start, detector_order, "end", "kind", "verdict"))
        ).alias("found")
    )
    spans = F.coalesce("found", F.array())

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter(spans, lambda span: span[field].isin(*values))

    return (
        select_texts(docs)
        .select("doc_id")
        .join(findings_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *[
                F.size(filter_spans("kind", kind)).cast("bigint").alias(f"n_{kind}")
                for kind in base_kinds
            ],
            F.sha2(
                _format_spans(
                    filter_spans("kind", *base_kinds), "kind", "start", "end"
                ),
                256,
            ).alias("base_sha256"),
            _format_spans(spans, "kind", "start", "end").alias("spans"),
            *[
                F.size(filter_spans("verdict", name)).cast("bigint").alias(f"n_{name}")
                for name in ("live", "example")
            ],
        )
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *[span[name] for name in fields])
        ),
        ",",
    )
