"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the full output of the previous stage, and all but the last preserve their input columns.
Every stage drops rows with a null ``doc_id``, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from evenkeel.llm.corpus import tidy, tokenizer_file
from evenkeel.llm.decontamination import drop_contaminated, find_contamination
from evenkeel.llm.near_duplicates import drop_near_duplicates, similarity_classes
from evenkeel.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from evenkeel.llm.quality import drop_low_quality, evaluate_quality
from evenkeel.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, SEQUENCE_TOKENS
from evenkeel.llm.secret_scan import redact_secrets, scan_secrets
from evenkeel.runtime import build_session
from evenkeel.sources.tables import read_repartitioned, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), repetitive, or outliers within their source."""
    return drop_low_quality(docs, evaluate_quality(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the lowest id per near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(
        docs,
        similarity_classes(docs, shingle_words=5, threshold=0.8, count_links=False),
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the ``benchmark`` table in ``sf_dir``. Null or empty text never matches."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely live credentials and update ``n_chars``. All documents are retained, and null text stays null."""
    return redact_secrets(docs, scan_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into chunks and assign each a position in a sequence. Null text is treated as empty."""
    chunks_df = tokenize_into_pieces(
        docs, tokenizer_file(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output to Parquet."""
    return _run_through_stage(len(STAGES) - 1, spark, sf_dir)


@tidy
def _run_through_stage(stage_index: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages through ``stage_index``. The previous stage's output is deleted once this stage's is written."""
    _, stage = STAGES[stage_index]
    docs = (
        _run_through_stage(stage_index - 1, spark, sf_dir)
        if stage_index
        else read_repartitioned(spark, sf_dir, "documents")
    )
    return stage(spark, docs, sf_dir)


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline on a data directory and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="folder with the Parquet tables 'documents' and 'benchmark'"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
