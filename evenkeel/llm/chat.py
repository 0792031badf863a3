"""Chat formatting with role rotation: render each dialogue once with each participant as the assistant."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.functions.quoting import quote_identifier
from evenkeel.llm.corpus import (
    broadcast_if_small,
    materialize_to_parquet,
    text_or_empty,
    split_words,
)
from evenkeel.operators.ordering import with_range_bands, with_rank

SYSTEM = "system"
UNKNOWN = "unknown"
# Message columns, in sort key order.
MESSAGE_FIELDS = ("is_unnumbered", "turn", "speaker", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Special tokens that delimit each message. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape delimiter tokens in ``text`` by inserting a space, to prevent message injection."""
        for token in (self.opening, self.closing):
            text = F.replace(text, F.lit(token), F.lit(f"{token[0]} {token[1:]}"))
        return text

    def header(self, speaker: Column, assistant: Column) -> Column:
        """Build the header line for a message from ``speaker``, given which participant is the ``assistant``."""
        role = (
            F.when(speaker == assistant, "assistant")
            .when(speaker == SYSTEM, SYSTEM)
            .otherwise(
                F.concat(F.lit("user name="), F.coalesce(speaker, F.lit(UNKNOWN)))
            )
        )
        return F.concat(F.lit(self.opening), role, F.lit("\n"))


def render_per_participant(
    turns_df: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    turns_per_sample: int = 1024,
) -> DataFrame:
    """Render each dialogue once per participant, with that participant as assistant and the others as named users.

    ``turns_df`` has ``conv_id``, ``turn``, ``text`` and the ``speaker_col`` column. The result has ``conv_id``,
    ``part``, ``assistant``, ``n_turns``, the rendered ``text`` and its loss mask ``loss_spans``: end-exclusive code
    point ranges covering the assistant's content and closing tokens. System messages are excluded from the loss.

    A dialogue may be too long for one row or task, so it is split into parts of at most ``turns_per_sample`` turns
    instead of being truncated. Each part is rendered for the participants who speak in it.

    Edge cases: ties on turn number are ordered by speaker and text, and null turn numbers sort last. Duplicate rows
    are rendered once. Null text is treated as empty. A null or blank speaker is rendered as ``unknown`` and is not a
    participant. Rows with a null ``conv_id`` and dialogues with no participants produce no samples.
    """
    speaker = F.nullif(
        F.array_join(
            split_words(template.defused(text_or_empty(quote_identifier(speaker_col)))),
            " ",
        ),
        F.lit(""),
    )
    messages_df = turns_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").isNull().alias("is_unnumbered"),
        "turn",
        speaker.alias("speaker"),
        template.defused(text_or_empty()).alias("text"),
    )
    dialogues_df = (
        _split_dialogues(messages_df, turns_per_sample)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_set(F.struct(*MESSAGE_FIELDS))).alias("messages"),
            F.collect_set(F.nullif("speaker", F.lit(SYSTEM))).alias("participants"),
        )
    )

    def build_segment(message: Column) -> Column:
        return F.struct(
            template.header(message["speaker"], F.col("assistant")).alias("header"),
            F.concat(message["text"], F.lit(template.closing)).alias("body"),
            message["speaker"].eqNullSafe(F.col("assistant")).alias("trained"),
        )

    samples_df = dialogues_df.withColumn("assistant", F.explode("participants"))
    rendered = F.transform(
        "segments",
        lambda segment: F.concat(segment["header"], segment["body"], F.lit("\n")),
    )
    return samples_df.withColumn(
        "segments", F.transform("messages", build_segment)
    ).select(
        "conv_id",
        "part",
        "assistant",
        F.size("segments").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        _loss_spans(F.col("segments")).alias("loss_spans"),
    )


def _split_dialogues(messages_df: DataFrame, turns_per_sample: int) -> DataFrame:
    """Assign each message a ``part`` and co-locate each part. Only oversized dialogues need a distributed ranking."""
    unsplit_df = messages_df.withColumn("part", F.lit(0).cast("bigint"))
    oversized_df = materialize_to_parquet(
        messages_df.groupBy("conv_id").count().filter(F.col("count") > turns_per_sample)
    )
    if oversized_df.isEmpty():
        return unsplit_df.repartition("conv_id")
    oversized_df = broadcast_if_small(oversized_df)
    sort_cols = [F.col(name) for name in MESSAGE_FIELDS]
    banded_df = materialize_to_parquet(
        with_range_bands(
            messages_df.join(oversized_df, "conv_id", "left_semi").distinct(),
            ["conv_id"],
            sort_cols,
        )
    )
    split_df = with_rank(banded_df, ["conv_id"], sort_cols).selectExpr(
        *messages_df.columns, f"rank div {turns_per_sample} AS part"
    )
    return (
        unsplit_df.join(oversized_df, "conv_id", "left_anti")
        .unionByName(split_df)
        .repartition("conv_id", "part")
    )


def _loss_spans(segments: Column) -> Column:
    """Compute the offsets of ``trained`` segment bodies in the rendered text, counting a newline after each segment."""

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["length"] + F.length(segment["header"])
        end = start + F.length(segment["body"])
        extended_spans = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(segment["trained"], extended_spans).otherwise(acc["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    initial_acc = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
    )
    return F.aggregate(
        segments, initial_acc, accumulate_spans, lambda acc: acc["spans"]
    )
