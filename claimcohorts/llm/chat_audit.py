"""Checksums of content parsed from formatted chats, for comparing two runs or a run with its source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from claimcohorts.llm.chat_template import parse_turns, extract_loss_text


def compute_chat_checksums(chats_df: DataFrame) -> DataFrame:
    """Compute the sizes and SHA-256 digests of the turns and the loss text for each ``conv_id``.

    ``chats_df`` is the output of `format_chats`, with the ``part`` and ``is_whole`` columns from
    `aggregate_turns`. Checksums use only the ``formatted`` text and loss mask. Per-part digests cannot be
    combined, so split conversations are first reassembled into one row. Unsplit ones skip this step.
    """
    parsed_df = chats_df.withColumn("turns", parse_turns(col("formatted")))
    serialized_turns = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts_df = parsed_df.select(
        "conv_id",
        "part",
        "is_whole",
        size("turns").cast("bigint").alias("n_turns"),
        length("formatted").cast("bigint").alias("formatted_chars"),
        array_join(serialized_turns, "").alias("listing"),
        extract_loss_text(col("formatted"), col("loss_byte_spans")).alias("trained"),
    )
    return _reassemble_parts(parts_df).select(
        "conv_id",
        "n_turns",
        sha2("listing", 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _reassemble_parts(parts_df: DataFrame) -> DataFrame:
    def concat_parts(text_col: str) -> Column:
        return array_join(
            sort_array(collect_list(struct("part", text_col)))[text_col], ""
        ).alias(text_col)

    sums = (
        F.sum(count_col).alias(count_col)
        for count_col in ("n_turns", "formatted_chars")
    )
    reassembled_df = (
        parts_df.where("NOT is_whole")
        .groupBy("conv_id")
        .agg(*sums, concat_parts("listing"), concat_parts("trained"))
    )
    return (
        parts_df.where("is_whole").select(*reassembled_df.columns).union(reassembled_df)
    )
