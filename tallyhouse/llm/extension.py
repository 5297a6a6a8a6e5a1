"""Extend repeats found within segments to maximal repeats in the full documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import common_prefix_length, document_key, let, settle
from tallyhouse.operators.joins import lookup

# Most repeats are already maximal. Only those that extend across a full context window are
# processed again with a larger one.
_FIRST_REACH, _REACH_FACTOR = 64, 16
_SIDES = ("left", "right")


def extend_to_maximal_repeats(docs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Extend each repeat in both directions for as long as all of its occurrences match.

    ``occurrences`` has columns ``repeat_id``, ``length``, ``document`` and ``start``; the result
    replaces ``document`` with ``doc_id``. Repeats that extend to the same maximal repeat are
    deduplicated, keeping the lowest id.
    """
    completed_dfs, window_bytes = [], _FIRST_REACH
    while not completed_dfs or not occurrences.isEmpty():
        context_lengths_df = settle(
            _compute_shared_context_lengths(docs, occurrences, window_bytes)
        )
        extended_df = settle(
            lookup(occurrences, context_lengths_df, "repeat_id").select(
                "repeat_id",
                (F.col("left") + F.col("length") + F.col("right")).alias("length"),
                "document",
                (F.col("start") - F.col("left")).alias("start"),
                (F.greatest(*_SIDES) == window_bytes).alias("goes_on"),
            )
        )
        completed_dfs.append(extended_df.filter(~F.col("goes_on")))
        occurrences = extended_df.filter("goes_on")
        window_bytes = window_bytes * _REACH_FACTOR

    maximal_df = reduce(DataFrame.unionByName, completed_dfs)
    first_occurrence = F.min(F.struct("document", "start")).alias("first")
    repeats_df = maximal_df.groupBy("repeat_id", "length").agg(first_occurrence)
    distinct_df = repeats_df.groupBy("first", "length").agg(
        F.min("repeat_id").alias("repeat_id")
    )
    deduplicated_df = lookup(
        maximal_df, distinct_df.select("repeat_id"), "repeat_id", "left_semi"
    )
    return deduplicated_df.select("repeat_id", "length", "document.doc_id", "start")


def _compute_shared_context_lengths(
    docs: DataFrame, occurrences: DataFrame, window_bytes: int
) -> DataFrame:
    """Count the ``left`` and ``right`` context bytes shared by all occurrences of each repeat.

    Counts are capped at ``window_bytes``. The common prefix of a set of strings equals that of
    its minimum and maximum, which avoids collecting all occurrences of a repeat.
    """

    def extract_contexts(text_bytes: Column) -> Column:
        def extract_context(span: Column) -> Column:
            left_length = F.least(span["start"], F.lit(window_bytes))
            # Hex-encode the bytes so they can be reversed regardless of character boundaries.
            left = F.reverse(
                F.hex(
                    F.substring(
                        text_bytes, span["start"] - left_length + 1, left_length
                    )
                )
            )
            right = F.hex(
                F.substring(
                    text_bytes, span["start"] + span["length"] + 1, window_bytes
                )
            )
            repeat_id = span["repeat_id"].alias("repeat_id")
            return F.struct(repeat_id, left.alias("left"), right.alias("right"))

        return F.transform("places", extract_context)

    spans = F.collect_list(F.struct("repeat_id", "start", "length")).alias("places")
    texts_df = docs.select(document_key().alias("document"), "text")
    min_max_df = (
        texts_df.join(occurrences.groupBy("document").agg(spans), "document")
        .select(F.inline(let(F.col("text").cast("binary"), extract_contexts)))
        .groupBy("repeat_id")
        .agg(*(F.array(F.min(side), F.max(side)).alias(side) for side in _SIDES))
    )
    return min_max_df.withColumns(
        {side: F.floor(common_prefix_length(F.col(side)) / 2) for side in _SIDES}
    )
