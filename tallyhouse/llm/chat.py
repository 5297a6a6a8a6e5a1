"""Rendering a dialogue once from each participant's side, with built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import let
from tallyhouse.operators.ordering import number_rows

_UNKNOWN_SPEAKER = "unknown"


@dataclass(frozen=True)
class Template:
    """The markers around a message; by default those of ChatML."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def header(self, message: Column) -> Column:
        name = F.concat(F.lit("name="), F.regexp_replace(message["name"], r"\s", "_"))
        title = F.concat_ws(" ", message["role"], self._defused(name))
        return F.concat(F.lit(self.start), title, F.lit("\n"))

    def body(self, message: Column) -> Column:
        return F.concat(self._defused(message["content"]), F.lit(self.end))

    def _defused(self, text: Column) -> Column:
        """A marker inside a message gets a zero-width space, so it cannot forge a turn."""
        for marker in (self.start, self.end):
            broken = f"{marker[0]}\N{ZERO WIDTH SPACE}{marker[1:]}"
            text = F.replace(text, F.lit(marker), F.lit(broken))
        return text


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    template: Template = Template(),
    max_turns: int = 1024,
) -> DataFrame:
    """One training example for each participant of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and the column ``speaker`` names
    who talks. In an example, that participant is the assistant, all others are users with their
    names, and turns with the role ``system`` stay as they are. Returns ``conv_id``, ``part``,
    ``perspective``, the ``messages`` (``role``, ``name``, ``content``), the rendered ``text``,
    and ``loss_spans``: the ``start`` and ``end``, in code points from 0, of each assistant
    message with its end marker. All else is masked.

    A conversation of more than ``max_turns`` continues in further parts, so no row is unbounded.
    A part is rendered for those who speak in it, since anyone else would have nothing to learn.

    Turns are ordered by ``turn``, nulls last, and ties by speaker and text. A row that repeats
    another counts once. A null text is empty. A null speaker is the user ``unknown`` and has no
    perspective, so a conversation of only such and system turns gives no row. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored.
    """
    is_system = F.col("role").eqNullSafe("system")
    distinct = turns.select(
        "conv_id",
        "turn",
        is_system.alias("is_system"),
        F.when(~is_system, F.col(speaker).cast("string")).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("content"),
    ).distinct()
    order = [F.asc_nulls_last("turn"), F.desc("is_system"), "speaker", "content"]
    numbered = number_rows(distinct, "number", order, within=["conv_id"], after=-1)

    in_order = F.sort_array(
        F.collect_list(F.struct("number", "is_system", "speaker", "content"))
    )
    part = F.floor(F.col("number") / max_turns).alias("part")
    dialogues = numbered.groupBy("conv_id", part).agg(in_order.alias("turns"))
    participants = F.array_compact(F.array_distinct("turns.speaker"))
    rotated = dialogues.withColumn("perspective", F.explode(participants)).select(
        "conv_id",
        "part",
        "perspective",
        F.transform("turns", _to_message_struct).alias("messages"),
    )

    def rendered(message: Column) -> Column:
        return F.concat(template.header(message), template.body(message), F.lit("\n"))

    rotated = rotated.withColumn("rendered", F.transform("messages", rendered))
    results = {
        "text": F.array_join("rendered", ""),
        "loss_spans": _loss_spans(template),
    }
    return rotated.withColumns(results).drop("rendered")


def _to_message_struct(turn: Column) -> Column:
    role = (
        F.when(turn["is_system"], "system")
        .when(turn["speaker"] == F.col("perspective"), "assistant")
        .otherwise("user")
    )
    name = F.when(role == "user", F.coalesce(turn["speaker"], F.lit(_UNKNOWN_SPEAKER)))
    return F.struct(
        role.alias("role"), name.alias("name"), turn["content"].alias("content")
    )


def _loss_spans(template: Template) -> Column:
    def extended(offsets: Column, rendered: Column) -> Column:
        return F.array_append(offsets, F.element_at(offsets, -1) + F.length(rendered))

    def spans(offsets: Column) -> Column:
        def span(message: Column, place: Column) -> Column:
            start = offsets[place] + F.length(template.header(message))
            end = offsets[place + 1] - 1
            trained = message["role"] == "assistant"
            return F.when(trained, F.struct(start.alias("start"), end.alias("end")))

        return F.array_compact(F.transform("messages", span))

    return let(
        F.aggregate("rendered", F.array(F.lit(0)).cast("array<long>"), extended), spans
    )
