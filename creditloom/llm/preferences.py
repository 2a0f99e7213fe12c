"""Formatting pairs of conversations for preference training, with SQL functions only."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from creditloom.columns import column
from creditloom.llm.spans import SPANS
from creditloom.operators.joins import lookup_join

TURNS_PER_ROW = 1024


class ChatTemplate(NamedTuple):
    """A turn is ``opening``, its role, ``after_role``, its text, ``closing`` and ``after_turn``: ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"
    default_role: str = "user"

    def escape(self, text: Column) -> Column:
        """Break up the template's markers with a space, so that no text can open or close a turn."""
        for marker in (self.opening, self.closing):
            if len(marker.strip()) > 1:
                text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = TURNS_PER_ROW,
    id_column: str = "conv_id",
) -> DataFrame:
    """Split each pair of conversations into the prompt that they share and their two completions.

    Both tables have the id, ``turn`` (counted from 0), ``role`` and ``text``. The prompt is all turns before the first
    number at which the two differ, and a completion is all later turns of its side. A row has the id, ``part``,
    ``status``, ``n_prompt_turns``, ``prompt``, ``chosen``, ``chosen_mask``, ``rejected`` and ``rejected_mask``. A mask
    holds the spans of code points to train on: each assistant turn's text and closing marker.

    The status is ``ok``, or tells why a pair teaches nothing: it is ``identical``, ``one_sided`` (only one side has a
    turn of its own), or a ``prompt_mismatch`` (they first differ in another role's turn). A row holds ``turns_per_row``
    turn numbers. A longer pair continues under the next ``part``, so no conversation has to fit one task.

    A null text is empty, a null role is the template's default, a null turn comes first, and null ids form one pair.
    Texts of any length stay whole. Repeated rows count once, and turns that share a number are ordered by role and
    text. No turns give no rows, and other columns, whatever their names, are left out.
    """
    turns = _prepare_turns(chosen, True, template, id_column).union(
        _prepare_turns(rejected, False, template, id_column)
    )
    forks = _find_divergent_turns(turns, template)
    in_prompt = coalesce(col("turn") < col("fork"), lit(True))
    section = (
        when(in_prompt, "prompt").when(col("is_chosen"), "chosen").otherwise("rejected")
    )
    sections = {
        name: sort_array(
            collect_set(when(section == name, struct("turn", "role", "text")))
        )
        for name in ("prompt", "chosen", "rejected")
    }
    pairs = (
        lookup_join(turns, forks, ["pair"], "turns")
        .filter(col("is_chosen") | ~in_prompt)
        .groupBy(
            "id",
            expr(f"greatest(turn, 0) div {int(turns_per_row)}").alias("part"),
            "status",
        )
        .agg(*(collected.alias(name) for name, collected in sections.items()))
    )
    return pairs.select(
        col("id").alias(id_column),
        "part",
        "status",
        size("prompt").alias("n_prompt_turns"),
        _render(col("prompt"), template).alias("prompt"),
        _render(col("chosen"), template).alias("chosen"),
        _mask(col("chosen"), template).alias("chosen_mask"),
        _render(col("rejected"), template).alias("rejected"),
        _mask(col("rejected"), template).alias("rejected_mask"),
    )


def _prepare_turns(
    conversations: DataFrame, is_chosen: bool, template: ChatTemplate, id_column: str
) -> DataFrame:
    return conversations.select(
        coalesce(col("turn").cast("long"), lit(-(2**63))).alias("turn"),
        column(id_column).alias("id"),
        to_json(array(column(id_column))).alias("pair"),
        template.escape(coalesce("role", lit(template.default_role))).alias("role"),
        template.escape(coalesce("text", lit(""))).alias("text"),
        lit(is_chosen).alias("is_chosen"),
    )


def _find_divergent_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Each pair's first differing turn and its status. Turns are compared by digest, so no text is shuffled."""
    distinct = turns.groupBy("pair", "turn", "role", unhex(sha2("text", 256))).agg(
        bool_or("is_chosen").alias("in_chosen"),
        bool_or(~col("is_chosen")).alias("in_rejected"),
    )
    differs = col("in_chosen") != col("in_rejected")
    fork = F.min(when(differs, col("turn")))
    untrained_fork = F.min(
        when(differs & (col("role") != template.trained_role), col("turn"))
    )
    status = (
        when(fork.isNull(), "identical")
        .when(bool_and("in_chosen") | bool_and("in_rejected"), "one_sided")
        .when(untrained_fork == fork, "prompt_mismatch")
        .otherwise("ok")
    )
    return distinct.groupBy("pair").agg(
        fork.alias("fork"), status.alias("status"), count("*").alias("turns")
    )


def _render(turns: Column, template: ChatTemplate) -> Column:
    def rendered(turn: Column) -> Column:
        ending = lit(template.closing + template.after_turn)
        return concat(
            lit(template.opening),
            turn["role"],
            lit(template.after_role),
            turn["text"],
            ending,
        )

    return array_join(transform(turns, rendered), "")


def _mask(turns: Column, template: ChatTemplate) -> Column:
    def advance(state: Column, turn: Column) -> Column:
        start = (
            state["offset"]
            + length(turn["role"])
            + len(template.opening + template.after_role)
        )
        end = start + length(turn["text"]) + len(template.closing)
        extended = array_append(
            state["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, extended).otherwise(
            state["spans"]
        )
        return struct(
            (end + len(template.after_turn)).alias("offset"), spans.alias("spans")
        )

    nothing = struct(lit(0).alias("offset"), array().cast(SPANS).alias("spans"))
    return aggregate(turns, nothing, advance)["spans"]
