"""Chat formatting from every participant's perspective.

A dialogue of several parties gives one training example per participant: that
speaker becomes the assistant, everyone else a named user, and only the
assistant's own turns count for the loss. System turns set the scene for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
UNNAMED = "unknown"
# The order of an example's turns.
ORDER = ("turn", "speaker", "content")


def without_markers(text: Column) -> Column:
    """``text`` with a backslash inside each turn marker, so that what people write never starts or ends a turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", r"<\\|$1|>")


def rotate_perspectives(turns: DataFrame, speaker: str = "role") -> DataFrame:
    """One row per turn and participant of its conversation: the turn as that participant's example shows it.

    Returns ``conv_id``, ``perspective`` (whose example it is), ``turn``, ``speaker``, ``role``
    (``assistant``, ``user`` or ``system``), ``name`` (of users), ``content``,
    ``rendered`` (the turn in chat markup) and ``loss_mask`` (whether the content is
    to be learned). The rows of a conversation and perspective in the order of
    ``ORDER`` are one example, also where turns share a number; they stay rows, so a
    conversation of any length is spread over tasks.

    Markers of turns that stand in contents or names are defused in ``rendered``.

    NULL text is empty; a NULL speaker is called ``unknown``; rows repeated in full
    count once. Turns without conv_id belong to no conversation and are left out,
    as are conversations of system turns only. Other columns are ignored.
    """
    said = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.col(speaker), F.lit(UNNAMED)).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("content"),
    ).where("conv_id is not null").distinct()
    people = said.where(F.col("speaker") != SYSTEM).select("conv_id", F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    role = F.when(F.col("speaker") == SYSTEM, SYSTEM).when(own, "assistant").otherwise("user")
    shown = said.join(people, "conv_id").select(
        "conv_id",
        "perspective",
        "turn",
        "speaker",
        role.alias("role"),
        F.when(~own & (F.col("speaker") != SYSTEM), F.col("speaker")).alias("name"),
        "content",
        own.alias("loss_mask"),
    )
    # A name stays on the line of its marker.
    name = F.translate(without_markers(F.col("name")), "\r\n", "  ")
    header = F.concat_ws(" name=", "role", name)
    rendered = F.concat(F.lit("<|im_start|>"), header, F.lit("\n"), without_markers(F.col("content")), F.lit("<|im_end|>\n"))
    return shown.select(
        "conv_id", "perspective", "turn", "speaker", "role", "name", "content", rendered.alias("rendered"), "loss_mask"
    )
