"""Turn each dialogue into one training example per participant.

In a speaker's view that speaker is the assistant and everyone else a named
user, so a model can learn each side of the conversation. The mask marks the
characters the model is trained on: what the assistant says, and the mark that
ends the turn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.llm.tables import read, text_or_empty
from cuvee.session import staged

START, END = "<|im_start|>", "<|im_end|>"
# Roles that give instructions and take no part in the dialogue.
INSTRUCTIONS = ("system",)
# So many turns of a dialogue, one after the other, are rendered together.
TURNS_PER_PART = 1000


def _plain(text: Column) -> Column:
    """Text in which the marks of the format can't occur."""
    return F.replace(text_or_empty(text), F.lit("<|im_"), F.lit("<| im_"))


def _parts(said: DataFrame) -> DataFrame:
    """``(conv_id, part, turns)``: the turns of each dialogue in order, cut by their place in it.

    Turns are sorted across tasks, so one dialogue may span many of them. Each
    task numbers its own turns, and adds how many the tasks before it hold.
    """
    order = ["turn", "name", "said"]
    dealt = staged(said.repartitionByRange("conv_id", *order).withColumn("task", F.spark_partition_id()), "turns")
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("conv_id", "task").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select(F.col("conv_id").alias("id"), F.col("task").alias("at"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = dealt.withColumn("place", F.row_number().over(Window.partitionBy("conv_id", "task").orderBy(*order)))
    placed = placed.join(offsets, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("task") == F.col("at")))
    part = F.floor((F.col("before") + F.col("place") - 1) / TURNS_PER_PART).alias("part")
    return placed.groupBy("conv_id", part).agg(F.sort_array(F.collect_list(F.struct(*order))).alias("turns"))


def speaker_views(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    instructions: Sequence[str] = INSTRUCTIONS,
) -> DataFrame:
    """``(conv_id, speaker, part, text, mask)``: every dialogue as each of its speakers sees it.

    ``mask`` lists the character ranges, from ``begin`` up to ``end``, to train
    on. Long dialogues come in parts, to be joined in order, so no task holds
    one whole. Repeated rows count once; turns with equal numbers are ordered
    by speaker and text. A null speaker is called ``unknown``, a null text is
    empty, and null turn numbers come first. Turns without a conversation form
    one of their own. A dialogue of instructions alone has no view.
    """
    said = turns.select(
        F.col(conversation).alias("conv_id"),
        F.col(turn).cast("bigint").alias("turn"),
        F.coalesce(F.col(speaker), F.lit("unknown")).alias("name"),
        _plain(F.col(text)).alias("said"),
    ).distinct()
    parts = staged(_parts(said), "dialogues")
    speakers = said.where(~F.col("name").isin(*instructions)).select(F.col("conv_id").alias("id"), F.col("name").alias("speaker")).distinct()
    views = parts.join(staged(speakers, "speakers"), F.col("conv_id").eqNullSafe(F.col("id")))

    def render(t: Column) -> Column:
        role = F.when(t["name"] == F.col("speaker"), "assistant").when(t["name"].isin(*instructions), t["name"])
        role = F.coalesce(role, F.concat(F.lit("user name="), F.regexp_replace(t["name"], r"\s+", "_")))
        return F.struct(
            F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
            F.concat(t["said"], F.lit(END)).alias("body"),
            (t["name"] == F.col("speaker")).alias("own"),
        )

    def extend(state: Column, t: Column) -> Column:
        begin = state["at"] + F.length(t["head"])
        end = begin + F.length(t["body"])
        spans = F.when(t["own"], F.array_append(state["spans"], F.struct(begin.alias("begin"), end.alias("end")))).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))
    views = views.select("conv_id", "speaker", "part", F.transform("turns", render).alias("turns"))
    return views.select(
        "conv_id",
        "speaker",
        "part",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("turns", nothing, extend, lambda s: s["spans"]).alias("mask"),
    )


def conversation_views(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return speaker_views(read(spark, root, "conversations"))
