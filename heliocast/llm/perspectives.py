"""Dialogues of several speakers, rendered once from the point of view of each.

In each rendering, one speaker is the assistant whose words are trained on, and the others are
named users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.operators.ranking import running_total
from heliocast.session import materialize


def in_parts(said: DataFrame, turns_per_part: int) -> DataFrame:
    """Turns (conv, turn, speaker, text) with ``part``, none of more than ``turns_per_part`` rows.

    Parts follow the turn numbers. Where numbers are missing or repeated, more turns than that
    can fall in one part; it is cut by position, and later parts of the conversation move up.
    """
    said = said.withColumn("part", F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(0)))
    sizes = materialize(said.groupBy("conv", "part").agg(
        F.floor((F.count(F.lit(1)) - 1) / turns_per_part).alias("more")), "parts")
    crowded = sizes.where("more > 0").select(F.col("conv").alias("of")).distinct()
    moves = sizes.join(crowded, F.col("conv").eqNullSafe(F.col("of")), "left_semi")
    moves = materialize(running_total(moves, ["part"], "more", by=["conv"], name="up").select(
        F.col("conv").alias("of"), F.col("part").alias("at"), "up"), "moves")
    if moves.isEmpty():
        return said
    same = F.col("conv").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at"))
    placed = running_total(said.join(moves, same).drop("of", "at"), ["turn", "speaker", "text"],
                           F.lit(1), by=["conv", "part"])
    cut = F.col("part") + F.col("up") + F.floor(F.col("before") / turns_per_part)
    return said.join(moves, same, "left_anti").unionByName(
        placed.withColumn("part", cut).drop("up", "before"))


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text",
                        system: str = "system", turns_per_part: int = 512) -> DataFrame:
    """One row per conversation, speaker and part, with the rendered ``text`` and its mask.

    ``segments`` cuts ``text`` into pieces; those with ``train`` are what the chosen speaker
    says, with the mark that ends the turn. Turns of ``system`` stay system turns in every
    rendering and get none of their own. A long conversation comes in parts of
    ``turns_per_part`` turn numbers and at most as many turns, so that no task holds it whole;
    ``part`` counts from 0, and the texts of all parts in order are the whole dialogue.

    NULL texts are empty turns. Turns without a speaker are said by an unnamed user. Rows without
    a conversation form one, and rows without a turn number come first. Repeated rows are
    repeated turns.
    """
    said = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(speaker_col).alias("speaker"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = in_parts(said, turns_per_part).groupBy("conv", F.col("part").cast("int").alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    speakers = said.where(F.col("speaker") != system).select(
        F.col("conv").alias("of"), F.col("speaker").alias("assistant")).distinct()

    def segments(turn):
        mine = F.coalesce(turn["speaker"] == F.col("assistant"), F.lit(False))
        name = F.coalesce(F.concat(F.lit("user name="), turn["speaker"]), F.lit("user"))
        who = F.when(mine, "assistant").when(turn["speaker"] == system, "system").otherwise(name)
        return F.array(
            F.struct(F.concat(F.lit("<|im_start|>"), who, F.lit("\n")).alias("text"), F.lit(False).alias("train")),
            F.struct(F.concat(turn["text"], F.lit("<|im_end|>\n")).alias("text"), mine.alias("train")))

    views = parts.join(speakers, F.col("conv").eqNullSafe(F.col("of"))).withColumn(
        "segments", F.flatten(F.transform("turns", segments)))
    return views.select(
        F.col("conv").alias(conv_col), "assistant", "part", F.size("turns").alias("n_turns"),
        F.array_join(F.col("segments.text"), "").alias("text"), "segments")


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation of the ``conversations`` table from each speaker's point of view."""
    return rotate_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))
