"""Chat conversations rendered for training, without logged snapshots of longer ones.

Chat logs often store a conversation again after every turn.  Each prefix of a
conversation gets a rolling hash of its turns; a conversation whose whole hash is
a proper prefix of another one is a snapshot and is dropped, as are all but one of
equal conversations.  Only hashes take part in the search; the texts of what
remains are then rendered turn by turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.sources.storage import materialize, run_dir
from tillroll.sources.tables import read_named

SEGMENT_TURNS = 1_000
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def _segment(turn: Column) -> Column:
    return F.floor(F.greatest(turn, F.lit(0)) / SEGMENT_TURNS).cast("long")


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Hash of every conversation up to each of its turns: ``(conv_id, turn, a, b, last)``.

    A turn is hashed with its number, role and text to 128 bits; a prefix is the
    exclusive-or of its turns, so it can be continued turn by turn and summed in
    two levels: within segments of a bounded number of turns and over the
    segments.  Repeated rows count once.
    """
    hashed = turns.select(
        "conv_id",
        F.coalesce("turn", F.lit(-1)).alias("turn"),
        *(F.xxhash64(F.lit(seed), "turn", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias(name)
          for seed, name in ((1, "a"), (2, "b"))),
    ).distinct()
    by_turn = hashed.groupBy("conv_id", "turn").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")
    ).withColumn("segment", _segment(F.col("turn")))
    totals = by_turn.groupBy("conv_id", "segment").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.max("turn").alias("turn")
    )
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("conv_id").alias("of_conv"),
        F.col("segment").alias("of_segment"),
        *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"),
        F.max("turn").over(Window.partitionBy("conv_id")).alias("last_turn"),
    )
    inside = Window.partitionBy("conv_id", "segment").orderBy("turn")
    running = by_turn.select(
        "conv_id", "segment", "turn", *(F.bit_xor(c).over(inside).alias(c) for c in "ab")
    )
    return running.join(
        starts,
        F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("segment") == F.col("of_segment")),
    ).select(
        "conv_id",
        "turn",
        *(F.col(c).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in "ab"),
        (F.col("turn") == F.col("last_turn")).alias("last"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, copies)`` of the conversations that no longer one continues.

    Of equal conversations the one with the smallest id stays, with their number.
    """
    prefixes = materialize(prefix_hashes(turns), f"{run_dir(turns.sparkSession, 'chat')}/prefixes")
    whole = prefixes.where("last").groupBy("turn", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    continued = prefixes.where("NOT last").select("turn", "a", "b").distinct()
    return whole.join(continued, ["turn", "a", "b"], "left_anti").select("conv_id", "copies")


def render(turns: DataFrame, kept: DataFrame) -> DataFrame:
    """Training text of the kept conversations, one row each: ``(conv_id, turns, text)``.

    Every turn is written as its role and text between start and end marks, in
    order of turn number.  Markers inside a text are broken up, so a text cannot
    open a turn.  Long conversations are joined in two steps, first within segments of
    1000 turn numbers; like any text, one must fit into a row.  A NULL role is
    written as ``unknown``, a NULL text as empty.
    """
    safe = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")
    pieces = turns.select(
        "conv_id",
        _segment(F.col("turn")).alias("segment"),
        F.struct(
            F.coalesce("turn", F.lit(-1)).alias("turn"),
            F.concat(F.lit(TURN_START), F.coalesce("role", F.lit("unknown")), F.lit("\n"), safe, F.lit(TURN_END)).alias("piece"),
        ).alias("part"),
    )
    wanted = kept.select(F.col("conv_id").alias("kept_id"))
    return (
        pieces.join(wanted, F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi")
        .groupBy("conv_id", "segment")
        .agg(F.array_sort(F.collect_set("part")).alias("parts"))
        .select(
            "conv_id",
            F.size("parts").alias("turns"),
            F.struct("segment", F.array_join("parts.piece", "").alias("text")).alias("part"),
        )
        .groupBy("conv_id")
        .agg(F.sum("turns").cast("int").alias("turns"), F.array_sort(F.collect_list("part")).alias("parts"))
        .select("conv_id", "turns", F.array_join("parts.text", "").alias("text"))
    )


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every logged conversation that is not a snapshot of a longer one, in chat format."""
    turns = read_named(spark, root, "conversations")
    return render(turns, maximal_conversations(turns))
