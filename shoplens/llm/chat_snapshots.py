"""Collapse logged snapshots of growing conversations and render the rest for training.

Chat logs often hold a conversation several times: after two turns, after four, and so on.
Every turn gets a rolling hash of the turns up to it.  A conversation whose last hash is also
the hash of an earlier turn in a longer conversation is a prefix of that one and goes; of equal
conversations the one with the smallest id stays.  The rest is rendered with chat markup.

Turn and hash travel as one small row a turn; texts are only gathered for conversations kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import load

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _rolling_hashes(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, hash_a, hash_b): two hashes of all turns up to each place.

    Each turn is hashed together with its place, and the hashes of the places so far are
    combined by exclusive or, which a running window adds up without holding the turns.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = conversations.withColumn("place", F.row_number().over(order))
    parts = ["place", F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    hashed = placed.select("conv_id", "turn", "role", "text", "place", F.xxhash64(*parts).alias("one")).withColumn(
        "two", F.xxhash64("one", *parts[::-1])
    )
    return hashed.select(
        "conv_id",
        "place",
        F.bit_xor("one").over(so_far).alias("hash_a"),
        F.bit_xor("two").over(so_far).alias("hash_b"),
    )


def clean_turns(conversations: DataFrame) -> DataFrame:
    """The turns that take part: repeated rows once, rows without a conv_id not at all."""
    return conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text"),
    ).where("conv_id is not null").distinct()


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns) of the conversations that no other one contains as its beginning."""
    hashes = _rolling_hashes(clean_turns(conversations))
    # One row for each distinct beginning: the length of the longest conversation is not needed,
    # only whether some conversation goes on after it.
    whole = hashes.groupBy("conv_id").agg(
        F.max("place").cast("bigint").alias("n_turns"), F.max_by(F.struct("hash_a", "hash_b"), "place").alias("last")
    )
    lengths = hashes.withColumn("goes_on", F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNotNull())
    begun = lengths.where("goes_on").select("hash_a", "hash_b").distinct()
    ends = whole.select("conv_id", "n_turns", "last.hash_a", "last.hash_b")
    first = ends.groupBy("hash_a", "hash_b").agg(F.min("conv_id").alias("conv_id"), F.max("n_turns").alias("n_turns"))
    return first.join(begun, ["hash_a", "hash_b"], "left_anti").select("conv_id", "n_turns")


def render_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, n_turns, rendered) of the maximal conversations.

    Turns are ordered by ``turn``, then by role and text where turns tie.  A null role is
    rendered as ``user`` and a null text as an empty turn.
    """
    kept = maximal_conversations(conversations)
    turn = F.concat(
        F.lit(TURN_START), F.coalesce("role", F.lit("user")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(TURN_END + "\n")
    )
    rendered = (
        clean_turns(conversations)
        .join(kept.select("conv_id"), "conv_id", "left_semi")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", turn.alias("part")))).alias("turns"))
        .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.array_join("turns.part", "").alias("rendered"))
    )
    return rendered


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation as one training text."""
    return render_conversations(load(spark, folder, "conversations"))
