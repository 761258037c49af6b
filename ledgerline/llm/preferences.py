"""Preference examples: the shared start of two conversations once, then both endings with loss masks.

Everything is DataFrame functions. Conversations are compared turn by turn, each turn
a row; only what is left of a pair is put together, as the row of one example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: What ends a turn.
END = "<|im_end|>"


def rendered(role: Column, text: Column) -> Column:
    """A turn in ChatML."""
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit(f"{END}\n"))


def preference_turns(turns: DataFrame) -> DataFrame:
    """Format pairs of conversations given as turns (pair_id, chosen, turn, role, text).

    ``chosen`` tells the preferred conversation's turns from the rejected one's.
    Turns that both begin with, equal in role and text, are the prompt and come
    once. Returns (pair_id, part, position, role, content, trained): part is
    prompt, chosen or rejected; position counts from 0 in each conversation;
    ``trained`` marks the assistant's turns of the two endings, whose text the
    loss covers. If both are equal, all is prompt.

    Turns sort by number, then role and text; turns without one come first. Null
    roles and texts are empty; turns without ``chosen`` are left out. Equal rows
    are turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = Window.partitionBy("pair_id", "chosen").orderBy("turn", "role", "text")
    turns = turns.where("chosen is not null").select("pair_id", "chosen", "turn", role.alias("role"), text.alias("text"))
    turns = turns.withColumn("position", F.row_number().over(order) - 1)
    # a position where the two differ, or which only one has, ends the common start
    one = F.struct("role", "text")
    places = turns.groupBy("pair_id", "position").agg(F.count("*").alias("n"), F.min(one).alias("low"), F.max(one).alias("high"))
    ends = places.where((F.col("n") < 2) | (F.col("low") != F.col("high"))).groupBy(F.col("pair_id").alias("pair")).agg(F.min("position").alias("common"))
    turns = turns.join(ends, F.col("pair_id").eqNullSafe(F.col("pair")), "left")
    prompt = F.coalesce(F.col("position") < F.col("common"), F.lit(True))
    part = F.when(prompt, "prompt").when(F.col("chosen"), "chosen").otherwise("rejected")
    return turns.where(~prompt | F.col("chosen")).select(
        "pair_id", part.alias("part"), "position", "role", rendered(F.col("role"), F.col("text")).alias("content"), (~prompt & (F.col("role") == "assistant")).alias("trained")
    )


def preference_pairs(turns: DataFrame) -> DataFrame:
    """A training example for each pair: (pair_id, prompt, chosen, chosen_trained, rejected, rejected_trained).

    ``turns`` are as for `preference_turns`. The prompt is the common start, once;
    each completion is the rest of its conversation. The loss covers its
    ``trained`` spans, given as (start, length) in characters: the assistant's words
    and the mark that ends them. A completion without turns is empty and has none.
    """
    parts = preference_turns(turns)
    before = Window.partitionBy("pair_id", "part").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("content")).over(before), F.lit(0)).cast("long")
    opening = F.length(rendered(F.col("role"), F.lit(""))) - F.length(F.lit(f"{END}\n"))
    span = F.struct((start + opening).alias("start"), (F.length("content") - opening - 1).cast("long").alias("length"))
    parts = parts.withColumn("span", F.when(F.col("trained"), span))

    def of(part: str, what: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("part") == part, what)))

    columns = []
    for part in ("prompt", "chosen", "rejected"):
        columns.append(F.array_join(F.transform(of(part, F.struct("position", "content")), lambda turn: turn["content"]), "").alias(part))
        columns += [of(part, F.col("span")).alias(f"{part}_trained")] if part != "prompt" else []
    return parts.groupBy("pair_id").agg(*columns)
