"""Training rows for preference learning: one shared prompt and two completions with loss masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _turns(conversations: DataFrame, name: str) -> DataFrame:
    """One row for each conversation with its turns in order, each repeated row once."""
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return conversations.groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias(name))


def _plain(text: Column) -> Column:
    """A text whose own turn markers, if it has any, no longer read as markers."""
    return F.replace(F.replace(text, F.lit(OPEN), F.lit("<| im_start |>")), F.lit(CLOSE), F.lit("<| im_end |>"))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), _plain(turn["role"]), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(_plain(turn["text"]), F.lit(CLOSE + "\n"))


def _completion(turns: str) -> Column:
    """Segments (text, train) of the turns after the prompt; only what the assistant says is trained on."""
    own = F.slice(turns, F.col("n_prompt_turns") + 1, F.greatest(F.size(turns) - F.col("n_prompt_turns"), F.lit(0)))
    return F.flatten(F.transform(own, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("train")),
        F.struct(_body(t).alias("text"), (t["role"] == "assistant").alias("train")))))


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows (conv_id, n_prompt_turns, prompt, chosen, rejected), one for each conv_id in both tables.

    Both tables have a row for each turn (conv_id, turn, role, text).  The
    longest run of leading turns that are equal in role and text is the prompt,
    rendered once; what follows it on each side is that side's completion, a
    list of segments (text, train), empty if that side ends with the prompt.
    Turns go by number, then role and text; exact repeats count once, a null
    role is a user's and a null text is empty.  Rows without conv_id have no
    partner and are left out.  Other columns are ignored.
    """
    shared = F.least(F.size("ours"), F.size("theirs"))
    same = F.zip_with(F.slice("ours", 1, shared), F.slice("theirs", 1, shared),
                      lambda a, b: (a["role"] == b["role"]) & (a["text"] == b["text"]))
    differs = F.array_position(same, F.lit(False)).cast("int")
    pairs = (_turns(chosen, "ours").join(_turns(rejected, "theirs"), "conv_id")
             .withColumn("n_prompt_turns", F.when(differs == 0, shared).otherwise(differs - 1)))
    prompt = F.array_join(F.transform(F.slice("ours", F.lit(1), F.col("n_prompt_turns")),
                                      lambda t: F.concat(_header(t), _body(t))), "")
    return pairs.select("conv_id", "n_prompt_turns", prompt.alias("prompt"),
                        _completion("ours").alias("chosen"), _completion("theirs").alias("rejected"))
