"""Training examples from pairs of preferred and rejected conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

END = "<|end|>\n"


def conversations(turns: DataFrame) -> DataFrame:
    """conv_id and ``turns``, an array of (role, text), from one row per turn.

    Turns come in order of ``turn``; repeated rows count once. A turn without
    number comes first. A null role or text is taken as empty.
    """
    text = F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    ordered = F.sort_array(F.collect_set(turn))
    parts = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.groupBy("conv_id").agg(parts.alias("turns"))


def header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def rendered(turns: Column) -> Column:
    """Turns as one text: a header with the role, the text and an end mark each."""
    return F.array_join(F.transform(turns, lambda t: F.concat(header(t), t["text"], F.lit(END))), "")


def trained_spans(turns: Column) -> Column:
    """Start and end characters of what is learned in rendered turns: replies with their end marks."""
    empty = F.array().cast("array<struct<start:int,end:int>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.char_length(header(turn))
        end = begin + F.char_length(turn["text"]) + len(END)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, step, lambda state: state["spans"])


def format_preferences(pairs: DataFrame) -> DataFrame:
    """One example per row of ``pairs`` (pair_id, chosen, rejected: arrays of role and text).

    Columns: pair_id; prompt, the longest common prefix of whole turns rendered
    once; chosen and rejected, the rest of each conversation; chosen_spans and
    rejected_spans, the characters of each completion that are trained on, all
    others being masked. If both conversations are equal, both completions are
    empty; if one continues the other, the shorter one's is. A null
    conversation has no turns. Repeated rows stay, other columns are ignored.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    sides = pairs.select("pair_id", *[F.coalesce(F.col(c), none).alias(c) for c in ("chosen", "rejected")])
    differs = F.zip_with("chosen", "rejected", lambda a, b: ~a.eqNullSafe(b))
    first = F.array_position(differs, True).cast("int")
    common = F.when(first > 0, first - 1).otherwise(F.size("chosen"))
    rest = lambda c: F.slice(c, F.col("common") + 1, F.size(c))
    split = sides.withColumn("common", common).select(
        "pair_id",
        F.slice("chosen", F.lit(1), F.col("common")).alias("prompt"),
        rest("chosen").alias("chosen"),
        rest("rejected").alias("rejected"),
    )
    return split.select(
        "pair_id",
        rendered(F.col("prompt")).alias("prompt"),
        rendered(F.col("chosen")).alias("chosen"),
        rendered(F.col("rejected")).alias("rejected"),
        trained_spans(F.col("chosen")).alias("chosen_spans"),
        trained_spans(F.col("rejected")).alias("rejected_spans"),
    )
