"""Training examples for preference tuning from pairs of chosen and rejected conversations.

Both conversations of a pair usually begin with the same turns.  That longest common
prefix is rendered once as the prompt; what follows in each is its completion, in
segments marked with whether the model learns from them.  All of it is column
expressions over one shuffle by conversation.

Reviewed conversations hold such pairs: an answer that was rejected, and the one that
stands in its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.tables import read_table

TURN_OPEN, TURN_CLOSE = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_OPEN), turn["role"], F.lit("\n"))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_CLOSE))), "")


def _segments(turns: Column) -> Column:
    """Per turn its opening, never learned, and its text with the closing mark, learned if the assistant says it."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_head(t).alias("text"), F.lit(False).alias("learned")),
        F.struct(F.concat(t["text"], F.lit(TURN_CLOSE)).alias("text"), (t["role"] == LEARNED_ROLE).alias("learned")),
    )))


def rendered_examples(pairs: DataFrame) -> DataFrame:
    """The shared prompt and the two completions of each row's ``chosen`` and ``rejected`` turns, its other columns kept.

    Turns are arrays of ``role, text`` without nulls.  Adds ``prompt_turns``, ``prompt``, and for each side its
    ``_text`` and ``_segments`` (text and learned flag), whose texts joined are the completion.
    """
    same = F.zip_with("chosen", "rejected", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("chosen")).cast("int")
    kept = [c for c in pairs.columns if c not in ("chosen", "rejected")]
    pairs = pairs.select(*kept, "chosen", "rejected", shared.alias("prompt_turns"))

    def rest(name: str) -> Column:
        return F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name) - F.col("prompt_turns"), F.lit(0)))

    return pairs.select(
        *kept, "prompt_turns", _rendered(F.slice("chosen", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _rendered(rest("chosen")).alias("chosen_text"), _segments(rest("chosen")).alias("chosen_segments"),
        _rendered(rest("rejected")).alias("rejected_text"), _segments(rest("rejected")).alias("rejected_segments"),
    )


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per ``conv_id``: the shared prompt and the two completions, as :func:`rendered_examples` gives them.

    Both inputs have ``conv_id, turn, role, text``, one row per turn.  Turns go by number, those without
    one last, and equal numbers by role and text; exactly repeated turns count once; a null role or text
    is empty.  A conversation missing on one side, or equal on both, has an empty completion there.
    Turns without a ``conv_id`` belong to no conversation and are left out.
    """
    empty = F.lit("")

    def side(turns: DataFrame, name: str) -> DataFrame:
        turn = F.struct(
            F.col("turn").isNull().alias("last"), F.col("turn").cast("long").alias("turn"),
            F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"),
        )
        return turns.where("conv_id is not null").select("conv_id", F.lit(name).alias("side"), turn.alias("said"))

    def turns_of(name: str) -> Column:
        ordered = F.array_sort(F.collect_set(F.when(F.col("side") == name, F.col("said"))))
        return F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    return rendered_examples(side(chosen, "chosen").union(side(rejected, "rejected")).groupBy("conv_id").agg(
        turns_of("chosen").alias("chosen"), turns_of("rejected").alias("rejected")
    ))


def answer_pairs(messages: DataFrame) -> DataFrame:
    """Each rejected answer with the one that stands in its place: ``message_id, conv_id, turn, prompt, chosen, rejected``.

    ``messages`` has ``message_id, conv_id, turn, role, text, verdict``, with all versions of an answer under one
    turn.  The last version that was not rejected stands.  Messages without text, conversation or turn are left
    out first, and repeated deliveries count once.  Answers equal to the standing one, and those whose turn has
    none by the assistant, give no pair.  ``prompt`` lists the standing messages of the earlier turns.
    """
    said = messages.select("message_id", "conv_id", "turn", "role", "text", "verdict").where(
        "text is not null and conv_id is not null and turn is not null"
    )
    bad = F.coalesce(F.col("verdict") == "rejected", F.lit(False))
    last = F.max(F.struct("message_id", "role", "text"))
    standing = said.where(~bad).groupBy("conv_id", "turn").agg(last.alias("said"))
    whole = standing.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("turn", "said.role", "said.text"))).alias("standing"))
    rejected = said.where(bad & (F.col("role") == LEARNED_ROLE)).drop("role", "verdict").distinct().withColumnRenamed("text", "rejected")
    own = F.filter("standing", lambda t: t["turn"] == F.col("turn"))
    earlier = F.filter("standing", lambda t: t["turn"] < F.col("turn"))
    prompt = F.transform(earlier, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rejected.join(whole, "conv_id").withColumn("own", F.get(own, F.lit(0))).where(
        (F.col("own.role") == LEARNED_ROLE) & (F.col("own.text") != F.col("rejected"))
    ).select("message_id", "conv_id", "turn", prompt.alias("prompt"), F.col("own.text").alias("chosen"), "rejected")


def rejected_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected answer with the answer that stands in its place and the conversation before it."""
    return answer_pairs(read_table(spark, tables_dir, "rated_conversations"))


REJECTED_ANSWERS_SQL = """
WITH said AS (SELECT DISTINCT * FROM rated_conversations WHERE text IS NOT NULL),
standing AS (
  SELECT conv_id, turn, arg_max({'role': role, 'text': text}, message_id) AS said
  FROM said WHERE verdict IS DISTINCT FROM 'rejected' GROUP BY conv_id, turn)
SELECT r.message_id, r.conv_id, r.turn,
       coalesce((SELECT list(s.said ORDER BY s.turn) FROM standing s WHERE s.conv_id = r.conv_id AND s.turn < r.turn), []) AS prompt,
       o.said.text AS chosen, r.text AS rejected
FROM said r JOIN standing o ON o.conv_id = r.conv_id AND o.turn = r.turn
WHERE r.verdict = 'rejected' AND r.role = 'assistant' AND o.said.role = 'assistant' AND o.said.text <> r.text
"""


def rated_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preference examples of every rejected answer, each conversation rendered up to the answer and no further."""
    answer = lambda text: F.array(F.struct(F.lit(LEARNED_ROLE).alias("role"), F.col(text).alias("text")))
    return rendered_examples(rejected_answers(spark, tables_dir).select(
        "message_id", "conv_id", "turn",
        F.concat("prompt", answer("chosen")).alias("chosen"), F.concat("prompt", answer("rejected")).alias("rejected"),
    ))
