"""Training examples from conversations: one per assistant reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END, ASSISTANT = "<|im_start|>", "<|im_end|>\n", "assistant"


def escape(text: Column) -> Column:
    """``text`` with no ``<|`` left in it: a backslash goes before each bar that follows ``<`` and backslashes."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def chat_examples(
    turns: DataFrame,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One training example per assistant turn, with every earlier turn as context.

    Returns conv_id, example (0 for the first), is_last, text, loss_start and
    loss_end. Only the characters from loss_start up to loss_end, the reply
    itself, are to be trained on. Turns after the last reply come as one more
    example with nothing to train on, so that no turn is lost; ``is_last``
    marks the example that holds the whole conversation.

    Turns go by number, NULL first, then role and text. A NULL role or text is
    empty; NULL ids form one conversation; repeated rows are turns of their
    own. Other columns are ignored. A conversation must fit into one task, as
    its last example does.
    """
    rendered = F.transform(
        F.array_sort(F.collect_list(F.struct(
            F.col(turn_col).alias("turn"),
            F.coalesce(role_col, F.lit("")).alias("role"),
            F.coalesce(text_col, F.lit("")).alias("text"),
        ))),
        lambda t: F.struct(
            (t["role"] == ASSISTANT).alias("reply"),
            F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit("\n")).alias("head"),
            escape(t["text"]).alias("body"),
        ),
    )
    conversations = turns.groupBy(F.col(id_col).alias("conv_id")).agg(rendered.alias("turns"))
    is_end = lambda i: F.element_at("turns", i)["reply"] | (i == F.size("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), is_end)
    target = F.element_at("turns", F.col("end"))
    context = F.array_join(
        F.transform(F.slice("turns", 1, F.col("end") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))), ""
    )
    return (
        conversations.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
        .select(
            "conv_id",
            "example",
            (F.col("end") == F.size("turns")).alias("is_last"),
            F.concat(context, target["head"]).alias("prompt"),
            target["body"].alias("body"),
            target["reply"].alias("reply"),
        )
        .select(
            "conv_id",
            "example",
            "is_last",
            F.concat("prompt", "body", F.lit(TURN_END)).alias("text"),
            F.length("prompt").alias("loss_start"),
            (F.length("prompt") + F.when(F.col("reply"), F.length("body")).otherwise(0)).alias("loss_end"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    marked = F.split(text, r"<\|im_end\|>\n")
    head = lambda turn: F.substring_index(turn, "\n", 1)
    return F.transform(
        F.slice(marked, 1, F.size(marked) - 1),
        lambda turn: F.struct(
            F.url_decode(F.substring(head(turn), F.lit(len(TURN_START) + 1), F.length(turn))).alias("role"),
            unescape(F.substring(turn, F.length(head(turn)) + 2, F.length(turn))).alias("text"),
        ),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say: its turns, and all text to train on, in order.

    Returns conv_id, turns (role and text), loss_text and formatted_chars.
    """
    trained = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    parts = examples.select(
        "conv_id",
        F.struct("example", unescape(trained).alias("text")).alias("trained"),
        F.when(F.col("is_last"), F.col("text")).alias("whole"),
        F.length("text").cast("long").alias("chars"),
    )
    return (
        parts.groupBy("conv_id")
        .agg(
            F.array_sort(F.collect_list("trained")).alias("trained"),
            F.collect_list("whole")[0].alias("whole"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            read_turns(F.col("whole")).alias("turns"),
            F.array_join(F.transform("trained", lambda t: t["text"]), "").alias("loss_text"),
            "formatted_chars",
        )
    )
