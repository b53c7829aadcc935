"""Conversations as training text, formatted with Spark expressions only.

The turns of a conversation are collected and sorted, neighbouring turns of one role are
merged into a block, and all is joined to one string:

    <|start|>user
    first text<|more|>second text<|end|>
    <|start|>assistant
    ...

What a text holds of such marks, or of those of other common templates, is escaped with
a backslash that reading back removes, so no text can end its own turn.  Beside the string
stands a loss mask, which marks the characters of the assistant's texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MORE, END = "<|start|>", "<|more|>", "<|end|>\n"
LEARNED_ROLE = "assistant"
#: Beginnings of `<|...|>` marks and the marks `<s>`, `</s>`, `[INST]` and `[/INST]`.
_MARK = r"(\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """The text with one more backslash inside everything that looks like a mark."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARK, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """What `escaped` made the text from."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARK, "$1$2$3")


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation: `formatted`, and `loss_mask` as lengths of skipped and learned stretches in turn.

    Turns are sorted by number, ties by role and text; a null number comes first, and null
    roles and texts count as empty.  Repeated rows are turns of their own.  A conversation
    becomes one string, so it must fit in one row.
    """
    blank = F.lit("")
    rows = turns.select(
        F.col(conversation),
        F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), blank).alias("role"), F.coalesce(F.col(text), blank).alias("text")).alias("one"),
    )
    grouped = rows.groupBy(conversation).agg(F.sort_array(F.collect_list("one")).alias("turns"))

    def piece(one: Column, i: Column) -> Column:
        opening = F.concat(F.lit(START), F.url_encode(one["role"]), F.lit("\n"))
        before = F.get("turns", i - 1)["role"]
        mark = F.when(i == 0, opening).when(before == one["role"], MORE).otherwise(F.concat(F.lit(END), opening))
        return F.struct(mark.alias("mark"), escaped(one["text"]).alias("text"), (one["role"] == LEARNED_ROLE).alias("learned"))

    pieces = grouped.select(conversation, F.transform("turns", piece).alias("pieces"))
    joined = F.array_join(F.transform("pieces", lambda p: F.concat(p["mark"], p["text"])), "")
    mask = F.transform(
        "pieces",
        lambda p: F.struct(
            (F.length(p["mark"]) + F.when(p["learned"], 0).otherwise(F.length(p["text"]))).alias("skipped"),
            F.when(p["learned"], F.length(p["text"])).otherwise(0).alias("learned"),
        ),
    )
    return pieces.select(conversation, F.concat(joined, F.lit(END)).alias("formatted"), mask.alias("loss_mask"))


def parsed_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made from."""

    def block(one: Column) -> Column:
        role = F.url_decode(F.substring_index(F.substr(one, F.lit(len(START) + 1)), "\n", 1))
        body = F.regexp_replace(one, r"\A[^\n]*\n", "")
        return F.transform(F.split(body, r"<\|more\|>", -1), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    blocks = F.split(formatted, r"<\|end\|>\n", -1)
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), block))


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """The characters of a formatted conversation that its mask marks, as they were in the turns."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))

    def cut(state: Column, stretch: Column) -> Column:
        begin = state["at"] + stretch["skipped"]
        found = F.when(stretch["learned"] > 0, unescaped(F.substr(formatted, begin, stretch["learned"]))).otherwise("")
        return F.struct((begin + stretch["learned"]).alias("at"), F.array_append(state["texts"], found).alias("texts"))

    return F.aggregate(loss_mask, start, cut, lambda state: F.array_join(state["texts"], ""))


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What reading formatted conversations back gives: digests of all turns and of the learned text."""
    read = formatted.select(conversation, F.length("formatted").cast("long").alias("formatted_chars"), parsed_turns(F.col("formatted")).alias("turns"), learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read.select(conversation, "formatted_chars", F.size("turns").cast("long").alias("n_turns"), turns.alias("all"), "learned")
    return read.select(
        conversation,
        "n_turns",
        F.sha2(F.col("all").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
