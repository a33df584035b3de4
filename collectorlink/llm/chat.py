"""Conversations as training windows of a limited number of tokens.

Running sums of the turns' tokens cut a conversation into windows at turn
borders, none above the budget.  Each window opens with the conversation's system turn and repeats the
end of the window before it, as far as the history budget allows, so the model
sees what it answers to.  Only assistant turns are learned, and each in one
window only: where it is repeated as history, it is outside the loss mask.

Turns are written ``<|im_start|>role\\ntext<|im_end|>\\n``.  Control strings
inside texts are escaped by a backslash after their first character, which
``unescaped`` takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """``text`` without ``<|``: every ``<``, any backslashes and ``|`` get one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def token_estimate(text: Column) -> Column:
    """Tokens a text takes, at four UTF-8 bytes a token, and four for the turn's marks."""
    return F.ceil(F.octet_length(text) / 4) + 4


def format_windows(conversations: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """``(conv_id, window, text, loss, n_repeated, n_tokens)`` from rows ``(conv_id, turn, role, text)``.

    ``loss`` lists the learned parts of ``text`` as ``(start, length)`` in code
    points; ``n_repeated`` counts the leading turns that an earlier window had.
    The system turn comes on top of ``budget``; all others of a window stay
    within it, history included, but for a single turn that is longer by itself.  Null texts and roles
    are empty, line breaks in roles become spaces, and turns with equal numbers
    are ordered by role and text.  The turns of one conversation are sorted in
    one task, which spills; the turns of one window are all that is gathered.
    """
    if history >= budget // 2:
        raise ValueError("history must be less than half of budget")
    text = F.coalesce("text", F.lit(""))
    turns = conversations.select(
        "conv_id",
        "turn",
        F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"),
        escaped(text).alias("text"),
        token_estimate(text).alias("tokens"),
    )
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.withColumn("place", F.row_number().over(ordered))
    system = (F.col("place") == 1) & (F.col("role") == "system")
    by_place = Window.partitionBy("conv_id").orderBy("place")
    before = F.sum(F.when(system, 0).otherwise(F.col("tokens"))).over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    placed = placed.withColumn("before", F.coalesce(before, F.lit(0)))
    # each cell of running sums is a window; its last turn may reach past the budget and then has the next one to itself
    fresh = budget - history
    placed = placed.withColumn("cell", F.floor(F.col("before") / fresh))
    opened = F.min("before").over(Window.partitionBy("conv_id", "cell"))
    alone = (F.col("before") > opened) & (F.col("before") + F.col("tokens") > opened + fresh)
    placed = placed.withColumn("alone", alone)
    starts = F.col("alone") | (F.col("cell") != F.lag("cell", 1, 0).over(by_place))
    placed = placed.withColumn("starts", starts.cast("int")).withColumn("window", F.sum("starts").over(by_place))
    following = Window.partitionBy("conv_id").orderBy("window").rangeBetween(1, 1)
    whole = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opening = F.first(F.when(system, F.col("text")), ignorenulls=True).over(whole)
    placed = placed.select(
        "*", opening.alias("opening"), F.min("before").over(following).alias("next_start"), system.alias("is_system")
    )
    again = ~F.col("is_system") & (F.col("before") >= F.col("next_start") - history)
    copies = F.array_compact(
        F.array(
            F.struct(F.col("window"), F.lit(False).alias("repeated")),
            F.when(again, F.struct((F.col("window") + 1).alias("window"), F.lit(True).alias("repeated"))),
        )
    )
    shown = placed.withColumn("copy", F.explode(copies)).drop("window").select("*", "copy.*").drop("copy")

    piece = F.concat(F.lit(START), "role", F.lit("\n"), "text", F.lit(END))
    first_piece = F.concat(F.lit(START + "system\n"), "opening", F.lit(END))
    reopened = F.col("opening").isNotNull() & (F.col("window") > 0)
    shown = shown.select(
        "conv_id", "window", "place", "repeated", "tokens",
        piece.alias("piece"),
        F.when(reopened, first_piece).otherwise("").alias("head"),
        F.when((F.col("role") == "assistant") & ~F.col("repeated"), F.char_length("text")).alias("learned"),
        (F.length(F.lit(START)) + F.char_length("role") + 1).alias("skip"),
    )
    in_window = Window.partitionBy("conv_id", "window").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.char_length("head") + F.coalesce(F.sum(F.char_length("piece")).over(in_window), F.lit(0)) + F.col("skip")
    shown = shown.withColumn("start", start)
    part = F.struct("place", "piece", "start", "learned")
    windows = shown.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(part)).alias("parts"),
        F.first("head").alias("head"),
        F.sum(F.col("repeated").cast("int")).alias("n_repeated"),
        F.sum("tokens").alias("n_tokens"),
    )
    learned = F.filter("parts", lambda p: p.learned.isNotNull())
    return windows.select(
        "conv_id",
        "window",
        F.concat("head", F.array_join(F.col("parts.piece"), "")).alias("text"),
        F.transform(learned, lambda p: F.struct(p.start.alias("start"), p.learned.alias("length"))).alias("loss"),
        (F.col("n_repeated") + (F.col("head") != "").cast("int")).alias("n_repeated"),
        "n_tokens",
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Each conversation read back from its windows.

    ``turns`` holds ``(role, text)`` in order without the repeated ones,
    ``learned`` the unescaped texts under the loss mask, ``formatted_chars``
    the length of all windows.
    """
    pieces = F.split("text", r"<\|im_end\|>\n")
    body = F.slice(pieces, F.col("n_repeated") + 1, F.greatest(F.size(pieces) - 1 - F.col("n_repeated"), F.lit(0)))

    def turn(p: Column) -> Column:
        role = F.substring_index(F.substring(p, len(START) + 1, 1 << 30), "\n", 1)
        said = F.substring(p, F.length(role) + len(START) + 2, F.length(p))
        return F.struct(role.alias("role"), unescaped(said).alias("text"))

    learned = F.transform("loss", lambda s: unescaped(F.substring(F.col("text"), s.start + 1, s.length)))
    read = windows.select("conv_id", F.struct("window", F.transform(body, turn).alias("turns"), learned.alias("learned"), F.char_length("text").alias("chars")).alias("w"))
    ordered = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w"), F.sum("w.chars").alias("formatted_chars"))
    return ordered.select("conv_id", F.flatten("w.turns").alias("turns"), F.flatten("w.learned").alias("learned"), "formatted_chars")
