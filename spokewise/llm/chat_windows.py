"""Chat conversations as training texts of bounded length.

A conversation becomes one or more windows.  Prefix sums of turn sizes
choose spans of whole turns that fit the budget.  Every window starts with
the conversation's system turn and a limited stretch of the turns before
it; the loss mask covers only assistant texts that are new in the window,
so each is learned once.

Turns are written as ``<s>role``, a line break, the text and ``</s>``.
Control strings inside a text get a backslash after their first character,
and one more where there are some already, so reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.common import running_total, shared_table, words

# The control strings of the template, and those of a common instruction format.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]")
_TAILS = r"(?=s>|/s>|INST\]|/INST\])"
# Words that the marks of a turn count for.
MARK_SIZE = 2


def escape(text: Column) -> Column:
    """The text with its control strings defused."""
    return F.regexp_replace(text, rf"([<\[]\\*){_TAILS}", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([<\[]\\*)\\{_TAILS}", "$1")


def _role_line(role: Column) -> Column:
    """The role as written after a turn's mark: on one line, so a line break in it becomes %0A and a percent sign %25."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _read_role(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def chat_windows(turns: DataFrame, max_size: int = 1024, history_size: int = 256) -> DataFrame:
    """One row per window: conv_id, window, ``text``, ``repeated`` and ``loss``.

    ``turns`` has conv_id, turn, role and text.  ``repeated`` counts the
    leading turns that are there as context only; ``loss`` lists the spans
    (start, length in code points) of the text to learn from.  A window has
    at most ``max_size`` words, marks included, except where one turn or the
    system turn alone is too long: turns are never cut.

    NULL texts and roles are empty.  Turns that tie are ordered by role and text, and repeated rows stay.  A
    NULL conv_id is a conversation like any other.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    sized = said.withColumns({"size": F.size(words(F.col("text"))).cast("long") + MARK_SIZE,
                              "part": F.floor(F.coalesce("turn", F.lit(-1)) / 1024)})
    placed = running_total(sized, ["conv_id"], "part", ["turn", "role", "text"], "size", "end").drop("part")
    placed = shared_table(placed.withColumn("start", F.col("end") - F.col("size")), "chat_turns")

    # The first system turn heads every window; its size is set aside.
    system = (placed.where(F.col("role") == "system").groupBy(F.col("conv_id").alias("_conv"))
              .agg(F.min(F.struct("turn", "text", "size")).alias("system")))
    headed = placed.join(system, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    room = F.greatest(F.lit(max_size - history_size) - F.coalesce("system.size", F.lit(0)), F.lit(MARK_SIZE))
    number = F.floor(F.col("start") / room)
    # A turn that crosses into the next span has a window of its own between the two.
    window = (2 * number + (F.col("end") > (number + 1) * room).cast("long")).alias("window")
    new = headed.select("conv_id", window, "turn", "role", "text", "start", "end", "system")

    windows = new.groupBy("conv_id", "window").agg(F.min("start").alias("from"), F.first("system").alias("system"))
    is_system = (F.col("role") == "system") & F.col("turn").eqNullSafe(F.col("system.turn")) & (F.col("text") == F.col("system.text"))
    # A turn is context for the windows that begin at most history_size after the turn's start.  Both are looked
    # up by stretches of that length.
    stretch = F.explode(F.sequence(F.floor(F.col("end") / history_size), F.floor((F.col("start") + history_size) / history_size)))
    earlier = (new.where(~F.coalesce(is_system, F.lit(False))).where(F.col("end") <= F.col("start") + history_size)
               .select(F.col("conv_id").alias("_conv"), "turn", "role", "text", "start", "end", stretch.alias("_stretch")))
    history = (windows.withColumn("stretch", F.floor(F.col("from") / history_size))
               .join(earlier, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("stretch") == F.col("_stretch"))
                     & (F.col("end") <= F.col("from")) & (F.col("start") + history_size >= F.col("from")))
               .select("conv_id", "window", F.lit(1).alias("kind"), "turn", "role", "text"))
    own = new.where(is_system).select("conv_id", "window").distinct()
    heads = (windows.where(F.col("system").isNotNull())
             .join(own.select(F.col("conv_id").alias("_conv"), F.col("window").alias("_window")),
                   F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("window") == F.col("_window")), "left_anti")
             .select("conv_id", "window", F.lit(0).alias("kind"), "system.turn", F.lit("system").alias("role"), "system.text"))
    filled = (new.select("conv_id", "window", F.lit(2).alias("kind"), "turn", "role", "text").union(history).union(heads)
              .groupBy("conv_id", "window")
              .agg(F.sort_array(F.collect_list(F.struct("kind", "turn", "role", "text"))).alias("turns")))
    return filled.select("conv_id", "window", *_formatted())


def _formatted() -> list[Column]:
    """The text, context length and loss spans of a window's ``turns``."""
    head = lambda turn: F.concat(F.lit("<s>"), _role_line(turn["role"]), F.lit("\n"))
    written = F.transform("turns", lambda turn: F.concat(head(turn), escape(turn["text"]), F.lit("</s>")))
    # Adds up the turns from the first, noting where each text to learn starts.
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, length: int>>").alias("found")),
        lambda state, turn: F.struct(
            (state["at"] + F.length(head(turn)) + F.length(escape(turn["text"])) + 4).alias("at"),
            F.when((turn["kind"] == 2) & (turn["role"] == "assistant"), F.concat(state["found"], F.array(F.struct(
                (state["at"] + F.length(head(turn))).alias("start"), F.length(escape(turn["text"])).alias("length")))))
            .otherwise(state["found"]).alias("found")),
        lambda state: state["found"])
    return [F.array_join(written, "").alias("text"),
            F.size(F.filter("turns", lambda turn: turn["kind"] < 2)).alias("repeated"), spans.alias("loss")]


def read_windows(windows: DataFrame) -> DataFrame:
    """Conversations read back from their windows.

    Returns per conversation: conv_id, ``turns`` (role and text of each, in
    order), ``learned`` (the texts under the loss mask) and ``chars`` (code
    points of all windows).
    """
    marked = F.slice(F.split("text", "</s>"), F.col("repeated") + 1, F.length("text"))
    turns = F.transform(F.filter(marked, lambda x: x != ""), lambda x: F.struct(
        _read_role(F.substring_index(F.substring(x, 4, 2**31 - 1), "\n", 1)).alias("role"),
        unescape(F.substr(x, F.locate("\n", x) + 1)).alias("text")))
    learned = F.transform("loss", lambda span: unescape(F.substr(F.col("text"), span["start"] + 1, span["length"])))
    parts = windows.select("conv_id", F.length("text").alias("chars"),
                           F.struct("window", turns.alias("turns"), learned.alias("learned")).alias("part"))
    return (parts.groupBy("conv_id").agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("chars"))
            .select("conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.learned").alias("learned"), "chars"))
