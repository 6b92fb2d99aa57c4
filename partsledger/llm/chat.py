"""Formatting conversations for training, in windows of a bounded number of tokens.

Prefix sums of the turns' tokens choose the windows: a window is due every s tokens, s being the budget
less the system turn and the history, and takes the turns that begin there. The last of them may run on
into the room for history; a turn that runs on further gets a window of its own. So turns are never cut,
and no window exceeds the budget unless a single turn does. Every window begins with the conversation's
system turn and repeats the last turns before it, up to a limit and as far as the budget allows. The loss
mask covers each assistant text once, in the window where it is new.

Only built-in functions run. The template marks turns with control strings; inside texts a backslash
after every ``<`` that a ``|`` follows keeps them apart, and is taken out again when reading back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
MARKER_TOKENS = 4  # what the template adds to a turn


def escape(text: Column) -> Column:
    """No ``<|`` is left; each backslash between the two characters gets one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def turn_tokens(text: Column) -> Column:
    """Words, and single characters that are neither word nor white space."""
    return F.regexp_count(text, F.lit(r"(?U)\w+|[^\w\s]")) + MARKER_TOKENS


def training_windows(turns: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """One row for each window: conv_id, window (from 1), text, n_repeated (leading turns that an
    earlier window trained on) and targets, an array of (start, length) in characters under the loss.

    ``turns`` has conv_id, turn, role and text. Turns follow each other by ``turn``, then role and
    text; a NULL turn comes first, a NULL role or text is empty, a NULL conv_id is a conversation.
    Rows that repeat a turn are turns of their own. The system turn is a first turn of that role.
    """
    conversation = Window.partitionBy("conv_id")
    so_far = conversation.orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    in_order = conversation.orderBy("turn", "role", "text")
    clean = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    placed = (clean.withColumn("tokens", turn_tokens(F.col("text"))).withColumn("nth", F.row_number().over(in_order))
              .withColumn("system", (F.col("nth") == 1) & (F.col("role") == "system"))
              .withColumn("first_tokens", F.max(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(so_far))
              .withColumn("stop", F.sum("tokens").over(so_far) - F.col("first_tokens"))
              .withColumn("start", F.when(F.col("system"), -1).otherwise(F.col("stop") - F.col("tokens"))))
    room = F.greatest(budget - history - F.col("first_tokens"), F.lit(1))
    spare = F.greatest(budget - F.col("first_tokens") - room, F.lit(0))
    begins, ends = F.floor(F.col("start") / room), F.floor((F.col("stop") - 1) / room)
    # Even slots hold the turns that begin there, odd ones between them a single turn that runs on too far.
    # The system turn joins the first window, which begins at token 0.
    slot = (F.when(F.col("system"), 0).when(F.col("stop") <= (begins + 1) * room + spare, 2 * begins)
            .otherwise(begins + ends))
    slots = placed.withColumn("slot", slot).withColumn("window", F.dense_rank().over(conversation.orderBy("slot")))
    windows = slots.withColumn("window_stop", F.max("stop").over(Window.partitionBy("conv_id", "window"))).withColumn(
        "next_stop", F.max("stop").over(conversation.orderBy("window").rangeBetween(1, 1)))
    left = budget - F.col("first_tokens") - (F.col("next_stop") - F.col("window_stop"))
    again = F.greatest(F.least(left, F.lit(history)), F.lit(0))
    repeats = ~F.col("system") & F.col("next_stop").isNotNull() & (F.col("start") >= F.col("window_stop") - again)

    turn = F.struct("nth", "role", "text")
    place = lambda window, repeated: F.struct(window.alias("window"), F.lit(repeated).alias("repeated"))
    here, next_one = place(F.col("window"), False), place(F.col("window") + 1, True)
    copies = windows.select("conv_id", "system", turn.alias("turn"),
                            F.explode(F.when(repeats, F.array(here, next_one)).otherwise(F.array(here))).alias("at"))
    grouped = copies.groupBy("conv_id", F.col("at.window").alias("window")).agg(
        F.array_sort(F.collect_list("turn")).alias("turns"), F.count_if("at.repeated").alias("n_repeated"),
        F.max(F.when(F.col("system"), F.col("turn"))).alias("system"))
    head = F.first("system", ignorenulls=True).over(
        conversation.orderBy("window").rowsBetween(Window.unboundedPreceding, -1))
    return _formatted(grouped.withColumn("head", head)
                      .withColumn("turns", F.concat(F.when(F.col("head").isNull(), F.array().cast(
                          "array<struct<nth:int,role:string,text:string>>")).otherwise(F.array("head")), "turns"))
                      .withColumn("n_repeated", F.col("n_repeated") + F.col("head").isNotNull().cast("int")))


def _formatted(windows: DataFrame) -> DataFrame:
    """Writes the turns of each window by the template and marks the targets."""
    written = F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), F.concat(F.lit(START), F.url_encode(t["role"]), F.lit("\n")).alias("before"),
        escape(t["text"]).alias("text")))
    size = lambda w: F.length(w["before"]) + F.length(w["text"]) + len(END)
    # A window has at most as many turns as tokens, so summing from its start for each turn is cheap.
    start = lambda i: F.aggregate(F.slice("written", 1, i), F.lit(0), lambda total, w: total + size(w))
    targets = F.transform("written", lambda w, i: F.when((w["role"] == "assistant") & (i >= F.col("n_repeated")), F.struct(
        (start(i) + F.length(w["before"])).alias("start"), F.length(w["text"]).alias("length"))))
    return windows.withColumn("written", written).select(
        "conv_id", "window", F.array_join(F.transform("written", lambda w: F.concat(w["before"], w["text"], F.lit(END))), "")
        .alias("text"), F.col("n_repeated").cast("int").alias("n_repeated"), F.array_compact(targets).alias("targets"))


def read_back(windows: DataFrame) -> DataFrame:
    """The conversations in formatted windows: conv_id, ``turns`` (role and text, in order), ``trained``
    (the texts under the loss mask, in order) and ``formatted_chars``."""
    written = F.split("text", r"<\|im_end\|>\n")
    new = F.slice(written, F.col("n_repeated") + 1, F.size(written) - 1 - F.col("n_repeated"))
    turns = F.transform(new, lambda w: F.struct(
        F.url_decode(F.substring_index(w, "\n", 1).substr(F.lit(len(START) + 1), F.length(w))).alias("role"),
        unescape(w.substr(F.length(F.substring_index(w, "\n", 1)) + 2, F.length(w))).alias("text")))
    trained = F.transform("targets", lambda t: unescape(F.col("text").substr(t["start"] + 1, t["length"])))
    parts = windows.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", turns.alias("turns"), trained.alias("trained")))).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"))
    return parts.select("conv_id", F.flatten("parts.turns").alias("turns"), F.flatten("parts.trained").alias("trained"),
                        "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and digests what is read back from the windows."""
    trained = F.array_join("trained", "")
    return read_back(training_windows(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
