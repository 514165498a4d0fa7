"""Rebuild conversations from event logs and render them for training.

A chat log holds one event per row: a message begins (``open``), streams in
(``delta``), is replaced by its author (``edit``) or is generated anew
(``regenerate``).  Events are partitioned by conversation and message, put in
sequence and folded into the final text; messages are then rendered into one
text per conversation, cut into segments that say what counts towards the
training loss.  Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import store
from tidepool.session import run_folder

#: A turn reads "### role: text</turn>" and a line feed.
TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>"
LOSS_ROLE = "assistant"


def fold_events(events: DataFrame) -> DataFrame:
    """Fold ``events`` (``conv_id``, ``message``, ``seq``, ``kind``, ``role``, ``text``) into messages.

    The text of a message is its last ``edit``, or nothing after its last
    ``regenerate``, followed by the deltas since then.  Null texts add nothing;
    unknown kinds are ignored; a repeated event (same conversation, message
    and ``seq``) counts once.  The role is the first one stated, empty where
    none is.  Returns ``conv_id``, ``message``, ``role`` and ``text``.
    """
    known = events.where(F.col("kind").isin("open", "delta", "edit", "regenerate"))
    once = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    folded = known.groupBy("conv_id", "message").agg(
        F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.max(F.when(F.col("kind").isin("edit", "regenerate"), F.col("seq"))).alias("since"),
        F.array_sort(F.collect_set(once)).alias("log"),
    )
    current = F.filter("log", lambda e: (e["kind"].isin("delta", "edit")) & (F.col("since").isNull() | (e["seq"] >= F.col("since"))))
    return folded.select(
        "conv_id", "message", F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(current, lambda e: e["text"]), "").alias("text"),
    )


def escape(text: Column) -> Column:
    """Put a backslash into whatever a reader could take for a mark of the template."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit(TURN_START), F.lit("\\" + TURN_START))
    return F.replace(text, F.lit(TURN_END), F.lit(TURN_END.replace("/", "\\/")))


def unescape(text: Column) -> Column:
    """Take back ``escape``: a backslash stands for the character after it."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render_conversations(messages: DataFrame) -> DataFrame:
    """Render ``messages`` into one row per conversation.

    ``segments`` are consecutive parts of the formatted text with a ``loss``
    flag, set on the texts of assistant messages alone; joined they are the
    whole text.  Messages stand in the order of ``message``, those that share a
    number by role and text.
    """

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    turns = F.array_sort(F.collect_list(F.struct("message", "role", "text")))
    return messages.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id",
        F.flatten(
            F.transform(
                "turns",
                lambda t: F.array(
                    segment(F.concat(F.lit(TURN_START), escape(t["role"]), F.lit(ROLE_END)), F.lit(False)),
                    segment(escape(t["text"]), t["role"] == LOSS_ROLE),
                    segment(F.lit(TURN_END + "\n"), F.lit(False)),
                ),
            )
        ).alias("segments"),
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """Parse rendered conversations and digest what they say.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text,
    line feed of each turn), ``loss_chars`` and ``loss_sha256`` (all text under
    the loss mask) and ``formatted_chars``.
    """
    formatted = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    turns = F.filter(F.split("formatted", TURN_END + "\n"), lambda t: t != "")
    said = F.transform(
        "turns",
        lambda t: F.concat(
            unescape(F.substring_index(F.substr(t, F.lit(len(TURN_START) + 1)), ROLE_END, 1)), F.lit("\n"),
            unescape(F.substr(t, F.instr(t, ROLE_END) + len(ROLE_END))), F.lit("\n"),
        ),
    )
    learned = unescape(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: s["text"]), ""))
    return (
        rendered.select("conv_id", formatted.alias("formatted"), learned.alias("learned"))
        .select("conv_id", "formatted", "learned", turns.alias("turns"))
        .select(
            "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
            F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def format_log(events: DataFrame) -> DataFrame:
    """Fold and render an event log into a new shared folder and digest it from there."""
    rendered = render_conversations(fold_events(events))
    return read_back(store(rendered, f"{run_folder(events.sparkSession, 'chat')}/conversations"))
